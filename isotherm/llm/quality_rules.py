"""Quality rules that reject texts whose character or word distribution matches no language.

Prose has stable proportions of letters, spaces and punctuation, and of its language's most common
words. Menus, keyword lists, all-caps text and markup do not. Each text's character and word
histograms are compared with those of the nearest language by Jensen-Shannon distance, provided the
text is long enough for the comparison to be meaningful.

Language profiles are fitted on the corpus itself, where one page may have millions of duplicates.
To limit their influence, texts are assigned by MinHash to a few buckets (the `panel` column), so
that exact duplicates and most near-duplicates share a bucket. Each relative frequency in a profile
is the median across buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tasks import (
    MIB,
    BroadcastModel,
    as_struct,
    as_text,
    coalesce_batches,
    apply_text_udf,
    slice_by_bytes,
    stored,
    with_struct_fields,
)
from isotherm.llm.text_stats import CHARACTER_CLASSES, TextStats
from isotherm.operators.rows import collect_at_most, top_per_key

MAX_LANGUAGES = 10_000

_WORD_TRIM_CHARS = ".,;:!?\"'()"
_SHARE_STEPS = 2000
_PANELS = 9
_PANEL_WINDOW_WORDS = 3
# Dates and amounts do not indicate low quality, so digits are excluded from the comparison.
_COMPARED_CLASSES = [name for name in CHARACTER_CLASSES if name != "digit"]
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, char_distance double, "
    "word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. Each distance limit applies only to texts that meet its minimum length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.17
    min_chars_to_compare: int = 100
    max_word_distance: float = 0.35
    min_words_to_compare: int = 100

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive


class LanguageProfile(NamedTuple):
    """A language's distributions over character classes and common words (plus an "other" bin)."""

    lang: str | None
    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of `counts` and `reference`."""
    observed = _normalise_counts(counts)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.where(counts.any(axis=1), np.sqrt(divergence.clip(0, 1)), 1.0)


def _plain_words(stats: TextStats) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(stats.words.distinct, _WORD_TRIM_CHARS))


def _char_counts(stats: TextStats) -> np.ndarray:
    return np.column_stack([stats.characters(name) for name in _COMPARED_CLASSES])


def _count_batch_items(texts: pa.Array, thresholds: QualityThresholds) -> pa.Table:
    """Return word counts and character class histograms by bucket for texts passing the base rules."""
    stats = TextStats(texts)
    passed = ~thresholds.base_failed(stats.n_words, stats.repeat_words()) & (
        stats.n_words > 0
    )
    buckets = (stats.min_hashes(_PANEL_WINDOW_WORDS) % _PANELS).astype(np.int64)
    counts = np.bincount(
        (stats.words.codes * _PANELS + buckets[stats.owners])[passed[stats.owners]]
    )
    flat_indices = np.flatnonzero(counts)
    word_counts = {
        "item": _plain_words(stats).take(flat_indices // _PANELS),
        "step": pa.nulls(len(flat_indices), pa.int64()),
        "panel": flat_indices % _PANELS,
        "n": counts[flat_indices],
    }
    steps = np.rint(
        _SHARE_STEPS * _normalise_counts(_char_counts(stats)[passed])
    ).astype(np.int64)
    class_counts = {
        "item": pa.array(_COMPARED_CLASSES * len(steps), pa.string()),
        "step": steps.ravel(),
        "panel": buckets[passed].repeat(len(_COMPARED_CLASSES)),
        "n": np.ones(steps.size, np.int64),
    }
    return pa.concat_tables([pa.table(word_counts), pa.table(class_counts)])


def _count_items_by_language(
    texts_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Count each `item` (a word, or a character class in frequency bin `step`) by `lang` and bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 16 * MIB):
            codes = batch["lang"].dictionary_encode(null_encoding="encode")
            for code, lang in enumerate(codes.dictionary):
                lang_texts = batch["text"].filter(pc.equal(codes.indices, code))
                counts = pa.concat_tables(
                    _count_batch_items(chunk, thresholds)
                    for chunk in slice_by_bytes(lang_texts)
                )
                grouped = counts.group_by(["item", "step", "panel"], use_threads=False)
                sums = grouped.aggregate([("n", "sum")])
                yield from sums.append_column(
                    "lang", pa.repeat(lang, len(sums))
                ).to_batches()

    bucket_sums = (
        F.sum(F.when(F.col("panel") == bucket, F.col("n_sum")))
        for bucket in range(_PANELS)
    )
    return stored(
        texts_df.mapInArrow(
            count_partition,
            "item string, step long, panel long, n_sum long, lang string",
        )
        .groupBy("lang", "item", "step")
        .agg(F.array(*bucket_sums).alias("counts"))
    )


def _class_medians(classes_df: DataFrame, min_texts: int) -> DataFrame:
    """Return the median of bucket medians of each class frequency, per language with enough texts."""
    return (
        classes_df.select(
            "lang", "item", "step", F.posexplode("counts").alias("panel", "n")
        )
        .filter(F.col("n") > 0)
        .groupBy("lang", "item", "panel")
        .agg(
            F.percentile("step", 0.5, F.col("n")).alias("step"),
            F.sum("n").alias("texts"),
        )
        .groupBy("lang", "item")
        .agg(F.median("step").alias("step"), F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= min_texts)
        .groupBy("lang")
        .pivot("item", _COMPARED_CLASSES)
        .max("step")
    )


def _common_words(words_df: DataFrame, top_n: int) -> DataFrame:
    """Return each language's `top_n` words by lower median frequency across its non-empty buckets."""
    bucket_sums = F.array(
        *(F.sum(F.col("counts")[bucket]) for bucket in range(_PANELS))
    )
    totals = collect_at_most(
        words_df.groupBy("lang").agg(bucket_sums), MAX_LANGUAGES, "languages"
    )
    totals = words_df.sparkSession.createDataFrame(
        totals, "name string, totals array<long>"
    )
    freqs = F.sort_array(
        F.zip_with("counts", "totals", lambda n, total: n / total), asc=False
    )
    median = freqs[F.shiftright(F.size(F.array_compact("totals")), 1)]
    medians_df = (
        words_df.join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("name")))
        .select("lang", "item", median.alias("share"))
        .filter(F.col("share").isNotNull() & F.col("item").rlike(r"\p{L}"))
    )
    top_words_df = top_per_key(medians_df, ["lang"], [F.desc("share"), "item"], top_n)
    return top_words_df.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("item", "share")))
    )


def fit_language_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 32,
    min_texts: int = 10,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Fit a profile for each language from all of its texts that pass the base rules.

    All frequencies are medians, so profiles are robust to outliers and to a duplicate cluster that
    outnumbers the rest of its language. Languages with fewer than `min_texts` texts are skipped. A
    null language is profiled as its own language, and empty input produces no profiles.
    """
    texts_df = docs.select(as_text(lang).alias("lang"), as_text(text).alias("text"))
    counts_df = _count_items_by_language(texts_df, thresholds)
    classes_df = counts_df.filter(F.isnotnull("step"))
    words_df = counts_df.filter(F.isnull("step"))
    medians, top_words = (
        collect_at_most(df, MAX_LANGUAGES, "languages")
        for df in (
            _class_medians(classes_df, min_texts),
            _common_words(words_df, common_words),
        )
    )
    profiles, top_words = [], dict(top_words)
    for language, *steps in medians:
        freq_by_word = dict(top_words.get(language, []))
        word_freqs = np.array(
            [*freq_by_word.values(), max(1 - sum(freq_by_word.values()), 0)]
        )
        char_freqs = np.divide(steps, sum(steps) or 1)
        profiles.append(
            LanguageProfile(
                language, char_freqs, list(freq_by_word), word_freqs / word_freqs.sum()
            )
        )
    return sorted(profiles, key=lambda profile: (profile.lang is None, profile.lang))


def _distances(
    stats: TextStats, words: pa.Array, profile: LanguageProfile
) -> list[np.ndarray]:
    n_bins = len(profile.word_shares)
    bin_indices = pc.index_in(
        words, pa.array(profile.common_words, pa.string())
    ).fill_null(n_bins - 1)
    flat_indices = stats.owners * n_bins + np.asarray(bin_indices)[stats.words.codes]
    counts = np.bincount(flat_indices, minlength=len(stats.n_words) * n_bins).reshape(
        -1, n_bins
    )
    return [
        js_distance(_char_counts(stats), profile.char_shares),
        js_distance(counts, profile.word_shares),
    ]


def _exceeds_distance_limit(
    distance: np.ndarray, size: np.ndarray, n_bins: int, limit: float, min_size: int
):
    """Check whether `distance` exceeds `limit`, allowing for sampling noise at the given `size`."""
    expected_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(size, 1))
    return (size >= min_size) & (distance**2 > limit**2 + expected_divergence)


def _judge(
    texts: pa.Array, profiles: list[LanguageProfile], thresholds: QualityThresholds
) -> pa.StructArray:
    stats = TextStats(texts)
    n_repeat_words = stats.repeat_words()
    base_failed = rejected = thresholds.base_failed(stats.n_words, n_repeat_words)
    nearest_lang = pa.nulls(len(texts), pa.string())
    char_distance = word_distance = pa.nulls(len(texts), pa.float64())
    if profiles:
        words = _plain_words(stats)
        distances = np.array(
            [_distances(stats, words, profile) for profile in profiles]
        )
        nearest = (distances**2).sum(axis=1).argmin(axis=0)
        nearest_lang = pa.array(
            [profile.lang for profile in profiles], pa.string()
        ).take(nearest)
        char_distance, word_distance = distances[nearest, :, np.arange(len(texts))].T
        n_word_bins = np.array([len(profile.word_shares) for profile in profiles])[
            nearest
        ]
        is_char_outlier = _exceeds_distance_limit(
            char_distance,
            _char_counts(stats).sum(axis=1),
            len(_COMPARED_CLASSES),
            thresholds.max_char_distance,
            thresholds.min_chars_to_compare,
        )
        is_word_outlier = _exceeds_distance_limit(
            word_distance,
            stats.n_words,
            n_word_bins,
            thresholds.max_word_distance,
            thresholds.min_words_to_compare,
        )
        rejected = base_failed | is_char_outlier | is_word_outlier
    return as_struct(
        n_words=stats.n_words,
        word_chars=stats.word_chars(),
        n_symbols=stats.characters("symbol"),
        n_dup_lines=stats.lines()[1],
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~rejected,
        nearest_lang=nearest_lang,
        char_distance=char_distance,
        word_distance=word_distance,
    )


def verdict(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    text: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return the columns added by `apply_rules` as a single struct column."""
    broadcast_profiles = BroadcastModel(docs.sparkSession, profiles)
    return apply_text_udf(
        lambda texts: _judge(texts, broadcast_profiles.value, thresholds),
        _RESULT_SCHEMA,
        docs[text],
    )


def apply_rules(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    text: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances from the nearest language, and pass/fail flags for each full text.

    `base_failed` flags texts with too few words or too many words in repeated n-grams. `kept` is
    false for those texts and for texts too far from their `nearest_lang`. Null and empty texts have
    no words and fail. Ties go to the first profile. With no profiles, the distances are null and
    only the base rules apply. The row count is preserved, and existing columns with the same names
    are replaced.
    """
    return with_struct_fields(docs, verdict(docs, profiles, text, thresholds))
