"""Compression-based language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after emitting an escape for each longer known context. The escape
count is the number of distinct bytes seen in the context (method C), and bytes excluded by an
escape get zero probability in shorter contexts. Counts are not updated during encoding, and the
language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode,
    raw_bytes,
    row_sums,
)
from isotherm.llm.tasks import (
    MIB,
    BroadcastModel,
    as_struct,
    as_text,
    apply_text_udf,
    with_struct_fields,
)
from isotherm.operators.rows import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_START_PADDING = b"\n" * 7
_WINDOW = MIB // 2
_REMEMBERED_LENGTHS = 2**21


class _ContextLevel(NamedTuple):
    """Statistics for one context length. A gram is a context plus the next byte, packed big-endian."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    ruled_out: np.ndarray


def _gram_suffix(grams: np.ndarray, context_length: int) -> np.ndarray:
    return grams & (256 ** (context_length + 1) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries


class ContextTree:
    """Static PPM model for one language, built from its n-gram counts at the highest `order`."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_grams, inverse = np.unique(
                _gram_suffix(grams, length), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, branches = np.unique(level_grams >> 8, return_counts=True)
            # Counts of the same bytes at the next lower order; below order 0, every count is 1.
            lower_counts = np.ones(len(level_grams))
            if length:
                lower = self.levels[-1]
                lower_counts = lower.counts[
                    _search_sorted_keys(
                        lower.grams, _gram_suffix(level_grams, length - 1)
                    )[0]
                ]
            totals = row_sums(level_counts, branches)
            excluded = row_sums(lower_counts, branches)
            self.levels.append(
                _ContextLevel(
                    level_grams, level_counts, contexts, totals, branches, excluded
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _gram_suffix(grams[pending], length)
            context_idx, context_found = _search_sorted_keys(
                level.contexts, suffixes >> 8
            )
            gram_idx, gram_found = _search_sorted_keys(level.grams, suffixes)
            numerator = np.where(
                gram_found, level.counts[gram_idx], level.branches[context_idx]
            )
            denominator = (
                level.totals[context_idx]
                - excluded[pending]
                + level.branches[context_idx]
            )
            bits[pending[context_found]] += np.log2(
                denominator[context_found] / numerator[context_found]
            )
            excluded[pending[context_found]] = level.ruled_out[
                context_idx[context_found]
            ]
            pending = pending[~gram_found]
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


class CodeBook:
    """The context `trees` of all languages, with a bounded cache of computed code lengths."""

    def __init__(self, trees: list[ContextTree]):
        self.trees = trees
        self._forget()

    def _forget(self) -> None:
        self._grams, self._bits = np.array([-1]), np.zeros((len(self.trees), 1))

    def bits(self, distinct: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram (column) in each language (row)."""
        if self._bits.size > _REMEMBERED_LENGTHS:
            self._forget()
        queries, inverse = np.unique(distinct, return_inverse=True)
        misses = queries[~_search_sorted_keys(self._grams, queries)[1]]
        insert_at = np.searchsorted(self._grams, misses)
        self._grams = np.insert(self._grams, insert_at, misses)
        self._bits = np.insert(
            self._bits, insert_at, [tree.bits(misses) for tree in self.trees], axis=1
        )
        return self._bits[:, np.searchsorted(self._grams, queries)[inverse]]


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per window, the n-gram ending at each byte and the number of n-grams in each text."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    data, sizes = raw_bytes(pc.binary_join_element_wise(_START_PADDING, texts, b""))
    eight_grams = np.ndarray(len(data) - len(_START_PADDING), ">i8", data, strides=(1,))
    # Runs of 8-grams that end in a text alternate with runs that end in the next text's padding.
    run_lengths = np.column_stack(
        [sizes - len(_START_PADDING), np.full(len(sizes), len(_START_PADDING))]
    ).ravel()
    offsets = lengths_to_offsets(run_lengths)
    is_text = np.tile([True, False], len(sizes))
    for start in range(0, len(eight_grams), _WINDOW):
        window = _gram_suffix(
            eight_grams[start : start + _WINDOW].astype(np.int64), order
        )
        lengths_in_window = np.diff(offsets.clip(start, start + len(window)))
        yield window[np.repeat(is_text, lengths_in_window)], lengths_in_window[is_text]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages in alphabetical order, with their priors and context trees."""

    languages: tuple[str, ...]
    priors: tuple[float, ...]
    order: int
    code_book: BroadcastModel

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length, in bits, of each text (column) in each language (row)."""
        bits = np.zeros((len(self.languages), len(texts)))
        for grams, lengths in _grams(texts, self.order):
            codes, distinct = dictionary_encode(grams)
            for lang_bits, gram_bits in zip(
                bits, self.code_book.value.bits(np.asarray(distinct))
            ):
                lang_bits += row_sums(gram_bits.take(codes), lengths)
        return bits

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            labels = pa.repeat(UNDETERMINED, len(texts))
            zeros = np.zeros(len(texts))
            return as_struct(lang_pred=labels, score=zeros, bits_per_byte=zeros)
        bits = self.code_lengths(texts)
        costs = bits - np.log2(self.priors)[:, None]
        best = costs.argmin(axis=0)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        sizes = np.maximum(raw_bytes(texts)[1], 1)
        return as_struct(
            lang_pred=pc.if_else(
                has_letter, pa.array(self.languages).take(best), UNDETERMINED
            ),
            score=has_letter / np.exp2(costs.min(axis=0) - costs).sum(axis=0),
            bits_per_byte=has_letter * bits[best, np.arange(len(texts))] / sizes,
        )

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `lang_pred`, its probability `score` and `bits_per_byte`."""
        schema = "lang_pred string, score double, bits_per_byte double"
        return apply_text_udf(self._judge, schema, text, 4 * MIB)


def _sample_by_language(
    labelled_df: DataFrame, sizes: list, max_bytes: int
) -> DataFrame:
    """Sample up to `max_bytes` bytes per language, taking the texts with the lowest hashes."""
    thresholds = [
        (size.lang, max(2 * max_bytes / size.bytes, size.draw)) for size in sizes
    ]
    thresholds = labelled_df.sparkSession.createDataFrame(
        thresholds, "lang string, highest double"
    )
    running_window = Window.partitionBy("lang").orderBy("draw", "text")
    remaining_bytes = (
        max_bytes
        - F.sum(F.octet_length("text")).over(running_window)
        + F.octet_length("text")
    )
    return (
        labelled_df.join(F.broadcast(thresholds), "lang")
        .filter(F.col("draw") <= F.col("highest"))
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn("room", remaining_bytes)
        .filter(F.col("room") > 0)
        .select(
            "lang",
            F.substring(F.col("text").cast("binary"), 1, F.col("room")).alias("text"),
        )
    )


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for grams, _ in _grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    grams, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "n": counts,
                        }
                    )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    sample_bytes: int = 16 * MIB,
) -> LanguageModel:
    """Train a model with contexts of up to `order` bytes on rows with a `lang` and non-empty text.

    Training uses at most `sample_bytes` of text, split evenly across languages, which bounds the
    model size. Sampling is hash-based, so duplicates count once and the result is independent of
    row order. If there is no labelled text, the model has no languages.
    """
    if not 0 <= order < len(_START_PADDING):
        raise ValueError(f"order must be from 0 to {len(_START_PADDING) - 1}")
    labelled_df = (
        docs.select(as_text(lang).alias("lang"), as_text(text).alias("text"))
        .filter(F.col("lang").isNotNull() & (F.col("text") != ""))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53)
    )
    lang_stats_df = labelled_df.groupBy("lang").agg(
        F.count("*").alias("texts"),
        F.sum(F.octet_length("text")).alias("bytes"),
        F.min("draw").alias("draw"),
    )
    sizes = sorted(collect_at_most(lang_stats_df, MAX_LANGUAGES, "languages"))
    bytes_per_lang = max(sample_bytes // max(len(sizes), 1), 1)
    counts = _count_ngrams(
        _sample_by_language(labelled_df, sizes, bytes_per_lang), order
    ).toArrow()
    trees = []
    for size in sizes:
        lang_counts = counts.filter(pc.equal(counts["lang"], size.lang))
        trees.append(
            ContextTree(
                np.asarray(lang_counts["gram"]), np.asarray(lang_counts["n"]), order
            )
        )
    total_texts = sum(size.texts for size in sizes)
    return LanguageModel(
        tuple(size.lang for size in sizes),
        tuple(size.texts / total_texts for size in sizes),
        order,
        BroadcastModel(docs.sparkSession, CodeBook(trees)),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed independently from each full text.

    Texts that are null or contain no letters get `und` and 0 for both metrics, as do all texts if
    the model has no languages. Ties are broken alphabetically. The row count is preserved, existing
    columns with these names are replaced, and long texts are encoded one window at a time.
    """
    return with_struct_fields(docs, model.verdict(text))
