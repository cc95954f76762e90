"""Tests for the quality rules and the quality classifier."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.llm import quality_classifier, quality_rules, queries
from isotherm.llm.additive_model import AdditiveModel
from isotherm.llm.text_stats import TextStats
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)


def naive_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_corrupted_texts(seed: int) -> list[str]:
    """Return intentionally corrupted texts that still pass the base rules."""
    words = prose(seed, 400).split()
    rng = Random(seed)
    return [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words if len(word) > 4),
        " ".join(str(rng.randrange(10**6)) for _ in words),
    ]


@pytest.fixture(scope="module")
def references(spark) -> list[quality_rules.LanguageProfile]:
    labelled = [
        (prose(seed, lang=lang), lang) for lang in ("ka", "ül") for seed in range(30)
    ]
    labelled += [(text, "ka") for text in make_corrupted_texts(0)]
    texts, langs = zip(*labelled, (prose(0), "rare"), (None, None))
    docs = with_conflicting_columns(
        documents(spark, texts, langs=langs), "item", "step", "n"
    )
    return quality_rules.fit_language_profiles(docs, common_words=4)


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("aaaé#   \n\r", max_size=80), min_size=1, max_size=5)
)
def test_repetition_is_counted_per_text(texts):
    stats = TextStats(pa.array(texts, pa.string()))
    counts = (
        stats.word_chars(),
        stats.characters("symbol"),
        stats.lines()[1],
        stats.repeat_words(),
    )
    assert list(zip(stats.n_words, *counts)) == list(map(naive_counts, texts))


def test_ngrams_do_not_cross_text_boundaries():
    rng = Random(0)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(14))) for _ in range(500)]
    expected = [naive_counts(text)[-1] for text in texts]
    assert TextStats(pa.array(texts)).repeat_words().tolist() == expected


def test_character_counts_are_independent_of_chunk_size(monkeypatch):
    expected = TextStats(pa.array(ODD_TEXTS[:12])).classes
    monkeypatch.setattr("isotherm.llm.text_stats._STRETCH", 7)
    assert (TextStats(pa.array(ODD_TEXTS[:12])).classes == expected).all()


def test_js_distance_matches_known_values():
    counts = np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]])
    distances = quality_rules.js_distance(counts, np.array([0.5, 0.5, 0]))
    np.testing.assert_allclose(distances, [0, 1, 0.557923, 1], atol=1e-6)


def test_language_profiles_ignore_corrupted_texts(references):
    assert [(profile.lang, profile.common_words) for profile in references] == [
        ("ka", ["ka", "ni", "sha", "to"]),
        ("ül", ["bä", "der", "och", "ül"]),
    ]
    assert np.count_nonzero(references[0].char_shares) == 4


@pytest.mark.parametrize("lang", ["ka", None])
def test_duplicates_and_near_duplicates_do_not_dominate_language_profile(spark, lang):
    clean = [prose(seed) for seed in range(100)]
    boilerplate = make_corrupted_texts(0)[3].replace(" ", " | ")
    texts = [
        *clean,
        *[boilerplate] * 150,
        *(f"{boilerplate} | page{number}" for number in range(150)),
    ]
    docs = documents(spark, texts, langs=[lang] * len(texts))
    profiles = quality_rules.fit_language_profiles(docs, common_words=4)
    assert [profile.common_words for profile in profiles] == [["ka", "ni", "sha", "to"]]
    retained = quality_rules.apply_rules(docs, profiles).where("kept").collect()
    assert sorted(row.text for row in retained) == sorted(clean)


def test_min_hash_is_independent_of_other_texts_in_batch():
    unbatched_hashes = [
        TextStats(pa.array([text], pa.string())).min_hashes(3)[0] for text in ODD_TEXTS
    ]
    assert TextStats(pa.array(ODD_TEXTS)).min_hashes(3).tolist() == unbatched_hashes
    assert unbatched_hashes[0] == unbatched_hashes[3] != unbatched_hashes[4]


def test_rejects_corrupted_texts_and_keeps_prose_regardless_of_label(spark, references):
    clean = [
        prose(90 + n_words, n_words, lang)
        for n_words in (10, 40, 3000)
        for lang in ("ka", "ül")
    ]
    too_short_to_compare = "# A | B | C | D | E | F"
    texts = [*clean, too_short_to_compare, *make_corrupted_texts(1)]
    rows = sorted(
        quality_rules.apply_rules(documents(spark, texts), references).collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 7 + [False] * 5
    assert [row.nearest_lang for row in rows[2:6]] == ["ka", "ül"] * 2


@pytest.mark.parametrize("known", [0, 2])
def test_computes_counts_and_applies_rules_to_edge_case_texts(spark, references, known):
    docs = with_conflicting_columns(documents(spark, ODD_TEXTS), "kept", "n_words")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rows = sorted(quality_rules.apply_rules(docs, references[:known]).collect())
    counts = [tuple(row[name] for name in count_columns) for row in rows]
    assert counts == list(map(naive_counts, ODD_TEXTS))
    assert [row.kept for row in rows] == [False] * 13 + [True] * 3
    assert {row.char_distance is None for row in rows} == {not known}


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model: AdditiveModel) -> float:
        return ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean()

    pairwise_model = AdditiveModel.fit(features[:3000], labels[:3000], pairs=1)
    assert (1, 3) in pairwise_model.tables and accuracy(pairwise_model) > 0.93
    assert accuracy(AdditiveModel.fit(features[:3000], labels[:3000], pairs=0)) < 0.6


@pytest.mark.parametrize(
    ("labels", "least", "most"), [([], 0.5, 0.5), ([1, 1], 0.7, 1), ([0], 0, 0.4)]
)
def test_fit_handles_empty_or_single_class_labels(labels, least, most):
    model = AdditiveModel.fit(np.zeros((len(labels), 3)), np.array(labels, float))
    assert least <= model.predict(np.zeros((1, 3)))[0] <= most


def test_classifier_trained_on_capped_sample_scores_edge_case_texts(spark):
    texts = [
        *(text for seed in range(8) for text in make_corrupted_texts(seed)),
        *map(prose, range(100, 140)),
    ]
    labelled = quality_classifier.with_features(documents(spark, texts)).withColumn(
        "quality", F.when(F.col("doc_id") > 0, F.col("doc_id") >= 40)
    )
    model = quality_classifier.train(labelled, max_rows=60)
    unseen = with_conflicting_columns(
        documents(spark, [*ODD_TEXTS, *make_corrupted_texts(9)]), "features", "score"
    )
    features_df = quality_classifier.with_features(unseen)
    rows = sorted(quality_classifier.classify(features_df, model).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[13].score == rows[14].score > 0.5
    assert [row.predicted for row in rows[len(ODD_TEXTS) :]] == [0] * 5


def test_null_features_score_same_as_empty_text(spark):
    features = np.random.default_rng(0).random((200, len(quality_classifier.FEATURES)))
    model = AdditiveModel.fit(features, features[:, 0].round(), cycles=5)
    features_df = quality_classifier.with_features(documents(spark, ["", prose(0)]))
    features_df = features_df.withColumn(
        "features", F.when(F.col("doc_id") == 0, F.col("features"))
    )
    empty_text_row, null_features_row = quality_classifier.classify(
        features_df, model
    ).collect()
    assert empty_text_row.score == null_features_row.score


def test_classifier_and_rules_agree_with_quality_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    held_out = queries.quality_scores(spark, sample).where("held_out")
    scored = held_out.join(labels, "doc_id").toPandas()
    assert len(scored) > 100 and (scored.predicted == scored.quality).mean() > 0.97
    rule_results = (
        queries.quality_verdicts(spark, sample).join(labels, "doc_id").toPandas()
    )
    pass_rates = rule_results[~rule_results.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15
