"""Test code lengths against a reference PPM coder and check accuracy on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import language, queries
from tests.llm.support import (
    ODD_TEXTS,
    SYNTHETIC_LANGUAGES,
    documents,
    prose,
    with_conflicting_columns,
)

MODEL_ORDER = 3
TRAINING_TEXTS = {
    lang: [prose(seed, 60, lang) for seed in range(5)]
    for lang in sorted(SYNTHETIC_LANGUAGES)
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    labelled = [
        (text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    texts, langs = zip(
        *labelled, *labelled, ("No label", None), (None, "xx"), ("", "xx")
    )
    return language.train(
        with_conflicting_columns(documents(spark, texts, langs=langs), "draw"),
        order=MODEL_ORDER,
    )


def naive_bits(training_texts: list[str], text: str) -> float:
    def iter_transitions(text: str):
        data = b"\n" * MODEL_ORDER + text.encode()
        return (
            (data[i - MODEL_ORDER : i], data[i]) for i in range(MODEL_ORDER, len(data))
        )

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in iter_transitions(training_text)
    ):
        for start in range(MODEL_ORDER + 1):
            next_byte_counts[context[start:]][byte] += 1

    def compute_probability(
        context: bytes | None, byte: int, excluded: set[int]
    ) -> float:
        if context is None:
            return 1 / (256 - len(excluded))
        counts = next_byte_counts[context]
        backoff_context = context[1:] if context else None
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return counts[byte] / total
        return (len(counts) / total if counts else 1) * compute_probability(
            backoff_context, byte, excluded | set(counts)
        )

    return -sum(
        math.log2(compute_probability(context, byte, set()))
        for context, byte in iter_transitions(text)
    )


@pytest.mark.parametrize("window", [5, 2**20])
def test_code_lengths_match_naive_coder(model, monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW", window)
    monkeypatch.setattr(language, "_REMEMBERED_LENGTHS", 100)
    texts = [*ODD_TEXTS[:12], prose(50, 30, "ül")]
    expected = [
        [naive_bits(training_texts, text or "") for text in texts]
        for training_texts in TRAINING_TEXTS.values()
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b" ka", b"xka", b"???", b"\n\n\n"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.code_book.value.trees[0].bits(ngrams)).sum() == pytest.approx(
        1
    )


def test_classifies_edge_case_texts_and_overwrites_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*ODD_TEXTS, prose(9, 5, "ül")]), "score", "LANG_PRED"
    )
    rows = sorted(
        language.identify_language(docs, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row.doc_id for row in rows if row[1:] == ("und", 0)] == [0, 1, 2, 5]
    assert [row.lang_pred for row in rows[-4:]] == ["ka", "ka", "ka", "ül"]
    assert all(0 <= row.score <= 1 for row in rows)


def test_ties_resolve_to_first_language_and_sample_size_is_capped(spark):
    docs = documents(spark, [prose(0), prose(1)] * 2, langs=["b", "b", "a", "a"])
    tied_model = language.train(docs, sample_bytes=500)
    assert [
        tree.levels[0].totals.sum() for tree in tied_model.code_book.value.trees
    ] == [250, 250]
    predictions = language.identify_language(docs, tied_model).select(
        "lang_pred", "score"
    )
    assert set(predictions.collect()) == {("a", 0.5)}


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["Some text"])
    assert (
        language.identify_language(docs, language.train(docs)).first().lang_pred
        == "und"
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    held_out = queries.document_languages(spark, sample).filter("held_out")
    rows = held_out.join(labels, "doc_id").collect()
    assert (
        len(rows) > 150 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
