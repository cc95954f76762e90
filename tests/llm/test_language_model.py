"""Test scores against a naive n-gram model that counts, tunes and scores one token at a time."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import language_model
from isotherm.session import changed_settings
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
    words_of,
)

NGRAM_ORDER = 3


def extract_ngrams(text: str | None) -> list[tuple]:
    tokens = [" start"] * (NGRAM_ORDER - 1) + words_of(ascii_lower(text)) + [" end"]
    return [
        tuple(tokens[i : i + NGRAM_ORDER]) for i in range(len(tokens) - NGRAM_ORDER + 1)
    ]


def naive_ngram_counts(texts) -> Counter:
    suffixes = [
        ngram[-n:]
        for text in texts
        for ngram in extract_ngrams(text)
        for n in range(1, NGRAM_ORDER + 1)
    ]
    return Counter(suffixes) + Counter(("context", suffix[:-1]) for suffix in suffixes)


def naive_scores(training_texts: list, texts: list) -> list[float]:
    counts = naive_ngram_counts(training_texts)
    weights = []
    uniform_prob = 1 / (
        len({ngram[-1] for text in training_texts for ngram in extract_ngrams(text)})
        + 1
    )

    def estimate(suffix: tuple, held_out_counts: Counter) -> tuple[int, float]:
        context_count = (
            counts["context", suffix[:-1]] - held_out_counts["context", suffix[:-1]]
        )
        bucket = (
            (context_count**2).bit_length()
            if len(suffix) > 1
            else min(context_count, 1)
        )
        return bucket, (counts[suffix] - held_out_counts[suffix]) / max(
            context_count, 1
        )

    def compute_probability(ngram: tuple, held_out_counts: Counter) -> float:
        interpolated = uniform_prob
        for n, bucket_weights in enumerate(weights, 1):
            bucket, frequency = estimate(ngram[-n:], held_out_counts)
            interpolated += (frequency - interpolated) * (
                bucket_weights.get(bucket, 0.5) if bucket else 0
            )
        return interpolated

    def fit_weight(frequencies: np.ndarray, lower_order_probs: np.ndarray) -> float:
        weight = 0.5
        for _ in range(1500):
            posteriors = (
                weight
                * frequencies
                / (weight * frequencies + (1 - weight) * lower_order_probs)
            )
            weight = (posteriors.sum() + 0.5) / (len(posteriors) + 1)
        return weight

    for n in range(1, NGRAM_ORDER + 1):
        events = defaultdict(list)
        for text in training_texts:
            held_out_counts = naive_ngram_counts([text])
            for ngram in extract_ngrams(text):
                bucket, frequency = estimate(ngram[-n:], held_out_counts)
                events[bucket].append(
                    (frequency, compute_probability(ngram, held_out_counts))
                )
        weights.append(
            {
                bucket: fit_weight(*np.array(bucket_events).T)
                for bucket, bucket_events in events.items()
            }
        )
    return [
        sum(
            math.log10(compute_probability(ngram, Counter()))
            for ngram in extract_ngrams(text)
        )
        for text in texts
    ]


def test_scores_match_naive_model(spark):
    training_texts = [
        *ODD_TEXTS[:-1],
        *(prose(seed, 40) + " All rights reserved." for seed in range(30)),
    ]
    held_out = [
        ODD_TEXTS[-1],
        prose(1),
        "ALL RIGHTS RESERVED.",
        "Reserved. rights all",
        None,
    ]
    texts = training_texts + held_out
    docs = with_conflicting_columns(
        documents(spark, texts), "key", "score", "trains", "block", "label"
    )
    is_training = F.when(F.col("doc_id") < len(training_texts), True)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        scored = language_model.score_texts(
            docs,
            is_training,
            order=NGRAM_ORDER,
            tune_one_in=1,
            block_bytes=1000,
            shard_tokens=4000,
        )
        rows = sorted(scored.collect())
    assert [row.held_out for row in rows] == [False] * len(training_texts) + [True] * 5
    assert [row.n_tokens for row in rows] == [len(words_of(text)) + 1 for text in texts]
    assert [row.score for row in rows] == pytest.approx(
        naive_scores(training_texts, texts), rel=0.005
    )
    in_order, shuffled = rows[-3:-1]
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.score > shuffled.score + 2


def test_recovers_true_interpolation_weight():
    # The higher-order estimate assigns 0.9 and 0.1 to two outcomes; the lower order assigns 0.5 to each.
    event_counts = np.array([0.3 * 0.9 + 0.7 * 0.5, 0.3 * 0.1 + 0.7 * 0.5]) * 1e9
    weights = language_model.maximise_likelihood(
        np.array([4, 4]), np.array([1.8, 0.2]), event_counts
    )
    assert (weights[0], weights[4], weights[5]) == (
        0,
        pytest.approx(0.3, abs=1e-4),
        0.5,
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[None, None, 3])
    rows = (
        language_model.score_texts(docs, F.lit(False), order=2).drop("doc_id").collect()
    )
    assert sorted(rows) == [(True, n_tokens, 0, 0, 0, 0, 1) for n_tokens in (1, 3, 3)]
