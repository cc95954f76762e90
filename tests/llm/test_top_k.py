"""Tests for top-k threshold search, checked against brute-force scoring."""

import math

import numpy as np
import pytest

from isotherm.llm import top_k
from tests.llm.support import with_conflicting_columns


@pytest.mark.parametrize(
    ("axes", "largest"), [(1, 3), (2, 2), (3, 50), (16, 9), (2, 2**30)]
)
@pytest.mark.parametrize("k", [1, 5, 400])
def test_returns_top_k_and_breaks_ties_by_lowest_index(axes, largest, k):
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.integers(-largest, largest + 1, (size, axes)) for size in (20, 300)
    )
    scores = queries @ candidates.T
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    for subset in (slice(None), slice(1), slice(7, 8)):
        indices, top_scores, _ = top_k.threshold_search(queries[subset], candidates, k)
        assert (indices == expected[subset]).all()
        assert (
            top_scores == np.take_along_axis(scores, expected, axis=1)[subset]
        ).all()


def test_stops_early_once_threshold_is_exceeded():
    candidates = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    *_, scored_counts = top_k.threshold_search(candidates[:10], candidates, 5)
    assert scored_counts.max() < len(candidates) / 5


def test_blockwise_search_is_exact_with_invalid_and_duplicate_rows(spark):
    rng = np.random.default_rng(0)
    valid = dict(
        enumerate(rng.normal(0, 0.02, (120, 4)).tolist() + [[0.5, 0.5, 0.0, 0.0]] * 60)
    )
    valid |= {200: [0.5], 201: []}
    invalid = [None, [0.1, None], [math.nan, 1.0], [-math.inf], [1e30], [1e9]]
    rows = [*valid.items(), (0, valid[0]), (None, [9.0]), *enumerate(invalid, 300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = with_conflicting_columns(
        df.withColumn("vector", top_k.quantise("embedding")), "id", "score"
    )

    quantised = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid.items()
    }
    expected = []
    for query_id, query in quantised.items():
        scores = {
            key: sum(a * b for a, b in zip(query, quantised[key]))
            for key in quantised
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:5]
        expected += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    assert (
        sorted(top_k.search(vectors_df, vectors_df, 5, block_rows=50).collect())
        == expected
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id long, vector array<int>"
    )
    result_df = top_k.search(
        vectors_df.limit(1), vectors_df, 5, exclude_self=False, block_rows=1
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, 4), (1, 2, 2, -6)]
