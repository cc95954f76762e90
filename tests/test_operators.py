"""Test the operators against brute force, with thresholds low enough to trigger skew handling."""

import itertools
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isotherm.operators import running_sums
from isotherm.operators.clipping import sigma_clip
from isotherm.operators.clustering import k_means
from isotherm.operators.joins import many_to_many_join, sorted_multiway_join
from isotherm.operators.neighbours import nearest_neighbours
from isotherm.operators.ordered import with_descending_rank, with_adjacent_rows
from isotherm.operators.similar_text import find_candidate_pairs, find_similar_pairs
from tests.brute_force import naive_sigma_clip, pairwise_distances, edit_distance
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_native_join_and_splits_hot_key(spark, how):
    keys = ["hot"] * 60 + ["cold", "cold", None]
    left = spark.createDataFrame([(key, 1) for key in [*keys, "alone"]], ["key", "a"])
    right = spark.createDataFrame(
        [(key, i % 7) for i, key in enumerate(keys)], ["key", "b"]
    )
    joined = many_to_many_join(left, right, ["key"], how, block_rows=3)
    assert_same_rows(joined, left.join(right, "key", how).collect())
    max_task_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_task_rows < 60 * 60 / 3


def test_multiway_join_is_complete_sorted_and_balanced(spark):
    rows = list(enumerate(["hot"] * 20 + ["cold", "cold", "warm"]))
    dfs = [spark.createDataFrame([*rows, (0, name)], [name, "key"]) for name in "abc"]
    joined = sorted_multiway_join(dfs, "key", bundle_rows=4)
    *columns, partition_ids = zip(
        *joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert_same_rows(
        zip(*columns), dfs[0].join(dfs[1], "key").join(dfs[2], "key").collect()
    )
    assert (
        list(columns[0]) == sorted(columns[0])
        and max(np.bincount(partition_ids)) < 20**3 / 3
    )


def test_descending_rank_matches_window_rank(spark):
    rng = Random(0)
    values = [rng.randint(-50, 200) / 2 for _ in range(900)]
    values += [math.nan, math.inf, -math.inf, -0.0]
    df = spark.createDataFrame(
        [(rng.choice("aab"), x) for x in values], ["key", "value"]
    )
    window_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked = with_descending_rank(df, ["key"], "value", "rank")
    assert_same_rows(ranked, df.withColumn("rank", window_rank).collect())


@pytest.mark.parametrize("first", [-400, 2**63 - 2000])
def test_adjacent_rows_match_window_lag_and_lead(spark, first):
    rng = Random(0)
    keys = [rng.choice([0, rng.randrange(200)]) for _ in range(900)]
    df = spark.createDataFrame(
        list(zip(keys, itertools.count(first, 2))), ["key", "seq"]
    )
    window = Window.partitionBy("key").orderBy("seq")
    window_cols = [
        column.over(window) for column in (F.row_number(), F.lag("seq"), F.lead("seq"))
    ]
    result = with_adjacent_rows(df, ["key"], "seq")
    assert_same_rows(
        result.select("seq", "position", "previous.seq", "next.seq"),
        df.select("seq", *window_cols).collect(),
    )


@pytest.mark.parametrize("max_bins", [0, 30, 1000])
def test_sigma_clip_matches_on_local_and_distributed_paths(spark, max_bins):
    rng = Random(0)
    groups = {
        "spiky": [rng.gauss(50, 2) for _ in range(200)] + [70.0, 200.0, 5000.0, 1e12],
        "coarse": [float(rng.randint(1, 4)) for _ in range(100)] + [40.0],
        "equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [9.0],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = sigma_clip(
        spark.createDataFrame(rows, ["key", "x"]), ["key"], "x", max_bins=max_bins
    )
    assert_same_rows(
        result, [(key, *naive_sigma_clip(values)) for key, values in groups.items()]
    )


def test_similar_pairs_match_brute_force(spark):
    rng = Random(0)
    texts = sorted(
        {"".join(rng.choices("abé😀", k=rng.randrange(12))) for _ in range(300)}
    )
    left, right = (
        spark.createDataFrame([(text,) for text in texts], [column]) for column in "ab"
    )
    expected = [
        (a, b, distance)
        for a, b in itertools.product(texts, repeat=2)
        if 3 * (distance := edit_distance(a, b)) <= max(len(a), len(b))
    ]
    assert_same_rows(find_similar_pairs(left, right, "a", "b"), expected)


def test_candidate_generation_prunes_most_pairs(spark):
    rng = Random(0)
    syllables = [consonant + vowel for consonant in "klmnrstv" for vowel in "aeiou"]
    names = [
        ("".join(rng.choices(syllables, k=rng.randint(3, 6))),) for _ in range(300)
    ]
    left, right = (spark.createDataFrame(names, [column]) for column in "ab")
    assert find_candidate_pairs(left, right, "a", "b", 3).count() < len(names) ** 2 / 10


@pytest.mark.parametrize("cell_points", [4, 40, 1000])
def test_nearest_neighbours_are_exact_with_duplicates_clusters_and_outliers(
    spark, cell_points
):
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [
            rng.random((150, 3)),
            np.full((150, 3), 0.25),
            rng.normal(0.5, 1e-6, (80, 3)),
            rng.integers(0, 3, (60, 3)) * [0.5, 0.5, 0],
            [[9, 9, 9]],
        ]
    )
    df = spark.createDataFrame(
        [(i, *xyz) for i, xyz in enumerate(points.tolist())], [*"nxyz"]
    )
    result = nearest_neighbours(df, "n", [*"xyz"], 4, cell_points).collect()
    distances = pairwise_distances(points, points)
    expected = [
        (point_id, position, float(distance))
        for point_id, row in enumerate(np.sort(distances))
        for position, distance in enumerate(row[1:5], 1)
    ]
    assert_same_rows([(row.n, row.position, row.distance) for row in result], expected)
    assert len({(row.n, row.peer) for row in result if row.n != row.peer}) == len(
        result
    )
    assert all(abs(distances[row.n, row.peer] - row.distance) < 1e-9 for row in result)


@pytest.mark.parametrize("distinct", [1, 3, 4, 9])
def test_k_means_avoids_empty_clusters(spark, distinct):
    points = [(0.1, 0.1)] * 50 + [(0.1, 0.1 + i) for i in range(1, distinct)]
    result = k_means(
        spark.createDataFrame(points, [*"xy"]), [*"xy"], 4, order=F.col("x")
    ).collect()
    assert len(result) == len(points)
    assert {row.cluster for row in result} == set(range(min(distinct, 4)))


def test_running_sums_are_exact_after_retractions(spark):
    retained = [1e-310, 3e-310, 0.0, None]
    retracted = [1.7e308, -1e20, 0.1, 255.99999999999997, math.nan, -math.inf, None]

    def make_deltas(values: list, sign: int):
        return spark.createDataFrame(
            [(1, x, sign) for x in values], "key int, x double, sign int"
        )

    sums = running_sums.updated(
        None, make_deltas(retained + retracted, 1), ["key"], ["x"]
    )
    assert math.isnan(sums.first().x)
    result = running_sums.updated(
        sums, make_deltas(retracted, -1), ["key"], ["x"]
    ).first()
    assert (result.row_count, result.x) == (4, 1e-310 + 3e-310)
