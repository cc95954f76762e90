"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Space is recursively partitioned into cells with a bounded number of points, like the leaves of a
k-d tree. Each point derives a search radius containing enough neighbours from its own cell, then
searches only the cells within that radius. Splits are at quantiles, so dense regions get more cells
rather than more points per cell.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.rows import get_shuffle_partitions, top_per_key
from isotherm.workspace import materialise

CELL_POINTS = 256

_BUCKETS_PER_SPLIT = 4
# Points that are equal to this many decimals are merged into one site. A much smaller jitter breaks
# ties between sites that share a coordinate, which a split could not otherwise separate.
_DECIMALS = 12
_JITTER = 1e-13


def _squared_distance(axes: list[str]) -> Column:
    return F.expr(" + ".join(f"({x} - other{x}) * ({x} - other{x})" for x in axes))


def _jitter(axes: list[str]) -> Column:
    return F.hash(*axes, "cell") * (_JITTER / 2**31)


def _split_axis_coordinate(axes: list[str]) -> Column:
    return F.array(*axes)[F.col("axis")]


def _bucket_index(coordinate: Column) -> Column:
    return sum(
        (F.col("cuts")[i] < coordinate).cast("int")
        for i in range(_BUCKETS_PER_SPLIT - 1)
    )


def _compute_splits(sites: DataFrame, axes: list[str]) -> DataFrame:
    """Compute each cell's highest-variance `axis` and its quantile split points (`cuts`)."""
    percentiles = [i / _BUCKETS_PER_SPLIT for i in range(1, _BUCKETS_PER_SPLIT)]
    candidate_splits = [
        F.struct(
            F.var_pop(x).alias("spread"),
            F.lit(axis_index).alias("axis"),
            F.percentile_approx(F.col(x) + F.col("jitter"), percentiles, 200).alias(
                "cuts"
            ),
        )
        for axis_index, x in enumerate(axes)
    ]
    by_cell = sites.withColumn("jitter", _jitter(axes)).groupBy("cell")
    best_splits = by_cell.agg(F.greatest(*candidate_splits).alias("widest"))
    return materialise(best_splits.select("cell", "widest.axis", "widest.cuts"))


def _assign_child_cells(df: DataFrame, splits: DataFrame, bucket: Column) -> DataFrame:
    child_cell = F.col("cell") * _BUCKETS_PER_SPLIT + F.col("slab")
    assigned = (
        df.join(splits, "cell")
        .withColumn("slab", bucket)
        .withColumn("cell", child_cell)
    )
    return assigned.select(*df.columns)


def _repartition_by_cell(df: DataFrame) -> DataFrame:
    # Computing distances is CPU-bound, so Spark must not coalesce these partitions by size.
    return df.repartition(get_shuffle_partitions(df), "cell")


def _with_search_radius(
    sites: DataFrame, reference_sites: DataFrame, axes: list[str], k: int
) -> DataFrame:
    """Add a squared search radius (`squared_reach`) that contains at least `k` other sites.

    The sites of a cell are hashed into buckets. The nearest sites of different buckets are
    distinct, so a few per-bucket minima are enough and no full sort is needed.
    """
    num_buckets = 2 * (k + 1)
    hash_bucket = F.pmod(F.xxhash64(*(f"other{x}" for x in axes)), F.lit(num_buckets))
    bucket_minima = [
        F.min(F.when(F.col("lot") == i, F.col("squared"))) for i in range(num_buckets)
    ]
    squared_radius = F.coalesce(
        F.array_sort(F.array(*bucket_minima))[k], F.lit(math.inf)
    )
    return (
        _repartition_by_cell(sites)
        .join(reference_sites.withColumn("lot", hash_bucket), "cell")
        .withColumn("squared", _squared_distance(axes))
        .groupBy("cell", "site")
        .agg(
            *(F.first(x).alias(x) for x in axes), squared_radius.alias("squared_reach")
        )
    )


def _prune_by_bounding_box(
    queries: DataFrame, sites: DataFrame, axes: list[str]
) -> DataFrame:
    """Keep the query-cell pairs where the cell's bounding box intersects the search radius."""
    bounds = [F.expr(f"{agg}({x}) AS {agg}{x}") for x in axes for agg in ("min", "max")]
    squared_box_distance = " + ".join(
        f"pow(greatest(min{x} - {x}, {x} - max{x}, 0), 2)" for x in axes
    )
    with_bounds = _repartition_by_cell(queries).join(
        sites.groupBy("cell").agg(*bounds), "cell"
    )
    return with_bounds.filter(
        f"{squared_box_distance} <= squared_reach * 1.000001"
    ).select(*queries.columns)


def _find_candidate_neighbours(
    sites: DataFrame, axes: list[str], k: int, leaf_size: int
) -> DataFrame:
    """Pair each site with its own `names` and those of at least its `k` nearest other sites."""
    initial_cols = {
        "site": F.monotonically_increasing_id(),
        "cell": F.lit(0).cast("bigint"),
    }
    sites = materialise(sites.withColumns(initial_cols))
    centre = _split_axis_coordinate(axes)
    radius = F.sqrt("squared_reach") + 2 * _JITTER
    splits_by_level = []
    sites_per_cell = sites.count()
    while sites_per_cell > leaf_size:
        splits_by_level.append(_compute_splits(sites, axes))
        sites = materialise(
            _assign_child_cells(
                sites, splits_by_level[-1], _bucket_index(centre + _jitter(axes))
            )
        )
        sites_per_cell /= _BUCKETS_PER_SPLIT

    reference_sites = sites.select(
        "cell", "names", *(F.col(x).alias(f"other{x}") for x in axes)
    )
    root_cell = F.expr(f"cell div {_BUCKETS_PER_SPLIT ** len(splits_by_level)}")
    queries = _with_search_radius(sites, reference_sites, axes, k).withColumn(
        "cell", root_cell
    )
    buckets_in_range = F.explode(
        F.sequence(_bucket_index(centre - radius), _bucket_index(centre + radius))
    )
    for splits in splits_by_level:
        queries = _assign_child_cells(queries, splits, buckets_in_range)
    return (
        _prune_by_bounding_box(queries, sites, axes)
        .join(reference_sites, "cell")
        .withColumn("squared", _squared_distance(axes))
        .filter(F.col("squared") <= F.col("squared_reach"))
    )


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    leaf_size: int = CELL_POINTS,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `position`, `peer` and Euclidean `distance`.

    IDs must be unique, and there must be at least two features, all finite and of the order of 1.
    However many points share a site, only `k` + 1 of them are needed as candidate neighbours.
    """
    axes = [f"_x{i}" for i in range(len(feature_cols))]
    rounded = [
        F.round(column, _DECIMALS).alias(x) for column, x in zip(feature_cols, axes)
    ]
    points = materialise(points.select(id_col, *rounded))
    representatives = top_per_key(points, axes, [id_col], k + 1)
    sites = representatives.groupBy(*axes).agg(F.collect_list(id_col).alias("names"))

    candidates = _find_candidate_neighbours(sites, axes, k, leaf_size).select(
        *axes, F.sqrt("squared").alias("distance"), F.explode("names").alias("peer")
    )
    top_candidates = (
        top_per_key(candidates, axes, ["distance", "peer"], k + 1)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry.peer != F.col(id_col)), 1, k
    )
    return (
        points.join(materialise(top_candidates), axes)
        .select(id_col, F.posexplode(neighbours))
        .select(
            id_col, (F.col("pos") + 1).alias("position"), "col.peer", "col.distance"
        )
    )
