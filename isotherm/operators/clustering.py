"""K-means with quantile-based initialisation and no empty clusters.

MLlib's DataFrame estimator only supports random initialisation. Initialising from a meaningful
ordering, such as temperature, makes the result deterministic and never worse than bucketing by that
ordering alone. Each iteration is one aggregation, and only the centres are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isotherm.workspace import materialise

# The fit has converged once an iteration reassigns no more than this fraction of the points.
CONVERGENCE_THRESHOLD = 0.005

_SAME_POINT_TOLERANCE = 1e-16

Centres = Sequence[Sequence[float]]


def _squared_distances(feature_cols: Sequence[str], centres: Centres) -> Column:
    distance_exprs = [
        " + ".join(f"pow({x} - ({coord!r}D), 2)" for x, coord in zip(feature_cols, c))
        for c in centres
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centres: Centres, output_col: str
) -> DataFrame:
    """Add the index of the nearest centre as `output_col`."""
    with_distances = points.withColumn(
        "_distances", _squared_distances(feature_cols, centres)
    )
    nearest_index = F.expr("int(array_position(_distances, array_min(_distances))) - 1")
    return with_distances.withColumn(output_col, nearest_index)


def _collect_cluster_stats(
    assigned: DataFrame, feature_cols: Sequence[str], *extra_aggs: Column
) -> list[Row]:
    mean = F.expr(f"array({', '.join(f'avg({x})' for x in feature_cols)}) AS mean")
    return sorted(assigned.groupBy("cluster").agg(mean, *extra_aggs).collect())


def _assign_initial_clusters(points: DataFrame, num_points: int, k: int) -> DataFrame:
    """Bucket the points by `_order` into `k` clusters of near-equal size, larger clusters first."""
    size, remainder = divmod(num_points, k)
    percentiles = [
        (i * size + min(i, remainder) - 0.5) / num_points for i in range(1, k + 1)
    ]
    splits = points.agg(F.percentile_approx("_order", percentiles)).first()[0]
    above_split = [(F.col("_order") > split).cast("int") for split in splits[:-1]]
    return points.withColumn("cluster", sum(above_split, F.lit(0)))


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centres: Centres
) -> list[float] | None:
    """Return the point farthest from its nearest centre, or None if every point is on a centre."""
    distances = points.select(
        F.array_min(_squared_distances(feature_cols, centres)).alias("gap"),
        *feature_cols,
    )
    squared_distance, *point = distances.orderBy(F.desc("gap"), *feature_cols).first()
    return point if squared_distance > _SAME_POINT_TOLERANCE else None


def _fit_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> tuple[Centres, Centres]:
    """Iterate to convergence and return the centres and the means of their clusters.

    The centres and the means yield nearly identical cluster assignments.
    """
    num_points = points.count()
    if not num_points:
        return [[0.0] * len(feature_cols)], [[0.0] * len(feature_cols)]

    reassigned_count = F.count_if(F.col("cluster") != F.col("_before")).alias("moved")
    means = [
        cluster.mean
        for cluster in _collect_cluster_stats(
            _assign_initial_clusters(points, num_points, k), feature_cols
        )
    ]
    # The centres that produced `means`, or None after initialising, reseeding or dropping clusters.
    centres = None
    while True:
        previous = _assign_clusters(points, feature_cols, centres or means, "_before")
        clusters = _collect_cluster_stats(
            _assign_clusters(previous, feature_cols, means, "cluster"),
            feature_cols,
            reassigned_count,
        )
        next_means = [cluster.mean for cluster in clusters]
        if len(clusters) < k and (
            outlier := _find_farthest_point(points, feature_cols, means)
        ):
            centres, means = None, [*next_means, outlier]
        elif len(clusters) < len(means):
            centres, means = None, next_means
        elif (
            centres
            and sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_THRESHOLD * num_points
        ):
            return centres, means
        else:
            centres, means = means, next_means


def k_means(
    df: DataFrame, feature_cols: Sequence[str], k: int, order: Column
) -> DataFrame:
    """Cluster the rows, replacing `feature_cols` with a `cluster` and the `distance` to its mean.

    Feature values must be finite.
    """
    other_cols = [column for column in df.columns if column not in feature_cols]
    # Avoiding null checks keeps the generated code small enough for the JVM to compile.
    non_null_features = {x: F.coalesce(x, F.lit(0.0)) for x in feature_cols}
    points = materialise(df.withColumn("_order", order)).withColumns(non_null_features)
    centres, means = _fit_centres(points, feature_cols, k)
    distance = F.sqrt(_squared_distances(feature_cols, means)[F.col("cluster")]).alias(
        "distance"
    )
    return _assign_clusters(points, feature_cols, centres, "cluster").select(
        *other_cols, "cluster", distance
    )
