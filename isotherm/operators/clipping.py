"""Iterative sigma clipping to remove outliers within each group.

Each group is first aggregated into a histogram. Histograms with a bounded number of distinct values
are clipped to convergence within a single task. Larger ones stay distributed, with one Spark
aggregation per iteration. Both paths apply the same clipping rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.rows import union_by_name
from isotherm.workspace import materialise

MAX_BINS_PER_TASK = 20_000

_RESULT_COLUMNS = ["kept_count", "removed_count", "clean_mean", "rounds"]


def _is_within_sigmas(
    value: Column, mean: Column, sum_squares: Column, count: Column, sigmas: float
) -> Column:
    """Check whether `value` is within `sigmas` sample standard deviations of `mean`.

    `sum_squares` is the sum of squared deviations from `mean`.
    """
    threshold = sigmas * F.sqrt(F.try_divide(sum_squares, count - 1))
    return F.coalesce(F.abs(value - mean) <= threshold, F.lit(True))


def _weighted_sum(bins: Column, func) -> Column:
    return F.aggregate(
        bins, F.lit(0.0), lambda acc, bin_: acc + bin_.copies * func(bin_.value)
    )


def _let(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if used inside an array loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _count_and_mean(bins: Column) -> Column:
    return _let(
        _weighted_sum(bins, lambda _: 1),
        lambda n: F.struct(
            n.alias("n"), (_weighted_sum(bins, lambda value: value) / n).alias("mean")
        ),
    )


def _clip_once(bins: Column, sigmas: float) -> Column:
    def drop_outliers(stats: Column) -> Column:
        return _let(
            _weighted_sum(bins, lambda value: F.pow(value - stats.mean, 2)),
            lambda sum_squares: F.filter(
                bins,
                lambda bin_: _is_within_sigmas(
                    bin_.value, stats.mean, sum_squares, stats.n, sigmas
                ),
            ),
        )

    return _let(_count_and_mean(bins), drop_outliers)


def _clip_in_tasks(histogram: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    def make_state(bins: Column, iterations: Column, converged: Column) -> Column:
        return F.struct(
            bins.alias("bins"), iterations.alias("passes"), converged.alias("settled")
        )

    def update_state(state: Column, _: Column) -> Column:
        next_state = _let(
            _clip_once(state.bins, sigmas),
            lambda inliers: make_state(
                inliers, state.passes + 1, F.size(inliers) == F.size(state.bins)
            ),
        )
        return F.when(state.settled, state).otherwise(next_state)

    # Every iteration but the last removes a bin, so one iteration per bin is always enough.
    final_state = F.aggregate(
        "bins", make_state(F.col("bins"), F.lit(0), F.lit(False)), update_state
    )
    kept_count = F.col("kept.n").cast("bigint")
    clip_rounds = F.col("final.passes") - 1
    return (
        histogram.groupBy(*keys)
        .agg(
            F.collect_list(F.struct("value", "copies")).alias("bins"),
            F.sum("copies").alias("total"),
        )
        .withColumn("final", final_state)
        .withColumn("kept", _count_and_mean(F.col("final.bins")))
        .select(
            *keys, kept_count, F.col("total") - kept_count, "kept.mean", clip_rounds
        )
        .toDF(*keys, *_RESULT_COLUMNS)
    )


def _compute_moments(bins: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's count `n`, `mean` and sum of squared deviations (`squares`).

    Values are shifted by the input's approximate `mean` for numerical stability.
    """
    offset = F.col("value") - F.col("mean")
    frequency = F.col("copies")
    n = F.sum(frequency)
    offset_sum = F.sum(offset * frequency)
    sum_squares = F.sum(offset * offset * frequency) - offset_sum * offset_sum / n
    return bins.groupBy(*group_cols).agg(
        n.alias("n"),
        (F.max("mean") + offset_sum / n).alias("mean"),
        F.when(F.count("*") > 1, sum_squares).alias("squares"),
    )


def _clip_across_tasks(
    histogram: DataFrame, groups: DataFrame, keys: list[str], sigmas: float
):
    """Run distributed clipping for `groups`, which provides each group's `mean` and `total`."""
    value, n = F.col("value"), F.col("n")
    bins = histogram.join(groups.select(*keys, "mean", "total"), keys)
    active = materialise(_compute_moments(bins, [*keys, "total"]))
    converged = []
    while not active.isEmpty():
        is_inlier = _is_within_sigmas(value, F.col("mean"), F.col("squares"), n, sigmas)
        bins = materialise(
            bins.select(*keys, "value", "copies")
            .join(active, keys)
            .filter(is_inlier)
            .withColumnRenamed("n", "before")
        )
        moments = materialise(_compute_moments(bins, [*keys, "total", "before"]))
        converged.append(
            moments.filter(n == F.col("before"))
            .select(*keys, n, F.col("total") - n, "mean", F.lit(len(converged)))
            .toDF(*keys, *_RESULT_COLUMNS)
        )
        active = moments.filter(n < F.col("before")).drop("before")
    return union_by_name(*converged)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    max_bins: int = MAX_BINS_PER_TASK,
) -> DataFrame:
    """Remove values over `sigmas` standard deviations from their group's mean until convergence.

    Returns `kept_count`, `removed_count`, `clean_mean` and the number of `rounds` that removed
    values, per key. Keys and values must not be null, and `sigmas` must be at least 1.
    """
    keys = list(keys)
    histogram = materialise(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    large_groups = (
        histogram.groupBy(*keys)
        .agg(
            F.count("*").alias("bins"),
            F.avg("value").alias("mean"),
            F.sum("copies").alias("total"),
        )
        .filter(F.col("bins") > max_bins)
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(histogram, keys, sigmas)
    large_groups = materialise(large_groups)
    return union_by_name(
        _clip_in_tasks(histogram.join(large_groups, keys, "left_anti"), keys, sigmas),
        _clip_across_tasks(histogram, large_groups, keys, sigmas),
    )
