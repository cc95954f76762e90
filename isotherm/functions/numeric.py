"""Numeric expressions with explicit handling of nulls, gaps and degenerate input."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_RELATIVE_TOLERANCE = 1e-12


def total(columns: Sequence[str]) -> Column:
    """Sum across columns, returning null if any is null to avoid a misleading partial total."""
    return reduce(operator.add, map(F.col, columns))


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, columns))


def strict_greatest(columns: Sequence[str]) -> Column:
    """Return the row-wise maximum. Unlike Spark's `greatest`, this propagates nulls."""
    return F.when(_all_not_null(columns), F.greatest(*columns))


def strict_least(columns: Sequence[str]) -> Column:
    """Return the row-wise minimum. Unlike Spark's `least`, this propagates nulls."""
    return F.when(_all_not_null(columns), F.least(*columns))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def offset_year(years: int | Column) -> Column:
    """Add `years` to the `year` column. Overflow returns null, which matches no year."""
    return F.try_add("year", F.lit(years))


def previous_year_value(value: str | Column, window: WindowSpec) -> Column:
    """Return the previous year's value in a window ordered by `year`, or null after a gap."""
    return F.when(
        F.lag("year").over(window) == offset_year(-1), F.lag(value).over(window)
    )


def count_or_zero(counts: str | Column) -> Column:
    """Sum a group's partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute a group's weighted mean, where each value represents `weight` rows."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def _has_variance(column: str) -> Column:
    magnitude = F.greatest(F.abs(F.max(column)), F.lit(1.0))
    return F.max(column) - F.min(column) > magnitude * _RELATIVE_TOLERANCE


def correlation(x: str, y: str, min_count: int = 3) -> Column:
    """Compute a group's Pearson correlation, or null for too few pairs or a constant column."""
    is_defined = (F.regr_count(y, x) >= min_count) & _has_variance(x) & _has_variance(y)
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
