"""Incremental sums that support exact retraction.

In floating point, adding 1e20 by mistake and subtracting it again loses all smaller terms. Here
values are bucketed by magnitude and stored as integer multiples of their bucket's unit, which add
and subtract exactly. A sum thus depends only on its current values, not on its update history.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numeric import is_finite
from isotherm.operators.rows import union_by_name

_INTEGER_TYPE = "decimal(38,0)"
PARTS_TYPE = (
    f"array<struct<name:string,unit:double,units:{_INTEGER_TYPE},terms:bigint>>"
)

_BITS_PER_CLASS = 8
_MANTISSA_BITS = 53
_LEAST_EXPONENT = -1074


def _encode_term(name: str, value: Column) -> Column:
    """Encode a value as a signed term. Zero, NaN and each infinity get their own bucket."""
    is_finite_nonzero = is_finite(value) & (value != 0)
    exponent = (
        F.floor(F.log2(F.abs(value)) / _BITS_PER_CLASS) * _BITS_PER_CLASS
        - _MANTISSA_BITS
    )
    unit = F.pow(2.0, F.greatest(exponent, F.lit(_LEAST_EXPONENT)))
    units = F.when(is_finite_nonzero, value / unit).otherwise(1) * F.col("sign")
    return F.struct(
        F.lit(name).alias("name"),
        F.when(is_finite_nonzero, unit).otherwise(value).alias("unit"),
        units.cast(_INTEGER_TYPE).alias("units"),
        F.col("sign").cast("bigint").alias("terms"),
    )


def _sum_parts(name: str) -> Column:
    parts = F.filter(
        "parts", lambda part: (part["name"] == name) & part.unit.isNotNull()
    )
    total = F.aggregate(
        parts, F.lit(0.0), lambda acc, part: acc + part.units * part.unit
    )
    return F.when(F.size(parts) > 0, total).alias(name)


def updated(
    previous_sums: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
) -> DataFrame:
    """Apply `changes` to `previous_sums`, adding rows with `sign` 1 and retracting those with -1.

    Returns, per key, the `row_count`, the sum of each column (null if it has no values) and the
    `parts` state for the next update. A key has at most a few hundred parts per column.
    """
    columns = list(columns)
    parts = changes.select(
        *keys, F.inline(F.array(*(_encode_term(name, F.col(name)) for name in columns)))
    )
    if previous_sums is not None:
        parts = union_by_name(parts, previous_sums.select(*keys, F.inline("parts")))
    nonempty_part = F.when(
        F.col("terms") > 0, F.struct("name", "unit", "units", "terms")
    )
    return (
        parts.groupBy(*keys, "name", "unit")
        .agg(F.sum("units").alias("units"), F.sum("terms").alias("terms"))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("name") == columns[0], F.col("terms"))).alias(
                "row_count"
            ),
            F.array_sort(F.collect_list(nonempty_part)).alias("parts"),
        )
        .select(*keys, "row_count", *map(_sum_parts, columns), "parts")
    )
