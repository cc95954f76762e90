"""An exact edit-distance similarity join that avoids a cross join.

If two strings are at most `e` edits apart and one is split into `e + 1` segments, some segment is
unchanged and occurs in the other string near its original position. An equi-join on the segment,
its index, the length of its string and `e` therefore yields candidates with no false negatives
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.rows import get_shuffle_partitions

_SEGMENT_KEY = ["_length", "_budget", "_index", "_piece"]


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.floor(dividend / divisor).cast("int")


def _piece(text_col: str, shift: Column | int = 0) -> Column:
    """Return the substring of `text_col` at the segment's position, offset by `shift`."""
    start, end = (
        _floor_divide(
            F.col("_length").cast("bigint") * (F.col("_index") + i),
            F.col("_budget") + 1,
        )
        for i in (0, 1)
    )
    return F.substr(text_col, start + shift + 1, end - start)


def _explode_segments(df: DataFrame) -> DataFrame:
    return df.withColumn("_index", F.explode(F.sequence(F.lit(0), "_budget")))


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    characters_per_edit: int,
) -> DataFrame:
    """Return candidate pairs, one row per segment match, with their edit threshold in `_budget`."""

    def explode_thresholds(df: DataFrame, text_col: str) -> DataFrame:
        lower, upper = (
            _floor_divide(F.length(text_col), characters_per_edit - i) for i in (0, 1)
        )
        return df.withColumn("_budget", F.explode(F.sequence(lower, upper)))

    left_length = F.length(left_col)
    max_edits = F.col("_budget")
    index = F.col("_index")
    length_diff = left_length - F.col("_length")
    shifts = F.sequence(
        F.greatest(-index, length_diff - max_edits + index),
        F.least(index, length_diff + max_edits - index),
    )
    targets = explode_thresholds(right, right_col).withColumn(
        "_length", F.length(right_col)
    )
    # Each string explodes into many probes, so repartition even a small table for parallelism.
    repartitioned = left.repartition(get_shuffle_partitions(left), left_col)
    length_matches = (
        explode_thresholds(repartitioned, left_col)
        .join(targets.select("_budget", "_length").distinct(), "_budget")
        .filter(
            max_edits
            == _floor_divide(F.greatest(left_length, "_length"), characters_per_edit)
        )
        .filter(F.abs(length_diff) <= max_edits)
    )
    probes = _explode_segments(length_matches).withColumn("_shift", F.explode(shifts))
    return (
        probes.withColumn("_piece", _piece(left_col, F.col("_shift")))
        .join(
            _explode_segments(targets).withColumn("_piece", _piece(right_col)),
            _SEGMENT_KEY,
        )
        .select(*left.columns, *right.columns, "_budget")
    )


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    characters_per_edit: int = 3,
) -> DataFrame:
    """Fuzzy join two DataFrames, allowing one edit per `characters_per_edit` of the longer string.

    Returns each distinct pair once, with the columns of both sides and the Levenshtein `distance`.
    """
    distance = F.call_function(
        "levenshtein", F.col(left_col), F.col(right_col), F.max("_budget")
    )
    return (
        find_candidate_pairs(left, right, left_col, right_col, characters_per_edit)
        .groupBy(*left.columns, *right.columns)
        .agg(distance.alias("distance"))
        .filter(F.col("distance") >= 0)
    )
