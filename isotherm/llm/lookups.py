"""A lookup join that keeps partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner join `df` to `lookup_df`, which must have one row per `join_key`.

    The lookup's `uses` column holds the number of rows in `df` with each key. A key is hot if it
    covers more than 1 / `max_hot_keys` of the rows, so there are fewer than `max_hot_keys` of them.
    Hot keys use a broadcast join, and only the remaining rows are shuffled. Both inputs are read
    more than once, and null keys never match.
    """
    total_rows = lookup_df.agg(F.sum("uses")).first()[0] or 0
    is_hot = F.col("uses") > total_rows // max_hot_keys
    hot_df = F.broadcast(lookup_df.filter(is_hot).drop("uses"))
    cold_df = lookup_df.filter(~is_hot).drop("uses")
    return df.join(hot_df, join_key).unionByName(
        df.join(hot_df, join_key, "left_anti").join(cold_df, join_key)
    )
