"""Window functions for groups too large for one task.

A standard window sends each group to a single task. Here the ordering column is bucketed by
quantile, so each chunk holds only a small share of the rows regardless of key skew. Windows run
within each chunk, and a second window, over one summary row per chunk, supplies the offsets and
boundary rows from other chunks. Keys and the ordering column must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.rows import get_shuffle_partitions
from isotherm.workspace import materialise

CHUNKS_PER_TASK = 4


def _with_chunk_id(df: DataFrame, order_col: str) -> DataFrame:
    """Add a `_chunk` id that is non-decreasing in `order_col`; NaN comes last, as in a sort."""
    df = materialise(df)
    n_chunks = get_shuffle_partitions(df) * CHUNKS_PER_TASK
    quantiles = df.approxQuantile(
        order_col, [i / n_chunks for i in range(1, n_chunks)], 0.25 / n_chunks
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_chunk", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("_chunk", F.col("_chunk").cast("int"))


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its key by descending `value_col`; ties behave as in SQL RANK."""
    value_counts = _with_chunk_id(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties")), value_col
    )
    key_window = Window.partitionBy(*keys).orderBy(F.desc("_chunk"))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(F.desc(value_col))
    offsets = (
        value_counts.groupBy(*keys, "_chunk")
        .agg(F.sum("_ties").alias("_size"))
        .select(
            *keys,
            "_chunk",
            (F.sum("_size").over(key_window) - F.col("_size")).alias("_offset"),
        )
    )
    rank = F.col("_offset") + F.sum("_ties").over(chunk_window) - F.col("_ties") + 1
    ranks = value_counts.join(offsets, [*keys, "_chunk"]).select(
        *keys, value_col, rank.alias(rank_col)
    )
    return df.join(ranks, [*keys, value_col]).select(*df.columns, rank_col)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `position` within its key, and its `previous` and `next` row.

    `sequence_col` must be numeric and unique within a key. The adjacent rows are structs of
    `sequence_col` and `extra_cols`, and are null at either end of the sequence.
    """
    row_struct = F.struct(sequence_col, *extra_cols)
    chunked = _with_chunk_id(df, sequence_col)
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(sequence_col)
    boundaries = (
        chunked.groupBy(*keys, "_chunk")
        .agg(
            F.count("*").alias("_size"),
            F.min(row_struct).alias("_first"),
            F.max(row_struct).alias("_last"),
        )
        .select(
            *keys,
            "_chunk",
            (F.sum("_size").over(key_window) - F.col("_size")).alias("_offset"),
            F.lag("_last").over(key_window).alias("_before"),
            F.lead("_first").over(key_window).alias("_after"),
        )
    )
    return chunked.join(boundaries, [*keys, "_chunk"]).select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(chunk_window)).alias("position"),
        F.coalesce(F.lag(row_struct).over(chunk_window), F.col("_before")).alias(
            "previous"
        ),
        F.coalesce(F.lead(row_struct).over(chunk_window), F.col("_after")).alias(
            "next"
        ),
    )
