"""Partitioning helpers for cases where Spark's size-based partitioning would leave cores idle."""

from pyspark.sql import DataFrame

_SMALL_TABLE_BYTES = 32 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to `df`; Spark treats an unknown size as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by `partition_col` to reduce the number of files per output partition.

    The rebalance hint splits a large partition across many tasks, but would write all files of a
    small table from a single task. Small tables are hash-partitioned across the cores instead.
    """
    if estimate_input_bytes(df) < _SMALL_TABLE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)
