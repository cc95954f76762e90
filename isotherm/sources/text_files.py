"""Line-based readers for text files."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.filesystem import AnyPath
from isotherm.workspace import materialise

SPLIT_KEY = ["source_file", "split_start"]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_LINE_BITS = 33


def read_lines(spark: SparkSession, path: AnyPath, separator: str = "\n") -> DataFrame:
    """Read a file or folder into a `line` column, splitting only on `separator`."""
    return spark.read.text(str(path), lineSep=separator).select(
        F.col("value").alias("line")
    )


def read_lines_with_position(
    spark: SparkSession, path: AnyPath, separator: str = "\n"
) -> DataFrame:
    """Read lines with their input split (`SPLIT_KEY`) and row index within the partition (`place`).

    Split boundaries depend on the number of executors, so they may differ between scans.
    """
    return read_lines(spark, path, separator).select(
        "line",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.monotonically_increasing_id() % (1 << _LINE_BITS)).alias("place"),
    )


def split_key() -> Column:
    return F.xxhash64(*SPLIT_KEY)


def first_line_id() -> Column:
    """Return the offset to add to `place` to get IDs in file order. Expects one row per split."""
    return F.shiftleft(
        F.row_number().over(Window.orderBy(*SPLIT_KEY)).cast("bigint"), _LINE_BITS
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split batches wherever `key` changes, yielding each slice and whether it starts a new key."""
    previous_key = None
    for batch in batches:
        keys = np.asarray(batch[key])
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
        ):
            yield batch[start:end], keys[start] != previous_key
            previous_key = keys[start]


def read_numbered_lines(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read lines with their `source_file` and a `line_id` ordered by file name and position.

    Input splits are read in parallel, and only the list of splits needs to be sorted.
    """
    lines = materialise(read_lines_with_position(spark, path))
    splits = materialise(
        lines.select(*SPLIT_KEY).distinct().withColumn("first_id", first_line_id())
    )
    line_id = (F.col("first_id") + F.col("place")).alias("line_id")
    return lines.join(splits, SPLIT_KEY).select(line_id, "source_file", "line")
