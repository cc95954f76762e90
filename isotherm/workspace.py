"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from isotherm.filesystem import Location, ManagedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """This library's part of `spark.checkpoint.dir`; only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotherm-"))
        folder = sc.getCheckpointDir()
    return Location.of(spark, folder) / "isotherm"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared scratch folder that is deleted when the `scratch_scope` or application exits."""
    folder = ManagedFolder(get_shared_folder(spark), label)
    folder.make_folder()
    folder.remove_at_exit()
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Streams need this per micro-batch."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, to avoid recomputing a reused result.

    Like a checkpoint, this truncates the lineage and survives executor loss. Using Parquet also
    lets Spark prune columns and choose join strategies based on the actual data size.
    """
    spark = rows.sparkSession
    folder = str(create_scratch_folder(spark, "rows"))
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
