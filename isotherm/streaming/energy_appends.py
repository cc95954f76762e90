"""Streaming job that appends energy document changes to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import energy
from isotherm.filesystem import Location
from isotherm.lake import ENERGY, Lake, scratch_lake
from isotherm.loads.energy import load_snapshot, get_saved_watermark
from isotherm.schemas import ENERGY_COLUMNS
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.job import StreamJob
from isotherm.tables import FolderTables
from isotherm.workspace import materialise


class _DeduplicatingAppender:
    """Micro-batch writer that appends only the changes not already in the table.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    Instead, a batch is anti-joined against the table, but only if its minimum `seq` is at or below
    the table's high-water mark. Parquet statistics prune that scan to the batch's `seq` range.
    """

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._newest: int | None = None

    def __call__(self, batch_df: DataFrame, receipt: Location) -> None:
        batch_df = materialise(batch_df)
        min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        if self._newest is None:
            self._newest = self._stored_from(min_seq).agg(F.max("seq")).first()[0]
        new_df = batch_df.distinct()
        if self._newest is not None and min_seq <= self._newest:
            existing_df = self._stored_from(min_seq).filter(F.col("seq") <= max_seq)
            new_df = new_df.join(existing_df, "seq", "left_anti")
            max_seq = max(max_seq, self._newest)
        self._newest = max_seq
        self._table.append(new_df, receipt)

    def _stored_from(self, min_seq: int) -> DataFrame:
        return self._table.read().filter(F.col("seq") >= min_seq)


def append_changes(
    lake: Lake, changes: DataFrame, keep_copies: bool = False
) -> StreamJob:
    """Build a job that appends each change after the watermark saved by `load_snapshot`, if any.

    The table is append-only: each revision adds a row, and a deletion adds a row of nulls.
    Redelivered changes are deduplicated unless `keep_copies` is set. Each batch reports the counts
    of valid and skipped documents as observed metrics.
    """
    table = lake.energy_table()
    table.finish_merges()
    flattened_df = energy.flatten_changes(
        energy.filter_after_watermark(changes, get_saved_watermark(table))
    )
    observed_df = flattened_df.observe("documents", *energy.load_count_aggregates())
    valid_df = energy.usable(observed_df).select("doc_id", "seq", *ENERGY_COLUMNS)
    write_batch = table.append if keep_copies else _DeduplicatingAppender(table)
    return StreamJob(valid_df, write_batch, table.journal / "stream")


def energy_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run `append_changes` on an empty lake without deduplication and return the appended rows."""
    lake = scratch_lake(spark)
    append_changes(
        lake, read_table_stream(spark, folder, "energy_changes"), keep_copies=True
    ).catch_up()
    return lake.energy


def energy_snapshot_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot, append the changes after its watermark and return the energy table."""
    lake = scratch_lake(spark)
    load_snapshot(lake, FolderTables(spark, folder).read("energy_docs"))
    append_changes(lake, read_table_stream(spark, folder, "energy_changes")).catch_up()
    return lake.read(ENERGY)
