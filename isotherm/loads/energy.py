"""Load and maintenance jobs for the energy table."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import energy
from isotherm.lake import ENERGY, Lake, scratch_lake
from isotherm.operators.rows import union_by_name
from isotherm.schemas import SCHEMAS_BY_TABLE, COUNTRY_YEAR_KEY, ENERGY_COLUMNS
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.change_feed import Position
from isotherm.tables import FolderTables, Source, open_tables

COMPACTED = "energy_compacted"
QUARANTINE = "energy_quarantine"

log = logging.getLogger(__name__)


def get_saved_watermark(table: PartitionedTable) -> int | None:
    """Return the change feed position of the latest loaded snapshot, where the stream starts."""
    return (table.journal / "mark").saved_number()


def get_saved_position(table: PartitionedTable) -> Position:
    """Return the saved watermark in the source's format for resuming polling, or 0 if unset."""
    watermark = get_saved_watermark(table) or 0
    token_path = table.journal / "tokens" / watermark
    return token_path.read_text() if token_path.exists() else watermark


def load_snapshot(lake: Lake, snapshot: DataFrame, token: str | None = None) -> None:
    """Append a snapshot's valid documents, then save its feed position as the stream's watermark.

    The load is idempotent: a snapshot is identified by its position and its document revisions.
    No watermark is saved if the snapshot has no valid documents. For sources with opaque positions,
    `token` is the resume token corresponding to the snapshot's `update_seq`.
    """
    table = lake.energy_table()
    watermark, digest = snapshot.agg(
        F.max("update_seq"), F.bit_xor(F.xxhash64("doc_id", "rev"))
    ).first()
    commit_marker = table.journal / "snapshots" / f"{watermark}_{digest}"
    was_staged = bool(commit_marker.find())

    counts = Observation()
    documents = energy.flatten(snapshot).observe(
        counts, *energy.load_count_aggregates()
    )
    table.append(energy.usable(documents), commit_marker)
    if not commit_marker.find():
        log.warning("the snapshot has no usable document, so nothing was written")
        return
    if watermark is not None:
        if token and not (table.journal / "tokens" / watermark).exists():
            (table.journal / "tokens" / watermark).write_text(token)
        (table.journal / "mark").save_number(watermark)
    log.info(
        "snapshot at position %s: %s",
        watermark,
        "loaded before" if was_staged else counts.get,
    )


def merge_snapshot(lake: Lake, snapshot: DataFrame) -> None:
    """Upsert a snapshot into the energy table, replacing all rows for each matching country-year.

    If several documents share a country and year, the one with the highest id is kept.
    """
    lake.energy_table().merge(
        energy.deduplicate_by_country_year(snapshot, ENERGY_COLUMNS), COUNTRY_YEAR_KEY
    )


def _deduplicate_rows(df: DataFrame, aggregate: Column) -> DataFrame:
    has_value = F.greatest(*map(F.isnotnull, ENERGY_COLUMNS))
    return df.filter(has_value).groupBy(*ENERGY_COLUMNS).agg(aggregate)


def compact(lake: Lake, df: DataFrame, name: str = COMPACTED) -> None:
    """Write deduplicated energy rows with their count in `copies`, dropping all-null rows.

    The output goes to a separate table, so the source stays intact if the job is interrupted.
    """
    copies = F.sum("copies") if "copies" in df.columns else F.count("*")
    lake.replace(name, _deduplicate_rows(df, copies.alias("copies")), partition="year")


def compact_in_place(lake: Lake) -> None:
    """Deduplicate each year partition of the energy table in place and compact its files.

    Among duplicates, the row from the latest change is kept. All-null rows are only removed when
    the null-year partition is rewritten, which requires a row with a null year but other values.
    """
    table = lake.energy_table()
    table.finish_merges()
    latest_change = F.max(F.struct("seq", "doc_id")).alias("origin")
    table.merge(
        _deduplicate_rows(table.read(), latest_change).select("*", "origin.*"), ["year"]
    )


def quarantine(lake: Lake, snapshot: DataFrame, changes: DataFrame) -> None:
    """Refresh the quarantine table with the rejected documents and their rejection reasons."""
    documents = union_by_name(
        energy.flatten(snapshot, columns=[]).withColumn("origin", F.lit("snapshot")),
        energy.flatten_changes(changes, columns=[]).withColumn("origin", F.lit("feed")),
    )
    rejected = documents.filter(F.isnotnull("reject_reason")).select(
        "origin", "doc_id", "seq", F.col("reject_reason").alias("reason"), "doc"
    )
    lake.replace(QUARANTINE, rejected.distinct())


def energy_snapshot_load(spark: SparkSession, source: Source) -> DataFrame:
    """Run `load_snapshot` on an empty lake and return the appended rows."""
    lake = scratch_lake(spark)
    load_snapshot(lake, open_tables(spark, source).read("energy_docs"))
    return lake.energy


def energy_lake_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Run `merge_snapshot` on a copy of the energy table and return the result."""
    tables = open_tables(spark, source)
    lake = scratch_lake(spark)
    lake.energy_table().seed(tables.energy)
    merge_snapshot(lake, tables.read("energy_docs"))
    return lake.energy


def energy_lake_compaction(spark: SparkSession, source: Source) -> DataFrame:
    """Run `compact` on the energy table and return the compacted rows."""
    lake = scratch_lake(spark)
    compact(lake, open_tables(spark, source).energy)
    return lake.read(COMPACTED).select(*ENERGY_COLUMNS, "copies")


def energy_rejected_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Run `quarantine` on a scratch lake and return the quarantine table."""
    tables = open_tables(spark, source)
    lake = scratch_lake(spark)
    quarantine(lake, tables.read("energy_docs"), tables.read("energy_changes"))
    return lake.read(QUARANTINE)


def energy_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Register the folder's energy table in the catalog and return a ten-row preview."""
    lake = scratch_lake(spark)
    lake.register(
        ENERGY, FolderTables(spark, folder).path(ENERGY), SCHEMAS_BY_TABLE[ENERGY]
    )
    return lake.preview(ENERGY)
