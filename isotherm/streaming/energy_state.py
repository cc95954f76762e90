"""Streaming jobs that maintain the current energy documents and their totals.

Deleted documents are retained as tombstones so that an older, late-arriving change cannot
restore them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.cleaning import energy
from isotherm.filesystem import AnyPath, Location
from isotherm.functions import regions
from isotherm.functions.numeric import total
from isotherm.lake import scratch_lake
from isotherm.operators import running_sums
from isotherm.operators.rows import latest_per_key, null_safe_semi_join
from isotherm.sinks.keyed import KeyedTable
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.job import StreamJob
from isotherm.tables import FolderTables
from isotherm.workspace import materialise, create_scratch_folder

DOCUMENTS_VIEW = "energy_documents"
SOURCES_BY_TOTAL = {
    "fossil_total": schemas.FOSSIL_SOURCES,
    "renewable_total": schemas.LOW_CARBON_SOURCES,
}

_GROUP_KEY_SCHEMA = "region string, year int"
_TOTALS_SCHEMA = "fossil_total double, renewable_total double"


class CurrentDocuments:
    """A table holding the latest valid version of each document."""

    def __init__(self, spark: SparkSession, folder: AnyPath):
        schema = f"{schemas.ENERGY_VERSIONS}, is_deleted boolean"
        view_sql = "SELECT * EXCEPT (is_deleted) FROM current WHERE NOT is_deleted"
        self.table = KeyedTable(
            spark, folder, schema, ["doc_id"], version="seq", shown=view_sql
        )

    def read(self) -> DataFrame:
        return self.table.read_shown()

    def follow(self, snapshot: DataFrame, changes: DataFrame) -> StreamJob:
        """Seed from the snapshot on the first run and return a job that applies later changes."""
        versions = energy.feed_versions(
            changes, _get_initial_position(self.table, snapshot)
        )
        self.table.seed(energy.snapshot_versions(snapshot))
        return StreamJob(
            versions, self._apply, self.table.journal / "stream", self.table
        )

    def _apply(self, batch_df: DataFrame, _: Location) -> None:
        self.table.upsert(latest_per_key(batch_df, ["doc_id"], "seq"))


class RegionTotals:
    """A plain Parquet table of totals over the current documents, by continent and year.

    A state table stores each document's contribution. Each batch retracts its documents' previous
    contributions and adds the new ones. Only the affected year partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath):
        state_schema = f"doc_id string, seq bigint, is_deleted boolean, {_GROUP_KEY_SCHEMA}, {_TOTALS_SCHEMA}"
        totals_schema = f"{_GROUP_KEY_SCHEMA}, row_count bigint, {_TOTALS_SCHEMA}, parts {running_sums.PARTS_TYPE}"
        self.totals = PartitionedTable(spark, folder, totals_schema, "year")
        self.shares = KeyedTable(
            spark, self.totals.journal / "shares", state_schema, ["doc_id"], "seq"
        )

    def read(self) -> DataFrame:
        doc_count = F.col("row_count").alias("doc_count")
        return self.totals.read().select(
            *schemas.REGION_YEAR_KEY, doc_count, *SOURCES_BY_TOTAL
        )

    def follow(self, snapshot: DataFrame, changes: DataFrame) -> StreamJob:
        """Seed from the snapshot on the first run and return a job that applies later changes."""
        versions = energy.feed_versions(
            changes, _get_initial_position(self.shares, snapshot)
        )
        if not self.totals.is_seeded:
            self.shares.seed(_compute_contributions(energy.snapshot_versions(snapshot)))
            initial_deltas = energy.drop_tombstones(self.shares.read()).withColumn(
                "sign", F.lit(1)
            )
            self.totals.seed(
                running_sums.updated(
                    None, initial_deltas, schemas.REGION_YEAR_KEY, SOURCES_BY_TOTAL
                )
            )
        checkpoint_folder = self.totals.journal / "stream"
        return StreamJob(
            _compute_contributions(versions),
            self._apply,
            checkpoint_folder,
            self.shares,
        )

    def _apply(self, batch_df: DataFrame, receipt: Location) -> None:
        incoming_df = materialise(latest_per_key(batch_df, ["doc_id"], "seq"))
        deltas = materialise(
            _compute_deltas(self.shares.lookup(incoming_df), incoming_df)
        )
        group_keys = deltas.select(*schemas.REGION_YEAR_KEY).distinct()
        old_totals = null_safe_semi_join(
            self.totals.read_partitions_of(group_keys),
            group_keys,
            schemas.REGION_YEAR_KEY,
        )
        new_totals = running_sums.updated(
            old_totals, deltas, schemas.REGION_YEAR_KEY, SOURCES_BY_TOTAL
        )
        self.totals.merge(
            new_totals, schemas.REGION_YEAR_KEY, F.col("row_count") == 0, receipt
        )
        self.shares.upsert(incoming_df)


def _get_initial_position(table: KeyedTable, snapshot: DataFrame) -> int | None:
    """Return the seed snapshot's watermark, even if a later run passes a different snapshot."""
    watermark_path = table.journal / "mark"
    if (
        not table.is_seeded
        and (watermark := energy.get_snapshot_watermark(snapshot)) is not None
    ):
        watermark_path.save_number(watermark)
    return watermark_path.saved_number()


def _compute_contributions(versions: DataFrame) -> DataFrame:
    sums = [total(sources).alias(name) for name, sources in SOURCES_BY_TOTAL.items()]
    return versions.select(
        "doc_id", "seq", "is_deleted", regions.energy_continent(), "year", *sums
    )


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new contributions with `sign` 1 and the contributions they supersede with `sign` -1."""
    new_df = incoming_df.select(
        "doc_id", F.struct("*", F.lit(1).alias("sign")).alias("new")
    )
    old_df = existing_df.select(
        "doc_id", F.struct("*", F.lit(-1).alias("sign")).alias("old")
    )
    updates = new_df.join(old_df, "doc_id", "left").filter(
        F.isnull("old.seq") | (F.col("new.seq") > F.col("old.seq"))
    )
    return energy.drop_tombstones(updates.select(F.inline(F.array("new", "old"))))


def _sync_from_folder(
    spark: SparkSession, folder: str, target: CurrentDocuments | RegionTotals
):
    snapshot = FolderTables(spark, folder).read("energy_docs")
    target.follow(
        snapshot, read_table_stream(spark, folder, "energy_changes")
    ).catch_up()


def energy_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full change feed and return the published `CurrentDocuments` view."""
    lake = scratch_lake(spark)
    documents = CurrentDocuments(spark, create_scratch_folder(spark, "documents"))
    documents.table.publish(lake, DOCUMENTS_VIEW)
    _sync_from_folder(spark, folder, documents)
    return lake.read(DOCUMENTS_VIEW)


def energy_stream_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full change feed and return the `RegionTotals` table."""
    totals = RegionTotals(spark, create_scratch_folder(spark, "totals"))
    _sync_from_folder(spark, folder, totals)
    return totals.read()
