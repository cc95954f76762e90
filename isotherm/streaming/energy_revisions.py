"""Streaming job that flags large revisions to a document's emissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import energy
from isotherm.filesystem import AnyPath, Location
from isotherm.lake import scratch_lake
from isotherm.operators.ordered import with_adjacent_rows
from isotherm.operators.rows import latest_per_key, union_by_name
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.sinks.keyed import KeyedTable
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.job import StreamJob
from isotherm.workspace import materialise, create_scratch_folder

REVISIONS_VIEW = "energy_revisions"
THRESHOLD = 0.05

_VERSION_COLUMNS = ["seq", "doc_id", "country", "year", "current_ton"]
_SCHEMA = (
    "seq bigint, doc_id string, country string, year int, previous_seq bigint, "
    "previous_ton double, current_ton double, is_listed boolean"
)


class LargeRevisions:
    """A table of document versions with non-null emissions, with large revisions flagged.

    Each version is compared with its predecessor in `seq` order. A late-arriving version also
    changes the baseline of its successor, which can set or clear the successor's flag.
    """

    def __init__(
        self, spark: SparkSession, folder: AnyPath, threshold: float = THRESHOLD
    ):
        view_sql = "SELECT * EXCEPT (is_listed) FROM current WHERE is_listed"
        self.table = KeyedTable(
            spark, folder, _SCHEMA, ["doc_id", "seq"], shown=view_sql
        )
        self.threshold = threshold

    def read(self) -> DataFrame:
        return self.table.read_shown()

    def follow(self, changes: DataFrame) -> StreamJob:
        versions = (
            energy.flatten(
                changes.filter(~energy.is_deletion()),
                [*COUNTRY_YEAR_KEY, energy.EMISSIONS],
            )
            .withColumnRenamed(energy.EMISSIONS, "current_ton")
            .filter(F.isnotnull("current_ton"))
            .select(*_VERSION_COLUMNS)
        )
        return StreamJob(
            versions, self._apply, self.table.journal / "stream", self.table
        )

    def _stored_neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """Return each document's stored versions from the predecessor of its first incoming one on."""
        min_seqs = incoming_df.groupBy("doc_id").agg(F.min("seq").alias("first_new"))
        is_later = F.col("seq") >= F.col("first_new")
        existing_df = (
            self.table.written_near(incoming_df)
            .join(min_seqs, "doc_id")
            .select(
                *_VERSION_COLUMNS, F.when(is_later, F.col("seq")).alias("later_seq")
            )
        )
        return latest_per_key(existing_df, ["doc_id", "later_seq"], "seq").drop(
            "later_seq"
        )

    def _apply(self, batch_df: DataFrame, _: Location) -> None:
        incoming_df = materialise(batch_df)
        versions = (
            union_by_name(
                incoming_df.withColumn("is_new", F.lit(True)),
                self._stored_neighbours(incoming_df),
            )
            .groupBy(*_VERSION_COLUMNS)
            .agg(F.max("is_new").alias("is_new"))
        )
        previous_ton = F.col("previous.current_ton")
        comparison_columns = {
            "previous_seq": F.col("previous.seq"),
            "previous_ton": previous_ton,
            "is_listed": F.abs(F.col("current_ton") - previous_ton)
            > self.threshold * F.abs(previous_ton),
        }
        self.table.upsert(
            with_adjacent_rows(versions, ["doc_id"], "seq", ["current_ton", "is_new"])
            .filter(F.col("is_new") | F.col("previous.is_new"))
            .withColumns(comparison_columns)
        )


def energy_stream_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all revisions in the change feed that change emissions by more than five percent."""
    lake = scratch_lake(spark)
    revisions = LargeRevisions(spark, create_scratch_folder(spark, "revisions"))
    revisions.table.publish(lake, REVISIONS_VIEW)
    revisions.follow(read_table_stream(spark, folder, "energy_changes")).catch_up()
    return lake.read(REVISIONS_VIEW)
