"""Build the full lake by running all four loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.lake import POLICIES, Lake, scratch_lake
from isotherm.loads.disasters import as_source_connection, copy_database
from isotherm.loads.energy import load_snapshot
from isotherm.loads.policies import import_policies, policy_store, publish_policies
from isotherm.loads.stored_views import store_views
from isotherm.loads.temperature import load_readings, load_yearly_means
from isotherm.operators.rows import union_by_name
from isotherm.plans.views import register_views
from isotherm.session import run_concurrently
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.energy_appends import append_changes
from isotherm.tables import FolderTables

REPORTS = ["policy_effect_on_energy", "fossil_vs_disasters"]


def build_lake(lake: Lake, folder: str, with_readings: bool = True) -> None:
    """Load the four sources from a folder of raw tables concurrently, then register the views.

    Every load is idempotent, so an interrupted build can simply be rerun. The readings table is
    only needed by the daily analyses.
    """
    spark = lake.spark
    raw = FolderTables(spark, folder)

    def load_energy() -> None:
        load_snapshot(lake, raw.read("energy_docs"))
        append_changes(
            lake, read_table_stream(spark, folder, "energy_changes")
        ).catch_up()

    def load_policies() -> None:
        store = policy_store(spark, lake.folder("policy_store"))
        store.seed(raw.policies)
        import_policies(raw.read("policy_csv"), store)
        publish_policies(lake, store.read(), lake.folder(POLICIES))

    def load_temperatures() -> None:
        load_yearly_means(lake, raw.read("temperature_lines"))
        if with_readings:
            load_readings(lake, raw.read("temperature_lines"))

    def load_disasters() -> None:
        copy_database(lake, as_source_connection(raw))

    run_concurrently(
        spark, load_energy, load_policies, load_temperatures, load_disasters
    )
    store_views(lake)
    register_views(spark, lake)


def final_reports(spark: SparkSession) -> DataFrame:
    """Return the union of both report views, with the view name in a `report` column."""
    return union_by_name(
        *(
            spark.table(name).select(F.lit(name).alias("report"), "*")
            for name in REPORTS
        )
    )


def lake_build_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scratch lake from the raw tables and return both final reports."""
    build_lake(scratch_lake(spark), folder, with_readings=False)
    return final_reports(spark)
