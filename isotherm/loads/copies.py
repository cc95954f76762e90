"""Copy the raw tables into a scratch lake, for trial runs of jobs that need an existing lake."""

from pyspark.sql import SparkSession

from isotherm.cleaning.temperature import yearly_means
from isotherm.lake import MEAN_FILES, POLICIES, Lake, scratch_lake
from isotherm.loads.disasters import as_source_connection, copy_database
from isotherm.loads.temperature import write_mean_files
from isotherm.session import run_concurrently
from isotherm.tables import FolderTables


def create_lake_copy(spark: SparkSession, folder: str) -> Lake:
    """Create a lake with the energy, policy and disaster tables and legacy yearly mean files."""
    lake = scratch_lake(spark)
    raw = FolderTables(spark, folder)
    means = yearly_means(raw.read("temperature_lines"))
    run_concurrently(
        spark,
        lambda: write_mean_files(means, lake.folder(MEAN_FILES), legacy=True),
        lambda: lake.energy_table().seed(raw.energy),
        lambda: lake.replace(POLICIES, raw.policies),
        lambda: copy_database(lake, as_source_connection(raw)),
    )
    return lake
