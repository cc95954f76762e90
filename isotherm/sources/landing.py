"""Streaming readers for landing directories that another process writes to."""

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.filesystem import AnyPath, Location
from isotherm.tables import FolderTables

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    path: AnyPath,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of all existing and future files in `path`, oldest file first."""
    location = Location.of(spark, path)
    parent, _, name = str(location).rpartition("/")
    # Spark only watches directories and globs, so pass a single file as a glob that matches it.
    source_path = f"{parent}/{{{name}}}" if location.is_file() else str(location)
    return spark.readStream.load(
        source_path,
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        lineSep="\n",
    )


def read_table_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Stream one table from a directory of raw tables."""
    return read_file_stream(
        spark,
        FolderTables(spark, base_dir).path(table),
        schemas.SCHEMAS_BY_TABLE[table],
    )
