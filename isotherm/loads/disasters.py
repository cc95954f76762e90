"""Copy the relational disaster database into the lake."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import DISASTER_TABLES, LOOKUPS, OPTIONAL_TABLES
from isotherm.lake import Lake, scratch_lake
from isotherm.operators.rows import union_by_name
from isotherm.session import run_concurrently
from isotherm.sources.databases import Connection
from isotherm.tables import FolderTables


def copy_database(
    lake: Lake,
    database: Connection,
    tables: Sequence[str] | None = None,
    target_names: Mapping[str, str] | None = None,
) -> None:
    """Refresh one managed table per source table.

    Each target uses the lowercase source name unless overridden in `target_names`. By default,
    copies the disaster table, its lookup tables and any optional tables that exist.
    """
    if tables is None:
        tables = [
            *DISASTER_TABLES,
            *filter(partial(database.has, lake.spark), OPTIONAL_TABLES),
        ]

    def copy_table(table: str) -> None:
        lake.replace(
            (target_names or {}).get(table, table.lower()),
            database.read(lake.spark, table),
        )

    run_concurrently(lake.spark, *(partial(copy_table, table) for table in tables))


def as_source_connection(tables: FolderTables) -> Connection:
    """Return a connection that reads a folder of raw tables as the source database."""
    return Connection("parquet", {"path": tables.path("{table}")})


def disaster_database_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Run `copy_database` on a scratch lake and return the union of all copied tables."""
    lake = scratch_lake(spark)
    copy_database(
        lake, as_source_connection(FolderTables(spark, folder)), DISASTER_TABLES
    )

    def read_with_table_name(table: str) -> DataFrame:
        df = lake.read(table)
        renamed = df.withColumnsRenamed({df.columns[0]: "row_id", "eventname": "name"})
        return renamed.withColumn("table_name", F.lit(table))

    id_columns = [lookup.id_column for lookup in LOOKUPS]
    return union_by_name(*map(read_with_table_name, DISASTER_TABLES)).select(
        "table_name", "row_id", "name", "year", *id_columns
    )
