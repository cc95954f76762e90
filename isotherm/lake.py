"""Data lake access: one catalog database holding the cleaned tables for all four sources."""

import re
from collections.abc import Mapping
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm import schemas
from isotherm.filesystem import AnyPath, Location
from isotherm.operators.layout import repartition_for_write
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.tables import Tables
from isotherm.workspace import create_scratch_folder

ENERGY = "energy_consumptions"
POLICIES = "climate_policies"
READINGS = "temperature_readings"
YEARLY_MEANS = "temperature_yearly"
MEAN_FILES = "temperature_yearly_files"

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)


def _normalise_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is no valid name for a database or a table")
    return name.lower()


def _sql_string_literal(location: Location) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(location)) + "'"


class Lake(Tables):
    """The database that load jobs write to and analyses read from, created if it does not exist.

    Without a metastore, the catalog is lost when the session ends. The data files persist, so a
    later session with the same `location` can read the tables. Yearly means come from
    `means_table`: the loaded table, or the external CSV table if only that one exists.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: AnyPath | None = None
    ):
        self.spark = spark
        self.database = _normalise_identifier(database)
        location_clause = (
            f"LOCATION {_sql_string_literal(Location.of(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}")
        location_uri = spark.catalog.getDatabase(self.database).locationUri
        self.location = Location.of(spark, unquote(location_uri))

    @cached_property
    def means_table(self) -> str:
        has_files_only = (
            self.kind_of(MEAN_FILES) and not self.folder(YEARLY_MEANS).exists()
        )
        return MEAN_FILES if has_files_only else YEARLY_MEANS

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{_normalise_identifier(name)}`"

    def folder(self, name: str) -> Location:
        return self.location / _normalise_identifier(name)

    def kind_of(self, name: str) -> str | None:
        """Return the table type (MANAGED, EXTERNAL or VIEW), or None if it is not registered."""
        catalog = self.spark.catalog
        full_name = self.full_name(name)
        return (
            catalog.getTable(full_name).tableType
            if catalog.tableExists(full_name)
            else None
        )

    def listed_name(self, name: str) -> str:
        """Return the qualified name for SQL, re-registering a table left by an earlier session."""
        if self._is_unlisted(name):
            self.spark.catalog.createTable(
                self.full_name(name), str(self.folder(name)), "parquet"
            )
            if self.folder(name).find("*=*"):
                self.spark.catalog.recoverPartitions(self.full_name(name))
        return self.full_name(name)

    def _is_unlisted(self, name: str) -> bool:
        """Check whether the table has a folder from an earlier session but no catalog entry."""
        is_registered = self.spark.catalog.tableExists(self.full_name(name))
        return not is_registered and self.folder(name).exists()

    def read(self, name: str) -> DataFrame:
        if self._is_unlisted(name):
            return self.spark.read.parquet(str(self.folder(name)))
        return self.spark.table(self.full_name(name))

    @property
    def readings(self) -> DataFrame:
        return self.read(READINGS)

    @property
    def yearly_means(self) -> DataFrame:
        # CSV does not distinguish empty strings from nulls.
        return self.read(self.means_table).fillna("", ["region", "country"])

    def use(self) -> None:
        """Make the lake's tables available to this session's SQL by their unqualified names."""
        self.spark.catalog.setCurrentDatabase(self.database)
        for name in filter(_IDENTIFIER_PATTERN.fullmatch, self.location.find()):
            if self._is_unlisted(name) and self.folder(name).find("{*.parquet,*=*}"):
                self.read(name).createOrReplaceTempView(name)

    def preview(self, name: str, num_rows: int = 10) -> DataFrame:
        """Return up to `num_rows` arbitrary rows from a table to spot-check a load."""
        return self.read(name).limit(num_rows)

    def replace(self, name: str, df: DataFrame, partition: str | None = None) -> None:
        """Write `df` as a managed table, overwriting any existing data."""
        if partition:
            df = repartition_for_write(df, partition)
        options = {"path": str(self.folder(name))} if self._is_unlisted(name) else {}
        df.write.saveAsTable(
            self.full_name(name), "parquet", "overwrite", partition, **options
        )

    def register(
        self,
        name: str,
        folder: AnyPath,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Register an external table over a folder, replacing any previous registration."""
        self.undeclare(name)
        catalog = self.spark.catalog
        full_name = self.full_name(name)
        path = str(Location.of(self.spark, folder))
        parsed_schema = StructType.fromDDL(schema)
        return catalog.createTable(
            full_name, path, file_format, parsed_schema, **(options or {})
        )

    def undeclare(self, name: str) -> None:
        """Drop an external table or a view from the catalog without deleting any files."""
        table_type = self.kind_of(name)
        full_name = self.full_name(name)
        if table_type == "MANAGED":
            raise ValueError(f"{full_name} exists and is no external table")
        if table_type:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {full_name}"
            )

    def store_view(self, name: str, query: str) -> None:
        """Create or replace a persistent catalog view, visible to all sessions."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def by_year(self, name: str, schema: str) -> PartitionedTable:
        """Return a table partitioned by year, creating it if it does not exist."""
        folder = self.folder(name)
        full_name = self.full_name(name)
        needs_partition_recovery = self._is_unlisted(name)
        table = PartitionedTable(self.spark, folder, schema, "year", full_name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({schema}) "
            f"USING parquet PARTITIONED BY (year) LOCATION {_sql_string_literal(folder)}"
        )
        if needs_partition_recovery:
            self.spark.catalog.recoverPartitions(full_name)
        return table

    def energy_table(self) -> PartitionedTable:
        """Return the energy table; `doc_id` and `seq` track a row's source document and change."""
        return self.by_year(ENERGY, schemas.ENERGY_WITH_ORIGIN)


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space to test a load without affecting a real lake."""
    folder = create_scratch_folder(spark, "lake")
    return Lake(spark, folder.name, folder)
