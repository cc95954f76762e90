"""Input tables for the analyses, backed by a folder of raw tables, a built lake or DataFrames."""

from abc import ABC, abstractmethod
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.cleaning import temperature
from isotherm.disasters import Disasters


class Tables(ABC):
    """Interface for reading tables by name. DataFrames are lazy and support column pruning."""

    @abstractmethod
    def read(self, name: str) -> DataFrame: ...

    @property
    def readings(self) -> DataFrame:
        return temperature.readings(self.read("temperature_lines"))

    @property
    def yearly_means(self) -> DataFrame:
        lines = self.read("temperature_lines")
        return temperature.with_integer_year(temperature.yearly_means(lines))

    @property
    def energy(self) -> DataFrame:
        return self.read("energy_consumptions").select(*schemas.ENERGY_COLUMNS)

    @property
    def policies(self) -> DataFrame:
        return self.read("climate_policies")

    @property
    def disasters(self) -> Disasters:
        return Disasters(self.read)


class FolderTables(Tables):
    """Tables stored as `<folder>/<name>.parquet`, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self.path(name)
        )


class FrameTables(Tables):
    """Tables backed by DataFrames, keyed by table name."""

    def __init__(self, **frames: DataFrame):
        self._frames = frames

    def read(self, name: str) -> DataFrame:
        return self._frames[name]


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve `source` to a `Tables` instance, treating a path as a folder of raw tables."""
    return source if isinstance(source, Tables) else FolderTables(spark, source)
