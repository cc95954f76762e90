"""Readers for external database tables, using JDBC or any other Spark connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

JDBC_DEFAULTS = {"numPartitions": "16", "fetchsize": "10000"}

# Connectors have no common exception type for a missing table, so match on the error message.
_TABLE_NOT_FOUND_PATTERN = re.compile(
    "not.found|not exist|n't exist|no such table|invalid object name", re.I
)


@dataclass(frozen=True)
class Connection:
    """A Spark source format and its options. Option values may contain a `{table}` placeholder.

    For "jdbc", the options are the `url` and the credentials. Options are excluded from the `repr`.
    """

    source_format: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str = "") -> DataFrame:
        """Read a table, preserving the source's column names and types."""
        options = {
            key: str(value).replace("{table}", table)
            for key, value in self.options.items()
        }
        if self.source_format == "jdbc":
            return _read_jdbc_partitioned(
                spark, {**JDBC_DEFAULTS, "dbtable": table, **options}
            )
        return _load(spark, self.source_format, options)

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists in the source. Any other read error is re-raised."""
        try:
            self.read(spark, table)
        except (PySparkException, Py4JJavaError) as error:
            if _TABLE_NOT_FOUND_PATTERN.search(str(error)):
                return False
            raise
        return True


def _load(
    spark: SparkSession, source_format: str, options: Mapping[str, object]
) -> DataFrame:
    return spark.read.format(source_format).options(**options).load()


def _read_jdbc_partitioned(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a table in parallel, range-partitioned on its first integer column (usually the ID)."""
    df = _load(spark, "jdbc", options)
    integer_columns = [
        column.name for column in df.schema if isinstance(column.dataType, IntegralType)
    ]
    if not integer_columns or "partitioncolumn" in map(str.lower, options):
        return df

    dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
        options["url"]
    )
    column = dialect.quoteIdentifier(integer_columns[0])
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {options['dbtable']}) extent"
    lower_bound, upper_bound = _load(
        spark, "jdbc", {**options, "dbtable": bounds_query}
    ).first()
    if lower_bound is None:
        return df
    partition_options = {
        "partitionColumn": integer_columns[0],
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
    }
    return _load(spark, "jdbc", {**options, **partition_options})
