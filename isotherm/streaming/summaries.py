"""Streaming jobs that maintain aggregate tables incrementally.

Spark keeps a small state per group and partially aggregates each batch before the shuffle. Only the
affected year partitions are rewritten. Groups are keyed by location and period, so the state does
not grow with the row count and needs no watermark, which would drop late data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import temperature
from isotherm.disasters import REGION, SUBGROUP
from isotherm.filesystem import AnyPath
from isotherm.functions.text import parse_strict_integer
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.job import StreamJob
from isotherm.tables import FolderTables, Tables
from isotherm.workspace import create_scratch_folder

PERIOD_COLUMN = "period"


class SummaryTable:
    """A plain Parquet table of aggregates partitioned by `year`, and the `job` that maintains it."""

    def __init__(
        self, aggregates: DataFrame, key: Sequence[str], year: Column, folder: AnyPath
    ):
        df = aggregates.withColumn(PERIOD_COLUMN, year)
        schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        self.table = PartitionedTable(df.sparkSession, folder, schema, PERIOD_COLUMN)
        self.job = StreamJob(
            df,
            lambda batch_df, _: self.table.merge(batch_df, key),
            self.table.journal / "stream",
            output_mode="update",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(PERIOD_COLUMN)

    def caught_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        self.job.catch_up()
        return self.read()


def yearly_means(lines: DataFrame, folder: AnyPath) -> SummaryTable:
    """Maintain the mean temperature by region, country and year without rereading old files."""
    means = temperature.yearly_means(lines)
    year = parse_strict_integer(F.col("year"))
    return SummaryTable(means, ["region", "country", "year"], year, folder)


def weekly_temperatures(lines: DataFrame, folder: AnyPath) -> SummaryTable:
    """Aggregate temperature readings by country and event-time week (Monday to Sunday)."""
    week_start = F.date_sub("reading_date", F.weekday("reading_date")).alias(
        "week_start"
    )
    weekly_stats = (
        temperature.readings(lines)
        .groupBy("country", week_start)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("temperature").alias("mean_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    return SummaryTable(
        weekly_stats, ["country", "week_start"], F.year("week_start"), folder
    )


def disaster_counts(
    events: DataFrame, lookups: Tables, folder: AnyPath
) -> SummaryTable:
    """Count disasters by region, year and subgroup, using dimension names as of ingestion."""
    key = [REGION.name_column, "year", SUBGROUP.name_column]
    counts = (
        lookups.disasters.with_names(events, optional=(REGION, SUBGROUP))
        .groupBy(*key)
        .agg(
            F.count("*").alias("disaster_count"),
            F.max("disasterid").alias("last_disasterid"),
        )
    )
    return SummaryTable(counts, key, F.col("year"), folder)


def temperature_stream_yearly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Run `yearly_means` over all available lines and return the result."""
    lines = read_table_stream(spark, folder, "temperature_lines")
    return yearly_means(lines, create_scratch_folder(spark, "means")).caught_up()


def temperature_stream_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Run `weekly_temperatures` over all available lines and return the result."""
    lines = read_table_stream(spark, folder, "temperature_lines")
    return weekly_temperatures(lines, create_scratch_folder(spark, "weeks")).caught_up()


def disaster_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run `disaster_counts` over all available events and return the result."""
    events = read_table_stream(spark, folder, "disaster")
    lookups = FolderTables(spark, folder)
    return disaster_counts(
        events, lookups, create_scratch_folder(spark, "counts")
    ).caught_up()
