"""Panel datasets combining all four sources.

Each source is aggregated separately, then the results are unioned and aggregated again. This is
equivalent to a chain of full outer joins, but needs only one small shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, REGION
from isotherm.functions import regions
from isotherm.functions.numeric import count_or_zero
from isotherm.operators.rows import union_by_name
from isotherm.plans.series import count_policies
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Source, open_tables


def _build_panel(
    location_column: str, metrics: list[str], *summaries: DataFrame
) -> DataFrame:
    return (
        union_by_name(*summaries)
        .filter(F.isnotnull(location_column) & F.isnotnull("year"))
        .groupBy(location_column, "year")
        .agg(
            *(F.max(metric).alias(metric) for metric in metrics),
            count_or_zero("policy_count").alias("policy_count"),
            count_or_zero("disaster_count").alias("disaster_count"),
        )
    )


def country_year_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate temperature, emissions, population, policies and disasters by country and year."""
    tables = open_tables(spark, source)
    return _build_panel(
        "country",
        ["avg_temperature", "emissions_ton", "population"],
        tables.readings.groupBy("country", F.year("reading_date").alias("year")).agg(
            F.avg("temperature").alias("avg_temperature")
        ),
        tables.energy.groupBy(*COUNTRY_YEAR_KEY).agg(
            F.min("gas_emissions_ton").alias("emissions_ton"),
            F.max("population").alias("population"),
        ),
        count_policies(tables.policies),
        tables.disasters.tally("year", required=[COUNTRY]),
    )


def region_year_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate temperature, emissions, policies and disasters by continent and year."""
    tables = open_tables(spark, source)
    return _build_panel(
        "region",
        ["avg_temperature", "emissions_ton"],
        tables.readings.groupBy(
            regions.temperature_continent(), F.year("reading_date").alias("year")
        ).agg(F.avg("temperature").alias("avg_temperature")),
        tables.energy.groupBy(regions.energy_continent(), "year").agg(
            F.sum("gas_emissions_ton").alias("emissions_ton")
        ),
        tables.policies.groupBy(regions.policy_continent(), "year").agg(
            F.count("*").alias("policy_count")
        ),
        tables.disasters.tally("year", required=[REGION]).select(
            regions.disaster_continent(), "year", "disaster_count"
        ),
    )
