"""Helpers that aggregate each source to the country-year grain used for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Tables


def yearly_window(*partition_keys: str) -> WindowSpec:
    """Build a window ordered by year. Assumes one row per key and year to bound partition size."""
    return Window.partitionBy(*partition_keys).orderBy(F.col("year").cast("bigint"))


def drop_null_country_year(df: DataFrame) -> DataFrame:
    """Drop rows with a null country or year."""
    return df.filter(F.isnotnull("country") & F.isnotnull("year"))


def filter_known_countries(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose country name appears in the disaster database's country lookup."""
    return df.join(tables.disasters.lookup(COUNTRY), "country", "left_semi")


def get_yearly_temperatures(tables: Tables) -> DataFrame:
    """Return the yearly mean `temperature` for each country in the country lookup."""
    means = tables.readings.groupBy(
        "country", F.year("reading_date").alias("year")
    ).agg(F.avg("temperature").alias("temperature"))
    return filter_known_countries(means, tables)


def get_yearly_metrics(energy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by country and year, taking the minimum of each column in `columns`."""
    min_exprs = [F.min(column).alias(column) for column in columns]
    return drop_null_country_year(energy).groupBy(*COUNTRY_YEAR_KEY).agg(*min_exprs)


def yearly_emissions(energy: DataFrame) -> DataFrame:
    """Return `emissions_ton` for each country and year with non-null emissions."""
    renamed = energy.withColumnRenamed("gas_emissions_ton", "emissions_ton")
    return get_yearly_metrics(
        renamed.filter(F.isnotnull("emissions_ton")), ["emissions_ton"]
    )


def count_policies(policies: DataFrame, *columns: str) -> DataFrame:
    """Return `policy_count` grouped by country, year and `columns`."""
    return policies.groupBy(F.col("pays").alias("country"), "year", *columns).agg(
        F.count("*").alias("policy_count")
    )


def get_first_policy_years(policies: DataFrame, *columns: str) -> DataFrame:
    """Return `first_policy_year` grouped by country and `columns`."""
    return policies.groupBy(F.col("pays").alias("country"), *columns).agg(
        F.min("year").alias("first_policy_year")
    )
