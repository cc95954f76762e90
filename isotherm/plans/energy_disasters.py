"""Analyses of the relationship between energy consumption and disasters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, REGION, TYPE
from isotherm.functions.numeric import (
    correlation,
    previous_year_value,
    strict_greatest,
    strict_least,
    offset_year,
)
from isotherm.operators.joins import many_to_many_join
from isotherm.plans.series import (
    yearly_window,
    filter_known_countries,
    get_yearly_metrics,
)
from isotherm.plans.views import fossil_vs_disasters
from isotherm.schemas import COUNTRY_YEAR_KEY, ENERGY_FAMILIES, ENERGY_SOURCES
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise


def _family_extreme_columns() -> dict[str, Column]:
    return {
        f"{prefix}_{family}": func(sources)
        for family, sources in ENERGY_FAMILIES.items()
        for prefix, func in (("max", strict_greatest), ("min", strict_least))
    }


def _shift_years(reports: DataFrame, offset: int, output_col: str) -> DataFrame:
    """Re-key reports to `year - offset` and rename the `report` column to `output_col`."""
    return reports.withColumn("year", offset_year(-offset)).withColumnRenamed(
        "report", output_col
    )


def energy_around_disasters(spark: SparkSession, source: Source) -> DataFrame:
    """Return a country's max and min energy values in the years before and after each disaster year.

    Each report from the previous year is paired with each report from the next year. A max or min
    is null unless all three sources in its family were reported.
    """
    tables = open_tables(spark, source)
    fields = ["year", *_family_extreme_columns()]
    reports = materialise(
        filter_known_countries(tables.energy, tables)
        .withColumns(_family_extreme_columns())
        .select(*COUNTRY_YEAR_KEY, F.struct(*fields).alias("report"))
    )
    disaster_years = materialise(
        tables.disasters.counts("year", required=(REGION, COUNTRY))
    )
    with_previous = disaster_years.join(
        _shift_years(reports, -1, "previous"), COUNTRY_YEAR_KEY
    )
    report_cols = [
        F.col(period)[field].alias(f"{period}_{field}")
        for period in ("previous", "next")
        for field in fields
    ]
    return many_to_many_join(
        with_previous, _shift_years(reports, 1, "next"), COUNTRY_YEAR_KEY
    ).select(
        "year", "region_name", F.col("country").alias("country_name"), *report_cols
    )


def energy_change_after_disasters(spark: SparkSession, source: Source) -> DataFrame:
    """Average each energy source's growth across a disaster year, by region and disaster type."""
    tables = open_tables(spark, source)
    two_years_ahead = yearly_window("country").rangeBetween(2, 2)
    growth_cols = [
        F.when(
            F.col(name) > 0, F.min(name).over(two_years_ahead) / F.col(name) - 1
        ).alias(name)
        for name in ENERGY_SOURCES
    ]
    metrics = get_yearly_metrics(
        filter_known_countries(tables.energy, tables), ENERGY_SOURCES
    )
    changes = metrics.select(*COUNTRY_YEAR_KEY, *growth_cols).withColumn(
        "year", offset_year(1)
    )
    return (
        tables.disasters.counts("year", required=(REGION, COUNTRY, TYPE))
        .join(changes, COUNTRY_YEAR_KEY)
        .unpivot(["region_name", "disaster_type"], ENERGY_SOURCES, "source", "change")
        .filter(F.isnotnull("change"))
        .groupBy("region_name", "disaster_type", "source")
        .agg(F.count("*").alias("case_count"), F.avg("change").alias("mean_change"))
    )


def fossil_growth_disaster_correlation(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Correlate fossil consumption growth with the disaster count for each continent."""
    previous_total = previous_year_value("total_fossil", yearly_window("region"))
    peak_order = F.struct("growth", -F.col("year").cast("bigint"))
    return (
        fossil_vs_disasters(spark, source)
        .withColumn(
            "growth",
            F.when(previous_total > 0, F.col("total_fossil") / previous_total - 1),
        )
        .filter(F.isnotnull("growth"))
        .groupBy("region")
        .agg(
            F.count("*").alias("year_count"),
            F.avg("growth").alias("mean_growth"),
            F.max_by("year", peak_order).alias("peak_year"),
            correlation("growth", "total_disasters").alias("correlation"),
        )
    )
