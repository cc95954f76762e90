"""Lookups, rankings and time series that use only the energy table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.numeric import is_finite, previous_year_value, total
from isotherm.operators.ordered import with_descending_rank
from isotherm.plans.series import (
    yearly_window,
    drop_null_country_year,
    yearly_emissions,
    get_yearly_metrics,
)
from isotherm.schemas import (
    COUNTRY_YEAR_KEY,
    ENERGY_FAMILIES,
    ENERGY_SOURCES,
    FIRST_YEAR,
    FOSSIL_SOURCES,
    LAST_YEAR,
)
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise


def energy_point_lookup(
    spark: SparkSession, source: Source, country: str = "Varnessa", year: int = 2020
) -> DataFrame:
    """Return the energy rows for a country and year; in a lake, other years' partitions are pruned."""
    energy = open_tables(spark, source).energy
    return energy.filter((F.col("country") == country) & (F.col("year") == year))


def emissions_trajectory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's emissions with yearly change, running total and peak year to date."""
    country_window = yearly_window("country")
    peak_order = F.struct("emissions_ton", -F.col("year").cast("bigint"))
    return yearly_emissions(open_tables(spark, source).energy).withColumns(
        {
            "change_ton": F.col("emissions_ton")
            - previous_year_value("emissions_ton", country_window),
            "cumulative_ton": F.sum("emissions_ton").over(country_window),
            "peak_year": F.max_by("year", peak_order).over(country_window),
        }
    )


def emissions_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each country's year-over-year change in emissions into three additive effects.

    Emissions are population times fuel per capita times emissions per unit of fuel. The change is
    attributed to these by the logarithmic mean Divisia index (Ang, Energy Policy 33, 2005). If a
    year has several complete reports, the one with the lowest emissions is used.
    """
    emissions = F.col("gas_emissions_ton")
    fuel = total(FOSSIL_SOURCES)
    population = F.col("population")
    factors = {
        "population": population,
        "fuel_use": fuel / population,
        "intensity": emissions / fuel,
    }
    report = F.struct(
        emissions.alias("tons"), *(value.alias(name) for name, value in factors.items())
    )
    change = F.col("now.tons") - F.col("before.tons")
    log_mean = F.coalesce(
        F.try_divide(change, F.log1p(change / F.col("before.tons"))), "now.tons"
    )
    effects = [
        (log_mean * F.log(F.col("now")[name] / F.col("before")[name])).alias(
            f"{name}_effect_ton"
        )
        for name in factors
    ]
    return (
        drop_null_country_year(open_tables(spark, source).energy)
        .filter(
            (emissions > 0)
            & (fuel > 0)
            & (population > 0)
            & is_finite(emissions + fuel)
        )
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(F.min(report).alias("now"))
        .withColumn("before", previous_year_value("now", yearly_window("country")))
        .filter(F.isnotnull("before"))
        .select(*COUNTRY_YEAR_KEY, change.alias("change_ton"), *effects)
    )


def energy_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's yearly emissions, filling missing years by linear interpolation."""
    energy = open_tables(spark, source).energy.filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    country_window = yearly_window("country")
    observed = F.col("emissions_ton")
    step = F.col("step")
    span = F.col("span")
    interpolated = observed + (F.col("next_ton") - observed) * step / span
    return (
        yearly_emissions(energy)
        .withColumns(
            {
                "span": F.coalesce(
                    F.lead("year").over(country_window) - F.col("year"), F.lit(1)
                ),
                "next_ton": F.lead(observed).over(country_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "country",
            (F.col("year") + step).alias("year"),
            F.when(step > 0, interpolated).otherwise(observed).alias("emissions_ton"),
            (step > 0).alias("is_filled"),
        )
    )


def _family_extremes(family: str, sources: list[str]) -> Column:
    def find_source_name(value: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col(name) == value, name) for name in sorted(sources))
        )

    max_value = F.greatest(*sources)
    min_value = F.least(*sources)
    return F.struct(
        F.lit(family).alias("family"),
        find_source_name(max_value).alias("most_used"),
        max_value.alias("most_value"),
        find_source_name(min_value).alias("least_used"),
        min_value.alias("least_value"),
    )


def energy_source_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most and least used renewable and fossil sources per country and year.

    Sources with null values are ignored, and ties are broken alphabetically.
    """
    extremes = [
        _family_extremes(family, sources) for family, sources in ENERGY_FAMILIES.items()
    ]
    return (
        get_yearly_metrics(open_tables(spark, source).energy, ENERGY_SOURCES)
        .select(*COUNTRY_YEAR_KEY, F.inline(F.array(*extremes)))
        .filter(F.isnotnull("most_used"))
    )


def emissions_per_capita_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank countries within each year by emissions per capita, highest first."""
    per_capita = (
        open_tables(spark, source)
        .energy.filter((F.col("population") > 0) & F.isnotnull("gas_emissions_ton"))
        .withColumn("per_capita_ton", F.try_divide("gas_emissions_ton", "population"))
    )
    metrics = materialise(get_yearly_metrics(per_capita, ["per_capita_ton"]))
    previous_rank = previous_year_value("year_rank", yearly_window("country"))
    return with_descending_rank(
        metrics, ["year"], "per_capita_ton", "year_rank"
    ).withColumn("rank_change", previous_rank - F.col("year_rank"))
