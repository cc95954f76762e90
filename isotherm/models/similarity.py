"""Similarity of countries by energy mix and of cities by climate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.numeric import is_finite, total
from isotherm.operators.clustering import k_means
from isotherm.operators.neighbours import nearest_neighbours
from isotherm.schemas import (
    CITY_KEY,
    ENERGY_SOURCES,
    FOSSIL_SOURCES,
    LOW_CARBON_SOURCES,
)
from isotherm.tables import Source, open_tables

MONTHS = {f"month_{month}": month for month in range(1, 13)}


def _is_positive(value: Column) -> Column:
    return (value > 0) & is_finite(value)


def compute_energy_mixes(energy: DataFrame) -> DataFrame:
    """Compute each source's share of its country's mean low-carbon or mean fossil consumption.

    The two categories have different units, so they are normalised separately. Countries with no
    consumption in one of the categories are excluded.
    """
    means = [
        F.coalesce(F.avg(source), F.lit(0.0)).alias(source) for source in ENERGY_SOURCES
    ]
    shares = [
        (F.col(source) / total(category)).alias(source)
        for category in (LOW_CARBON_SOURCES, FOSSIL_SOURCES)
        for source in category
    ]
    return (
        energy.filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(*means)
        .filter(
            _is_positive(total(LOW_CARBON_SOURCES))
            & _is_positive(total(FOSSIL_SOURCES))
        )
        .select("country", *shares)
    )


def build_climate_profiles(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per calendar month for cities with data for all twelve."""
    monthly_means = [
        F.avg(F.when(F.col("month") == month, F.col("temperature"))).alias(name)
        for name, month in MONTHS.items()
    ]
    by_city = readings.withColumn("month", F.month("reading_date")).groupBy(*CITY_KEY)
    return by_city.agg(*monthly_means).filter(is_finite(total(list(MONTHS))))


def energy_peer_countries(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by energy mix, ranked by distance."""
    mixes = compute_energy_mixes(open_tables(spark, source).energy)
    return nearest_neighbours(mixes, "country", ENERGY_SOURCES, count)


def energy_mix_clusters(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Cluster countries by energy mix, initialising the clusters by coal share."""
    mixes = compute_energy_mixes(open_tables(spark, source).energy)
    return k_means(mixes, ENERGY_SOURCES, count, order=F.col("coal_ton"))


def city_climate_clusters(
    spark: SparkSession, source: Source, count: int = 6
) -> DataFrame:
    """Cluster cities by their monthly means, initialising the clusters by overall temperature."""
    profiles = build_climate_profiles(open_tables(spark, source).readings)
    return k_means(profiles, list(MONTHS), count, order=total(list(MONTHS)))
