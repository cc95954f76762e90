"""Analyses relating temperatures to disasters and policies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, REGION, SUBGROUP, SUBTYPE, TYPE, Disasters
from isotherm.functions.numeric import (
    correlation,
    count_or_zero,
    previous_year_value,
    offset_year,
)
from isotherm.operators.joins import sorted_multiway_join
from isotherm.plans.series import yearly_window, count_policies, get_yearly_temperatures
from isotherm.schemas import COUNTRY_YEAR_KEY, REGION_YEAR_KEY
from isotherm.tables import Source, Tables, open_tables
from isotherm.workspace import materialise

BAND_DEGREES = 5
ROW_LIMIT = 50

_CLASSIFICATION_COLUMNS = ["subgroup", "type", "subtype"]


def _count_distinct_means(tables: Tables, group_keys: list[str]) -> DataFrame:
    """Return each distinct yearly `mean` per group, with its row count as `copies`."""
    # Round so that floating-point differences caused by summation order do not split groups.
    return (
        tables.yearly_means.groupBy(
            *group_keys, F.round("avgtemperature", 9).alias("rounded")
        )
        .agg(F.min("avgtemperature").alias("mean"), F.count("*").alias("copies"))
        .drop("rounded")
    )


def policies_by_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Join policy counts by type, sector, country and year with that year's mean temperature.

    A country that reports under two regions has two means, and its policies count under each.
    """
    tables = open_tables(spark, source)
    means = _count_distinct_means(tables, COUNTRY_YEAR_KEY).withColumnRenamed(
        "mean", "avgtemperature"
    )
    return (
        count_policies(tables.policies, "policy_type", "sector")
        .join(means, COUNTRY_YEAR_KEY)
        .withColumn("policy_count", F.col("policy_count") * F.col("copies"))
        .select(
            "policy_type", "sector", *COUNTRY_YEAR_KEY, "avgtemperature", "policy_count"
        )
        .orderBy("year", "country", "policy_type", "sector")
    )


def _region_year_key() -> Column:
    # A struct join key is null-safe, so rows with a null year still match.
    return F.struct(*REGION_YEAR_KEY).alias("place")


def _count_disasters_by_class(means: DataFrame, disasters: Disasters) -> DataFrame:
    """Count disasters by event name and classification for each region and year in `means`.

    A region and year without disasters gets a null name and classification and a count of 0.
    """
    region_ids = disasters.lookup(REGION).withColumnRenamed(
        REGION.name_column, "region"
    )
    region_years = (
        means.select(*REGION_YEAR_KEY).distinct().join(region_ids, "region", "left")
    )
    disaster_counts = disasters.only(region_years, ["regionid", "year"]).tally(
        "regionid", "year", "eventname", optional=(SUBGROUP, TYPE, SUBTYPE)
    )
    class_columns = [
        F.col(f"disaster_{name}").alias(name) for name in _CLASSIFICATION_COLUMNS
    ]
    return (
        region_years.join(disaster_counts, ["regionid", "year"], "left")
        .groupBy(_region_year_key(), "eventname", *class_columns)
        .agg(count_or_zero("disaster_count").alias("disaster_count"))
    )


def _shift_to_next_year(means: DataFrame) -> DataFrame:
    """Shift the means forward one year so they can be joined as previous-year values."""
    renamed = means.withColumnsRenamed(
        {"mean": "earlier_mean", "copies": "earlier_copies"}
    )
    return renamed.withColumn("year", offset_year(1))


def _with_temp_increase(df: DataFrame) -> DataFrame:
    pair_count = F.col("copies") * F.coalesce("earlier_copies", F.lit(1))
    temp_increase = F.col("mean") - F.col("earlier_mean")
    return df.withColumns({"temp_increase": temp_increase, "pairs": pair_count})


def _build_temp_increase_report(df: DataFrame) -> DataFrame:
    weighted_count = (F.col("disaster_count") * F.col("pairs")).alias("disaster_count")
    return df.select(
        "place.*",
        "temp_increase",
        "eventname",
        *_CLASSIFICATION_COLUMNS,
        weighted_count,
    )


def temperature_rise_vs_disasters(spark: SparkSession, source: Source) -> DataFrame:
    """Join year-over-year temperature differences in each region with its disaster counts.

    The report is defined at region level: each country's mean is compared with every mean in its
    region from the previous year. Duplicate means and disasters with the same name and class are
    pre-aggregated and their counts multiplied, so the join produces only rows in the final result.
    """
    tables = open_tables(spark, source)
    means = materialise(_count_distinct_means(tables, REGION_YEAR_KEY))
    previous_means = (
        means.select(*REGION_YEAR_KEY)
        .distinct()
        .join(_shift_to_next_year(means), REGION_YEAR_KEY, "left")
    )
    join_inputs = [
        means.select(_region_year_key(), "mean", "copies"),
        previous_means.select(_region_year_key(), "earlier_mean", "earlier_copies"),
        materialise(_count_disasters_by_class(means, tables.disasters)),
    ]
    return _build_temp_increase_report(
        _with_temp_increase(sorted_multiway_join(join_inputs, "place"))
    )


def temperature_rise_first_50(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first 50 rows of `temperature_rise_vs_disasters`, sorted by region and year.

    Every mean, difference and disaster group produces at least one row, so the limit is pushed down
    to each of them and the full report is never computed.
    """

    def sort_and_limit(df: DataFrame) -> DataFrame:
        return df.orderBy(*df.columns).limit(ROW_LIMIT)

    tables = open_tables(spark, source)
    means = materialise(_count_distinct_means(tables, REGION_YEAR_KEY))
    temp_increases = _with_temp_increase(
        sort_and_limit(means).join(_shift_to_next_year(means), REGION_YEAR_KEY, "left")
    )
    disaster_counts = _count_disasters_by_class(sort_and_limit(means), tables.disasters)
    temp_increases = temp_increases.select(_region_year_key(), "temp_increase", "pairs")
    return sort_and_limit(
        _build_temp_increase_report(
            sort_and_limit(disaster_counts).join(
                sort_and_limit(temp_increases), "place"
            )
        )
    )


def disaster_temperature_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max yearly mean temperature at which each disaster type occurred."""
    tables = open_tables(spark, source)
    return (
        tables.disasters.tally("year", required=(COUNTRY, TYPE))
        .join(
            tables.yearly_means.filter(F.isnotnull("avgtemperature")), COUNTRY_YEAR_KEY
        )
        .groupBy("disaster_type")
        .agg(
            F.min("avgtemperature").alias("min_temp"),
            F.max("avgtemperature").alias("max_temp"),
        )
    )


def warming_disaster_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each country's disaster counts with temperature and its year-over-year change."""
    tables = open_tables(spark, source)
    temp_increase = F.col("temperature") - previous_year_value(
        "temperature", yearly_window("country")
    )
    return (
        get_yearly_temperatures(tables)
        .withColumn("rise", temp_increase)
        .filter(F.isnotnull("rise"))
        .join(
            tables.disasters.counts("year", required=[COUNTRY]),
            COUNTRY_YEAR_KEY,
            "left",
        )
        .fillna({"disaster_count": 0})
        .groupBy("country")
        .agg(
            F.count("*").alias("year_count"),
            correlation("temperature", "disaster_count").alias("corr_level"),
            correlation("rise", "disaster_count").alias("corr_rise"),
        )
    )


def disasters_by_temperature_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute disasters per country-year, by disaster type and five-degree mean temperature band."""
    tables = open_tables(spark, source)
    # Round so that floating-point differences caused by summation order do not change the band.
    rounded_mean = F.round("temperature", 6)
    band_start = (
        (rounded_mean - rounded_mean % BAND_DEGREES)
        .try_cast("bigint")
        .alias("band_start")
    )
    banded = materialise(
        get_yearly_temperatures(tables).select(*COUNTRY_YEAR_KEY, band_start)
    )
    exposure = banded.groupBy("band_start").agg(F.count("*").alias("country_years"))
    return (
        tables.disasters.tally("year", required=(COUNTRY, TYPE))
        .join(banded, COUNTRY_YEAR_KEY)
        .groupBy("band_start", "disaster_type")
        .agg(F.sum("disaster_count").alias("disaster_count"))
        .join(exposure, "band_start")
        .withColumn("rate", F.col("disaster_count") / F.col("country_years"))
    )
