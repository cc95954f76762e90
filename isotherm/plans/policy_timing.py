"""Timing of policies relative to disasters in the same country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, REGION, SUBGROUP, TYPE
from isotherm.functions.numeric import count_or_zero, weighted_mean, offset_year
from isotherm.operators.rows import union_by_name
from isotherm.plans.series import (
    yearly_window,
    get_first_policy_years,
    filter_known_countries,
    drop_null_country_year,
    count_policies,
)
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise

ROW_LIMIT = 50
WINDOW_YEARS = 5


def disasters_before_after_policy(spark: SparkSession, source: Source) -> DataFrame:
    """Count each country's disasters by subgroup and type, before and after its first policy.

    Disasters in the year of the first policy, or with a null year, count as "after".
    """
    tables = open_tables(spark, source)
    group_keys = ["country", "policy_period", "disaster_subgroup", "disaster_type"]
    period = F.when(F.col("year") < F.col("first_policy_year"), "before").otherwise(
        "after"
    )
    return (
        tables.disasters.tally("year", required=(COUNTRY, SUBGROUP, TYPE))
        .join(get_first_policy_years(tables.policies), "country")
        .withColumn("policy_period", period)
        .groupBy(*group_keys)
        .agg(F.sum("disaster_count").alias("disaster_count"))
        .orderBy(*group_keys)
    )


def disasters_before_after_first_50(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first 50 rows of `disasters_before_after_policy`, sorted by its grouping keys."""
    return disasters_before_after_policy(spark, source).limit(ROW_LIMIT)


def disaster_rate_change_after_policy(
    spark: SparkSession, source: Source, years: int = WINDOW_YEARS
) -> DataFrame:
    """Compare disaster counts by type over equal periods before and after a country's first policy."""
    tables = open_tables(spark, source)
    elapsed_years = F.col("year").cast("bigint") - F.col("first_policy_year")
    before_count = F.col("before_count")
    after_count = F.col("after_count")
    return (
        tables.disasters.tally("year", required=(COUNTRY, TYPE))
        .join(get_first_policy_years(tables.policies), "country")
        .filter(elapsed_years.between(-years, years - 1))
        .groupBy("country", "disaster_type", "first_policy_year")
        .agg(
            count_or_zero(F.when(elapsed_years < 0, F.col("disaster_count"))).alias(
                "before_count"
            ),
            count_or_zero(F.when(elapsed_years >= 0, F.col("disaster_count"))).alias(
                "after_count"
            ),
        )
        .withColumn(
            "relative_change", F.try_divide(after_count - before_count, before_count)
        )
    )


def policies_with_disaster_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Left join disaster counts per country and year with policy counts by type."""
    tables = open_tables(spark, source)
    return (
        tables.disasters.tally("year", required=(COUNTRY, REGION))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(F.sum("disaster_count").alias("disaster_count"))
        .join(
            count_policies(tables.policies, "policy_type"), ["year", "country"], "left"
        )
        .withColumnRenamed("country", "country_name")
    )


def policy_disaster_lag(
    spark: SparkSession, source: Source, years: int = WINDOW_YEARS
) -> DataFrame:
    """Compute the mean lag in years from a disaster to its country's policies within `years`.

    All disaster-policy pairs have equal weight, and a negative mean indicates that policies come
    first. To avoid materialising the pairs, yearly counts are joined once per possible delay and
    their product is used as the weight of that delay.
    """
    tables = open_tables(spark, source)
    pair_count = F.col("disaster_count").cast("double") * F.col("policy_count")
    return (
        tables.disasters.tally("year", required=(COUNTRY, TYPE))
        .withColumn("delay", F.explode(F.sequence(F.lit(-years), F.lit(years))))
        .withColumn("year", offset_year(F.col("delay")))
        .join(count_policies(tables.policies, "policy_type"), COUNTRY_YEAR_KEY)
        .groupBy("disaster_type", "policy_type")
        .agg(weighted_mean(F.col("delay"), pair_count).alias("avg_delay_years"))
        .orderBy("avg_delay_years")
    )


def disaster_nearest_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each disaster with its country's cumulative policy count and nearest policy years.

    The values are computed once per country and year, over the union of policy years and disaster
    years, and then joined back to the individual disasters.
    """
    tables = open_tables(spark, source)
    disasters = tables.disasters
    country_years = union_by_name(
        filter_known_countries(count_policies(tables.policies), tables),
        drop_null_country_year(disasters.tally("year", required=[COUNTRY])).select(
            *COUNTRY_YEAR_KEY
        ),
    )
    cumulative_window = yearly_window("country")
    lookahead_window = cumulative_window.orderBy(F.desc("year")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    policy_year = F.when(F.isnotnull("policy_count"), F.col("year"))
    window_columns = {
        "policies_so_far": F.sum("policy_count").over(cumulative_window),
        "last_policy_year": F.max(policy_year).over(cumulative_window),
        "next_policy_year": F.min(policy_year).over(lookahead_window),
        "next_policy_count": F.min_by("policy_count", policy_year).over(
            lookahead_window
        ),
    }
    timeline = materialise(
        country_years.groupBy(*COUNTRY_YEAR_KEY)
        .agg(F.sum("policy_count").alias("policy_count"))
        .withColumns(window_columns)
    )
    return (
        disasters.with_names(disasters.events, optional=[COUNTRY])
        .join(timeline, COUNTRY_YEAR_KEY, "left")
        .select("disasterid", *COUNTRY_YEAR_KEY, *window_columns)
        .fillna({"policies_so_far": 0, "next_policy_count": 0})
    )
