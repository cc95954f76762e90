"""Disaster losses and policy responses to disasters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, TYPE, Disasters
from isotherm.functions.numeric import weighted_mean, offset_year
from isotherm.functions.text import words
from isotherm.schemas import POLICY_KEY
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise


def _match_disaster_types(policies: DataFrame, disasters: Disasters) -> DataFrame:
    """Match each policy to every `disaster_type` mentioned in its text.

    A match cannot be adjacent to a letter, so the first word of the type name must be a whole word
    in the text. This allows an equi-join on that word, and the regex for the full name only runs
    on the joined rows.
    """
    type_name = F.lower("disaster_type")
    escaped_name = F.regexp_replace(type_name, r"\p{Punct}", r"\\$0")
    type_patterns = (
        disasters.names(TYPE)
        .filter(type_name != "")
        .distinct()
        .withColumn("word", F.regexp_extract(type_name, r"\p{L}+", 0))
        .withColumn(
            "mention", F.concat(F.lit(r"(?<!\p{L})"), escaped_name, F.lit(r"(?!\p{L})"))
        )
    )
    # Append an empty string as the join key for type names that contain no letters.
    exploded_words = F.explode(
        F.array_append(F.array_distinct(words(F.col("policy_raw"))), "")
    )
    return (
        policies.withColumn("word", exploded_words)
        .join(materialise(type_patterns), "word")
        .filter(F.regexp_like(F.lower("policy_raw"), "mention"))
        .select(*POLICY_KEY, "disaster_type", "policy_type", "pays")
    )


def _aggregate_nearby_disasters(disasters: Disasters, years: int) -> DataFrame:
    """Aggregate disasters within `years` of each candidate policy year, by country and type."""
    group_keys = ["country", "disaster_type", "year"]
    count = F.col("count")
    delay = F.col("delay")
    sort_key = F.struct(
        (-F.col("deaths")).alias("negated_deaths"), "disasterid", "year"
    )
    return (
        disasters.with_names(disasters.assessed(), required=(COUNTRY, TYPE))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("count"),
            F.min(F.when(F.isnotnull("deaths"), sort_key)).alias("worst"),
        )
        .withColumn("delay", F.explode(F.sequence(F.lit(-years), F.lit(years))))
        .withColumn("year", offset_year(delay))
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("count"),
            weighted_mean(delay, count).alias("avg_delay_years"),
            F.min("worst").alias("worst"),
        )
        .withColumnRenamed("country", "pays")
    )


def policy_hazard_response(
    spark: SparkSession, source: Source, years: int = 5
) -> DataFrame:
    """Compute disaster counts and response delays for each policy and disaster type it mentions.

    Only disasters in the policy's country at most `years` before or after it are included. A
    positive delay means the policy came later. The worst disaster is the one with the most deaths.
    """
    tables = open_tables(spark, source)
    matched_policies = _match_disaster_types(tables.policies, tables.disasters)
    nearby_disasters = _aggregate_nearby_disasters(tables.disasters, years)
    return matched_policies.join(
        nearby_disasters, ["pays", "disaster_type", "year"], "left"
    ).select(
        *matched_policies.columns,
        F.coalesce("count", F.lit(0)).alias("disaster_count"),
        "avg_delay_years",
        F.col("worst.disasterid").alias("worst_disasterid"),
        (F.col("year") - F.col("worst.year")).alias("worst_delay_years"),
    )


def disaster_loss_return_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Compute annual losses and their return periods per country and disaster type.

    The record length is the number of distinct years in the disaster table. Years without a known
    loss produce no row, but still count toward the return period and the mean annual loss.
    """
    disasters = open_tables(spark, source).disasters
    record_years = disasters.events.agg(F.count_distinct("year")).first()[0]
    damage = F.col("damage_usd")
    window = Window.partitionBy("country", "disaster_type")
    return (
        disasters.with_names(disasters.assessed(), required=(COUNTRY, TYPE))
        .filter(F.isnotnull("year") & damage.isNotNull())
        .groupBy("country", "disaster_type", "year")
        .agg(F.sum(damage - damage % 1).alias("loss_usd"))
        .withColumn(
            "reached_count", F.count("*").over(window.orderBy(F.desc("loss_usd")))
        )
        .withColumn("return_period_years", record_years / F.col("reached_count"))
        .withColumn(
            "mean_annual_loss_usd", F.sum("loss_usd").over(window) / record_years
        )
    )
