"""Policy and disaster breakdowns by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import SUBGROUP, SUBTYPE, TYPE
from isotherm.functions.numeric import count_or_zero
from isotherm.operators.rows import union_by_name, top_per_key
from isotherm.schemas import POLICY_KEY
from isotherm.tables import Source, open_tables

SCORE_COLUMN = "bm25_score_first"
# Policy summary levels, indexed by the grouping id of a cube over type and sector.
GROUPING_LEVELS = ["both", "type", "sector", "all"]

INVERSE_MIN_SUPPORT = 100
# A sketch with this many counters overcounts by less than 0.2% of the rows.
SKETCH_COUNTERS = 1500


def policy_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate policies by type and sector, with subtotals for each and a grand total."""
    by_country = (
        open_tables(spark, source)
        .policies.groupBy("policy_type", "sector", "pays")
        .agg(
            F.count("*").alias("policies"),
            F.min("year").alias("year"),
            F.sum(SCORE_COLUMN).alias("score_sum"),
            F.count(SCORE_COLUMN).alias("scored"),
        )
    )
    # A cube over empty input has no grand total, so add a placeholder row with a count of zero.
    placeholder_row = spark.range(1).select(F.lit(0).alias("policies"))
    return (
        union_by_name(by_country, placeholder_row)
        .cube("policy_type", "sector")
        .agg(
            F.get(F.lit(GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("policies").alias("policy_count"),
            F.count_distinct(F.nullif("pays", F.lit(""))).alias("country_count"),
            F.min("year").alias("first_year"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
        )
        .filter((F.col("policy_count") > 0) | (F.col("level") == "all"))
        .select(
            "level",
            "policy_type",
            "sector",
            "policy_count",
            "country_count",
            "first_year",
            "mean_score",
        )
    )


def policy_top_scored(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Return the top policies by relevance score per country and sector, newest first on ties."""
    scored = open_tables(spark, source).policies.dropna(subset=[SCORE_COLUMN])
    order_by = [F.desc(SCORE_COLUMN), F.desc("year"), "policy_index", "ipcc_region"]
    return top_per_key(scored, ["pays", "sector"], order_by, count).select(
        "pays",
        "sector",
        "position",
        *POLICY_KEY,
        SCORE_COLUMN,
        "policy_type",
        "policy_raw"
    )


def disaster_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up disaster and affected-country counts per decade by subgroup, type and subtype."""
    hierarchy = (SUBGROUP, TYPE, SUBTYPE)
    name_cols = [lookup.name_column for lookup in hierarchy]
    grouping_sets = [
        ["decade", *name_cols[:depth]] for depth in range(len(name_cols) + 1)
    ]
    decade = F.try_subtract("year", F.pmod("year", F.lit(10))).alias("decade")
    depth = sum(1 - F.grouping(name) for name in name_cols).cast("int")
    return (
        open_tables(spark, source)
        .disasters.tally(decade, "countryid", optional=hierarchy)
        .groupingSets(grouping_sets, "decade", *name_cols)
        .agg(
            depth.alias("depth"),
            count_or_zero("disaster_count").alias("disaster_count"),
            F.count_distinct("countryid").alias("country_count"),
        )
        .select("depth", "decade", *name_cols, "disaster_count", "country_count")
    )


def frequent_event_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find the event names that account for at least 1% of a disaster type's named disasters.

    Only a frequent-items sketch per type is shuffled, regardless of name cardinality. The sketch
    never undercounts, so no frequent name is missed.
    """
    disasters = open_tables(spark, source).disasters
    sketch = F.call_function(
        "approx_top_k",
        F.col("eventname"),
        F.lit(2 * INVERSE_MIN_SUPPORT),
        F.lit(SKETCH_COUNTERS),
    )
    return (
        disasters.with_names(
            disasters.events.filter(F.col("eventname") != ""), required=[TYPE]
        )
        .groupBy("disaster_type")
        .agg(sketch.alias("top"), F.count("*").alias("named_count"))
        .select(
            "disaster_type",
            F.inline("top").alias("eventname", "approx_count"),
            "named_count",
        )
        .filter(F.col("approx_count") * INVERSE_MIN_SUPPORT >= F.col("named_count"))
    )
