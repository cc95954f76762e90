"""Data quality audits that report which records are dropped by loads and joins, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning.temperature import line_outcome
from isotherm.disasters import COUNTRY, LOOKUPS
from isotherm.functions.numeric import count_or_zero
from isotherm.operators.rows import union_by_name
from isotherm.operators.similar_text import find_similar_pairs
from isotherm.tables import Source, Tables, open_tables
from isotherm.workspace import materialise


def temperature_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each file's lines by outcome: used in the yearly means, or the reason for rejection."""
    return (
        open_tables(spark, source)
        .read("temperature_lines")
        .groupBy("source_file", line_outcome().alias("outcome"))
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def disaster_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, matched and orphaned values of each foreign key in the disaster table."""
    disasters = open_tables(spark, source).disasters
    id_cols = [lookup.id_column for lookup in LOOKUPS]
    id_counts = disasters.tally(*id_cols).unpivot(
        "disaster_count", id_cols, "column_name", "id"
    )
    lookup_ids = [
        disasters.lookup(lookup).select(
            F.lit(lookup.id_column).alias("column_name"),
            F.col(lookup.id_column).alias("id"),
            F.lit(True).alias("is_listed"),
        )
        for lookup in LOOKUPS
    ]
    placeholder_rows = spark.range(1).select(
        F.explode(F.lit(id_cols)).alias("column_name")
    )
    reference_count = F.col("uses")
    is_listed = F.col("is_listed")
    is_orphan = F.isnotnull("id") & ~is_listed
    return (
        union_by_name(id_counts, *lookup_ids, placeholder_rows)
        .groupBy("column_name", "id")
        .agg(
            F.sum("disaster_count").alias("uses"),
            (F.count(is_listed) > 0).alias("is_listed"),
        )
        .groupBy("column_name")
        .agg(
            count_or_zero(F.when(F.isnull("id"), reference_count)).alias("null_count"),
            count_or_zero(F.when(is_listed, reference_count)).alias("found_count"),
            count_or_zero(F.when(is_orphan, reference_count)).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
            F.count_if(is_listed & reference_count.isNull()).alias("unused_ids"),
        )
    )


def disaster_duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate records of named disasters, which inflate the disaster counts.

    Records are duplicates if they match on year, country, type, subtype and name, ignoring the
    name's case and surrounding spaces.
    """
    keys = ["year", "countryid", "disastertypeid", "disastersubtypeid"]
    return (
        open_tables(spark, source)
        .disasters.events.filter(F.trim("eventname") != "")
        .dropna(subset=["year", "countryid"])
        .groupBy(*keys, _normalise_name("eventname").alias("event"))
        .agg(
            F.count("*").alias("entry_count"),
            F.min("disasterid").alias("first_disasterid"),
            F.max("disasterid").alias("last_disasterid"),
        )
        .filter(F.col("entry_count") > 1)
    )


def _count_country_names(tables: Tables) -> DataFrame:
    """Count rows per country name in each of the three sources with free-text country names."""
    return union_by_name(
        tables.readings.groupBy("country").agg(F.count("*").alias("reading_count")),
        tables.energy.groupBy("country").agg(F.count("*").alias("energy_count")),
        tables.policies.groupBy(F.col("pays").alias("country")).agg(
            F.count("*").alias("policy_count")
        ),
    )


def country_name_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct spelling of a country name with its row count in each source."""
    tables = open_tables(spark, source)
    lookup_names = tables.disasters.names(COUNTRY).withColumn("is_listed", F.lit(True))
    count_cols = ["reading_count", "energy_count", "policy_count", "disaster_count"]
    return (
        union_by_name(
            _count_country_names(tables),
            tables.disasters.tally(required=[COUNTRY]),
            lookup_names,
        )
        .filter(F.isnotnull("country"))
        .groupBy(F.col("country").alias("name"))
        .agg(
            *(count_or_zero(column).alias(column) for column in count_cols),
            (F.count("is_listed") > 0).alias("is_listed"),
        )
    )


def _normalise_name(column: str) -> Column:
    return F.lower(F.trim(column))


def country_name_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find the closest country in the lookup table for each name without an exact match.

    Case and surrounding spaces are ignored, and the edit distance may be up to a third of the
    longer name's length. Ties are broken by the lowest id.
    """
    tables = open_tables(spark, source)
    country_lookup = tables.disasters.lookup(COUNTRY)
    names = materialise(_count_country_names(tables).select("country").distinct())
    unmatched = (
        names.filter(F.col("country") != "")
        .join(country_lookup, "country", "left_anti")
        .select(
            F.col("country").alias("name"),
            _normalise_name("country").alias("plain_name"),
        )
    )
    normalised_lookup = country_lookup.withColumn(
        "plain_listed", _normalise_name("country")
    )
    candidates = find_similar_pairs(
        unmatched, normalised_lookup, "plain_name", "plain_listed"
    )
    best_matches = candidates.groupBy("name").agg(
        F.min(F.struct("distance", "countryid", "country")).alias("closest")
    )
    return unmatched.join(best_matches, "name", "left").select(
        "name",
        "closest.countryid",
        F.col("closest.country").alias("matched_name"),
        "closest.distance",
    )
