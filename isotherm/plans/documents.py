"""Analyses of the raw energy documents and their change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import energy
from isotherm.functions import json_values
from isotherm.operators.ordered import with_adjacent_rows
from isotherm.plans.series import get_yearly_metrics
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Source, open_tables

PLACEHOLDER = "N/A"

_JSON_OBJECT_TYPE = "map<string, variant>"


def energy_current_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current version of each document by applying the change feed to the snapshot."""
    tables = open_tables(spark, source)
    return energy.current_documents(
        tables.read("energy_docs"), tables.read("energy_changes")
    )


def energy_document_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each change as a numbered document version, with the `seq` that superseded it."""
    fields = ["country", "year", "gas_emissions_ton"]
    changes = energy.flatten(
        open_tables(spark, source).read("energy_changes"), fields
    ).select("seq", "doc_id", energy.is_deletion().alias("is_deletion"), *fields)
    return with_adjacent_rows(changes.distinct(), ["doc_id"], "seq").select(
        "seq",
        "doc_id",
        F.col("position").cast("int").alias("version"),
        F.col("next.seq").alias("next_seq"),
        "is_deletion",
        (F.isnull("next") & ~F.col("is_deletion")).alias("is_current"),
        *fields,
    )


def energy_snapshot_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise, per year, how upserting the snapshot into the lake would change emissions.

    Countries count as added, confirmed or revised. `change_ton` sums the non-null differences.
    """
    tables = open_tables(spark, source)
    stored = get_yearly_metrics(tables.energy, [energy.EMISSIONS]).select(
        *COUNTRY_YEAR_KEY, F.struct(energy.EMISSIONS).alias("stored")
    )
    incoming = energy.deduplicate_by_country_year(
        tables.read("energy_docs"), [energy.EMISSIONS]
    )
    new = F.col(energy.EMISSIONS)
    old = F.col("stored")[energy.EMISSIONS]
    is_stored = F.isnotnull("stored")
    return (
        incoming.join(stored, COUNTRY_YEAR_KEY, "left")
        .groupBy("year")
        .agg(
            F.count_if(~is_stored).alias("added_count"),
            F.count_if(is_stored & new.eqNullSafe(old)).alias("confirmed_count"),
            F.count_if(is_stored & ~new.eqNullSafe(old)).alias("revised_count"),
            F.sum(new - old).alias("change_ton"),
        )
    )


def _member_struct(parent: Column, field: Column, value: Column) -> Column:
    return F.struct(parent.alias("parent"), field.alias("field"), value.alias("value"))


def energy_schema_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the documents' keys and JSON types two levels deep, and count "N/A" values."""
    documents = energy.parse_objects(
        open_tables(spark, source).read("energy_docs"), _JSON_OBJECT_TYPE
    )
    key, value = F.col("key"), F.col("value")
    top_level = F.array(_member_struct(F.lit(None).cast("string"), key, value))
    nested = F.transform(
        F.map_entries(json_values.try_cast_variant(value, _JSON_OBJECT_TYPE)),
        lambda entry: _member_struct(key, entry.key, entry.value),
    )
    text = F.when(
        F.col("json_type") == "string", json_values.try_cast_variant(value, "string")
    )
    return (
        documents.select(F.explode("_object"))
        .select(F.inline(F.coalesce(F.concat(top_level, nested), top_level)))
        .withColumn("json_type", json_values.json_type(value))
        .groupBy("parent", "field", "json_type")
        .agg(
            F.count("*").alias("doc_count"),
            F.count_if(text == PLACEHOLDER).alias("na_count"),
        )
    )
