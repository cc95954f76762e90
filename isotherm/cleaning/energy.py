"""Clean energy documents: nested, schemaless JSON with one reporter's metrics for one year."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import json_values
from isotherm.functions.json_values import JsonValue
from isotherm.operators.rows import evaluate_once, latest_per_key
from isotherm.schemas import COUNTRY_YEAR_KEY, ENERGY_COLUMNS, ENERGY_FAMILIES

DESIGN_PREFIX = "_design/"
EMISSIONS = "gas_emissions_ton"
# Many reporters submit their emissions under this misspelt key.
MISSPELT_EMISSIONS = "gas_emmissions_ton"


def _document_schema(columns: Sequence[str]) -> str:
    """Build the DDL schema for the source keys of `columns`, reading each value as a string."""
    nested_keys = {source for sources in ENERGY_FAMILIES.values() for source in sources}
    fields = [
        f"{key}: string"
        for key in [*columns, MISSPELT_EMISSIONS]
        if key not in nested_keys
    ]
    for family, sources in ENERGY_FAMILIES.items():
        family_fields = ", ".join(f"{key}: string" for key in sources if key in columns)
        fields.append(f"{family}: struct<{family_fields}>")
    return f"struct<{', '.join(fields)}>"


def _value(path: str) -> JsonValue:
    return JsonValue(
        json_values.get_json_field(F.col("_json"), path), F.col(f"_object.{path}")
    )


def _text_field(key: str) -> Column:
    """Return a string value unchanged, or any other value as its original JSON text."""
    value = _value(key)
    needs_raw_json = value.text.rlike(r"\A[-\d\[{]") & ~value.is_string()
    return F.when(needs_raw_json, F.from_json("doc", f"{key} string")[key]).otherwise(
        value.text
    )


@cache
def _energy_fields() -> dict[str, Column]:
    primary = _value(EMISSIONS)
    fallback = _value(MISSPELT_EMISSIONS)
    nested_fields = {
        source: _value(f"{family}.{source}").to_double()
        for family, sources in ENERGY_FAMILIES.items()
        for source in sources
    }
    return {
        "country": _text_field("country"),
        "region": _text_field("region"),
        **nested_fields,
        "nuclear_twh": _value("nuclear_twh").to_double(),
        EMISSIONS: F.when(primary.is_blank(), fallback.to_double()).otherwise(
            primary.to_double()
        ),
        "population": _value("population").to_int(),
        "year": _value("year").to_int(),
    }


def _reject_reason() -> Column:
    reason = F.when(F.isnull("doc"), "missing_doc").when(
        F.isnull("_object"), "not_an_object"
    )
    for family in ENERGY_FAMILIES:
        variant, as_object = _value(family)
        reason = reason.when(as_object.isNull() & variant.isNotNull(), f"bad_{family}")
    return reason


def parse_objects(documents: DataFrame, data_type: str) -> DataFrame:
    """Parse `doc` into the variant `_json` and, if it is a JSON object, the typed `_object`."""
    json_values.allow_duplicate_keys(documents.sparkSession)
    parsed = evaluate_once(
        documents, "_json", json_values.parse_wrapped_json(F.col("doc"))
    )
    as_object = json_values.unwrap_value(F.col("_json"), data_type)
    return evaluate_once(parsed, "_object", as_object)


def flatten(documents: DataFrame, columns: Sequence[str] = ENERGY_COLUMNS) -> DataFrame:
    """Flatten each `doc` into the lake's `columns`, adding a `reject_reason` if it is invalid.

    An invalid metric only nulls its own column. A document is rejected if it is not a JSON object,
    or if `renewable` or `fossil` is present but not an object; all its columns are then null.
    """
    parsed = parse_objects(documents, _document_schema(columns))
    validated = evaluate_once(parsed, "reject_reason", _reject_reason())
    is_valid = F.isnull("reject_reason")
    return validated.select(
        *documents.columns,
        "reject_reason",
        *(F.when(is_valid, _energy_fields()[name]).alias(name) for name in columns),
    )


def flatten_changes(
    changes: DataFrame, columns: Sequence[str] = ENERGY_COLUMNS
) -> DataFrame:
    """Apply `flatten`, also rejecting changes whose document is an empty object."""
    is_empty = F.col("doc").rlike(r"\A[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+\z")
    return flatten(changes, columns).withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(is_empty, "empty_doc"))
    )


def usable(flattened: DataFrame) -> DataFrame:
    """Return the flattened rows that were not rejected."""
    return flattened.filter(F.isnull("reject_reason"))


def deduplicate_by_country_year(
    snapshot: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the document with the highest id for each country and year."""
    selected_columns = list(dict.fromkeys([*COUNTRY_YEAR_KEY, *columns]))
    keyed = flatten(snapshot, selected_columns).filter(
        F.isnotnull("country") & F.isnotnull("year")
    )
    return latest_per_key(
        keyed.select("doc_id", *selected_columns), COUNTRY_YEAR_KEY, "doc_id"
    )


def load_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the usable and skipped flattened documents."""
    return [
        F.count_if(F.isnull("reject_reason")).alias("usable"),
        F.count("reject_reason").alias("skipped"),
    ]


def is_deletion() -> Column:
    return F.col("deleted").eqNullSafe(True)


def get_snapshot_watermark(snapshot: DataFrame) -> int | None:
    """Return the feed sequence number up to which the snapshot includes every change."""
    return snapshot.agg(F.max("update_seq")).first()[0]


def filter_after_watermark(changes: DataFrame, watermark: int | None) -> DataFrame:
    """Return the changes after `watermark`, or all changes if it is None."""
    return changes if watermark is None else changes.filter(F.col("seq") > watermark)


def _to_versions(documents: DataFrame) -> DataFrame:
    data_documents = documents.filter(~F.col("doc_id").startswith(DESIGN_PREFIX))
    return (
        flatten(data_documents)
        .filter(is_deletion() | F.isnull("reject_reason"))
        .select(
            "doc_id", "rev", "seq", *ENERGY_COLUMNS, is_deletion().alias("is_deleted")
        )
    )


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Return valid snapshot documents as versions whose null `seq` sorts before any change."""
    defaults = {"seq": F.lit(None).cast("bigint"), "deleted": F.lit(False)}
    return _to_versions(snapshot.withColumns(defaults))


def feed_versions(changes: DataFrame, watermark: int | None) -> DataFrame:
    """Return the valid revisions and the deletions after the snapshot watermark."""
    return _to_versions(filter_after_watermark(changes, watermark))


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Drop the deletion markers from a table of each document's latest version."""
    return versions.filter(~F.col("is_deleted")).drop("is_deleted")


def current_documents(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest valid version of each document, excluding deleted and design documents."""
    versions = snapshot_versions(snapshot).unionByName(
        feed_versions(changes, get_snapshot_watermark(snapshot))
    )
    return drop_tombstones(latest_per_key(versions, ["doc_id"], "seq"))
