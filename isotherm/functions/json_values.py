"""Typed access to schemaless JSON.

Documents are parsed as variants because the cleaning rules depend on a value's JSON type: a missing
key, a null, the number 0 and the string "0" all mean different things. Inspecting a variant's type
is slow, so each rule checks the value's text first, which resolves nearly every case.
"""

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.text import DECIMAL, INTEGER, whole

_END_MARKER = "end of document"
_FALSY_LITERALS = ["false", "0", "0.0", "-0.0", "[]", "{}"]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value; by default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_wrapped_json(text: Column) -> Column:
    """Parse `text` wrapped in an array with an end marker, for `unwrap_value` and `get_json_field`.

    Spark's parser stops after the first complete value and ignores whatever follows. Requiring the
    marker to come next detects such trailing text.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def unwrap_value(wrapped: Column, data_type: str) -> Column:
    """Return the parsed value as `data_type`, or null for a type mismatch or invalid JSON."""
    has_end_marker = F.try_variant_get(wrapped, "$[1]", "string") == _END_MARKER
    return F.when(has_end_marker, F.try_variant_get(wrapped, "$[0]", data_type))


def get_json_field(wrapped: Column, path: str) -> Column:
    """Return the variant at a dotted path in the parsed object; null only if the key is missing."""
    return F.try_variant_get(wrapped, f"$[0].{path}", "variant")


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    spark_types = F.lit(["OBJECT", "ARRAY", "STRING", "BOOLEAN", "VOID"])
    type_map = F.map_from_arrays(
        spark_types, F.lit(["object", "array", "string", "boolean", "null"])
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


class JsonValue(NamedTuple):
    """A JSON value as a variant and as text; the text is null for a missing key or a JSON null."""

    variant: Column
    text: Column

    def is_string(self) -> Column:
        return F.schema_of_variant(self.variant) == "STRING"

    def is_blank(self) -> Column:
        """True if missing, null, false, the number 0 or an empty string, array or object."""
        text = self.text
        return (
            text.isNull()
            | (text == "")
            | (text.isin(_FALSY_LITERALS) & ~self.is_string())
        )

    def to_double(self) -> Column:
        """Cast numbers, numeric strings and booleans to double; others, like "N/A", become null."""
        return self._number(DECIMAL, "double")

    def to_int(self) -> Column:
        """Cast to int, truncating toward zero; non-integer strings and overflow return null."""
        return self._number(INTEGER, "int")

    def _number(self, pattern: str, data_type: str) -> Column:
        matches_pattern = self.text.rlike(whole(rf"\s*{pattern}\s*"))
        from_text = F.when(matches_pattern, self.text.try_cast(data_type))
        return from_text.when(
            ~self.is_string(), try_cast_variant(self.variant, data_type)
        )
