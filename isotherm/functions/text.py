"""Strict parsing of numeric strings.

Spark's casts are more permissive than the source formats: they accept padding, `1f`, hexadecimal
and `Infinity`. Each parser here validates the format first and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER = r"[+-]?\d+"
PAD = r"[\x00-\x20]"

_PADDING_CHARACTERS = "".join(map(chr, range(0x20, -1, -1)))


def whole(pattern: str) -> str:
    """Anchor `pattern` so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def padded(pattern: str) -> str:
    """Extend `pattern` to allow leading and trailing spaces and control characters."""
    return f"{PAD}*+(?:{pattern}){PAD}*+"


def trim_padding(text: Column) -> Column:
    """Strip spaces and control characters, such as a carriage return, from both ends."""
    return F.btrim(text, F.lit(_PADDING_CHARACTERS))


def parse_strict_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an unpadded, optionally signed ASCII integer that fits in `data_type`."""
    return F.when(text.rlike(whole(INTEGER)), text.try_cast(data_type))


def parse_decimal_comma_float(text: Column) -> Column:
    """Parse an optionally padded float with a point or comma as the decimal separator."""
    normalised = F.replace(text, F.lit(","), F.lit("."))
    return F.when(
        normalised.rlike(whole(padded(DECIMAL))), normalised.try_cast("float")
    )


def words(text: Column) -> Column:
    """Extract lowercased words in any script. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
