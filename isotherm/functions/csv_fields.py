"""Parse fields from semicolon-separated records.

A double-quoted field may contain delimiters, line breaks and doubled quotes. There is no other
escape sequence, and a quote inside an unquoted field is a literal character. Spark's CSV parser
silently repairs malformed quoting, so the grammar is defined explicitly here to detect it.
The patterns never backtrack, which keeps matching linear on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.text import whole

_QUOTED_FIELD_PREFIX = r'"(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'{_QUOTED_FIELD_PREFIX}"|(?!")(?>[^;]*)'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes; return null if the quoting is malformed."""
    terminated = F.concat(record, F.lit(";"))
    return F.when(
        terminated.rlike(whole(rf"(?:(?:{_FIELD});)++")),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD});"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside an unclosed quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return text.rlike(
        whole(rf'(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^;]*+;)*+{_QUOTED_FIELD_PREFIX}')
    )
