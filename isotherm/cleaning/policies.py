"""Parse and validate raw records from the semicolon-separated policy file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.csv_fields import split_raw_fields, unquote
from isotherm.functions.text import parse_decimal_comma_float, parse_strict_integer
from isotherm.operators.rows import evaluate_once
from isotherm.schemas import POLICY_COLUMNS

# Maps the file's column names, in default order, to the store's column names.
FILE_COLUMNS = {
    "Index": "policy_index",
    "Policy_raw": "policy_raw",
    "Year": "year",
    "IPCC_Region": "ipcc_region",
    "Policy_Type": "policy_type",
    "sector": "sector",
    "bm25_score_first": "bm25_score_first",
    "Short_name": "pays",
}
DEFAULT_HEADER = tuple(FILE_COLUMNS)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into store columns; those without a key keep their text and a `reject_reason`.

    Fields are read in default order unless a record's `positions` gives their indexes. Key fields
    are not trimmed, so a header line is rejected like any record with an invalid index. An invalid
    score only becomes null, and empty strings are preserved.
    """
    positions = F.lit(list(range(len(FILE_COLUMNS))))
    if "positions" in records.columns:
        positions = F.coalesce("positions", positions)
    values = {
        column: unquote(F.get("_fields", positions[index]))
        for index, column in enumerate(FILE_COLUMNS.values())
    }
    values["policy_index"] = parse_strict_integer(values["policy_index"], "bigint")
    values["year"] = parse_strict_integer(values["year"])
    values["bm25_score_first"] = parse_decimal_comma_float(values["bm25_score_first"])
    reason = (
        F.when(F.get("_fields", F.array_max(positions)).isNull(), "malformed")
        .when(F.isnull("policy_index"), "bad_index")
        .when(F.isnull("year"), "bad_year")
        .when(F.col("ipcc_region") == "", "missing_region")
    )
    return (
        evaluate_once(records, "_fields", split_raw_fields(F.col("record_text")))
        .withColumns(values)
        .select(
            "record_id", "record_text", *POLICY_COLUMNS, reason.alias("reject_reason")
        )
        .withColumn(
            "record_text", F.when(F.isnotnull("reject_reason"), F.col("record_text"))
        )
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the store columns and `record_id` of records with a complete key."""
    return parsed.filter(F.isnull("reject_reason")).select(*POLICY_COLUMNS, "record_id")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and reject reason."""
    return parsed.filter(F.isnotnull("reject_reason")).select(
        "record_id", F.col("reject_reason").alias("reason"), "record_text"
    )
