"""Parse raw lines of daily city temperatures, in degrees Fahrenheit.

The line format is `Region,Country,State,City,Month,Day,Year,AvgTemperature`. Fields are unquoted and
may be padded, and extra fields are ignored. The source uses -99 for missing values, and all
negative temperatures are dropped along with that sentinel.

There are two validation levels. Yearly means accept any line whose date fields are populated.
Daily analyses use readings, which require a valid calendar date and a finite temperature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numeric import is_finite
from isotherm.functions.text import DECIMAL, PAD, padded, parse_strict_integer, whole
from isotherm.operators.rows import evaluate_once
from isotherm.schemas import FIRST_YEAR, LAST_YEAR

HEADER_PREFIX = "Region"
FIELDS = ["region", "country", "state", "city", "month", "day", "year", "temperature"]

# Line prefix patterns for each validation check, from least to most strict.
_LOCATION_PATTERN = r"\A(?:[^,]*+,){4}"
_EIGHT_FIELDS_PATTERN = r"\A(?:[^,]*+,){7}"
_DATE_PRESENT_PATTERN = _LOCATION_PATTERN + r"(?:(?!0,)[^,]++,){3}"
_NUMERIC_TEMPERATURE_PATTERN = (
    _DATE_PRESENT_PATTERN + padded(f"{DECIMAL}|NaN") + r"(?:,|\z)"
)
_READING_PATTERN = (
    _LOCATION_PATTERN + f"(?:{padded('[0-9]++')},){{3}}" + padded(DECIMAL) + r"(?:,|\z)"
)
# Fast path: nearly every line passes all of these checks and needs no trimming.
_CLEAN_LINE_PATTERN = whole(
    f"(?!{PAD})[^,]*(?<!{PAD})," * 4 + r"0*[1-9]\d*," * 3 + r"\d+\.\d+"
)
_FIELD_PADDING = f"(?<![^,]){PAD}++|(?<!{PAD}){PAD}++(?![^,])"


def _split(line: Column) -> Column:
    return F.split(line, ",", len(FIELDS) + 1)


def _field(name: str, data_type: str = "string") -> Column:
    return F.expr(
        f"try_cast(get(_fields, {FIELDS.index(name)}) AS {data_type}) AS {name}"
    )


def _with_fields(lines: DataFrame, pattern: str) -> DataFrame:
    """Drop the headers and add the trimmed `_fields`, null unless the line matches `pattern`."""
    line = F.col("line")
    trimmed = F.regexp_replace(line, _FIELD_PADDING, "")
    cleaned = F.when(line.rlike(_CLEAN_LINE_PATTERN), line).when(
        line.rlike(pattern), trimmed
    )
    data_lines = lines.filter(~line.startswith(HEADER_PREFIX))
    return evaluate_once(data_lines, "_fields", _split(cleaned))


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the region, country, year string and temperature of lines valid for yearly means."""
    return (
        _with_fields(lines, _NUMERIC_TEMPERATURE_PATTERN)
        .select(
            *map(_field, ("region", "country", "year")), _field("temperature", "double")
        )
        .filter(F.col("temperature") >= 0)
    )


def yearly_means(lines: DataFrame) -> DataFrame:
    """Compute the mean temperature and valid line count per region, country and year string.

    A single NaN propagates to the mean, indicating that a sensor failed that year.
    """
    return (
        parse_valid_lines(lines)
        .groupBy("region", "country", "year")
        .agg(
            F.avg("temperature").alias("avgtemperature"),
            F.count("*").alias("line_count"),
        )
    )


def with_integer_year(means: DataFrame) -> DataFrame:
    """Return yearly means for analysis, with `year` parsed as an integer (null if invalid)."""
    year = parse_strict_integer(F.col("year")).alias("year")
    return means.select("region", "country", year, "avgtemperature")


def line_outcome() -> Column:
    """Return the reason a row's `line` is excluded from the yearly means, or "kept"."""
    line = F.col("line")
    temperature = F.get(_split(line), FIELDS.index("temperature")).try_cast("double")
    return (
        F.when(line.startswith(HEADER_PREFIX), "header")
        .when(line.rlike(_CLEAN_LINE_PATTERN), "kept")
        .when(
            line.rlike(_NUMERIC_TEMPERATURE_PATTERN),
            F.when(temperature < 0, "negative").otherwise("kept"),
        )
        .when(~line.rlike(_EIGHT_FIELDS_PATTERN), "too_short")
        .when(~line.rlike(_DATE_PRESENT_PATTERN), "bad_date")
        .otherwise("bad_number")
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    # `make_date` raises on invalid dates in ANSI mode, so validate its inputs first.
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    in_range = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12) & (day >= 1)
    in_month = (day <= 28) | (day <= days_in_month)
    return F.when(in_range, F.when(in_month, F.make_date(year, month, day)))


def readings(lines: DataFrame) -> DataFrame:
    """Return one typed row per line with a valid date and a finite, non-negative temperature.

    The `line_id` column is preserved if present.
    """
    date_parts = ["year", "month", "day"]
    numbers = F.struct(
        *(_field(part, "int") for part in date_parts), _field("temperature", "double")
    )
    date = _try_make_date(*(F.col(f"_numbers.{part}") for part in date_parts))
    temperature = F.col("_numbers.temperature")
    return (
        evaluate_once(_with_fields(lines, _READING_PATTERN), "_numbers", numbers)
        .filter(date.isNotNull() & (temperature >= 0) & is_finite(temperature))
        .select(
            *(["line_id"] if "line_id" in lines.columns else []),
            *map(_field, ("region", "country", "state", "city")),
            date.alias("reading_date"),
            F.abs(temperature).alias("temperature"),
        )
    )
