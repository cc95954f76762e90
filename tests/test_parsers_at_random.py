"""Fuzz the parsers with randomly corrupted text and compare with pure-Python references."""

import csv
import datetime
import json
import math
import re
from random import Random

from isotherm.cleaning import energy, policies, temperature
from isotherm.schemas import POLICY_RECORDS
from tests.support import assert_same_rows

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INTEGER = re.compile(r"[+-]?\d+", re.ASCII)
TRIM_CHARS = "".join(map(chr, range(33)))


def corrupted(text: str, tokens: list[str], count: int = 4000) -> list[str]:
    rng, variants = Random(0), set()
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(variant))
            variant = (
                variant[:pos]
                + rng.choice(tokens)
                + variant[pos + rng.choice([0, 0, 1, 3]) :]
            )
        variants.add(variant)
    return sorted(variants)


def reading(line: str) -> tuple | None:
    fields = [field.strip(TRIM_CHARS) for field in line.split(",")]
    if (
        line.startswith("Region")
        or len(fields) < 8
        or not DECIMAL_PATTERN.fullmatch(fields[7])
    ):
        return None
    if not all(re.fullmatch("[0-9]+", field) for field in fields[4:7]):
        return None
    month, day, year = map(int, fields[4:7])
    try:
        date = datetime.date(year, month, day)
    except (ValueError, OverflowError):
        return None
    is_valid = 1900 <= year <= 2100 and 0 <= float(fields[7]) < math.inf
    return (*fields[:4], date, float(fields[7])) if is_valid else None


def test_temperature_parser_matches_reference(spark):
    tokens = [*",, \t\r\x00\x7f0013.-+eé", "", "NaN", "Region"]
    lines = corrupted("Asia,Ul,,New Ost,2,29,2020,51.5", tokens)
    parsed = temperature.readings(spark.createDataFrame(zip(lines), "line string"))
    assert_same_rows(parsed, filter(None, map(reading, lines)))


def number(value: object, pattern: re.Pattern) -> float | None:
    if isinstance(value, str):
        return float(value) if pattern.fullmatch(value.strip()) else None
    return float(value) if isinstance(value, int | float) else None


def figures(text: str) -> tuple | None:
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(
        fossil := doc.get("fossil", {}), dict
    ):
        return None
    year = number(doc.get("year"), INTEGER)
    year = int(year) if year is not None and -(2**31) - 1 < year < 2**31 else None
    return (
        text,
        number(fossil.get("gas_m3"), DECIMAL_PATTERN),
        number(fossil.get("oil_m3"), DECIMAL_PATTERN),
        year,
    )


def test_energy_json_parser_matches_reference(spark):
    tokens = [
        *' 0019.-+e",}]f',
        "",
        "e9",
        "true",
        "null",
        "[]",
        ',"year":"7"',
        "\\u0031",
        "\\t",
    ]
    docs = corrupted(
        '{"year":2020,"fossil":{"gas_m3":"12.5","oil_m3":107.25}}', tokens, 12_000
    )
    parsed = energy.usable(
        energy.flatten(spark.createDataFrame(zip(docs), "doc string"))
    )
    expected = list(filter(None, map(figures, docs)))
    assert len(expected) > 1000
    assert_same_rows(parsed.select("doc", "gas_m3", "oil_m3", "year"), expected)


def policy(record: str) -> tuple | None:
    try:
        (fields,) = csv.reader([record], delimiter=";", strict=True)
        index, text, year, region, policy_type, sector, _, country = fields[:8]
    except (csv.Error, ValueError):
        return None
    has_key = INTEGER.fullmatch(index) and INTEGER.fullmatch(year) and region
    return (
        (region, int(year), int(index), text, policy_type, sector, country)
        if has_key
        else None
    )


def test_policy_csv_parser_matches_reference(spark):
    records = corrupted(
        '12;"a ""b""; c";2020;Asia;Tax;"";1,5;Ul', [*';;"" \\0+é', '""', '";"', ""]
    )
    parsed = policies.parse_records(
        spark.createDataFrame(enumerate(records), POLICY_RECORDS)
    )
    valid_records = policies.get_valid_records(parsed).drop(
        "bm25_score_first", "record_id"
    )
    assert_same_rows(valid_records, filter(None, map(policy, records)))
