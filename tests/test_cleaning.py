"""Tests for the individual cleaning rules. The malformed inputs are synthetic."""

import datetime

import pytest

from isotherm import schemas
from isotherm.cleaning import energy, policies, temperature


def collect_outputs_by_input(
    spark, input_col: str, inputs, transform, output_col: str
) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], f"{input_col} string")
    return dict(transform(df).select(input_col, output_col).collect())


def test_classifies_temperature_lines_by_outcome(spark):
    expected = {
        "Regional,C,,Ost,1,1,2020,5.0": "header",
        " Region,C,,Ost,1,1,2020,5.0": "kept",
        "": "too_short",
        "R,C,,Ost,1,1,2020": "too_short",
        "R,C,,Ost,1,0,2020,5.0": "bad_date",
        "R,C,,Ost,1,1,,5.0": "bad_date",
        "R,C,,Ost,00, 0,20xx,5.0": "kept",
        "R,C,,Ost,1,1,2020,": "bad_number",
        "R,C,,Ost,1,1,2020,5f": "bad_number",
        "R,C,,Ost,1,1,2020,Infinity": "bad_number",
        "R,C,,Ost,1,1,2020,-99": "negative",
        "R,C,,Ost,1,1,2020,-0.0": "kept",
        "R,C,,Ost,1,1,2020, NaN\r": "kept",
        "R,C,,Ost,1,1,2020,6.12e1,a remark": "kept",
    }

    def add_outcome(df):
        return df.withColumn("outcome", temperature.line_outcome())

    assert (
        collect_outputs_by_input(spark, "line", expected, add_outcome, "outcome")
        == expected
    )


def test_readings_require_valid_date_and_are_trimmed(spark):
    invalid_dates = (
        "2,29,1900 2,30,2020 4,31,2020 13,1,2020 1,1,1899 1,1,2101 +1,1,2020".split()
    )
    lines = [f"R,C,,Ost,{date},5.0" for date in invalid_dates]
    lines += ["R,C,,Ost,1,1,2020,NaN", "R,C,,Ost,1,1,2020,1e999"]
    lines += ["\tR ,\x00C, ,New  Ost\xa0\n, 02,029,2000 ,-0.0\r"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    expected = ("R", "C", "", "New  Ost\xa0", datetime.date(2000, 2, 29), 0.0)
    assert temperature.readings(df).collect() == [expected]


@pytest.mark.parametrize(
    ("key", "cases"),
    [
        (
            "nuclear_twh",
            {
                "1.5": 1.5,
                '" 1e3\\n"': 1000.0,
                "true": 1.0,
                "false": 0.0,
                **dict.fromkeys(
                    ['"N/A"', '"true"', '"1f"', '"NaN"', '""', "null", "[1]", "{}"]
                ),
            },
        ),
        (
            "population",
            {
                "-12.7": -12,
                "1e3": 1000,
                '" +12 "': 12,
                "true": 1,
                "2147483647.9": 2147483647,
                **dict.fromkeys(
                    ['"12.7"', '"1e3"', "2147483648", '"2147483648"', "1e30"]
                ),
            },
        ),
        (
            "country",
            {
                '"N/A"': "N/A",
                '"5.0"': "5.0",
                "5.0": "5.0",
                "[1, 2]": "[1,2]",
                "null": None,
            },
        ),
        (
            "gas_emissions_ton",
            {
                **dict.fromkeys(
                    ["null", "0", "0.00", "-0e1", "false", '""', "[]", "{ }"], 7.0
                ),
                **dict.fromkeys(['"N/A"', '"false"', '"[]"', "[0]"]),
                '"0"': 0.0,
                "3": 3.0,
            },
        ),
    ],
)
def test_coerces_json_values_to_column_types(spark, key, cases):
    expected = {
        f'{{"{key}":{value},"gas_emmissions_ton":7}}': cases[value] for value in cases
    }
    assert (
        collect_outputs_by_input(spark, "doc", expected, energy.flatten, key)
        == expected
    )


def test_assigns_reject_reasons_to_invalid_changes(spark):
    expected = {
        None: "missing_doc",
        **dict.fromkeys(
            ["", "[]", "null", "{", "{} {}", "{},{}", "{'year':1}"], "not_an_object"
        ),
        '{"renewable":null,"fossil":1}': "bad_renewable",
        '{"fossil":"{}"}': "bad_fossil",
        "{ }": "empty_doc",
        '{"_deleted":true}': None,
        '{"fossil":1,"fossil":{}}': None,
    }
    assert (
        collect_outputs_by_input(
            spark, "doc", expected, energy.flatten_changes, "reject_reason"
        )
        == expected
    )


def test_parses_and_validates_policy_records(spark):
    reasons_by_record = {
        '+1;"a;""b""\n\\";2020;Europe;;"";" 1,5";Ul;extra': None,
        "1;x;2020;Europe;;;;": None,
        "1;x;2020;Europe;;;": "malformed",
        '1;"x"y;2020;Europe;;;;': "malformed",
        " 1;x;2020;Europe;;;;": "bad_index",
        "1;x;2020.0;Europe;;;;": "bad_year",
        '1;x;2020;"";;;;': "missing_region",
    }
    input_df = spark.createDataFrame(
        list(enumerate(reasons_by_record)), schemas.POLICY_RECORDS
    )
    parsed_df = policies.parse_records(input_df)
    assert [row.reject_reason for row in parsed_df.collect()] == list(
        reasons_by_record.values()
    )
    assert policies.get_valid_records(parsed_df).collect() == [
        ("Europe", 2020, 1, 1.5, 'a;"b"\n\\', "", "", "Ul", 0),
        ("Europe", 2020, 1, None, "x", "", "", "", 1),
    ]
