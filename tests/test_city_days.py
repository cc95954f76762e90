"""Tests for shuffle volume and edge cases in the per-city daily temperature reports."""

from datetime import date, timedelta

import pytest

from isotherm.plans import cities
from isotherm.session import changed_settings
from tests.support import assert_same_rows, write_tables

REPORTS = [
    cities.temperature_rolling_mean,
    cities.temperature_heat_waves,
    cities.temperature_reporting_gaps,
]
parametrize_reports = pytest.mark.parametrize(
    "report", REPORTS, ids=lambda report: report.__name__
)

OST_CITY_KEY = ("Ul", "", "Ost")
EMPTY_CITY_KEY = ("", "", "")
# Synthetic invalid lines. None of them parses to a valid reading.
INVALID_LINES = [
    None,
    "",
    "Region,Country,State,City,Month,Day,Year,AvgTemperature",
    "R,Ul,,Ost,1,3,2000",
    "R,Ul,,Ost,1,3,2000,-99",
    "R,Ul,,Ost,1,3,2000,NaN",
    "R,Ul,,Ost,2,30,2000,99.0",
    "R,Ul,,Ost,,,,99.0",
]


def line(day: date, temperature: float, city_key: tuple = OST_CITY_KEY) -> str:
    return f"R,{','.join(city_key)},{day.month},{day.day},{day.year},{temperature}"


def date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(num_days)]


def write_with_invalid_lines(folder, lines: list[str]) -> str:
    """Write raw tables containing `INVALID_LINES` and `lines`, all with the same ID."""
    return write_tables(
        folder, temperature_lines=[(0, None, text) for text in INVALID_LINES + lines]
    )


def count_rows_per_shuffle(spark, report, folder: str) -> list[int]:
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = report(spark, folder)
        result_df.collect()
    counts = []
    node = result_df._jdf.queryExecution().executedPlan()
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        node = node.children().head()
    return counts


@parametrize_reports
@pytest.mark.parametrize("versions", [1, 20])
def test_shuffles_one_row_per_city_month_regardless_of_input_size(
    spark, tmp_path, report, versions
):
    days = date_range(date(2000, 1, 1), 366)
    lines = [line(day, 50 + version) for version in range(versions) for day in days]
    assert count_rows_per_shuffle(
        spark, report, write_with_invalid_lines(tmp_path, lines)
    ) == [12, 12]


@parametrize_reports
def test_windows_use_configured_shuffle_partitions(spark, awkward, report):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert report(spark, awkward).rdd.getNumPartitions() == 5


def test_rolling_mean_spans_30_calendar_days_across_months_and_years(spark, tmp_path):
    lines = [
        line(date(2000, 3, 1), 30),
        line(date(2000, 2, 29), 20),
        line(date(2000, 1, 31), 70),
        line(date(2000, 1, 30), -0.0),
        *(line(date(2000, 1, 1), temperature) for temperature in (40, 40, 70)),
        line(date(1999, 12, 31), 10),
        line(date(1900, 1, 1), 5, EMPTY_CITY_KEY),
        line(date(2100, 12, 31), 7, EMPTY_CITY_KEY),
    ]
    assert_same_rows(
        cities.temperature_rolling_mean(
            spark, write_with_invalid_lines(tmp_path, lines)
        ),
        [
            (*OST_CITY_KEY, date(1999, 12, 31), 10.0, 1, 10.0),
            (*OST_CITY_KEY, date(2000, 1, 1), 50.0, 2, 30.0),
            (*OST_CITY_KEY, date(2000, 1, 30), 0.0, 2, 25.0),
            (*OST_CITY_KEY, date(2000, 1, 31), 70.0, 2, 35.0),
            (*OST_CITY_KEY, date(2000, 2, 29), 20.0, 2, 45.0),
            (*OST_CITY_KEY, date(2000, 3, 1), 30.0, 2, 25.0),
            (*EMPTY_CITY_KEY, date(1900, 1, 1), 5.0, 1, 5.0),
            (*EMPTY_CITY_KEY, date(2100, 12, 31), 7.0, 1, 7.0),
        ],
    )


def test_heat_wave_spans_month_boundary_but_ends_at_missing_day(spark, tmp_path):
    cool_days = date_range(date(1999, 1, 1), 90)
    hot_days = [
        *date_range(date(1999, 12, 30), 4),
        *date_range(date(2000, 1, 4), 2),
        *date_range(date(2000, 2, 28), 3),
    ]
    lines = [
        *(line(day, 80) for day in hot_days * 2),
        *(line(date(2000, 1, 1), temperature) for temperature in (85, 10)),
        *(line(day, 50) for day in cool_days),
        *(line(day, 0, EMPTY_CITY_KEY) for day in cool_days),
        *(line(day, 1, EMPTY_CITY_KEY) for day in date_range(date(1900, 2, 27), 3)),
    ]
    assert_same_rows(
        cities.temperature_heat_waves(spark, write_with_invalid_lines(tmp_path, lines)),
        [
            (*OST_CITY_KEY, date(1999, 12, 30), date(2000, 1, 2), 4, 50.0, 85.0),
            (*OST_CITY_KEY, date(2000, 2, 28), date(2000, 3, 1), 3, 50.0, 80.0),
            (*EMPTY_CITY_KEY, date(1900, 2, 27), date(1900, 3, 1), 3, 0.0, 1.0),
        ],
    )


def test_detects_gaps_between_readings_but_not_at_end_of_short_months(spark, tmp_path):
    days = [date(2000, 1, 2), *date_range(date(2000, 1, 4), 130), date(2001, 2, 15)]
    lines = [
        *(line(day, 0) for day in reversed(days * 2)),
        line(date(1900, 1, 1), 5, EMPTY_CITY_KEY),
        line(date(2100, 12, 31), 7, EMPTY_CITY_KEY),
        line(date(2000, 1, 3), 9, ("Ul", "Ost", "")),
    ]
    assert_same_rows(
        cities.temperature_reporting_gaps(
            spark, write_with_invalid_lines(tmp_path, lines)
        ),
        [
            (*OST_CITY_KEY, date(2000, 1, 3), date(2000, 1, 3), 1),
            (*OST_CITY_KEY, date(2000, 5, 13), date(2001, 2, 14), 278),
            (*EMPTY_CITY_KEY, date(1900, 1, 2), date(2100, 12, 30), 73412),
        ],
    )
