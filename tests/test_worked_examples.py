"""Tests for analyses using small inputs with hand-calculated expected results."""

import json

from isotherm.plans.audits import disaster_duplicate_entries
from isotherm.plans.cities import city_degree_days, temperature_record_balance
from isotherm.plans.documents import energy_snapshot_drift
from isotherm.plans.energy import emissions_decomposition
from isotherm.plans.impacts import disaster_loss_return_periods, policy_hazard_response
from tests.support import assert_same_rows, write_tables


def make_january_lines(*readings: tuple[int, int, float]) -> list[tuple]:
    return [
        (0, "f", f"R,Ul,,Ost,1,{day},{year},{temp_f}") for year, day, temp_f in readings
    ]


def test_degree_days_count_each_daily_mean_once(spark, tmp_path):
    lines = make_january_lines(
        (2000, 1, 50), (2000, 1, 60), (2000, 2, 68), (2000, 3, 65)
    )
    result = city_degree_days(spark, write_tables(tmp_path, temperature_lines=lines))
    assert_same_rows(result, [("Ul", "", "Ost", 2000, 3, 10.0, 3.0)])


def test_record_high_or_low_must_beat_all_previous_years(spark, tmp_path):
    lines = make_january_lines(
        (2000, 1, 50), (2001, 1, 52), (2002, 1, 52), (2003, 1, 49)
    )
    assert_same_rows(
        temperature_record_balance(
            spark, write_tables(tmp_path, temperature_lines=lines)
        ),
        [
            ("Ul", 2001, 1, 1, 0, 1 / 2),
            ("Ul", 2002, 1, 0, 0, 1 / 3),
            ("Ul", 2003, 1, 0, 1, 1 / 4),
        ],
    )


def test_emissions_decomposition_weights_factors_by_log_ratio(spark, tmp_path):
    # Population doubles, fuel use per capita quadruples and emissions intensity halves.
    reports = [
        ("Ul", None, None, None, None, coal, 0, 0, None, emissions, population, year)
        for year, population, coal, emissions in [
            (2000, 10, 10, 100),
            (2001, 20, 80, 400),
        ]
    ]
    result = emissions_decomposition(
        spark, write_tables(tmp_path, energy_consumptions=reports)
    )
    assert_same_rows(result, [("Ul", 2001, 300.0, 150.0, 300.0, -150.0)])


def test_snapshot_drift_counts_new_unchanged_and_revised_reports(spark, tmp_path):
    def make_reports(**tons: float) -> list[dict]:
        return [
            {"country": name, "year": 2000, "gas_emissions_ton": tons[name]}
            for name in tons
        ]

    snapshot_docs = make_reports(New=1, Same=5, Higher=9, Withdrawn=None)
    input_dir = write_tables(
        tmp_path,
        energy_consumptions=make_reports(Same=5, Higher=2, Withdrawn=4, Absent=8),
        energy_docs=[
            (doc["country"], "1-a", 1, json.dumps(doc)) for doc in snapshot_docs
        ],
    )
    assert_same_rows(energy_snapshot_drift(spark, input_dir), [(2000, 1, 1, 2, 7.0)])


def test_entries_are_duplicates_only_in_the_same_year_and_country(spark, tmp_path):
    entries = [(2000, 1, "Ada"), (2001, 1, "Ada"), (2000, 2, "Ada"), (2000, 1, " ADA ")]
    events = [
        {"disasterid": i, "year": year, "countryid": country_id, "eventname": name}
        for i, (year, country_id, name) in enumerate(entries + [(2000, 1, " ")] * 2)
    ]
    result = disaster_duplicate_entries(spark, write_tables(tmp_path, disaster=events))
    assert_same_rows(result, [(2000, 1, None, None, "ada", 2, 0, 3)])


def test_tied_losses_share_return_period_over_full_year_range(spark, tmp_path):
    losses = [
        (2000, 60.9),
        (2000, 40.9),
        (2001, 100.0),
        (2002, 400.0),
        (2005, -1.0),
        (2009, None),
    ]
    input_dir = write_tables(
        tmp_path,
        country=[(1, "Ul")],
        disastertype=[(1, "Flood")],
        disaster=[(i, year, 1, None, None, 1) for i, (year, _) in enumerate(losses)],
        disaster_impact=[
            (i, None, None, damage) for i, (_, damage) in enumerate(losses)
        ],
    )
    assert_same_rows(
        disaster_loss_return_periods(spark, input_dir).drop("country", "disaster_type"),
        [
            (2000, 100.0, 3, 5 / 3, 120.0),
            (2001, 100.0, 3, 5 / 3, 120.0),
            (2002, 400.0, 1, 5.0, 120.0),
        ],
    )


def test_policy_matches_hazard_names_as_literal_whole_words(spark, tmp_path):
    texts = [
        "On SLIDE (WET).",
        "Landslide (wet)",
        "slide wet",
        "slide (wet)s",
        "See 9.1",
    ]
    events = [(1994, 99), (1995, 7), (1999, 7), (2003, None)]
    input_dir = write_tables(
        tmp_path,
        climate_policies=[
            ("R", 2000, i, 0, text, "", "", "Ul") for i, text in enumerate(texts)
        ],
        country=[(1, "Ul")],
        disastertype=[(1, "Slide (wet)"), (2, "9.1"), (3, "")],
        disaster=[(i, year, 1, None, None, 1) for i, (year, _) in enumerate(events)],
        disaster_impact=[(i, deaths) for i, (_, deaths) in enumerate(events)],
    )
    assert_same_rows(
        policy_hazard_response(spark, input_dir).drop(
            "ipcc_region", "year", "policy_type", "pays"
        ),
        [(0, "Slide (wet)", 3, 1.0, 1, 5), (4, "9.1", 0, None, None, None)],
    )
