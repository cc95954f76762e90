"""Test analyses that have no exact reference SQL, using brute-force results and error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from isotherm.loads.energy import energy_table_preview
from isotherm.plans import audits, breakdowns, cities, warming
from tests.brute_force import naive_sigma_clip, edit_distance
from tests.support import assert_same_rows, query, run_reference_sql, write_tables


def test_reconciliation_finds_closest_canonical_name(spark, folder):
    countries = query(folder, "FROM country WHERE name IS NOT NULL").fetchall()
    used_names = {
        name
        for name, _ in run_reference_sql(folder, "country_name_uses")
        .distinct()
        .fetchall()
        if name
    }

    def find_closest_match(name: str) -> tuple:
        candidates = []
        for country_id, canonical_name in countries:
            a = name.strip(" ").lower()
            b = canonical_name.strip(" ").lower()
            if 3 * (distance := edit_distance(a, b)) <= max(len(a), len(b)):
                candidates.append((distance, country_id, canonical_name))
        distance, country_id, canonical_name = min(
            candidates, default=(None, None, None)
        )
        return name, country_id, canonical_name, distance

    expected = map(find_closest_match, used_names - {name for _, name in countries})
    assert_same_rows(audits.country_name_reconciliation(spark, folder), expected)


def test_outlier_clipping_matches_naive_implementation(spark, folder):
    groups = defaultdict(list)
    for _, _, *city_key, date, temperature in run_reference_sql(
        folder, "readings"
    ).fetchall():
        groups[*city_key, date.month].append(temperature)
    expected = [(*key, *naive_sigma_clip(values)) for key, values in groups.items()]
    assert_same_rows(cities.temperature_outlier_clipping(spark, folder), expected)


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    readings = run_reference_sql(folder, "readings").df()
    groups = dict(
        list(readings.groupby(["country", readings.reading_date.dt.year]).temperature)
    )
    result = cities.temperature_quantiles_approx(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [
            (country, int(year), len(values))
            for (country, year), values in groups.items()
        ],
    )
    for country, year, count, *quantiles in result:
        values = groups[country, year]
        assert (
            values.min() <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values.max()
        )
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert np.sum(values < quantile) <= (probability + 0.01) * count + 1
            assert np.sum(values <= quantile) >= (probability - 0.01) * count - 1


def test_approx_coverage_is_within_five_percent(spark, folder):
    exact_counts = run_reference_sql(folder, "readings").query(
        "readings",
        """SELECT region, year(reading_date) AS year, count(*),
             count(DISTINCT (country, state, city)),
             count(DISTINCT (country, state, city, reading_date))
           FROM readings GROUP BY region, ROLLUP (year)""",
    )
    expected = {row[:3]: row[3:] for row in exact_counts.fetchall()}
    result = cities.temperature_coverage_approx(spark, folder).collect()
    assert_same_rows([row[:3] for row in result], expected)
    for row in result:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=0.05, abs=2)


def assert_frequent_names(spark, folder: str) -> None:
    events = run_reference_sql(folder, "named_disasters").filter(
        "has_type AND eventname <> ''"
    )
    counts = Counter(events.select("disaster_type", "eventname").fetchall())
    totals = Counter(event_type for event_type, _ in counts.elements())
    result = breakdowns.frequent_event_names(spark, folder).collect()
    frequent_keys = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in result}
    for event_type, name, estimate, total in result:
        assert total == totals[event_type]
        assert (
            abs(estimate - counts[event_type, name])
            <= 0.005 * total
            <= counts[event_type, name]
        )


def test_frequent_names_are_all_reported(spark, folder):
    assert_frequent_names(spark, folder)


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    events = [
        {
            "disasterid": i,
            "disastertypeid": 1,
            "eventname": f"n{i}" if i % 100 else "Ada",
        }
        for i in range(60_000)
    ]
    assert_frequent_names(
        spark, write_tables(tmp_path, disaster=events, disastertype=[(1, None)])
    )


def test_temperature_rise_first_50_matches_head_of_full_report(spark, folder):
    def count_rounded_rows(rows) -> Counter:
        return Counter(
            (*row[:2], str(row[2] and round(row[2], 7)), *row[3:]) for row in rows
        )

    all_rows = run_reference_sql(folder, "temperature_rise_vs_disasters").order(
        "region, year NULLS FIRST"
    )
    all_rows, head = (
        all_rows.fetchall(),
        warming.temperature_rise_first_50(spark, folder).collect(),
    )
    assert [row[:2] for row in head] == [row[:2] for row in all_rows[:50]]
    assert count_rounded_rows(head) <= count_rounded_rows(all_rows)


def test_preview_returns_ten_rows_from_table(spark, folder):
    preview_rows = Counter(map(tuple, energy_table_preview(spark, folder).collect()))
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(query(folder, "FROM energy_consumptions").fetchall())


@pytest.mark.parametrize(
    "analysis",
    [
        audits.country_name_reconciliation,
        breakdowns.frequent_event_names,
        cities.temperature_coverage_approx,
        cities.temperature_outlier_clipping,
        cities.temperature_quantiles_approx,
        energy_table_preview,
        warming.temperature_rise_first_50,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, analysis):
    assert analysis(spark, write_tables(tmp_path)).collect() == []
