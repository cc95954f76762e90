"""Test the models against brute-force reference implementations and held-out data."""

import itertools
import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from isotherm.models import emissions, policy_text, similarity
from isotherm.models.counterfactual import policy_counterfactual_emissions
from isotherm.models.disaster_forecast import disaster_count_forecast
from isotherm.models.disaster_rates import disaster_temperature_sensitivity
from isotherm.models.disaster_severity import disaster_severity_analysis
from isotherm.models.policy_effects import policy_fixed_effect
from isotherm.models.temperature import temperature_monthly_forecast, warming_trend
from isotherm.schemas import CITY_KEY, FOSSIL_SOURCES, LOW_CARBON_SOURCES, POLICY_KEY
from isotherm.tables import FolderTables, FrameTables
from tests.brute_force import pairwise_distances
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    query,
    run_reference_sql,
    write_tables,
)


def readings(folder) -> pd.DataFrame:
    pdf = run_reference_sql(folder, "readings").df()
    return pdf.assign(year=pdf.reading_date.dt.year, month=pdf.reading_date.dt.month)


def expected_energy_mixes(folder) -> pd.DataFrame:
    energy = query(folder, "FROM energy_consumptions").df()
    means = energy.groupby("country").mean(numeric_only=True)
    source_groups = [
        means[sources].fillna(0) for sources in (LOW_CARBON_SOURCES, FOSSIL_SOURCES)
    ]
    shares = [
        pdf.div(pdf.sum(axis=1), axis=0)[pdf.sum(axis=1) > 0] for pdf in source_groups
    ]
    return pd.concat(shares, axis=1, join="inner")


def within_cluster_sum_of_squares(points: pd.DataFrame, labels) -> float:
    return float(
        ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )


def assert_clusters_converged(
    result: pd.DataFrame, points: pd.DataFrame, k: int
) -> None:
    assert sorted(result.index) == sorted(points.index)
    result = result.loc[points.index]
    assert set(result.cluster) == set(range(min(k, len(points.drop_duplicates()))))
    distances = pairwise_distances(points, points.groupby(result.cluster).mean())
    assigned_dist = distances[np.arange(len(points)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_dist, atol=1e-9)
    assert (distances.min(axis=1) < assigned_dist - 1e-12).sum() <= math.ceil(
        len(points) / 100
    )


@pytest.mark.parametrize("model", [warming_trend, disaster_severity_analysis])
def test_model_matches_reference_sql(spark, folder, model):
    assert_matches_reference_sql(model(spark, folder), folder, model.__name__)


@pytest.mark.parametrize(
    "model",
    [
        warming_trend,
        temperature_monthly_forecast,
        disaster_count_forecast,
        disaster_severity_analysis,
        disaster_temperature_sensitivity,
        emissions.emissions_model,
        policy_counterfactual_emissions,
        policy_fixed_effect,
        policy_text.policy_text_themes,
        policy_text.policy_type_classifier,
        similarity.city_climate_clusters,
        similarity.energy_mix_clusters,
        similarity.energy_peer_countries,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert model(spark, write_tables(tmp_path)).collect() == []


def test_energy_peers_are_exact_nearest_neighbours(spark, folder):
    points = expected_energy_mixes(folder)
    distances = pd.DataFrame(
        pairwise_distances(points, points), points.index, points.index
    )
    peers = similarity.energy_peer_countries(spark, folder).collect()
    expected = [
        (country, position, distance)
        for country in points.index
        for position, distance in enumerate(
            sorted(distances[country].drop(country))[:5], 1
        )
    ]
    assert_same_rows(
        [(row.country, row.position, row.distance) for row in peers], expected
    )
    assert len(
        {(row.country, row.peer) for row in peers if row.peer != row.country}
    ) == len(peers)
    assert all(
        abs(distances[row.country][row.peer] - row.distance) < 1e-9 for row in peers
    )


def test_energy_mix_clusters_converge_with_low_inertia(spark, folder):
    points = expected_energy_mixes(folder)
    result = (
        similarity.energy_mix_clusters(spark, folder).toPandas().set_index("country")
    )
    assert_clusters_converged(result, points, 5)
    assert within_cluster_sum_of_squares(
        points, result.cluster
    ) <= 0.6 * within_cluster_sum_of_squares(points, np.zeros(len(points)))


def test_climate_clusters_beat_temperature_quantile_baseline(spark, sample):
    points = readings(sample).pivot_table("temperature", CITY_KEY, "month").dropna()
    result = (
        similarity.city_climate_clusters(spark, sample).toPandas().set_index(CITY_KEY)
    )
    assert_clusters_converged(result, points, 6)
    sorted_points = points.loc[points.mean(axis=1).sort_values().index]
    bin_sizes = [len(indices) for indices in np.array_split(np.arange(len(points)), 6)]
    assert within_cluster_sum_of_squares(
        points, result.cluster
    ) <= within_cluster_sum_of_squares(sorted_points, np.repeat(range(6), bin_sizes))


def test_monthly_forecast_is_competitive_with_historical_mean(spark, folder):
    pdf = readings(folder)
    is_holdout = pdf.year == pdf.groupby(CITY_KEY).year.transform("max")
    baseline = (
        pdf[~is_holdout]
        .groupby([*CITY_KEY, "month"])
        .temperature.mean()
        .rename("usual")
    )
    actual = (
        pdf[is_holdout]
        .groupby([*CITY_KEY, "year", "month"], as_index=False)
        .temperature.mean()
    )
    expected = actual.join(baseline, [*CITY_KEY, "month"], how="inner")

    result = temperature_monthly_forecast(spark, folder).collect()
    assert_same_rows([row[:-1] for row in result], expected.to_numpy()[:, :-1])
    error = math.dist(*zip(*[(row.actual_mean, row.predicted_mean) for row in result]))
    assert error <= 1.05 * math.dist(expected.temperature, expected.usual)


def test_monthly_forecast_extrapolates_trend_without_holdout_leakage(spark, tmp_path):
    lines = [f"R,C,,Ost,1,1,{year},{(year - 1900) / 10}" for year in range(1900, 2100)]
    lines.append("R,C,,Ost,1,1,2100,999")
    folder = write_tables(
        tmp_path, temperature_lines=[(0, "f", line) for line in lines]
    )
    (row,) = temperature_monthly_forecast(spark, folder).collect()
    assert (row.actual_mean, row.predicted_mean) == (999, pytest.approx(20, abs=0.2))


def test_disaster_forecast_beats_country_mean_baseline(spark, sample):
    events = (
        run_reference_sql(sample, "named_disasters")
        .df()
        .dropna(subset=["country", "year"])
    )
    events = events[events.year.between(1900, 2100)]
    cutoff = int(events.year.max()) - 4
    baseline = events[events.year < cutoff].groupby("country").size() / (
        cutoff - events.year.min()
    )
    counts = events.groupby(["country", "year"]).size()
    expected = [
        (country, year, int(counts.get((country, year), 0)))
        for country in baseline.index
        for year in range(cutoff, cutoff + 5)
    ]

    result = disaster_count_forecast(spark, sample).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert min(row.predicted_count for row in result) >= 0
    error = sum((row.actual_count - row.predicted_count) ** 2 for row in result)
    assert error <= 0.8 * sum(
        (row.actual_count - baseline[row.country]) ** 2 for row in result
    )


def test_disaster_forecast_excludes_test_years_from_training(spark, tmp_path):
    years = [*range(1990, 2020), *[2024] * 50, 1850, None]
    events = [
        {"disasterid": i, "year": year, "countryid": 1} for i, year in enumerate(years)
    ]
    folder = write_tables(tmp_path, disaster=events, country=[(1, "Ul")])
    expected = [
        ("Ul", year, 50 if year == 2024 else 0, 1.0) for year in range(2020, 2025)
    ]
    assert_same_rows(disaster_count_forecast(spark, folder), expected)


def test_disaster_forecast_is_robust_to_outlier_year(spark, tmp_path):
    years = [*range(1990, 2025)] * 10 + [2019] * 1000
    events = [
        {"disasterid": i, "year": year, "countryid": 1} for i, year in enumerate(years)
    ]
    folder = write_tables(tmp_path, disaster=events, country=[(1, "Ul")])
    forecasts = disaster_count_forecast(spark, folder).collect()
    assert [row.predicted_count for row in forecasts] == pytest.approx([10] * 5, abs=2)


def test_rate_ratio_maximises_poisson_likelihood(spark, folder):
    panel = run_reference_sql(folder, "listed_country_temperatures").df()
    panel["t"] = panel.temperature - panel.groupby("country").temperature.transform(
        "mean"
    )
    events = (
        run_reference_sql(folder, "named_disasters")
        .df()
        .merge(panel, on=["country", "year"])
    )

    def fit_rate_ratio(group: pd.DataFrame) -> float:
        low, high = -3.0, 3.0
        for _ in range(60):
            mid = (low + high) / 2
            relative_rate = np.exp(mid * panel.t)
            share = relative_rate / relative_rate.groupby(panel.country).transform(
                "sum"
            )
            fitted = share * panel.country.map(group.country.value_counts())
            is_too_low = (fitted * panel.t).sum() < group.t.sum()
            low, high = (mid, high) if is_too_low else (low, mid)
        return math.exp(low) if abs(low) < 2.9 else None

    subgroups = events.groupby("disaster_subgroup")
    expected = [(name, len(group), fit_rate_ratio(group)) for name, group in subgroups]
    assert_same_rows(disaster_temperature_sensitivity(spark, folder), expected)


def test_rate_ratio_is_null_without_finite_mle(spark, tmp_path):
    lines = [
        "R,Ul,,Ost,1,1,2000,50",
        "R,Ul,,Ost,1,1,2001,50.25",
        "R,Flat,,Ost,1,1,2000,50",
    ]
    events = [
        (2000, 1, 1),
        *[(2001, 1, 1)] * 10,
        (2001, 1, 2),
        (2000, 1, 3),
        (2000, 2, 4),
    ]
    folder = write_tables(
        tmp_path,
        temperature_lines=[(0, "f", line) for line in lines],
        country=[(1, "Ul"), (2, "Flat")],
        disastersubgroup=enumerate(
            ["Never", "Steep", "Warmest", "Coldest", "One year"]
        ),
        disaster=[
            (i, year, country_id, None, subgroup_id)
            for i, (year, country_id, subgroup_id) in enumerate(events)
        ],
    )
    assert_same_rows(
        disaster_temperature_sensitivity(spark, folder),
        [
            ("Steep", 11, 1e4),
            ("Warmest", 1, None),
            ("Coldest", 1, None),
            ("One year", 1, None),
        ],
    )


def test_severity_counts_all_disasters_by_country_policy_period(spark, tmp_path):
    lines = [f"R,Ul,,Ost,1,1,{year},{temp}" for year, temp in [(2000, 50), (2001, 52)]]
    events = [(2000, 1, 9), (2001, 1, 39), (2001, 1, -1), (2002, 1, 5), (2000, 2, 0)]
    folder = write_tables(
        tmp_path,
        temperature_lines=[(0, "f", line) for line in lines],
        country=[(1, "Ul"), (2, "Idle")],
        disastertype=[(1, "Flood")],
        climate_policies=[{"pays": "Ul", "year": 2002}],
        disaster=[
            (i, year, country_id, None, None, 1)
            for i, (year, country_id, _) in enumerate(events)
        ],
        disaster_impact=[(i, deaths) for i, (*_, deaths) in enumerate(events)],
    )
    assert_same_rows(
        disaster_severity_analysis(spark, folder)
        .where("figure = 'deaths'")
        .drop("figure"),
        [
            ("Flood", "before", 3, 2, 24.0, 19.0, 2, 2.0),
            ("Flood", "after", 1, 1, 5.0, 5.0, 0, None),
            ("Flood", "no policy", 1, 1, 0.0, 0.0, 0, None),
        ],
    )


def dummy_regression_effects(folder) -> list[tuple]:
    panel = (
        run_reference_sql(folder, "yearly_emissions").filter("emissions_ton > 0").df()
    )
    dummies = pd.get_dummies(panel[["country", "year"]].astype(str)).to_numpy(float)
    effects = []
    for policy_type, policies in (
        query(folder, "FROM climate_policies").df().groupby("policy_type")
    ):
        treated = (
            panel.year >= panel.country.map(policies.groupby("pays").year.min())
        ).to_numpy(float)
        design = np.column_stack([treated, dummies])
        coefficients, _, rank, _ = np.linalg.lstsq(design, np.log(panel.emissions_ton))
        effect = (
            float(coefficients[0]) if rank > np.linalg.matrix_rank(dummies) else None
        )
        effects.append((policy_type, len(panel), int(treated.sum()), effect))
    return [effect for effect in effects if effect[0]]


def test_fixed_effects_match_dummy_variable_regression(spark, folder):
    result = policy_fixed_effect(spark, folder)
    assert_same_rows(result, dummy_regression_effects(folder))


def test_fixed_effect_is_null_when_treatment_is_collinear(spark, tmp_path):
    year_ranges = {
        "A": range(2000, 2004),
        "B": range(2001, 2006),
        "Apart": range(1950, 1953),
    }
    start_years = {
        "Everywhere at once": {"A": 2002, "B": 2002},
        "From the start": {"A": 1990},
        "Without a control": {"Apart": 1951},
        "Nowhere": {"Unknown": 2000, None: 2000},
        "Staggered": {"A": 2002, "B": 2003},
    }
    folder = write_tables(
        tmp_path,
        energy_consumptions=[
            {
                "country": country,
                "year": year,
                "gas_emissions_ton": 1 + year * ord(country[0]) % 7,
            }
            for country, years in year_ranges.items()
            for year in years
        ],
        climate_policies=[
            {"policy_type": policy_type, "pays": country, "year": year}
            for policy_type, countries in start_years.items()
            for country, year in countries.items()
        ],
    )
    result = policy_fixed_effect(spark, folder).collect()
    assert_same_rows(result, dummy_regression_effects(folder))
    assert [row.policy_type for row in result if row.effect is not None] == [
        "Staggered"
    ]


def test_fixed_effect_scales_to_thousands_of_years(spark, tmp_path):
    start_years = {"A": 1000, "B": 3000, "C": 9999}
    records = [
        (
            country,
            year,
            math.exp(math.sin(year) + offset - 0.25 * (year >= start_years[country])),
        )
        for offset, country in enumerate(start_years)
        for year in range(100 * offset, 5000)
    ]
    folder = write_tables(
        tmp_path,
        energy_consumptions=[
            {"country": country, "year": year, "gas_emissions_ton": tons}
            for country, year, tons in records
        ],
        climate_policies=[
            {"policy_type": "Tax", "pays": country, "year": start_years[country]}
            for country in start_years
        ],
    )
    assert_same_rows(policy_fixed_effect(spark, folder), [("Tax", 14_700, 6000, -0.25)])


def test_counterfactual_supports_years_before_1900(spark, tmp_path):
    records = [
        ("Acted", 1850, 10),
        ("Acted", 1851, 12),
        ("Peer", 1850, 1),
        ("Peer", 1851, 2),
    ]
    folder = write_tables(
        tmp_path,
        energy_consumptions=[
            {"country": country, "year": year, "gas_emissions_ton": tons}
            for country, year, tons in records
        ],
        climate_policies=[{"pays": "Acted", "year": 1851}],
    )
    expected = [("Acted", 1851, 1851, 1, 12.0, 20.0, 8.0)]
    assert_same_rows(policy_counterfactual_emissions(spark, folder), expected)


def test_counterfactual_follows_control_group_trend(spark, tmp_path):
    series = {
        ("Acted", "Europe/Asia"): [10, 12, 9, 8],
        ("Alone", "Oceania"): [5, 5],
        ("Early", "Europe"): [7],
        ("Elsewhere", "Asia"): [1, 32],
        **{
            (f"Peer {scale}", "Europe"): [scale, 2 * scale, 4 * scale]
            for scale in (1, 2, 3)
        },
    }
    policies = [("Acted", 2001), ("Acted", 2002), ("Alone", 2001), ("Early", 1990)]
    folder = write_tables(
        tmp_path,
        energy_consumptions=[
            {
                "country": country,
                "region": region,
                "year": year,
                "gas_emissions_ton": tons,
            }
            for (country, region), values in series.items()
            for year, tons in enumerate(values, 2000)
        ]
        * 2,
        climate_policies=[
            {"pays": country, "year": year} for country, year in policies
        ],
    )
    assert_same_rows(
        policy_counterfactual_emissions(spark, folder),
        [
            ("Acted", 2001, 2001, 3, 12.0, 20.0, 8.0),
            ("Acted", 2002, 2001, 3, 9.0, 40.0, 31.0),
            ("Acted", 2003, 2001, 0, 8.0, None, None),
            ("Alone", 2001, 2001, 4, 5.0, 20.0, 15.0),
            ("Early", 2000, 1990, 0, 7.0, None, None),
        ],
    )


def test_emissions_model_is_accurate_on_held_out_years(spark, sample):
    result = emissions.emissions_model(spark, sample).toPandas()
    test_pdf = result[(result.role == "test") & (result.gas_emissions_ton > 0)]
    assert (
        (test_pdf.predicted_ton / test_pdf.gas_emissions_ton - 1).abs() <= 0.1
    ).mean() > 0.8


def test_rows_with_complete_fuel_data_get_valid_predictions(spark, awkward):
    result = emissions.emissions_model(spark, awkward).collect()
    expected = query(
        awkward,
        """SELECT country, year, coal_ton, gas_m3, oil_m3, gas_emissions_ton,
             if(gas_emissions_ton IS NULL, 'missing', if(year % 5 = 0, 'test', 'train'))
           FROM energy_consumptions WHERE coal_ton + gas_m3 + oil_m3 IS NOT NULL""",
    )
    assert_same_rows([row[:-1] for row in result], expected.fetchall())
    assert all(0 <= row.predicted_ton < math.inf for row in result)


def test_emission_factors_are_robust_to_outliers(spark):
    fuels = np.random.default_rng(0).lognormal(10, 2, (200, 3))
    reported = (
        fuels @ [2.0, 0.5, 3.0] * ([1000] * 10 + [0.001] * 10 + [math.nan] + [1] * 179)
    )
    rows = np.column_stack([fuels, reported]).tolist() + [[math.inf, 1.0, 1.0, 1.0]]
    train_df = spark.createDataFrame(rows, [*FOSSIL_SOURCES, "gas_emissions_ton"])
    np.testing.assert_allclose(
        emissions.fit_emission_factors(train_df), [2.0, 0.5, 3.0], rtol=0.01
    )


def test_classifier_beats_majority_class_without_label_leakage(spark, sample):
    policies = FolderTables(spark, sample).policies
    result = policy_text.policy_type_classifier(spark, sample)
    test_pdf = result.join(policies, POLICY_KEY).where("role = 'test'").toPandas()
    baseline_accuracy = test_pdf.policy_type.value_counts(normalize=True).max()
    assert (
        test_pdf.predicted_type == test_pdf.policy_type
    ).mean() >= baseline_accuracy + 0.3

    masked_label = F.expr(
        "if(year % 5 = 0 AND policy_type != '', 'Hidden', policy_type)"
    )
    masked_tables = FrameTables(
        climate_policies=policies.withColumn("policy_type", masked_label)
    )
    assert_same_rows(
        policy_text.policy_type_classifier(spark, masked_tables), result.collect()
    )


def test_classifier_handles_null_and_empty_text(spark, awkward):
    result = policy_text.policy_type_classifier(spark, awkward).toPandas()
    assert len(result) == len(query(awkward, "FROM climate_policies"))
    assert set(result.role) == {"train", "test", "unlabelled"}
    assert set(result.predicted_type) <= {"Target", "Subsidy", "target", "Research"}
    assert result.confidence.between(0, 1).all()


def test_classifier_supports_thousands_of_classes(spark, tmp_path):
    labels = [
        "".join(letters) for letters in itertools.product("abcdefghijklm", repeat=3)
    ][:2000]
    policies = [
        (
            "Europe",
            year,
            index,
            None,
            f"Concerns {label}." if index % 50 == 0 else label,
            label,
        )
        for index, label in enumerate(labels)
        for year in (2000, 2001, 2002)
    ]
    folder = write_tables(tmp_path, climate_policies=policies)
    test_rows = (
        policy_text.policy_type_classifier(spark, folder)
        .where("role = 'test'")
        .collect()
    )
    assert [row.predicted_type for row in sorted(test_rows)] == labels


def test_themes_capture_topics_and_ignore_frequent_boilerplate(spark, tmp_path):
    rng = Random(0)
    topics = [
        "boilers",
        "cement kilns",
        "dairy herds",
        "ferries",
        "peat bogs",
        "wind parks",
    ]
    boilerplate = [
        ", with a review every three years",
        " (see annex B)",
        "; small operators are exempt",
    ]
    prefixes = {"Tax": "Levies charges on", "Grant": "Pays money to upgrade"}
    samples = [(rng.choice(topics), rng.choice(list(prefixes))) for _ in range(600)]
    policies = [
        {
            "policy_type": policy_type,
            "sector": (
                "Industry"
                if topic == "cement kilns"
                else rng.choice(["Energy", "Land"])
            ),
            "policy_raw": f"{prefixes[policy_type]} {topic} in {''.join(rng.choices('aeklmnor', k=3))}"
            f"{''.join(rng.sample(boilerplate, 2))}.",
        }
        for topic, policy_type in samples
    ]
    folder = write_tables(tmp_path, climate_policies=policies)
    themes = policy_text.policy_text_themes(spark, folder)
    expected = Counter(topic for topic, _ in samples)
    assert_same_rows(themes.select("theme", "policy_count"), expected.items())


def test_themes_are_aggregated_by_year_across_policy_types(spark, tmp_path):
    prefixes = {"Tax": "Levies charges on", "Grant": "Pays money for"}
    topics = [
        ("coastal dykes", 2000, 3),
        ("forest fires", 2000, 1),
        ("forest fires", 2001, 3),
    ]
    policies = [
        {"year": year, "policy_type": policy_type, "policy_raw": f"{prefix} {topic}."}
        for policy_type, prefix in prefixes.items()
        for topic, year, count in [*topics, ("it", 2001, 1)]
        for _ in range(count)
    ]
    folder = write_tables(tmp_path, climate_policies=policies)
    assert_same_rows(
        policy_text.policy_text_themes(spark, folder),
        [
            ("coastal dykes", 2000, 6, 0.75),
            ("forest fires", 2000, 2, 0.25),
            ("forest fires", 2001, 6, 0.75),
            (None, 2001, 2, 0.25),
        ],
    )
