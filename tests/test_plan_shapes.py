"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from isotherm.cleaning import energy, temperature
from isotherm.lake import scratch_lake
from isotherm.plans import policy_outcomes, policy_timing, views, warming
from isotherm.plans.breakdowns import policy_top_scored
from isotherm.plans.energy import energy_point_lookup
from isotherm.reports import discover_reports
from isotherm.session import changed_settings
from isotherm.tables import FolderTables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", discover_reports())
def test_report_plans_require_no_broadcast_cross_join_or_python_udf(
    spark, awkward, plan_of, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        plans.append(plan_of(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with changed_settings(spark, NO_BROADCAST_CONF):
        final_plan = plan_of(discover_reports()[name](spark, awkward))
    assert "Exchange SinglePartition" not in final_plan
    for plan in (*plans, final_plan):
        assert "Broadcast" not in plan and "Python" not in plan
        # The exempt view is defined as a cross join of disasters and subgroups.
        assert "CartesianProduct" not in plan or name == "disaster_details_fanout"
        # Only global partial aggregates (one row per task) may be shuffled to a single partition.
        assert not re.search(
            r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])", plan
        )


def test_temperature_differences_are_exploded_after_final_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(warming.temperature_rise_vs_disasters(spark, awkward))
    assert plan.count("Generate") == 3 and plan.rindex("Generate") < plan.index(
        "Exchange"
    )


def test_point_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward, plan_of
):
    lake = scratch_lake(spark)
    lake.energy_table().seed(FolderTables(spark, awkward).energy)
    plan = plan_of(energy_point_lookup(spark, lake, "Ostmark", 2015))
    assert (
        "(1 paths)" in plan
        and "year=2015" in plan
        and "EqualTo(country,Ostmark)" in plan
    )


def test_report_prunes_policy_text_column(spark, awkward, plan_of):
    assert "policy_raw" not in plan_of(views.policy_effect_on_energy(spark, awkward))


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert "3, Partial" in plan_of(policy_top_scored(spark, awkward))
    assert "TakeOrdered" in plan_of(
        policy_timing.disasters_before_after_first_50(spark, awkward)
    )


def test_raw_text_is_parsed_once_regardless_of_filters(spark, awkward, plan_of):
    tables = FolderTables(spark, awkward)
    documents = energy.usable(energy.flatten(tables.read("energy_docs"))).filter(
        "year > 2000"
    )
    assert plan_of(documents).count("parseJson") == 1
    readings = temperature.readings(tables.read("temperature_lines")).filter(
        "city = 'Ost'"
    )
    assert plan_of(readings).count("split(") == 1


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (views.fossil_vs_disasters, ["region", "year"]),
        (views.fossil_vs_disasters_fanout, ["region", "year"]),
        (views.policy_effect_on_energy, ["region", "year"]),
        (warming.policies_by_temperature, ["year", "country", "policy_type", "sector"]),
        (warming.temperature_rise_vs_disasters, ["region", "year"]),
        (policy_outcomes.policy_delay_to_lower_emissions, ["avg_delay_years"]),
        (policy_timing.policy_disaster_lag, ["avg_delay_years"]),
        (policy_timing.disasters_before_after_policy, ["country", "policy_period"]),
    ],
)
def test_reports_are_sorted_with_nulls_first(spark, awkward, report, order):
    rows = report(spark, awkward).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
