"""Check the output of each batch load and streaming job against its reference SQL."""

import pytest

from isotherm.loads import disasters, energy, policies, temperature, whole_lake
from isotherm.loads.analysis_run import lake_analysis_run
from isotherm.loads.stored_views import lake_stored_views
from isotherm.streaming import energy_appends, energy_revisions, energy_state, summaries
from isotherm.streaming.policies import policy_stream_upsert
from tests.support import assert_matches_reference_sql, write_tables

STATEMENTS = {
    temperature.temperature_result_table: "yearly_means",
    temperature.temperature_readings_clean: "readings",
    energy.energy_snapshot_load: "energy_snapshot_load",
    energy.energy_lake_merge: "energy_lake_merge",
    energy.energy_lake_compaction: "energy_lake_compaction",
    energy.energy_rejected_documents: "energy_rejected_documents",
    policies.policy_csv_import: "policy_csv_import",
    policies.policy_import_audit: "policy_import_audit",
    policies.policy_store_export: "policy_store_export",
    disasters.disaster_database_copy: "disaster_database_copy",
    whole_lake.lake_build_and_report: "lake_build_and_report",
    lake_analysis_run: "lake_analysis_run",
    lake_stored_views: "lake_stored_views",
    energy_appends.energy_changes_stream: "energy_changes_stream",
    energy_appends.energy_snapshot_then_stream: "energy_snapshot_then_stream",
    energy_state.energy_stream_upsert: "energy_current_documents",
    energy_state.energy_stream_region_totals: "energy_stream_region_totals",
    energy_revisions.energy_stream_revisions: "energy_stream_revisions",
    summaries.temperature_stream_yearly_mean: "means_by_year_text",
    summaries.temperature_stream_weekly: "temperature_stream_weekly",
    summaries.disaster_stream_counts: "disaster_stream_counts",
    policy_stream_upsert: "upserted_policies",
}
parametrize_runs = pytest.mark.parametrize(
    "run", STATEMENTS, ids=lambda func: func.__name__
)


@parametrize_runs
def test_matches_reference_sql(spark, folder, run):
    assert_matches_reference_sql(run(spark, folder), folder, STATEMENTS[run])


@parametrize_runs
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, run):
    input_dir = write_tables(tmp_path)
    assert_matches_reference_sql(run(spark, input_dir), input_dir, STATEMENTS[run])
