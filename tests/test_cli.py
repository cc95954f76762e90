"""End-to-end CLI tests, from input files to console output and written tables."""

import json
import re
from pathlib import Path

import pytest

from isotherm.cli import main
from isotherm.filesystem import unique_name
from isotherm.reports import discover_reports
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)

DAILY_CSV = "Region,Country\nAsia,Ul,,Ost,1,6,2020,10\nAsia,Ul,,Ost,1,6,2020,21\n"


@pytest.fixture
def run(spark, tmp_path):
    lake_args = ["--database", unique_name("lake"), "--location", tmp_path / "lake"]
    yield lambda *args: main([str(arg) for arg in (*lake_args, *args)])
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def result(spark, run, tmp_path):
    def run_and_read_output(*args):
        folder = tmp_path / unique_name("result")
        run(*args, "--save", folder)
        return spark.read.parquet(str(folder))

    return run_and_read_output


def write_file(path: Path, text: str) -> Path:
    path.write_text(text)
    return path


def test_report_discovery_includes_analyses_and_excludes_helpers():
    names = set(discover_reports())
    assert {
        "fossil_vs_disasters",
        "temperature_heat_waves",
        "policy_fixed_effect",
    } <= names
    assert not {"register_views", "open_tables", "_daily", "yearly_emissions"} & names


def test_every_report_is_listed_and_documented(run, capsys):
    run("reports")
    listed = [line.partition(":")[0] for line in capsys.readouterr().out.splitlines()]
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert (
        listed
        == sorted(discover_reports())
        == sorted(re.findall(r"^### (\w+)", docs, re.MULTILINE))
    )


def test_temperature_commands(run, result, tmp_path):
    csv_path = write_file(tmp_path / "daily.csv", DAILY_CSV)
    run("yearly-mean", csv_path, tmp_path / "means")
    assert_same_rows(
        result("register-means", tmp_path / "means"), [("Asia", "Ul", 2020, 15.5)]
    )
    run("load-temperatures", csv_path)
    assert_same_rows(
        result("report", "temperature_daily_dedup").select("temperature"), [(21.0,)]
    )


def test_energy_commands_with_bulk_export(run, result, tmp_path, capsys):
    entry = {"id": "a", "value": {"rev": "1-a"}, "doc": {"country": "Ul", "year": 2001}}
    export_path = write_file(tmp_path / "export.json", json.dumps({"rows": [entry]}))
    changes = [
        {"seq": seq, "doc_id": "a", "rev": "2-b", "doc": doc}
        for seq, doc in [(5, "{}"), (8, json.dumps(entry["doc"])), (9, "[]")]
    ]
    feed_path = write_file(tmp_path / "feed.json", "\n".join(map(json.dumps, changes)))
    lookup_args = (
        "report",
        "energy_point_lookup",
        "--set",
        "country=Ul",
        "--set",
        "year=2001",
    )

    run("load-snapshot", export_path, "--export-at", "7-token")
    run("follow-changes", feed_path, "--format", "json", "--once")
    assert result(*lookup_args).count() == 2
    run("compact-energy")
    run("merge-snapshot", export_path, "--export-at", 7)
    assert result(*lookup_args).count() == 1
    run("quarantine", export_path, feed_path, "--export-at", 7, "--format", "json")
    for table, expected_text in [
        ("energy_compacted", "copies"),
        ("energy_quarantine", "not_an_object"),
    ]:
        run("preview", table)
        assert expected_text in capsys.readouterr().out


def test_policy_commands(run, result, tmp_path):
    csv_path = write_file(
        tmp_path / "policy.csv", '1;"Two\nlines";2020;Europe;Target;;1,5;Ul\nx;y\n'
    )
    store_path = tmp_path / "store"
    assert_same_rows(
        result("import-policies", csv_path, store_path).select("reason"),
        [("malformed",)],
    )
    audit_df = result("audit-policies", csv_path, store_path, tmp_path / "rejects")
    assert_same_rows(audit_df.select("outcome"), [("updated",), ("malformed",)])
    run(
        "export-policies",
        "parquet",
        tmp_path / "export",
        "--option",
        f"path={store_path}",
    )
    assert_same_rows(
        result("report", "policy_top_scored").select("policy_raw"), [("Two\nlines",)]
    )


def test_built_lake_is_queryable_with_sql(run, result, awkward):
    run("build-lake", awkward)
    sql_df = result(
        "sql", "SELECT * FROM disaster_details WHERE EXISTS (SELECT 1 FROM country)"
    )
    assert_matches_reference_sql(sql_df, awkward, "disaster_details")
    run("store-views")
    view_df = result("sql", "SELECT * FROM vw_disaster_details")
    assert_matches_reference_sql(view_df, awkward, "disaster_details")
    run("report", "disaster_rollup", "--save-table", "by_decade")
    assert_matches_reference_sql(
        result("sql", "SELECT * FROM by_decade"), awkward, "disaster_rollup"
    )


def test_stream_with_once_flag_writes_plain_parquet_table(
    spark, run, awkward, tmp_path, monkeypatch
):
    monkeypatch.setenv("RAW_TABLES", awkward)
    run("copy-database", "parquet", "--option", "path=$RAW_TABLES/{table}.parquet")
    run(
        "follow-disasters", f"{awkward}/disaster.parquet", tmp_path / "counts", "--once"
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts")).drop("period")
    assert_matches_reference_sql(counts_df, awkward, "disaster_stream_counts")


def test_exports_policy_store_written_by_stream(run, result, tmp_path):
    records = [
        {
            "record_id": version,
            "record_text": f"1;Version {version};2020;Europe;Target;;1;Ul",
        }
        for version in (2, 1)
    ]
    records_path = write_file(
        tmp_path / "records.json", "\n".join(map(json.dumps, records))
    )
    store_path = tmp_path / "store"
    run(
        "follow-policies",
        records_path,
        store_path,
        tmp_path / "rejects",
        "--format",
        "json",
        "--once",
    )
    run(
        "export-policies",
        "parquet",
        tmp_path / "export",
        "--option",
        f"path={store_path}",
    )
    assert_same_rows(
        result("report", "policy_top_scored").select("policy_raw"), [("Version 2",)]
    )


@pytest.mark.parametrize("command", ["follow-yearly-means", "follow-weeks"])
def test_streams_from_text_files(spark, run, tmp_path, command):
    csv_path = write_file(tmp_path / "daily.csv", DAILY_CSV)
    run(command, csv_path, tmp_path / "table", "--format", "text", "--once")
    assert 15.5 in tuple(spark.read.parquet(str(tmp_path / "table")).first())


@pytest.mark.parametrize(
    ("command", "inputs", "condition", "statement"),
    [
        (
            "follow-documents",
            ["docs", "changes"],
            "NOT is_deleted",
            "energy_current_documents",
        ),
        (
            "follow-totals",
            ["docs", "changes"],
            "row_count > 0",
            "energy_stream_region_totals",
        ),
        ("follow-revisions", ["changes"], "is_listed", "energy_stream_revisions"),
    ],
)
def test_energy_streams(
    spark, run, awkward, tmp_path, command, inputs, condition, statement
):
    run(
        command,
        *(f"{awkward}/energy_{name}.parquet" for name in inputs),
        tmp_path / "t",
        "--once",
    )
    output_df = spark.read.parquet(str(tmp_path / "t"))
    assert output_df.filter(condition).count() == len(
        run_reference_sql(awkward, statement)
    )
