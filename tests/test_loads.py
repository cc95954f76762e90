"""Tests for load outputs, validation, overwrite protection and idempotency."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from isotherm import schemas
from isotherm.filesystem import Location, unique_name
from isotherm.lake import ENERGY, MEAN_FILES, POLICIES, Lake
from isotherm.loads import disasters, energy, policies, temperature, whole_lake
from isotherm.loads.analysis_run import run_analyses
from isotherm.loads.copies import create_lake_copy
from isotherm.loads.stored_views import (
    DETAILS,
    POLICY_REPORT,
    TEMPERATURES,
    store_views,
)
from isotherm.plans import cities, warming
from isotherm.sources.databases import Connection
from isotherm.tables import FolderTables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    stop_after,
    write_tables,
)

MEAN_HEADER = "Region,Country,Year,AverageTemperature"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, unique_name("lake"), tmp_path / "the lake's folder")


@pytest.fixture
def raw(spark, awkward) -> FolderTables:
    return FolderTables(spark, awkward)


def read_data_lines(folder: Path) -> list[str]:
    lines_per_file = [file.read_text().splitlines() for file in folder.glob("part-*")]
    assert {lines[0] for lines in lines_per_file} == {MEAN_HEADER}
    return sorted(line for lines in lines_per_file for line in lines[1:])


def get_table_type(lake: Lake, name: str) -> str:
    return lake.spark.catalog.getTable(lake.full_name(name)).tableType


def test_yearly_job_writes_unquoted_csv_and_fails_if_output_exists(spark, tmp_path):
    csv_path = tmp_path / "daily.csv"
    csv_path.write_text(
        "Region,Country,State,City,Month,Day,Year,AvgTemperature\n"
        "Asia,Ul,,Ost,1,1,2020,10\r\n Asia , Ul ,,West,2,30, 2020,21\nAsia,Ul,,Ost,1,2,2020,-99\n"
        '#1,"Ul\\,,Ost,00, 0,20xx,NaN\n,,,,1,1, ,-0.0\n'
    )
    temperature.average_by_year(spark, csv_path, tmp_path / "means")
    expected = ['#1,"Ul\\,20xx,NaN', ",,,0.0", "Asia,Ul,2020,15.5"]
    assert read_data_lines(tmp_path / "means") == expected
    with pytest.raises(AnalysisException, match="already exists"):
        temperature.average_by_year(spark, csv_path, tmp_path / "means")


@pytest.mark.parametrize(("year", "kind"), [("20xx", "EXTERNAL"), ("٣", "VIEW")])
def test_table_over_legacy_files_skips_header_in_each_file(
    spark, lake, tmp_path, year, kind
):
    means = [
        ("Region", "Country", "Year", 1.5),
        ("#", "", "+2020", 2.0),
        ("", '"', year, 1e-9),
    ]
    means_df = spark.createDataFrame(means, schemas.YEARLY_MEAN_FILES)
    temperature.write_mean_files(means_df, tmp_path / "means", legacy=True)
    assert len(list(tmp_path.glob("means/part-*"))) > 1
    assert "#,,+2020,\t2.0" in read_data_lines(tmp_path / "means")
    assert_same_rows(
        temperature.register_mean_files(lake, tmp_path / "means"),
        [("Region", "Country", None, 1.5), ("#", "", 2020, 2.0), ("", '"', None, 1e-9)],
    )
    assert (
        get_table_type(lake, MEAN_FILES) == kind
        and ("year", "int") in lake.read(MEAN_FILES).dtypes
    )


def test_snapshot_load_skips_duplicate_and_appends_newer_snapshot(spark, lake, caplog):
    def make_snapshot(watermark: int):
        docs = ['{"year":2020}', '{"year":"N/A"}', "[]"]
        rows = [(f"d{i}", "1-a", watermark, doc) for i, doc in enumerate(docs)]
        return spark.createDataFrame(rows, schemas.ENERGY_DOCS)

    caplog.set_level(logging.INFO, "isotherm")
    for watermark in (5, 5, 8):
        energy.load_snapshot(lake, make_snapshot(watermark))
    assert lake.energy.count() == 4
    assert energy.get_saved_watermark(lake.energy_table()) == 8
    assert lake.folder(ENERGY).find("year=*") == [
        "year=2020",
        "year=__HIVE_DEFAULT_PARTITION__",
    ]
    assert "'skipped': 1" in caplog.text


def test_snapshot_without_valid_documents_saves_nothing(spark, lake):
    energy.load_snapshot(
        lake, spark.createDataFrame([("a", "1-a", 5, "[]")], schemas.ENERGY_DOCS)
    )
    assert (
        lake.energy.isEmpty()
        and energy.get_saved_watermark(lake.energy_table()) is None
    )


def test_interrupted_snapshot_load_does_not_save_watermark(lake, raw, awkward):
    with stop_after(Location, "move_to"):
        energy.load_snapshot(lake, raw.read("energy_docs"))
    assert energy.get_saved_watermark(lake.energy_table()) is None
    energy.load_snapshot(lake, raw.read("energy_docs"))
    assert energy.get_saved_watermark(lake.energy_table()) == 60
    assert_matches_reference_sql(lake.energy, awkward, "energy_snapshot_load")


def test_snapshot_merge_is_idempotent(lake, raw, awkward):
    lake.energy_table().seed(raw.energy)
    for _ in range(2):
        energy.merge_snapshot(lake, raw.read("energy_docs"))
        assert_matches_reference_sql(lake.energy, awkward, "energy_lake_merge")


def test_compaction_is_idempotent(lake, raw):
    energy.compact(lake, raw.energy)
    energy.compact(lake, lake.read(energy.COMPACTED), "again")
    assert_same_rows(lake.read("again"), lake.read(energy.COMPACTED).collect())
    assert "year=2020" in lake.folder(energy.COMPACTED).find()


def test_in_place_compaction_recovers_from_crash(lake, raw, awkward):
    lake.energy_table().seed(raw.energy)
    with stop_after(Location, "touch"):
        energy.compact_in_place(lake)
    energy.compact_in_place(lake)
    expected = run_reference_sql(awkward, "energy_lake_compaction").fetchall()
    assert_same_rows(lake.energy, [row[:-1] for row in expected])


def test_import_is_idempotent_and_reports_rejected_records(
    spark, raw, awkward, tmp_path
):
    store = policies.policy_store(spark, tmp_path / "store")
    store.seed(raw.policies)
    for _ in range(2):
        rejected_df = policies.import_policies(raw.read("policy_csv"), store)
    assert_matches_reference_sql(
        store.read().drop("record_id"), awkward, "policy_csv_import"
    )
    reference_records = run_reference_sql(awkward, "parsed_policy_records").query(
        "parsed",
        "SELECT record_id, reason, record_text FROM parsed NATURAL JOIN policy_csv",
    )
    assert_same_rows(
        rejected_df, reference_records.filter("reason IS NOT NULL").fetchall()
    )


def test_export_overwrites_existing_output(spark, lake, raw, awkward, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "export"))
    store = Connection("parquet", {"path": raw.path(POLICIES)})
    for _ in range(2):
        policies.export_policies(lake, store, tmp_path / "export")
        assert_matches_reference_sql(lake.policies, awkward, "policy_store_export")
    assert get_table_type(lake, POLICIES) == "EXTERNAL"


def test_export_accepts_source_file_column_names_but_requires_all_columns(
    lake, raw, awkward, tmp_path
):
    def export(df) -> None:
        df.write.parquet(path := str(tmp_path / unique_name("store")))
        policies.export_policies(
            lake, Connection("parquet", {"path": path}), tmp_path / "export"
        )

    export(raw.policies.withColumnRenamed("policy_index", "Index"))
    with pytest.raises(AnalysisException, match="sector"):
        export(raw.policies.drop("sector"))
    assert_matches_reference_sql(lake.policies, awkward, "policy_store_export")


def test_export_does_not_overwrite_source(lake, raw, tmp_path):
    raw.policies.write.parquet(str(tmp_path / "all data" / "store"))
    store = Connection("parquet", {"path": str(tmp_path / "all data" / "store")})
    for folder in ("all data/store", "all data"):
        with pytest.raises(ValueError, match="the store itself"):
            policies.export_policies(lake, store, tmp_path / folder)
    policies.export_policies(lake, store, tmp_path / "all data" / "stor")


def test_audit_writes_rejected_records_with_raw_text(spark, raw, tmp_path):
    records_df = raw.read("policy_csv")
    audit_df = policies.audit_import(records_df, raw.policies, tmp_path / "rejects")
    expected_df = audit_df.filter("year IS NULL").join(records_df, "record_id")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")),
        expected_df.select("record_id", "outcome", "record_text").collect(),
    )


def test_copies_database_over_jdbc_as_full_refresh(spark, lake):
    # Derby runs embedded in the test JVM and does not open a port.
    url = "jdbc:derby:memory:refresh;create=true"
    for rows in ([(1, "Old"), (2, None)], [(3, " New ")]):
        for table in ("DisasterType", "Region"):
            spark.createDataFrame(rows, "ID int, Name string").write.jdbc(
                url, table, "overwrite"
            )
        source = Connection("jdbc", {"url": url})
        table_renames = {"Region": "disasterregion"}
        disasters.copy_database(lake, source, ["DisasterType", "Region"], table_renames)
        assert_same_rows(lake.read("disastertype"), rows)
        assert_same_rows(lake.read("disasterregion"), rows)
    assert get_table_type(lake, "disastertype") == "MANAGED"
    assert source.has(spark, "Region") and not source.has(spark, "Continent")


def test_copies_continent_table_when_present_in_source(spark, lake, tmp_path):
    source = FolderTables(spark, write_tables(tmp_path / "source"))
    spark.createDataFrame([(1, "Asia")], ["id", "name"]).write.parquet(
        source.path("continent")
    )
    disasters.copy_database(lake, disasters.as_source_connection(source))
    assert_same_rows(lake.read("continent"), [(1, "Asia")])


def test_rerunning_analyses_replaces_output_tables(spark, awkward):
    lake = create_lake_copy(spark, awkward)
    lake.replace("disaster_temperature_range", spark.range(3))
    assert_matches_reference_sql(
        run_analyses(lake, lake.folder(MEAN_FILES)), awkward, "lake_analysis_run"
    )
    for name in ("disaster_temperature_range", "temperature_rise_vs_disasters"):
        assert_matches_reference_sql(lake.read(name), awkward, name)


def test_interrupted_build_resumes_with_new_catalog(spark, lake, awkward):
    with stop_after(Location, "move_to"):
        whole_lake.build_lake(lake, awkward)
    reopened_lake = Lake(spark, unique_name("lake"), lake.location)
    whole_lake.build_lake(reopened_lake, awkward)
    assert_matches_reference_sql(
        whole_lake.final_reports(spark), awkward, "lake_build_and_report"
    )
    for view in ("temperature_harmonised", "disaster_details"):
        assert_matches_reference_sql(spark.table(view), awkward, view)

    reader_lake = Lake(spark, unique_name("lake"), lake.location)
    ranges_df = warming.disaster_temperature_range(spark, reader_lake)
    assert_matches_reference_sql(ranges_df, awkward, "disaster_temperature_range")
    assert reader_lake.policies.count() == len(
        run_reference_sql(awkward, "policy_csv_import")
    )

    for _ in range(2):
        store_views(reader_lake)
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(reader_lake.database)
    assert_matches_reference_sql(
        new_session.table(TEMPERATURES), awkward, "temperature_harmonised"
    )
    assert_matches_reference_sql(
        new_session.table(DETAILS), awkward, "disaster_details"
    )
    assert_same_rows(
        new_session.table(POLICY_REPORT),
        spark.table("policy_effect_on_energy").collect(),
    )


def test_sql_resolves_tables_from_previous_session(spark, lake):
    lake.replace("numbers", spark.range(3))
    lake.energy_table()
    new_session = spark.newSession()
    Lake(new_session, unique_name("lake"), lake.location).use()
    assert new_session.sql("SELECT sum(id) FROM numbers").first() == (3,)


def test_daily_analyses_run_on_lake_readings(spark, lake, raw, awkward):
    temperature.load_readings(lake, raw.read("temperature_lines"))
    daily_df = cities.temperature_daily_dedup(spark, lake)
    assert_matches_reference_sql(daily_df, awkward, "temperature_daily_dedup")


def test_registering_external_table_does_not_drop_managed_table(spark, lake, tmp_path):
    lake.replace("numbers", spark.range(3))
    with pytest.raises(ValueError, match="no external table"):
        lake.register("numbers", tmp_path, "id bigint")
    assert lake.read("numbers").count() == 3


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="no valid name"):
        Lake(spark, "a` LOCATION '/")
