"""Tests for streaming jobs with incremental input, out-of-order data and restarts."""

import itertools
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from isotherm import schemas
from isotherm.filesystem import Location, ManagedFolder
from isotherm.lake import ENERGY, scratch_lake
from isotherm.loads.energy import load_snapshot
from isotherm.loads.policies import export_policies, policy_store
from isotherm.sinks.keyed import KeyedTable
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.databases import Connection
from isotherm.sources.landing import read_file_stream
from isotherm.streaming import summaries
from isotherm.streaming.energy_appends import append_changes
from isotherm.streaming.energy_revisions import LargeRevisions
from isotherm.streaming.energy_state import CurrentDocuments, RegionTotals
from isotherm.streaming.policies import upsert_policies
from isotherm.tables import FolderTables
from isotherm.workspace import get_shared_folder
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    stop_after,
)


class LandingFolder:
    """A streaming source directory that tests write to one file at a time."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self._folder = parent_dir / "landing"
        self._table = table
        self._folder.mkdir()
        self._numbers = itertools.count()
        self.stream = read_file_stream(
            spark, self._folder, schemas.SCHEMAS_BY_TABLE[table], files_per_batch=1
        )

    def drop(self, rows) -> None:
        staging_path = self._folder / "_unfinished"
        pq.write_table(
            arrow_table(schemas.SCHEMAS_BY_TABLE[self._table], rows), staging_path
        )
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def deliver_with_a_stop(
        self, source_dir: str, job_factory, injected_failure
    ) -> None:
        """Stream a table in random order as three files, interrupting the second file's run."""
        rows = pq.read_table(f"{source_dir}/{self._table}.parquet").to_pylist()
        Random(0).shuffle(rows)
        self.drop(rows[0::3])
        job_factory().catch_up()
        self.drop(rows[1::3])
        with injected_failure:
            job_factory().catch_up()
        self.drop(rows[2::3])
        job_factory().catch_up()


@pytest.fixture
def feed(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path, "energy_changes")


@pytest.fixture
def snapshot(spark, awkward):
    return FolderTables(spark, awkward).read("energy_docs")


def change(seq: int, doc_id: str, coal: object = 0, emissions: float = 1) -> tuple:
    fossil = f'{{"coal_ton":{coal},"gas_m3":0,"oil_m3":0}}'
    doc = f'{{"region":"Asia","year":2020,"fossil":{fossil},"gas_emissions_ton":{emissions}}}'
    return seq, doc_id, "1-a", None, doc


@pytest.mark.parametrize("step", [(Location, "move_to"), (ManagedFolder, "remove")])
def test_changes_are_appended_exactly_once(spark, awkward, feed, step):
    lake = scratch_lake(spark)
    feed.deliver_with_a_stop(
        awkward,
        lambda: append_changes(lake, feed.stream, keep_copies=True),
        stop_after(*step),
    )
    assert_matches_reference_sql(lake.energy, awkward, "energy_changes_stream")


def test_stream_resumes_from_snapshot(spark, awkward, feed, snapshot):
    lake = scratch_lake(spark)

    def bootstrap_job():
        load_snapshot(lake, snapshot)
        return append_changes(lake, feed.stream)

    feed.deliver_with_a_stop(awkward, bootstrap_job, stop_after(Location, "move_to"))
    assert_matches_reference_sql(
        lake.read(ENERGY), awkward, "energy_snapshot_then_stream"
    )


def test_deduplicates_within_one_run_regardless_of_arrival_order(spark, feed):
    lake = scratch_lake(spark)
    query = append_changes(lake, feed.stream).start(poll_seconds=0.1)
    try:
        for batch_seqs in ([3, 3], [], [8, 9], [1], [8], [9, 10]):
            feed.drop([change(seq, "a") for seq in batch_seqs])
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.seq for row in lake.read(ENERGY).collect()) == [1, 3, 8, 9, 10]
    assert len(lake.energy_table().journal.find("stream/receipts/*")) == 1


def test_running_stream_waits_for_changes_and_counts_skipped_documents(spark, feed):
    lake = scratch_lake(spark)
    query = append_changes(lake, feed.stream).start(poll_seconds=0.2)
    try:
        query.processAllAvailable()
        assert query.isActive and lake.energy.isEmpty()
        feed.drop(
            [change(1, "a"), (2, "b", "1-a", None, "[]"), (3, "c", "1-a", None, "{}")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.energy.count() == 1
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert [batch.observedMetrics["documents"] for batch in batches] == [(1, 2)]


def test_current_documents_are_order_independent(
    spark, awkward, feed, snapshot, tmp_path
):
    def create_job():
        documents = CurrentDocuments(spark, tmp_path / "documents")
        documents.table.fold_every = 2
        return documents.follow(snapshot, feed.stream)

    feed.deliver_with_a_stop(awkward, create_job, stop_after(KeyedTable, "upsert"))
    current_df = CurrentDocuments(spark, tmp_path / "documents").read()
    assert_matches_reference_sql(current_df, awkward, "energy_current_documents")


def test_seeded_table_does_not_skip_changes_given_newer_snapshot(spark, feed, tmp_path):
    documents = CurrentDocuments(spark, tmp_path / "documents")
    for seq in (10, 30):
        snapshot_df = spark.createDataFrame(
            [("a", "1-a", seq, "{}")], schemas.ENERGY_DOCS
        )
        documents.follow(snapshot_df, feed.stream).catch_up()
        feed.drop([change(20, "a")])
    assert_same_rows(documents.read().select("doc_id", "seq"), [("a", 20)])


@pytest.mark.parametrize("step", [(PartitionedTable, "merge"), (KeyedTable, "upsert")])
def test_region_totals_recover_after_failure(
    spark, awkward, feed, snapshot, tmp_path, step
):
    feed.deliver_with_a_stop(
        awkward,
        lambda: RegionTotals(spark, tmp_path / "totals").follow(snapshot, feed.stream),
        stop_after(*step),
    )
    totals_df = RegionTotals(spark, tmp_path / "totals").read()
    assert_matches_reference_sql(totals_df, awkward, "energy_stream_region_totals")


def test_corrections_fully_retract_old_values_from_totals(
    spark, feed, snapshot, tmp_path
):
    totals = RegionTotals(spark, tmp_path / "totals")
    totals.shares.fold_every = 2

    def apply_changes(*changes) -> list:
        feed.drop(changes)
        totals.follow(snapshot.limit(0), feed.stream).catch_up()
        return totals.read().collect()

    initial_changes = (
        change(1, "a", 0.125),
        change(2, "b", "1e30"),
        change(3, "c", '"1e999"'),
    )
    assert apply_changes(*initial_changes) == [("Asia", 2020, 3, math.inf, None)]
    assert apply_changes(change(4, "b", 2), change(5, "c", -1)) == [
        ("Asia", 2020, 3, 1.125, None)
    ]
    assert (
        apply_changes(
            *((seq, doc_id, "2-b", True, None) for seq, doc_id in enumerate("abc", 6))
        )
        == []
    )


def test_revisions_are_order_independent(spark, awkward, feed, tmp_path):
    feed.deliver_with_a_stop(
        awkward,
        lambda: LargeRevisions(spark, tmp_path / "revisions").follow(feed.stream),
        stop_after(KeyedTable, "upsert"),
    )
    revisions_df = LargeRevisions(spark, tmp_path / "revisions").read()
    assert_matches_reference_sql(revisions_df, awkward, "energy_stream_revisions")


def test_late_version_retracts_revision_without_leaking_scratch_data(
    spark, feed, tmp_path
):
    revisions = LargeRevisions(spark, tmp_path / "revisions")
    scratch_before = get_shared_folder(spark).find()
    feed.drop([change(1, "a", emissions=100), change(3, "a", emissions=108)])
    revisions.follow(feed.stream).catch_up()
    assert revisions.read().collect() == [(3, "a", None, 2020, 1, 100, 108)]
    feed.drop([change(2, "a", emissions=104)])
    revisions.follow(feed.stream).catch_up()
    assert revisions.read().collect() == []
    assert get_shared_folder(spark).find() == scratch_before


@pytest.mark.parametrize(
    ("summarise", "statement"),
    [
        (summaries.yearly_means, "means_by_year_text"),
        (summaries.weekly_temperatures, "temperature_stream_weekly"),
    ],
)
def test_temperature_summaries_include_late_data(
    spark, awkward, tmp_path, summarise, statement
):
    landing = LandingFolder(spark, tmp_path, "temperature_lines")
    summary = summarise(landing.stream, tmp_path / "summary")
    landing.deliver_with_a_stop(
        awkward, lambda: summary.job, stop_after(PartitionedTable, "merge")
    )
    parquet_df = spark.newSession().read.parquet(str(tmp_path / "summary"))
    assert_matches_reference_sql(
        parquet_df.drop(summaries.PERIOD_COLUMN), awkward, statement
    )


def test_disaster_counts_keep_null_groups_across_batches(spark, awkward, tmp_path):
    landing = LandingFolder(spark, tmp_path, "disaster")
    lookups = FolderTables(spark, awkward)
    counts = summaries.disaster_counts(landing.stream, lookups, tmp_path / "counts")
    landing.deliver_with_a_stop(
        awkward, lambda: counts.job, stop_after(Location, "move_to")
    )
    assert_matches_reference_sql(counts.read(), awkward, "disaster_stream_counts")


def test_policy_upserts_are_order_independent(spark, awkward, tmp_path):
    landing = LandingFolder(spark, tmp_path, "policy_csv")
    store = policy_store(spark, tmp_path / "store")
    store.seed(FolderTables(spark, awkward).policies)
    landing.deliver_with_a_stop(
        awkward,
        lambda: upsert_policies(landing.stream, store, tmp_path / "rejects"),
        stop_after(KeyedTable, "upsert"),
    )
    assert_matches_reference_sql(store.read(), awkward, "upserted_policies")
    expected_rejects = run_reference_sql(awkward, "parsed_policy_records").filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("record_id", "reason"),
        expected_rejects.select("record_id", "reason").fetchall(),
    )


@pytest.mark.parametrize("fold_share", [0, 1000], ids=["folded", "combined"])
def test_each_batch_is_immediately_visible_to_all_readers(
    spark, tmp_path, monkeypatch, fold_share
):
    monkeypatch.setattr("isotherm.sinks.keyed.FOLD_SHARE", fold_share)
    lake = scratch_lake(spark)
    landing = LandingFolder(spark, tmp_path, "policy_csv")
    store_path = tmp_path / "the store"
    reader_session = spark.newSession()
    policy_store(spark, store_path).publish(lake, "current_policies")
    store = policy_store(spark, store_path)
    store.fold_every = 2
    for batch in range(1, 4):
        lines = [f"{index};Batch {batch};2020;Europe;;;;" for index in (0, batch)]
        landing.drop(enumerate(lines, 2 * batch))
        upsert_policies(landing.stream, store, tmp_path / "rejects").catch_up()
        export_policies(
            lake, Connection("parquet", {"path": store_path}), tmp_path / "export"
        )
        expected = [(index, f"Batch {index or batch}") for index in range(batch + 1)]
        for df in (
            reader_session.table(lake.full_name("current_policies")),
            lake.policies,
        ):
            assert_same_rows(df.select("policy_index", "policy_raw"), expected)
