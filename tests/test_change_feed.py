"""Tests for the change feed poller, with HTTP responses stubbed from a file."""

import io
import json
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest

from isotherm.cli import main
from isotherm.lake import ENERGY, scratch_lake
from isotherm.loads.energy import load_snapshot, get_saved_position
from isotherm.schemas import ENERGY_DOCS
from isotherm.sources.change_feed import LiveFeed, Store
from isotherm.streaming.energy_appends import append_changes
from tests.support import stop_after


def parse_position(position: int | str) -> int:
    return int(str(position).removesuffix("-token"))


class FileStore(Store):
    """Fake store whose `url` points to a JSON file listing change feed positions."""

    def request(self, path: str, **params: object) -> dict:
        positions = json.loads(Path(self.options["url"]).read_text())
        if not path:
            return {"update_seq": positions[-1]}
        since = params["since"]
        page = [
            seq for seq in positions if parse_position(seq) > parse_position(since)
        ][: params["limit"]]
        change = {
            "id": "a",
            "changes": [{"rev": "1-a"}],
            "doc": {"country": "Côte", "year": 2020},
        }
        return {
            "results": [{"seq": seq, **change} for seq in page],
            "last_seq": [since, *page][-1],
        }


def as_token(number: int) -> str:
    return f"{number}-token"


@contextmanager
def noted_pauses() -> Iterator[Mock]:
    """Mock `time.sleep` in this thread only, so Spark's background threads still sleep."""
    mock_sleep = Mock()
    real_sleep = time.sleep
    test_thread_id = threading.get_ident()

    def dispatch_sleep(seconds: float) -> None:
        (mock_sleep if threading.get_ident() == test_thread_id else real_sleep)(seconds)

    with patch("time.sleep", dispatch_sleep):
        yield mock_sleep


def make_file_store(folder: Path, positions, **options) -> FileStore:
    (folder / "positions.json").write_text(json.dumps(list(positions)))
    return FileStore({"url": str(folder / "positions.json"), **options})


@pytest.mark.parametrize("position", [int, as_token], ids=["numbers", "tokens"])
def test_ingests_changes_exactly_once_across_restarts(spark, tmp_path, position):
    lake = scratch_lake(spark)
    seqs = [10**9 + i**2 for i in range(25)]

    def ingest_changes(num_changes: int) -> None:
        store = make_file_store(
            tmp_path, map(position, seqs[:num_changes]), page_size=10, connections=2
        )
        poller = LiveFeed(spark, store, tmp_path / "landed")
        append_changes(lake, poller.changes(9), keep_copies=True).fed_by(
            poller
        ).catch_up()

    for num_changes in (14, 25):
        with stop_after(LiveFeed, "_last_position"):
            ingest_changes(num_changes)
        ingest_changes(num_changes)
        rows = sorted(lake.read(ENERGY).select("seq", "country").collect())
        assert rows == [(seq, "Côte") for seq in seqs[:num_changes]]


def test_catch_up_processes_entire_backlog_in_bounded_batches(spark, tmp_path):
    store = make_file_store(
        tmp_path, map(as_token, range(1, 1801)), pages_per_landing=3
    )
    lake = scratch_lake(spark)
    poller = LiveFeed(spark, store, tmp_path / "landed")
    query = (
        append_changes(lake, poller.changes(), keep_copies=True)
        .fed_by(poller)
        .catch_up()
    )
    assert sorted(batch.numInputRows for batch in query.recentProgress) == [
        300,
        500,
        500,
        500,
    ]
    assert lake.read(ENERGY).select("seq").distinct().count() == 1800


@pytest.mark.parametrize("position", [int, as_token], ids=["numbers", "tokens"])
def test_processes_large_backlog_in_few_batches(spark, tmp_path, position):
    store = make_file_store(
        tmp_path, map(position, range(1, 641)), page_size=10, connections=2
    )
    lake = scratch_lake(spark)
    poller = LiveFeed(spark, store, tmp_path / "landed")
    query = (
        append_changes(lake, poller.changes(8), keep_copies=True)
        .fed_by(poller)
        .catch_up()
    )
    assert [batch.numInputRows for batch in query.recentProgress] == [320, 320]
    assert sorted(row.seq for row in lake.read(ENERGY).collect()) == list(range(1, 641))


def test_limits_rows_per_file_for_large_backlog(spark, tmp_path):
    store = make_file_store(
        tmp_path, range(1, 641), page_size=10, connections=1, pages_per_file=3
    )
    LiveFeed(spark, store, tmp_path / "landed").catch_up()
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("landed/*/*.parquet")
    ]
    assert sorted(row_counts) == [10, *[30] * 21]


def test_cli_resumes_polling_from_snapshot_token(spark, tmp_path, monkeypatch):
    lake = scratch_lake(spark)
    store = make_file_store(tmp_path, map(as_token, range(1, 13)))
    snapshot_df = spark.createDataFrame([("a", "1-a", 10, "{}")], ENERGY_DOCS)
    load_snapshot(lake, snapshot_df, token=as_token(10))
    assert get_saved_position(lake.energy_table()) == as_token(10)

    monkeypatch.setattr("isotherm.cli.Store", lambda options: store)
    main(
        [
            "--database",
            lake.database,
            "follow-changes",
            "http://store.invalid/energy",
            "--once",
        ]
    )
    landed_df = spark.read.parquet(f"{lake.energy_table().journal}/feed/*")
    assert (
        sorted(row.seq for row in landed_df.collect()) == [11, 12]
        and lake.energy.count() == 3
    )


def test_sleeps_only_after_empty_poll(spark, tmp_path):
    store = make_file_store(
        tmp_path, map(as_token, range(1, 5)), page_size=2, pages_per_landing=1
    )
    poller = LiveFeed(spark, store, tmp_path / "landed")
    sleeps_before_each_poll = []

    def should_continue() -> bool:
        sleeps_before_each_poll.append(mock_sleep.call_count)
        return len(sleeps_before_each_poll) < 5

    with noted_pauses() as mock_sleep:
        poller.keep_landing(should_continue)
    assert sleeps_before_each_poll == [0, 0, 0, 1, 2] and mock_sleep.call_args.args == (
        5,
    )


def test_auth_error_stops_running_stream(spark, tmp_path):
    poller = LiveFeed(spark, Store({"url": "http://store.invalid/energy"}), tmp_path)
    auth_error = HTTPError("http://store.invalid", 401, "no", None, None)
    with patch("urllib.request.urlopen", side_effect=auth_error), pytest.raises(
        HTTPError
    ):
        append_changes(scratch_lake(spark), poller.changes()).fed_by(poller).run()
    assert not spark.streams.active


def test_retries_until_outage_ends_by_default(caplog):
    caplog.set_level("ERROR", "isotherm")
    responses = [*[URLError("down")] * 5000, io.BytesIO(b'{"update_seq": 3}')]
    with patch("urllib.request.urlopen", side_effect=responses), patch("time.sleep"):
        assert Store({"url": "http://store.invalid/energy"}).head() == 3


def test_retries_failed_poll_after_five_seconds():
    # The URL and credentials are dummy test values.
    store = Store(
        {"url": "http://store.invalid/energy/", "user": "reader", "password": "made-up"}
    )
    responses = [
        URLError("down"),
        io.BytesIO(b"{cut off"),
        io.BytesIO(b'{"results": []}'),
    ]
    with patch(
        "urllib.request.urlopen", side_effect=responses
    ) as mock_urlopen, noted_pauses() as mock_sleep:
        assert store.page(7) == {"results": []}
    request, _, timeout = mock_urlopen.call_args.args
    query = "since=7&limit=500&include_docs=true"
    assert (request.full_url, timeout) == (
        f"http://store.invalid/energy/_changes?{query}",
        60,
    )
    assert request.get_header("Authorization").startswith("Basic ")
    assert [call.args for call in mock_sleep.call_args_list] == [(5,), (5,)]


@pytest.mark.parametrize(("status", "requests"), [(401, 1), (503, 3)])
def test_polling_fails_on_auth_error_or_after_max_attempts(status, requests):
    store = Store(
        {"url": "http://store.invalid/energy", "attempts": "3", "retry_seconds": "0"}
    )
    error = HTTPError("http://store.invalid", status, "no", None, None)
    with patch(
        "urllib.request.urlopen", side_effect=error
    ) as mock_urlopen, pytest.raises(HTTPError):
        store.head()
    assert mock_urlopen.call_count == requests
