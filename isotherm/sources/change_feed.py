"""Ingestion of the document store's live change feed.

The store returns one page of changes per `<url>/_changes?since=...&limit=...` request. Spark tasks
fetch the pages and write them to a landing directory, which a file stream consumes. Numeric
positions are split into ranges and fetched in parallel. Opaque tokens must be paged through
sequentially by a single task.

Every file and micro-batch has a fixed overhead, however few changes it holds. Only a small backlog
is therefore written as one page per file; a larger one uses up to `pages_per_file` pages per file.
"""

import base64
import http.client
import inspect
import itertools
import json
import logging
import math
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.filesystem import AnyPath, Location, ManagedFolder
from isotherm.schemas import ENERGY_CHANGES
from isotherm.sources.landing import read_file_stream

DEFAULT_OPTIONS = {
    "page_size": "500",
    "timeout_seconds": "60",
    "retry_seconds": "5",
    "attempts": "inf",
    "connections": "8",
    "pages_per_landing": "200",
    "pages_per_file": "200",
}

Position = int | str

_LANDING_SCHEMA = f"{ENERGY_CHANGES}, position string"
# Target file count per landed batch. Larger batches write more pages per file.
_FILES_PER_LANDING = 16

log = logging.getLogger(__name__)


def parse_position(text: str) -> Position:
    return int(text) if re.fullmatch(r"-?\d+", text) else text


def parse_sequence_number(position: Position) -> int:
    """Return a position's sequence number. Tokens are prefixed with the running change count."""
    return position if isinstance(position, int) else int(position.partition("-")[0])


def _change_to_row(change: dict) -> tuple:
    doc, position = change.get("doc"), change["seq"]
    doc_json = None if doc is None else json.dumps(doc, separators=(",", ":"))
    rev = change["changes"][0]["rev"]
    return (
        parse_sequence_number(position),
        change["id"],
        rev,
        change.get("deleted"),
        doc_json,
        str(position),
    )


class Store:
    """HTTP client for the document store.

    Supported options are `url`, `user`, `password` and the keys of `DEFAULT_OPTIONS`.
    """

    def __init__(self, options: Mapping[str, object]):
        self.options = {**DEFAULT_OPTIONS, **options}
        self.page_size = int(self.options["page_size"])

    def request(self, path: str, **params: object) -> dict:
        url = (
            f"{self.options['url'].rstrip('/')}{path}?{urllib.parse.urlencode(params)}"
        )
        request = urllib.request.Request(url)
        if "user" in self.options:
            credentials = (
                f"{self.options['user']}:{self.options.get('password', '')}".encode()
            )
            token = base64.b64encode(credentials).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        with urllib.request.urlopen(
            request, None, float(self.options["timeout_seconds"])
        ) as response:
            return json.load(response)

    def pause(self) -> None:
        time.sleep(float(self.options["retry_seconds"]))

    def poll(self, path: str, **params: object) -> dict:
        """Send a request, retrying transient failures after a fixed delay."""
        for attempt in itertools.count(1):
            try:
                return self.request(path, **params)
            except (OSError, http.client.HTTPException, json.JSONDecodeError) as error:
                is_fatal = getattr(error, "code", None) in (400, 401, 403, 404)
                if is_fatal or attempt >= float(self.options["attempts"]):
                    raise
                log.warning("the document store did not answer: %s", error)
                self.pause()

    def head(self) -> Position:
        """Return the position of the latest change."""
        return self.poll("")["update_seq"]

    def page(self, since: Position, page_size: int | None = None) -> dict:
        limit = page_size or self.page_size
        return self.poll("/_changes", since=since, limit=limit, include_docs="true")

    def pages(self, since: Position, until: Position) -> Iterator[list[tuple]]:
        """Yield pages of change rows from `since` (exclusive) to `until` (inclusive)."""
        while (
            parse_sequence_number(since) < parse_sequence_number(until)
            and (page := self.page(since))["results"]
        ):
            yield [
                row
                for row in map(_change_to_row, page["results"])
                if row[0] <= parse_sequence_number(until)
            ]
            since = page["last_seq"]


class LiveFeed:
    """Polls `store` for changes after position `since` and writes them to `landing_dir`.

    Each batch is committed by a single rename and includes the position to resume from, so the
    poller can be interrupted at any point without losing or duplicating changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        landing_dir: AnyPath,
        since: Position = 0,
    ):
        cloudpickle.register_pickle_by_value(inspect.getmodule(type(store)))
        self._spark = spark
        self._store = store
        self._folder = Location.of(spark, landing_dir)
        self.position = since
        if (
            latest_seq := self._folder.saved_number()
        ) is not None and latest_seq > parse_sequence_number(since):
            self.position = self._last_position(self._folder / latest_seq)

    def changes(self, files_per_batch: int = 1) -> DataFrame:
        """Return a stream of the existing and future changes in the landing directory."""
        batches_glob = self._folder / "[!_]*"
        return read_file_stream(
            self._spark, batches_glob, ENERGY_CHANGES, files_per_batch=files_per_batch
        )

    def land(self) -> bool:
        """Fetch and write the next batch of changes. Return whether there were any."""
        if not (next_changes := self._store.page(self.position, 1)["results"]):
            return False
        staging_dir = ManagedFolder(self._folder, "_landing")
        start = next_changes[0]["seq"]
        head = self._store.head()
        records_per_file = self._pages_per_file(start, head) * self._store.page_size
        self._fetched(start, head).write.option(
            "maxRecordsPerFile", records_per_file
        ).parquet(str(staging_dir))
        if (last_position := self._last_position(staging_dir)) is None:
            staging_dir.remove()
            return False
        staging_dir.move_to(self._folder / parse_sequence_number(last_position))
        self.position = last_position
        return True

    def catch_up(self) -> None:
        """Ingest all changes up to the store's current head."""
        target_seq = parse_sequence_number(self._store.head())
        while parse_sequence_number(self.position) < target_seq and self.land():
            log.info("landed the changes up to %s", self.position)

    def keep_landing(self, should_continue: Callable[[], bool]) -> None:
        """Poll while `should_continue()` is true, sleeping only after an empty or failed poll."""
        while should_continue():
            if not self.land():
                self._store.pause()

    def _last_position(self, batch_dir: Location) -> Position | None:
        changes_df = self._spark.read.schema(_LANDING_SCHEMA).parquet(
            f"{batch_dir}/*.parquet"
        )
        last_position = changes_df.agg(F.max_by("position", "seq")).first()[0]
        return None if last_position is None else parse_position(last_position)

    def _pages_per_file(self, start: Position, head: Position) -> int:
        """Size files from the batch's maximum page count. Sequence gaps may mean fewer pages."""
        options = self._store.options
        max_pages = (
            parse_sequence_number(head) - parse_sequence_number(start) + 1
        ) / self._store.page_size
        if not isinstance(head, int):
            max_pages = min(max_pages, int(options["pages_per_landing"]))
        return max(
            min(
                math.ceil(max_pages / _FILES_PER_LANDING),
                int(options["pages_per_file"]),
            ),
            1,
        )

    def _fetched(self, start: Position, head: Position) -> DataFrame:
        store = self._store
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_LANDING_SCHEMA)))
        num_tasks, bounds, max_pages = (
            1,
            [self.position, head],
            int(store.options["pages_per_landing"]),
        )
        if isinstance(head, int):
            # Positions have gaps, so start the ranges at the first change that actually exists.
            span = max(head - start + 1, 0)
            num_tasks = min(
                int(store.options["connections"]), 1 + span // store.page_size
            )
            bounds, max_pages = [
                start - 1 + span * i // num_tasks for i in range(num_tasks + 1)
            ], None

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                for page in itertools.islice(
                    store.pages(bounds[task_id], bounds[task_id + 1]), max_pages
                ):
                    yield pa.RecordBatch.from_struct_array(pa.array(page, row_type))

        return self._spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            fetch_pages, _LANDING_SCHEMA
        )
