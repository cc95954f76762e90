"""Start, drain and resume streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from isotherm.filesystem import Location, ManagedFolder
from isotherm.sinks.keyed import KeyedTable
from isotherm.sources.change_feed import LiveFeed
from isotherm.workspace import scratch_scope

POLL_SECONDS = 5

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Listener that logs row and skipped-document counts per batch. Register it on `spark.streams`."""

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "batch %d: %d rows %s",
            progress.batchId,
            progress.numInputRows,
            progress.observedMetrics,
        )

    def onQueryTerminated(self, event) -> None:
        log.info("stream %s ended", event.id)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and checkpoint location.

    On restart, Spark replays the uncommitted batch through `write`. The second argument of `write`
    is a per-batch folder for the commit marker (receipt) that makes appends idempotent. Set `table`
    for jobs that upsert, and `feed` for jobs whose source must be polled.
    """

    rows: DataFrame
    write: Callable[[DataFrame, Location], None]
    progress: Location
    table: KeyedTable | None = None
    output_mode: str = "append"
    feed: LiveFeed | None = None

    def fed_by(self, feed: LiveFeed) -> "StreamJob":
        return replace(self, feed=feed)

    def start(self, poll_seconds: float = POLL_SECONDS) -> StreamingQuery:
        """Start the query in the background, triggering every `poll_seconds` until stopped."""
        return self._writer().trigger(processingTime=f"{poll_seconds} seconds").start()

    def run(self, poll_seconds: float = POLL_SECONDS) -> None:
        """Run until stopped. If set, `feed` is polled continuously and controls its own interval."""
        query = self.start(0 if self.feed else poll_seconds)
        try:
            if self.feed:
                self.feed.keep_landing(lambda: query.isActive)
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> StreamingQuery:
        """Process all available data, including any `feed` backlog, and block until done."""
        if self.feed:
            self.feed.catch_up()
        query = self._writer().trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def _writer(self) -> DataStreamWriter:
        receipts_folder = self.progress / "receipts"
        created_receipts = []

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark has already committed the earlier batches, so their receipts can be deleted.
            while created_receipts:
                created_receipts.pop().remove()
            if not (receipts_folder / batch_id).exists():
                created_receipts.append(
                    ManagedFolder(receipts_folder, str(batch_id), exact=True)
                )
            with scratch_scope():
                self.write(batch_df, receipts_folder / batch_id)

        if self.table:
            self.table.recover()
        writer = self.rows.writeStream.foreachBatch(write_batch).outputMode(
            self.output_mode
        )
        return writer.option("checkpointLocation", str(self.progress))
