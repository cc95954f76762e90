"""Tests for large-batch tasks whose input and output share one connection."""

import threading
import time
from unittest.mock import Mock

import pyarrow as pa
import pytest

from isotherm.llm import tasks
from isotherm.session import changed_settings


def make_numbered_batch(number: int) -> pa.RecordBatch:
    return pa.record_batch({"number": [number], "bulk": [bytes(4 * tasks.MIB)]})


def run_identity_task(batches: tasks.Batches) -> tasks.Batches:
    """Return the worker's output iterator for a task that passes its input through unchanged."""
    mock_df = Mock()
    tasks.map_large_batches(
        mock_df, lambda batches: batches, "number long, bulk binary"
    )
    return mock_df.mapInArrow.call_args.args[0](batches)


def test_prefetches_input_while_output_is_blocked():
    batches_read, prefetched = [], threading.Event()

    def generate_batches() -> tasks.Batches:
        for number in range(40):
            batches_read.append(number)
            if number == 2:
                prefetched.set()
            yield make_numbered_batch(number)

    results = run_identity_task(generate_batches())
    next(results)
    did_prefetch = prefetched.wait(10)
    time.sleep(0.2)
    read_count = len(batches_read)
    remaining = [batch["number"][0].as_py() for batch in results]
    assert did_prefetch and read_count < 10 and remaining == list(range(1, 40))


def test_prefetch_error_fails_task():
    has_failed = threading.Event()

    def generate_batches() -> tasks.Batches:
        yield make_numbered_batch(0)
        has_failed.set()
        raise EOFError

    results = run_identity_task(generate_batches())
    next(results)
    has_failed.wait(10)
    with pytest.raises(EOFError):
        next(results)


def test_cogroup_combines_batches_and_handles_unmatched_keys(spark):
    def count_rows(left: pa.Table, right: pa.Table) -> tasks.Batches:
        yield pa.record_batch({"left": [len(left)], "right": [len(right)]})

    left = spark.range(20).selectExpr("id % 2 key")
    right = spark.range(1, 3).toDF("key")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        group_sizes = tasks.cogroup_large_batches(
            left, right, "key", count_rows, "left long, right long"
        ).collect()
    assert sorted(group_sizes) == [(0, 1), (10, 0), (10, 1)]
