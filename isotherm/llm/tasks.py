"""Helpers for running operators in Spark tasks with bounded memory and scratch space."""

import ctypes
import itertools
import platform
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.arrays import lengths_to_offsets, raw_bytes
from isotherm.session import changed_settings
from isotherm.workspace import materialise

MIB = 2**20
MAX_SHARED_BYTES = 256 * MIB

Batches = Iterator[pa.RecordBatch]

_READ_AHEAD_DELAY_SECONDS = 0.5
_READ_AHEAD_BYTES = 8 * MIB
_LARGE_ROW_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MIB),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(8 * MIB),
    "parquet.page.size.row.check.min": "1",
}


class BroadcastModel:
    """Broadcasts a model to all tasks after checking its serialised size."""

    def __init__(self, spark: SparkSession, value: Any):
        pickled = cloudpickle.dumps(value)
        if len(pickled) > MAX_SHARED_BYTES:
            raise ValueError(
                f"a model of {len(pickled)} bytes is too large to broadcast"
            )
        self._pickled = spark.sparkContext.broadcast(pickled)
        self._value = None

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled, "_value": None}

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to shared storage and read them back, so they survive executor loss.

    Files are tuned for multi-megabyte rows, and upstream shuffle files are cleaned up immediately.
    """
    with changed_settings(rows.sparkSession, _LARGE_ROW_CONFIG):
        return materialise(rows)


def release_memory() -> None:
    """Return freed memory to the OS, so that reused Spark workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _run_with_read_ahead(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Yield the results of `task`, prefetching `batches` while a result is waiting to be written.

    Spark streams input over the same connection that carries the results. If unread input fills it,
    it can stall in both directions, deadlocking a worker that is only waiting to write. Prefetching
    backs off exponentially as the buffer grows, so a slow downstream consumer costs little memory.
    """
    buffer = deque()

    def iter_inputs() -> Batches:
        while (
            batch := buffer.popleft() if buffer else next(batches, None)
        ) is not None:
            yield batch

    def prefetch_until(sent: threading.Event) -> None:
        buffered_bytes = sum(batch.nbytes for batch in buffer)
        while not sent.wait(
            _READ_AHEAD_DELAY_SECONDS * 2 ** min(buffered_bytes // _READ_AHEAD_BYTES, 7)
        ):
            target_bytes = buffered_bytes + _READ_AHEAD_BYTES
            while (
                buffered_bytes < target_bytes
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_bytes += batch.nbytes

    with ThreadPoolExecutor(1) as pool:
        for result in task(iter_inputs()):
            prefetch_future = pool.submit(prefetch_until, sent := threading.Event())
            try:
                yield result
            finally:
                sent.set()
            prefetch_future.result()


def map_large_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` on large batches with read-ahead, freeing unused memory before and after."""

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from _run_with_read_ahead(task, iter(batches))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def cogroup_large_batches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    combine: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Cogroup on a non-null numeric `key`, with the safeguards of `map_large_batches`."""

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            _, starts, counts = np.unique(
                batch[key], return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, counts)

    def combine_groups(batches: Batches) -> Batches:
        for _, parts in itertools.groupby(
            split_by_key(batches), lambda part: part[key][0].as_py()
        ):
            group = pa.Table.from_batches(parts)
            is_left = group["is_left"]
            yield from combine(group.filter(is_left), group.filter(pc.invert(is_left)))

    left = left.withColumn("is_left", F.lit(True))
    right = right.withColumn("is_left", F.lit(False))
    union_df = left.unionByName(right, allowMissingColumns=True)
    return map_large_batches(
        union_df.repartition(key).sortWithinPartitions(key), combine_groups, schema
    )


def column_type_ddl(rows: DataFrame, column: str) -> str:
    """Return a column's type as a DDL string, for use in a task's output schema."""
    return rows.select(column).schema[0].dataType.simpleString()


def slice_by_bytes(texts: pa.Array, size: int = MIB) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `size` bytes plus one text."""
    slice_ids = lengths_to_offsets(raw_bytes(texts)[1])[:-1] // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `size` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        merged, buffer = pa.concat_batches(buffer), []
        yield merged


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    size: int = MIB,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in slices of about `size` bytes."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(part) for part in slice_by_bytes(texts, size)])

    return apply_to_slices(as_text(text))


def as_text(column: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in names})
