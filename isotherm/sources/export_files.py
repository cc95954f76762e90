"""Reader for document store bulk exports: JSON objects with one `rows` entry per document.

An export may be a single line of any length, so it is split at every opening brace, even inside
strings, and stored in chunks. A pass over one summary row per chunk determines each chunk's initial
nesting depth and whether it starts inside a string. Chunks can then be parsed independently, and
only entries that span chunk boundaries are shuffled.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.filesystem import AnyPath
from isotherm.sources.text_files import (
    read_lines_with_position,
    split_batches_by_key,
    split_key,
)
from isotherm.workspace import materialise

ENTRY_SCHEMA = "struct<id: string, value: struct<rev: string>, doc: string>"

_LIST_DEPTH = 2
_DEPTH_DELTAS = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8
)
_ROWS_START_PATTERN = re.compile(rb'[{,]\s*"rows"\s*:\s*\[')
_PART_TYPE = pa.struct(
    {
        "file": pa.int64(),
        "position": pa.int64(),
        "kind": pa.string(),
        "text": pa.string(),
    }
)


def _find_brackets_and_quotes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bracket offsets, their depth deltas, and the offsets of unescaped quotes."""
    data = np.frombuffer(re.sub(rb"\\.", b"__", text), np.uint8)
    offsets = np.flatnonzero(_DEPTH_DELTAS[data])
    return offsets, _DEPTH_DELTAS[data[offsets]], np.flatnonzero(data == ord('"'))


def _scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble fragments into chunks and compute each chunk's net change in nesting depth.

    The change is computed for both possible start states: outside and inside a string.
    """
    for fragments, is_split_start in split_batches_by_key(batches, "split_key"):
        text = "{".join(["", *fragments["line"].to_pylist()]).encode()
        if is_split_start and fragments["split_start"][0].as_py() == 0:
            text = text[1:]
        offsets, deltas, quote_offsets = _find_brackets_and_quotes(text)
        has_odd_quotes = np.searchsorted(quote_offsets, offsets) % 2 == 1
        summary = {
            "text": [text],
            "quotes": [len(quote_offsets)],
            "if_outside": [deltas[~has_odd_quotes].sum()],
            "if_inside": [deltas[has_odd_quotes].sum()],
        }
        position_columns = {
            name: fragments[name][:1]
            for name in ("source_file", "split_start", "place")
        }
        yield pa.record_batch(position_columns | summary)


def _compute_chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's `file`, its starting `position` and `depth`, and its in-string state."""
    file_window = Window.partitionBy("source_file")

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(file_window.orderBy("split_start", "place")) - F.col(
            column
        )

    depth_delta = F.when(F.col("inside") == 1, F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    is_balanced = (F.sum("step").over(file_window) == 0) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    truncation_error = F.raise_error(
        F.concat(F.lit("the export is cut short: "), "source_file")
    )
    return (
        chunks_df.withColumn("inside", sum_preceding("quotes") % 2)
        .withColumn("step", depth_delta)
        .select(
            "chunk",
            F.min("chunk").over(file_window).alias("file"),
            sum_preceding("bytes").alias("position"),
            F.when(is_balanced, sum_preceding("step"))
            .otherwise(truncation_error)
            .alias("depth"),
            "inside",
        )
    )


def _split_entries(
    text: bytes, start_depth: int, starts_in_string: int
) -> Iterator[tuple[int, str, bytes | None]]:
    """Yield `(offset, kind, text)` for each part of a chunk.

    The kind is `whole` for a complete entry, `first` for the start of an entry that spans chunks,
    and `rest` for its continuation. `rows` marks the start of the `rows` array, and `other` the
    start of any other array or object at that depth.
    """
    offsets, deltas, quote_offsets = _find_brackets_and_quotes(text)
    is_structural = np.searchsorted(quote_offsets, offsets) % 2 == starts_in_string
    offsets = offsets[is_structural]
    deltas = deltas[is_structural]
    depths = start_depth + np.cumsum(deltas)
    rows_offsets = {match.end() - 1 for match in _ROWS_START_PATTERN.finditer(text)}
    for offset in offsets[(deltas > 0) & (depths == _LIST_DEPTH)].tolist():
        yield offset, "rows" if offset in rows_offsets else "other", None
    starts = offsets[(deltas > 0) & (depths == _LIST_DEPTH + 1)].tolist()
    ends = (offsets[(deltas < 0) & (depths == _LIST_DEPTH)] + 1).tolist()
    if start_depth > _LIST_DEPTH:
        yield 0, "rest", text[: ends.pop(0) if ends else None]
    for start, end in zip(starts, [*ends, None]):
        yield start, "whole" if end else "first", text[start:end]


def _extract_parts(chunks_df: DataFrame, whole: bool) -> DataFrame:
    """Return the complete entries if `whole` is set, or else all other `_split_entries` parts."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            parts = [
                (chunk["file"], chunk["position"] + offset, kind, text)
                for offset, kind, text in _split_entries(
                    chunk["text"], chunk["depth"], chunk["inside"]
                )
                if (kind == "whole") == whole
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(parts, _PART_TYPE))

    return chunks_df.mapInArrow(
        split_chunks, "file long, position long, kind string, text string"
    )


def read_export(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read the `doc_id`, `rev` and JSON `doc` of every entry that has a document.

    Files may have any formatting and size, and each is read in parallel. A malformed entry or a
    truncated file fails the read.
    """
    fragments_df = read_lines_with_position(spark, path, "{").withColumn(
        "split_key", split_key()
    )
    chunks_df = fragments_df.mapInArrow(
        _scan_chunks,
        "source_file string, split_start long, place long, "
        "text binary, quotes long, if_outside long, if_inside long",
    )
    chunks_df = materialise(
        chunks_df.withColumns(
            {"chunk": F.monotonically_increasing_id(), "bytes": F.length("text")}
        )
    )
    chunks_with_state_df = chunks_df.select("chunk", "text").join(
        materialise(_compute_chunk_start_states(chunks_df)), "chunk"
    )
    boundary_parts_df = materialise(_extract_parts(chunks_with_state_df, whole=False))

    kind = F.col("kind")
    file_window = Window.partitionBy("file").orderBy("position")
    entry_text = F.array_join(
        F.array_sort(F.collect_list(F.struct("position", "text")))["text"], ""
    )
    reassembled_df = (
        boundary_parts_df.filter(kind.isin("first", "rest"))
        .withColumn("entry", F.count_if(kind == "first").over(file_window))
        .groupBy("file", "entry")
        .agg(F.min("position").alias("position"), entry_text.alias("text"))
    )
    array_ranges_df = (
        boundary_parts_df.filter(kind.isin("rows", "other"))
        .withColumn("closed", F.lead("position", 1, 2**63 - 1).over(file_window))
        .filter(kind == "rows")
        .select("file", F.col("position").alias("opened"), "closed")
    )
    return (
        _extract_parts(chunks_with_state_df, whole=True)
        .unionByName(reassembled_df, allowMissingColumns=True)
        .join(materialise(array_ranges_df), "file")
        .filter(F.col("position").between(F.col("opened"), F.col("closed")))
        .select(
            F.inline(F.array(F.from_json("text", ENTRY_SCHEMA, {"mode": "FAILFAST"})))
        )
        .filter(F.isnotnull("doc"))
        .select(F.col("id").alias("doc_id"), "value.rev", "doc")
    )
