"""Reader that splits the policy file into records.

A quoted field may contain line breaks, so a task that starts in the middle of a file cannot tell
whether it is inside quotes. Spark's multi-line CSV reader therefore reads each file in one task.
This reader scans each split under both initial quote states, then resolves the actual state in a
pass over one summary row per split. Only multi-line records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.cleaning.policies import DEFAULT_HEADER
from isotherm.filesystem import AnyPath
from isotherm.functions.csv_fields import ends_inside_quotes, split_raw_fields, unquote
from isotherm.sources.text_files import (
    SPLIT_KEY,
    first_line_id,
    read_lines_with_position,
    split_batches_by_key,
    split_key,
)
from isotherm.workspace import materialise

_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}
_QUOTE_STATE_FIELDS = {"continues": "boolean", "open": "boolean", "ended": "bigint"}


def _compute_quote_states(
    open_if_outside: np.ndarray, open_if_inside: np.ndarray, starts_open: bool
) -> np.ndarray:
    """Return the quote state after each line. A line preserves, toggles or resets the state."""
    is_toggled = np.cumsum(open_if_outside & ~open_if_inside) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(open_if_outside == open_if_inside, np.arange(len(is_toggled)), -1)
    )
    return (
        np.where(
            last_reset >= 0, (open_if_outside != is_toggled)[last_reset], starts_open
        )
        != is_toggled
    )


def _track_quote_state(
    columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    batches = (
        pa.record_batch(list(batch), ["split", *_INITIAL_QUOTE_STATES])
        for batch in columns
    )
    for lines, is_split_start in split_batches_by_key(batches, "split"):
        if is_split_start:
            running_states = {
                start_state: (is_open, 0)
                for start_state, is_open in _INITIAL_QUOTE_STATES.items()
            }
        state_columns = {}
        for start_state, (was_open, record_count) in running_states.items():
            is_open = _compute_quote_states(
                *(np.asarray(lines[name]) for name in _INITIAL_QUOTE_STATES), was_open
            )
            state_columns[f"continues_if_{start_state}"] = np.concatenate(
                [[was_open], is_open[:-1]]
            )
            state_columns[f"open_if_{start_state}"] = is_open
            state_columns[f"ended_if_{start_state}"] = record_count + np.cumsum(
                ~is_open
            )
            running_states[start_state] = is_open[-1], record_count + np.count_nonzero(
                ~is_open
            )
        yield pa.record_batch(state_columns).to_struct_array()


def _scan_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state and completed record count for both start states of its split."""
    fields = [
        f"{field}_if_{start_state} {dtype}"
        for start_state in _INITIAL_QUOTE_STATES
        for field, dtype in _QUOTE_STATE_FIELDS.items()
    ]
    quote_state_udf = F.arrow_udf(_track_quote_state, ", ".join(fields))
    line_end_states = [
        ends_inside_quotes(F.col("line"), is_open)
        for is_open in _INITIAL_QUOTE_STATES.values()
    ]
    quote_state = quote_state_udf.asNondeterministic()(split_key(), *line_end_states)
    return lines_df.withColumn("facts", quote_state).select(
        *lines_df.columns, "facts.*"
    )


def _resolve_state_field(field: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{field}_if_inside")).otherwise(
        F.col(f"{field}_if_outside")
    )


def _compute_split_start_states(scanned_df: DataFrame) -> DataFrame:
    """Compute whether each split starts in quotes and how many records end earlier in its file."""
    fields = [
        f"{field}_if_{start_state}"
        for field in ("open", "ended")
        for start_state in _INITIAL_QUOTE_STATES
    ]
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    is_toggled = F.col("flipped")
    last_reset_state = F.last(
        F.when(open_if_outside == open_if_inside, open_if_outside != is_toggled),
        ignorenulls=True,
    ).over(file_window)
    return (
        scanned_df.groupBy(*SPLIT_KEY)
        .agg(*(F.max_by(field, "place").alias(field) for field in fields))
        .withColumn(
            "flipped",
            F.count_if(open_if_outside & ~open_if_inside).over(file_window) % 2 == 1,
        )
        .withColumn(
            "left_open", F.coalesce(last_reset_state, F.lit(False)) != is_toggled
        )
        .withColumn("starts_inside", F.lag("left_open", 1, False).over(file_window))
        .withColumn(
            "ended_before",
            F.sum(_resolve_state_field("ended")).over(file_window)
            - _resolve_state_field("ended"),
        )
        .select(
            *SPLIT_KEY,
            "starts_inside",
            "ended_before",
            first_line_id().alias("first_id"),
        )
    )


def _get_header_positions(scanned_df: DataFrame) -> DataFrame:
    """Return the `positions` of the `DEFAULT_HEADER` columns in each file that has a header."""
    is_single_line = ~F.col("continues_if_outside") & ~F.col("open_if_outside")
    header_names = F.transform(split_raw_fields(F.rtrim("line", F.lit("\r"))), unquote)
    expected_columns = F.lit(list(DEFAULT_HEADER))
    missing_columns = F.array_except(expected_columns, "names")
    header_error = F.raise_error(
        F.concat_ws(" ", "source_file", F.lit("lacks the columns"), missing_columns)
    )
    positions = F.transform(
        expected_columns, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return (
        scanned_df.filter(
            (F.col("split_start") == 0)
            & (F.col("ended_if_outside") == 1)
            & is_single_line
        )
        .withColumn("names", header_names)
        .filter(F.array_size(missing_columns) <= len(DEFAULT_HEADER) / 2)
        .withColumn(
            "positions",
            F.when(F.array_size(missing_columns) > 0, header_error).otherwise(
                positions
            ),
        )
        .select("source_file", "positions")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record with valid quoting. All other lines remain separate."""
    quote = F.lit('"')
    balanced_line = F.concat(
        F.when(F.col("continues"), quote).otherwise(""),
        F.when(F.col("open"), F.concat("text", quote)).otherwise(
            F.rtrim("text", F.lit("\r"))
        ),
    )
    is_valid = F.bool_and(split_raw_fields(balanced_line).isNotNull()) & ~F.bool_and(
        "open"
    )
    records_df = lines_df.groupBy("record").agg(
        F.when(is_valid, F.min("line_id")).alias("first_id")
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_id", "text")))
    return (
        lines_df.join(records_df, "record")
        .groupBy(F.coalesce("first_id", "line_id").alias("record_id"), "positions")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )


def _read_csv(spark: SparkSession, path: AnyPath) -> DataFrame:
    scanned_df = materialise(_scan_lines(read_lines_with_position(spark, path)))
    splits_df = materialise(
        _compute_split_start_states(scanned_df).join(
            _get_header_positions(scanned_df), "source_file", "left"
        )
    )
    record_number = (
        F.col("ended_before")
        + _resolve_state_field("ended")
        + _resolve_state_field("open").cast("int")
    )
    lines_df = scanned_df.join(splits_df, SPLIT_KEY).select(
        (F.col("first_id") + F.col("place")).alias("line_id"),
        "positions",
        F.col("line").alias("text"),
        F.struct("source_file", record_number).alias("record"),
        *(_resolve_state_field(field).alias(field) for field in ("continues", "open")),
    )
    is_multiline = F.col("continues") | F.col("open")
    return (
        lines_df.filter(~is_multiline)
        .select(F.col("line_id").alias("record_id"), "positions", "text")
        .unionByName(_merge_multiline_records(lines_df.filter(is_multiline)))
        .withColumn("record_text", F.regexp_replace("text", r"\r\z", ""))
        .filter(F.col("record_text") != "")
        .select("record_id", "record_text", "positions")
    )


def read_policy_file(
    spark: SparkSession, path: AnyPath, file_format: str = "csv"
) -> DataFrame:
    """Read a CSV file or directory as `record_text` rows, with `record_id` ascending in file order.

    Column `positions` come from each file's header; files without one use the default column order.
    If a quote is unterminated or closed incorrectly, each affected line becomes a separate record.
    Other formats, such as Parquet, must contain records that have already been split.
    """
    if file_format == "csv":
        return _read_csv(spark, path)
    return spark.read.load(str(path), file_format, schemas.POLICY_RECORDS)
