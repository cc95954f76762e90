"""Test sink appends, merges and upserts, including recovery from interrupted writes."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from isotherm.filesystem import Location
from isotherm.session import changed_settings
from isotherm.sinks.keyed import KeyedTable
from isotherm.sinks.partitioned import PartitionedTable
from tests.support import assert_same_rows, stop_after

SCHEMA = "name string, year int, figure int"
KEY = ["name", "year"]
ROWS = [("a", 2000, 1), ("a", 2000, 1), ("b", 2000, 2), ("a", 2001, 3), (None, None, 4)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame) -> PartitionedTable:
    table = PartitionedTable(spark, tmp_path, SCHEMA, "year")
    table.seed(frame(*ROWS))
    return table


@pytest.mark.parametrize("step", ["touch", "move_to"])
def test_retrying_interrupted_append_is_idempotent(table, frame, step):
    new_rows = [("c", 2000, 5), ("c", 2002, 6)]
    with stop_after(Location, step):
        table.append(frame(*new_rows), table.journal / "load")
    for _ in range(2):
        table.append(frame(*new_rows), table.journal / "load")
    assert_same_rows(table.read(), ROWS + new_rows)


def test_table_is_seeded_once_even_if_empty(spark, tmp_path, frame):
    table = PartitionedTable(spark, tmp_path, SCHEMA, "year")
    table.seed(frame())
    table.seed(frame(*ROWS))
    assert table.read().isEmpty()


def test_directory_with_unpartitioned_files_is_rejected(spark, tmp_path, frame):
    frame(*ROWS).write.parquet(str(tmp_path / "loose"))
    with pytest.raises(ValueError, match="more than partitions by year"):
        PartitionedTable(spark, tmp_path / "loose", SCHEMA, "year")


def test_merge_rewrites_only_affected_partitions(table, frame, tmp_path):
    unaffected_files = list(tmp_path.glob("year=2001/*"))
    updates = [("a", 2000, 9), (None, None, 8), ("a", 2002, 7)]
    table.merge(frame(*updates), KEY)
    assert_same_rows(table.read(), [*updates, ("b", 2000, 2), ("a", 2001, 3)])
    assert list(tmp_path.glob("year=2001/*")) == unaffected_files
    assert not list(tmp_path.glob("_journal/rows_*"))


def test_retrying_interrupted_merge_restores_missing_partition(table, frame, tmp_path):
    with stop_after(Location, "touch"):
        table.merge(frame(("a", 2000, 9)), KEY)
    # Simulate a crash mid-swap: the old partition is moved out before the new one is renamed in.
    shutil.rmtree(tmp_path / "year=2000")
    table.merge(frame(("a", 2000, 9)), KEY)
    assert_same_rows(table.read(), [("a", 2000, 9), *ROWS[2:]])


@pytest.mark.parametrize(
    ("step", "calls"), [("touch", 1), ("touch", 2), ("move_to", 1)]
)
def test_merge_with_commit_marker_is_applied_exactly_once(table, step, calls):
    def merge_decremented_values() -> None:
        updates = (
            table.read()
            .filter("year > 0")
            .distinct()
            .selectExpr(*KEY, "figure - 1 AS figure")
        )
        table.merge(
            updates,
            KEY,
            deleted=F.col("figure") == 2,
            receipt=table.journal / "receipt",
        )

    with stop_after(Location, step, calls):
        merge_decremented_values()
    for _ in range(2):
        merge_decremented_values()
    assert_same_rows(table.read(), [("a", 2000, 0), ("b", 2000, 1), (None, None, 4)])


def test_merge_retains_replaced_partitions_from_other_writers(
    spark, table, frame, tmp_path
):
    second_writer = PartitionedTable(spark, tmp_path, SCHEMA, "year")
    for value in (8, 9):
        second_writer.merge(frame(("a", 2001, value)), KEY)
    (retained_file,) = tmp_path.glob("_journal/**/*.parquet")
    assert_same_rows(spark.read.parquet(str(retained_file)), [("a", 3)])


def test_read_falls_back_to_join_above_partition_limit(table, frame, monkeypatch):
    monkeypatch.setattr("isotherm.sinks.partitioned.MAX_NAMED_PARTITIONS", 1)
    assert_same_rows(table.read_partitions_of(frame(*ROWS[3:])), ROWS[3:])


def test_lookup_on_large_table_scans_bounded_rows_per_key(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "sha1(string(id)) AS name", "0 AS year", "id AS figure"
    )
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    table.seed(df)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.written_near(df.filter("figure < 500"))
        assert sorted(row.figure for row in result.collect()) == list(range(500))
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 500 * 64


def test_highest_version_is_kept_before_and_after_compaction(spark, tmp_path, frame):
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY, version="figure")
    table.seed(
        frame(("a", 2000, 5), ("b", 2000, None), (None, None, 1), ("kept", 2000, 0))
    )
    table.upsert(frame(("a", 2000, 4), ("b", 2000, 3), (None, None, 2)))
    table.upsert(frame(("b", 2000, 1), ("c", 2001, 1)))
    expected = [
        ("a", 2000, 5),
        ("b", 2000, 3),
        (None, None, 2),
        ("kept", 2000, 0),
        ("c", 2001, 1),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.lookup(frame(("b", 2000, 0))), [("b", 2000, 3)])

    table.fold()
    assert table.revision == 2
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("bucket", "slot"), expected)
    assert not list(tmp_path.glob("_journal/**/*.parquet"))


def test_lookup_reads_one_bucket_after_shuffle_partitions_change(
    spark, tmp_path, frame, capsys
):
    rows = [(f"n{i}", 2000, i) for i in range(99)]
    KeyedTable(spark, tmp_path, SCHEMA, KEY).seed(frame(*rows))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result = KeyedTable(spark, tmp_path, SCHEMA, KEY).lookup(
            frame(("n7", 2000, None))
        )
        result.explain()
        assert_same_rows(result, [("n7", 2000, 7)])
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d\)", capsys.readouterr().out
    )


def test_upsert_does_not_rewrite_base_files(spark, tmp_path, frame):
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY, partition="year")
    table.seed(frame(("a", 2000, 5)))
    base_files = list(tmp_path.glob("year=*/*"))
    for value in (9, 1):
        table.upsert(frame(("a", 2000, value)))
    assert list(tmp_path.glob("year=*/*")) == base_files
    assert_same_rows(table.read(), [("a", 2000, 1)])


def test_small_upserts_to_large_table_trigger_only_minor_compaction(
    spark, tmp_path, frame
):
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    table.fold_every = 2
    large_df = spark.range(5000).selectExpr(
        "sha1(string(id)) AS name", "2000 AS year", "0 AS figure"
    )
    table.seed(large_df)
    base_files = sorted(tmp_path.glob("bucket=*/*"))
    updates = [
        ("a", 2000, 5),
        ("b", 2000, 4),
        ("a", 2000, 3),
        ("c", 2000, 2),
        ("c", 2000, 1),
    ]
    for row in updates:
        table.upsert(frame(row))
    assert table.revision == 5 and sorted(tmp_path.glob("bucket=*/*")) == base_files
    assert len(list(tmp_path.glob("_journal/*/*/_complete"))) == 2
    expected = [("a", 2000, 3), ("b", 2000, 4), ("c", 2000, 1)]
    assert_same_rows(table.read().filter("figure > 0"), expected)

    table.upsert(large_df)
    compacted_df = spark.read.parquet(str(tmp_path)).drop("bucket", "slot")
    assert_same_rows(compacted_df.filter("figure > 0"), expected)


def test_merge_supersedes_revisions_compacted_by_earlier_run(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr("isotherm.sinks.keyed.FOLD_SHARE", 1000)
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    table.fold_every = 1
    table.seed(frame(("a", 2000, 1)))
    table.upsert(frame(("a", 2000, 2)))
    KeyedTable(spark, tmp_path, SCHEMA, KEY).merge(frame(("a", 2000, 3)))
    assert_same_rows(table.read(), [("a", 2000, 3)])


@pytest.mark.parametrize(
    ("step", "calls"), [("touch", 1), ("move_to", 1), ("touch", 2)]
)
def test_next_writer_completes_interrupted_compaction(
    spark, tmp_path, frame, step, calls
):
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    table.seed(frame(("a", 2000, 1), ("b", 2000, 1)))
    table.upsert(frame(("a", 2000, 2), ("c", 2000, 2)))
    with stop_after(Location, step, calls):
        table.fold()
    next_writer = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    next_writer.upsert(frame(("c", 2000, 3)))
    next_writer.fold()
    assert next_writer.revision == 2
    assert_same_rows(
        next_writer.read(), [("a", 2000, 2), ("b", 2000, 1), ("c", 2000, 3)]
    )


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path, frame):
    table = KeyedTable(spark, tmp_path, SCHEMA, KEY)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(
            frame(("a", 2000, 1), ("b", 2000, 0)).selectExpr(
                *KEY, "1 / figure AS figure"
            )
        )
    assert table.revision == 0 and table.read().isEmpty()


def test_saved_number_returns_maximum_value(spark, tmp_path):
    location = Location.of(spark, tmp_path / "numbers")
    assert location.saved_number() is None
    location.save_number(-3)
    assert location.saved_number() == -3
    for number in (10**12, 9):
        location.save_number(number)
    assert location.saved_number() == 10**12
