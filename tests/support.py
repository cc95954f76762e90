"""Helpers for writing small test tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from isotherm import schemas
from isotherm.statements import statement

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = schemas.column_types(schema).items()
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def query(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over a folder of raw tables."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql)


def run_reference_sql(folder: str, name: str) -> duckdb.DuckDBPyRelation:
    return query(folder, statement(name))


@contextmanager
def stop_after(owner: type, method: str, calls: int = 1):
    """Simulate a crash after `method` has run `calls` times and assert that the block fails."""
    original = getattr(owner, method)
    counter = itertools.count(1)

    def run_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with patch.object(owner, method, run_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _order(row: Sequence) -> tuple:
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [
        (math.isnan(x), 0 if math.isnan(x) else round(x + 1.23e-8, 7)) for x in floats
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(df: DataFrame, folder: str, name: str) -> None:
    assert_matches(df, run_reference_sql(folder, name))


def assert_matches(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    assert_same_rows(df, expected.fetchall())
