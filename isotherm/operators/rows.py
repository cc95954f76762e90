"""DataFrame helpers for filtering, deduplicating and combining rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from isotherm.schemas import column_types


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a column's expression into every filter on it, so a document would be parsed
    again for each predicate. It does not push such predicates down through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version; a null version is the oldest.

    Partial aggregation reduces the rows before the shuffle, however many versions a key has.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Keep the first `limit` rows per key, numbered from 1 in a `position` column.

    Spark applies a limit on `row_number` on both sides of the shuffle, so a key's task receives at
    most `limit` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _null_safe_key_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(F.struct(*keys).alias("_key"))
    return left.join(right_keys, F.struct(*keys) == F.col("_key"), how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key is in `right`, treating nulls as equal."""
    return _null_safe_key_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key is not in `right`, treating nulls as equal."""
    return _null_safe_key_join(left, right, keys, "left_anti")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of `schema`, filling missing columns with nulls."""
    existing_cols = {column.lower() for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in column_types(schema).items()
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a result that should be small, raising ValueError if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
