"""High fan-out joins, whose output is much larger than their input."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.rows import get_shuffle_partitions, union_by_name
from isotherm.workspace import materialise

BLOCK_ROWS = 500
MAX_BLOCKS = 4096
BUNDLE_ROWS = 64


def _block_count(count_col: str, block_rows: int) -> Column:
    return F.least(F.ceil(F.col(count_col) / block_rows), F.lit(MAX_BLOCKS)).cast("int")


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, join_keys: list[str], block_rows: int
) -> DataFrame:
    """Find the keys with more than `block_rows`**2 output rows, with each side's block count."""
    tagged_keys = union_by_name(
        left.select(*join_keys, F.lit(1).alias("_left")),
        right.select(*join_keys, F.lit(1).alias("_right")),
    )
    return (
        tagged_keys.groupBy(*join_keys)
        .agg(F.count("_left").alias("_left"), F.count("_right").alias("_right"))
        .filter(F.col("_left").cast("double") * F.col("_right") > block_rows**2)
        .select(
            *join_keys,
            _block_count("_left", block_rows).alias("_left_blocks"),
            _block_count("_right", block_rows).alias("_right_blocks"),
        )
    )


def _salt_and_replicate(
    df: DataFrame,
    skewed_keys: DataFrame,
    join_keys: list[str],
    salt_col: str,
    other_salt_col: str,
):
    """Assign each row a random salt and replicate it for every salt value of the other side."""
    # Use a random salt rather than a hash so that duplicate rows are spread out too. Materialise it
    # so that a retried task cannot produce different salts.
    salt = F.floor(F.rand(0) * F.coalesce(f"{salt_col}s", F.lit(1))).cast("int")
    salted = materialise(
        df.join(skewed_keys, join_keys, "left").withColumn(salt_col, salt)
    )
    other_salts = F.sequence(F.lit(0), F.coalesce(f"{other_salt_col}s", F.lit(1)) - 1)
    return salted.withColumn(other_salt_col, F.explode(other_salts))


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Perform an inner or left equi-join in which a key may have many rows on both sides.

    Spark detects skew by input size, so it misses a key with 50,000 rows per side that produces
    billions. Such keys are salted into blocks, and each pair of blocks is joined independently.
    If no key is skewed, the rows are simply repartitioned by the join keys.
    """
    join_keys = list(join_keys)
    num_partitions = get_shuffle_partitions(left)
    skewed_keys = _find_skewed_keys(left, right, join_keys, block_rows)
    if skewed_keys.isEmpty():
        return left.repartition(num_partitions, *join_keys).join(right, join_keys, how)

    skewed_keys = materialise(skewed_keys)
    salted_keys = [*join_keys, "_left_block", "_right_block"]
    left_salted = _salt_and_replicate(
        left, skewed_keys, join_keys, "_left_block", "_right_block"
    )
    right_salted = _salt_and_replicate(
        right, skewed_keys, join_keys, "_right_block", "_left_block"
    )
    joined = (
        left_salted.drop("_right_blocks")
        .repartition(num_partitions, *salted_keys)
        .join(
            right_salted.drop("_left_blocks").repartition(num_partitions, *salted_keys),
            salted_keys,
            how,
        )
    )
    # A skewed key always has matches, so drop unmatched rows caused by a randomly empty block.
    return joined.filter(
        F.isnull("_left_blocks") | F.isnotnull("_right_blocks")
    ).select(*dict.fromkeys([*join_keys, *left.columns, *right.columns]))


def _bundle_rows(
    df: DataFrame, join_key: str, side: int, bundle_rows: int
) -> DataFrame:
    value_cols = [column for column in df.columns if column != join_key]
    bundle_counts = df.groupBy(join_key).agg(
        F.ceil(F.count("*") / bundle_rows).alias("_bundles")
    )
    return (
        df.join(bundle_counts, join_key)
        .groupBy(
            join_key,
            F.pmod(F.xxhash64(*value_cols), "_bundles").alias(f"_bundle{side}"),
        )
        .agg(F.collect_list(F.struct(*value_cols)).alias(f"_rows{side}"))
    )


def sorted_multiway_join(
    dfs: Sequence[DataFrame], join_key: str, bundle_rows: int = BUNDLE_ROWS
) -> DataFrame:
    """Join several DataFrames of distinct rows on `join_key`, sorting the result by that key.

    Each side's rows are bundled into arrays, which are joined, range-partitioned and sorted. The
    arrays are exploded last, so the full product is generated once and never shuffled.
    """
    bundled = [
        _bundle_rows(df, join_key, side, bundle_rows) for side, df in enumerate(dfs)
    ]
    bundle_id_cols = [f"_bundle{side}" for side in range(len(dfs))]
    joined = reduce(lambda a, b: a.join(b, join_key), bundled)
    joined = joined.repartitionByRange(
        get_shuffle_partitions(joined), join_key, *bundle_id_cols
    )
    result = joined.sortWithinPartitions(join_key).drop(*bundle_id_cols)
    for side in range(len(dfs)):
        result = result.select("*", F.inline(f"_rows{side}")).drop(f"_rows{side}")
    return result
