"""Near-duplicate detection with SimHash, using a popcount embedding to find candidate pairs.

Each fingerprint is split into segments and embedded as the vector of their popcounts. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Candidates come from an LSH-style range join: the
dimensions are split into bands, and points within distance d differ in at most d bands, so they
share a bucket (`cell`) in at least one of the hash tables (`grid`) that omit d bands. Pairs in a
bucket are filtered by the Manhattan bound and then by exact Hamming distance.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.filesystem import unique_name
from isotherm.llm.arrays import row_sums
from isotherm.llm.components import connected_components
from isotherm.llm.lookups import skew_aware_join
from isotherm.llm.tasks import (
    MIB,
    coalesce_batches,
    apply_text_udf,
    stored,
    column_type_ddl,
)

BITS = 64
SEED = 42

_POINTS_PER_BUCKET = 64
_MAX_HASH_TABLES = 256


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, lengths = [], []
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        offset = len(hashes)
        hashes.extend(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)
            )
        )
        lengths.append(len(hashes) - offset)
    hashes = np.array(hashes, np.uint64).view(np.int64)
    lengths = np.array(lengths)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        fingerprints |= (2 * row_sums(hashes >> bit & 1, lengths) > lengths).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle, and null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
        text,
        MIB // 4,
    )


def embedding(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with its popcount, encoded in unary.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """

    def encode_segment(start: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(bits, start).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, start
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, BITS, segment_bits))
    )


def build_lsh_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per hash table, selecting the embedding dimensions it uses.

    More bands give more hash tables with smaller buckets, so the band count grows with
    `num_points`. The band count does not affect which pairs are found.
    """
    num_dims = BITS // segment_bits
    if max_distance >= num_dims:
        return [0]
    match_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_bands = min(max_distance + 2, num_dims)
    while (
        num_points * match_prob ** (num_dims * (1 - max_distance / num_bands))
        > _POINTS_PER_BUCKET
        and num_bands < num_dims
        and math.comb(num_bands + 1, max_distance) <= _MAX_HASH_TABLES
    ):
        num_bands += 1
    segment_masks = [
        2**segment_bits - 1 << start for start in range(0, BITS, segment_bits)
    ]
    band_masks = [sum(segment_masks[band::num_bands]) for band in range(num_bands)]
    masks = [
        sum(subset)
        for subset in itertools.combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(points_df: DataFrame, masks: list[int], tile_rows: int) -> DataFrame:
    """Assign each point to its bucket in every hash table, salting oversized buckets.

    A `tile` holds one or two salted parts of a bucket, so every pair of points in a bucket shares a
    tile and tile size is limited to roughly twice `tile_rows`.
    """
    mask_col = F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    bucket = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    bucketed_df = points_df.withColumn("grid", mask_col).select(
        "fingerprint", "point", bucket.alias("cell")
    )
    splits_df = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), "parts")
    return (
        bucketed_df.join(stored(splits_df.filter(F.col("parts") > 1)), "cell", "left")
        .fillna({"parts": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("cell", F.least(salt, "other"), F.greatest(salt, "other")).alias(
                "tile"
            ),
            "point",
            "fingerprint",
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sets with union-find. `roots` and the result map each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_tiles(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Self-join complete tiles, emitting one edge per non-root point instead of all close pairs."""
    tiles, points, hashes = rows
    roots = np.arange(len(tiles))
    left = np.arange(len(tiles))
    for offset in itertools.count(1):
        left = left[left + offset < len(tiles)]
        left = left[tiles[left] == tiles[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(hashes[matches] ^ hashes[matches + offset]) <= max_distance
        ]
        roots = _union_sets(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(tiles)))
    signed_hashes = hashes.view(np.int64)
    return pa.record_batch(
        {"a": signed_hashes[non_roots], "b": signed_hashes[roots[non_roots]]}
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges spanning the components formed by `fingerprint`s within `max_distance` bits."""
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segments must have 2, 4, 8 or 16 bits")
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    points_df = stored(
        distinct_df.withColumn("point", embedding(F.col("fingerprint"), segment_bits))
    )
    tiles_df = _assign_tiles(
        points_df,
        build_lsh_masks(points_df.count(), max_distance, segment_bits),
        tile_rows,
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_tile = np.zeros((3, 0), np.uint64)
        for batch in coalesce_batches(batches, MIB // 2):
            rows = np.hstack([pending_tile, np.vstack(batch.columns).view(np.uint64)])
            complete_tiles, pending_tile = np.hsplit(
                rows, [np.argmax(rows[0] == rows[0, -1])]
            )
            yield _link_tiles(complete_tiles, max_distance)
        yield _link_tiles(pending_tile, max_distance)

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_df.mapInArrow(link_partition, "a long, b long").distinct()


def _materialise_fingerprints(
    docs: DataFrame, key: Column, text: str, shingle_words: int
) -> DataFrame:
    fingerprint_col = fingerprint(text, shingle_words)
    return stored(docs.select(key.alias("key"), fingerprint_col.alias("fingerprint")))


def _assign_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum key (`least`), row count (`uses`) and component `root` per fingerprint."""
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("least"), F.count("*").alias("uses")
        )
    )
    roots_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    return distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    ).select(*distinct_df.columns, F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (the minimum key in its component).

    Fingerprints are connected if they differ in at most `max_distance` bits, and are deduplicated
    before the search. Null and blank texts share fingerprint 0, and long texts are not truncated.
    Every input row, including duplicates, yields one output row. `component_id` is null only if all
    keys in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = _materialise_fingerprints(docs, F.col(key), text, shingle_words)
    members_df = stored(_assign_components(fingerprints_df, max_distance))
    components_df = members_df.groupBy("root").agg(
        F.min("least").alias("component_id"), F.count("*").alias("uses")
    )
    lookup_df = skew_aware_join(
        members_df.drop("least"), stored(components_df), "root"
    ).drop("root")
    return skew_aware_join(fingerprints_df, stored(lookup_df), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest key is kept, with nulls last. Ties are broken by a hash of the text,
    and arbitrarily among rows with the same key and text.
    """
    id_col = unique_name("identity")
    row_num_col = unique_name("copy")
    # Cast to the exact type the column has when read back, so the window and join share a shuffle.
    id_type = f"struct<is_null:boolean,key:{column_type_ddl(docs, key)},text:bigint>"
    keyed_df = docs.withColumn(
        id_col, F.struct(F.isnull(key), key, F.xxhash64(text)).cast(id_type)
    )
    members_df = _assign_components(
        _materialise_fingerprints(keyed_df, F.col(id_col), text, shingle_words),
        max_distance,
    )
    canonical_ids_df = members_df.groupBy("root").agg(F.min("least").alias(id_col))
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    return (
        keyed_df.withColumn(row_num_col, row_number)
        .filter(F.col(row_num_col) == 1)
        .join(canonical_ids_df, id_col, "left_semi")
        .drop(id_col, row_num_col)
    )
