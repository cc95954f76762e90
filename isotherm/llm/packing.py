"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a segment of n tokens costs n in the dense layers and
a multiple of n squared in attention. Sequences of equal length can therefore vary widely in cost,
and each training step waits for the slowest one. Documents are assigned greedily, longest first,
to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    list_lengths,
    list_values,
    lengths_to_row_indices,
    raw_bytes,
)
from isotherm.llm.tasks import (
    MIB,
    as_text,
    coalesce_batches,
    map_large_batches,
    stored,
    column_type_ddl,
)
from isotherm.llm.tokenizer import TOKEN_DTYPE, TextEncoder, WordTokenizer


def balanced_layout(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack items into the minimum number of sequences, balancing their cost.

    Returns (item, start in item, length, sequence, offset in sequence) for each segment. An item
    that fits in no sequence fills the one with the most free space and its remainder is requeued,
    so there are no more splits than sequences. Ties are broken by lowest item and sequence index.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths are non-increasing, so a sequence that fits the current item also fits any later one.
    space_heap = [
        (-capacity, 0.0, sequence_id)
        for sequence_id in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap, segments = [], []
    while pending:
        neg_length, item, start = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, cost, sequence_id = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence_id, -neg_free_space))
        cost, sequence_id, free_space = heapq.heappop(cost_heap)
        length = min(-neg_length, free_space)
        segments.append((item, start, length, sequence_id, capacity - free_space))
        if length < free_space:
            cost += length + attention_weight * length**2
            heapq.heappush(space_heap, (length - free_space, cost, sequence_id))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, item, start + length))
    return segments


def _tokenise_into_chunks(
    texts_df: DataFrame, tokenizer: WordTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise texts into chunks of at most `capacity` tokens to bound row size downstream."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in coalesce_batches(batches, 16 * MIB):
            encoded = encoder.encode(batch["text"])
            doc_lengths = list_lengths(encoded) + 1
            token_ids = np.insert(
                list_values(encoded), np.cumsum(doc_lengths - 1), end_id
            )
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = lengths_to_row_indices(chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            chunks = {
                "key": batch["key"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "tokens": to_binary_array(token_ids.astype(TOKEN_DTYPE), lengths),
            }
            yield from pa.table(chunks).to_batches(max_chunksize=512)

    schema = f"key {column_type_ddl(texts_df, 'key')}, start long, length long, doc_tokens long, tokens binary"
    return map_large_batches(texts_df, tokenise, schema)


def _pack_chunks(
    chunks: pa.RecordBatch, capacity: int, attention_weight: float
) -> dict:
    layout = balanced_layout(chunks["length"].to_pylist(), capacity, attention_weight)
    chunk_indices, starts, lengths, sequence_ids, offsets = np.array(
        sorted(layout), np.int64
    ).T
    return {
        "key": chunks["key"].take(chunk_indices),
        "start": np.asarray(chunks["start"])[chunk_indices] + starts,
        "length": lengths,
        "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
        "tokens": to_binary_array(
            raw_bytes(chunks["tokens"])[0].view(TOKEN_DTYPE), lengths
        ),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = 1 / 4096,
    key: str = "doc_id",
    text: str = "text",
    group_sequences: int = 2048,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and pack all tokens into sequences of `capacity`.

    Each output row is a segment with its document's `key` and `doc_tokens`, its `start` and
    `length` within the document, its `tokens` as little-endian 32-bit integers, and its
    `sequence_id` and `offset`. A segment of n tokens costs n + `attention_weight` * n ** 2.

    Documents are hash-partitioned into groups of about `group_sequences` sequences. Each group is
    balanced independently and wastes less than one sequence. Sequence ids are unique but not
    consecutive.

    A null or empty text produces only `end_id`, and a very long text spans many groups. Rows with
    null or duplicate keys are all packed, and other columns are ignored. Empty input produces
    empty output.
    """
    texts_df = docs.select(F.col(key).alias("key"), as_text(text).alias("text"))
    chunks_df = stored(_tokenise_into_chunks(texts_df, tokenizer, capacity, end_id))
    group_tokens = group_sequences * capacity
    n_groups = max(
        1, math.ceil((chunks_df.agg(F.sum("length")).first()[0] or 0) / group_tokens)
    )

    def pack_group(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        # Only heavily duplicated rows make a group oversized; it is then balanced batch by batch.
        for batch in coalesce_batches(
            batches, max(2 * group_tokens * TOKEN_DTYPE.itemsize, MIB)
        ):
            batch = batch.sort_by([("draw", "ascending")])
            segments = _pack_chunks(batch, capacity, attention_weight)
            sequence_ids = segments["sequence_id"] + next_sequence_id
            next_sequence_id = sequence_ids.max() + 1
            yield pa.record_batch(
                segments
                | {"sequence_id": sequence_ids * n_groups + group_key[0].as_py()}
            )

    return (
        chunks_df.withColumn("draw", F.xxhash64("key", "start", "tokens"))
        .groupBy(F.pmod("draw", F.lit(n_groups)))
        .applyInArrow(
            pack_group, f"{chunks_df.schema.toDDL()}, sequence_id long, offset long"
        )
        .withColumnRenamed("key", key)
    )


def assemble_sequences(
    segments_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into padded `tokens` and segment `lengths` per sequence."""
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "tokens"))
    )
    concatenated = F.aggregate(
        "parts", F.lit(b""), lambda acc, segment: F.concat(acc, segment.tokens)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    return (
        segments_df.groupBy("sequence_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated, capacity * TOKEN_DTYPE.itemsize, padding).alias(
                "tokens"
            ),
            F.col("parts.length").alias("lengths"),
        )
    )
