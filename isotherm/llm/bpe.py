"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Merging pairs is the expensive part of BPE, and a corpus has few distinct words relative to its
size. Spark therefore splits the texts, encodes each distinct word in the corpus once, and joins its
token ids back to its occurrences. Occurrences are tracked per block of documents (see `blocks`), so
even the most frequent word enters the join only once per block.

These entries still far outnumber the documents, so both sides of the join are hash-sharded by word
and shuffled as one row per shard instead of one row per word.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    list_values,
    raw_bytes,
    row_sums,
    concat_by_codes,
    unpack,
)
from isotherm.llm.blocks import block_partition_id, build_word_blocks
from isotherm.llm.tasks import (
    MIB,
    Batches,
    as_text,
    cogroup_large_batches,
    coalesce_batches,
    map_large_batches,
    release_memory,
    slice_by_bytes,
    stored,
    column_type_ddl,
)
from isotherm.llm.tokenizer import TOKEN_DTYPE, WordTokenizer

# `words` is space-delimited. `slots` holds each word's index in its block's dictionary, `sizes` its
# token count and `ids` its token ids. These three are `TOKEN_DTYPE` arrays stored as raw bytes.
_ENTRY_SCHEMA = "shard long, words string, sizes binary, ids binary"
_REQUEST_SCHEMA = "shard long, words string, block long, slots binary"
_RESPONSE_SCHEMA = "block long, slots binary, sizes binary, ids binary"
_DOCS_PER_BATCH = 256


def build_word_table(words: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Build a lookup table from each distinct `word` to its token `ids`."""

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("ids", tokenizer.encode_words(batch["word"]))

    return map_large_batches(
        words.select("word").distinct(), add_ids, "word string, ids array<int>"
    )


def _binary_to_token_ids(
    raw: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_lengths = raw_bytes(
        raw if isinstance(raw, pa.Array) else raw.combine_chunks()
    )
    return data.view(TOKEN_DTYPE), byte_lengths // TOKEN_DTYPE.itemsize


def _serialise_word_ids(
    word_ids: pa.BinaryArray, word_counts: np.ndarray
) -> dict[str, pa.Array]:
    """Serialise per-word token ids into `sizes` and `ids` columns, given each row's word count."""
    ids, sizes = _binary_to_token_ids(word_ids)
    return {
        "sizes": to_binary_array(sizes.astype(TOKEN_DTYPE), word_counts),
        "ids": to_binary_array(ids, row_sums(sizes, word_counts)),
    }


def _deserialise_word_ids(table: pa.Table) -> pa.BinaryArray:
    """Return the token ids of each word in `table`."""
    return to_binary_array(
        _binary_to_token_ids(table["ids"])[0], _binary_to_token_ids(table["sizes"])[0]
    )


def _shard_words(
    words: pa.Array, shards: int
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Hash-partition words into shards.

    Returns the `shard` and `words` columns, the words' original indices, and each row's word count.
    """
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(words)) % shards
    indices = np.asarray(pc.sort_indices(shard_ids), TOKEN_DTYPE)
    unique_shards, counts = np.unique(shard_ids, return_counts=True)
    joined_words = pc.binary_join(to_list_array(words.take(indices), counts), " ")
    return {"shard": pa.array(unique_shards), "words": joined_words}, indices, counts


def _shard_word_table(batches: Batches, shards: int) -> Batches:
    for batch in coalesce_batches(batches, 16 * MIB):
        shard_columns, indices, counts = _shard_words(batch["word"], shards)
        ids = to_binary_array(
            list_values(batch["ids"]).astype(TOKEN_DTYPE), list_lengths(batch["ids"])
        )
        yield pa.record_batch(
            {**shard_columns, **_serialise_word_ids(ids.take(indices), counts)}
        )


def _shard_block_dictionaries(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        for block, words in zip(batch["block"], batch["words"]):
            shard_columns, indices, counts = _shard_words(words.values, shards)
            block_columns = {
                "block": pa.repeat(block, len(counts)),
                "slots": to_binary_array(indices, counts),
            }
            yield pa.record_batch({**shard_columns, **block_columns})


def _join_shard(requests: pa.Table, entries: pa.Table) -> Batches:
    """Look up the token ids for each block's words in one shard of the word table."""
    request_words, entry_words = (
        pc.split_pattern(table["words"].combine_chunks(), " ")
        for table in (requests, entries)
    )
    word_ids = _deserialise_word_ids(entries).take(
        pc.index_in(request_words.flatten(), entry_words.flatten())
    )
    token_columns = _serialise_word_ids(word_ids, list_lengths(request_words))
    block_columns = {
        name: requests[name].combine_chunks() for name in ("block", "slots")
    }
    yield pa.record_batch({**block_columns, **token_columns})


def _encode_block(block: pa.Table, bundles: pa.Table) -> Batches:
    """Replace each word in a block's documents with its token ids."""
    word_ids = _deserialise_word_ids(bundles).take(
        np.argsort(_binary_to_token_ids(bundles["slots"])[0])
    )
    keys = block["docs"][0].values
    lengths = list_values(block["lengths"])
    codes = unpack(block["codes"][0].as_buffer())
    offsets = lengths_to_offsets(lengths)

    def encode_batch(start: int) -> pa.RecordBatch:
        end = min(start + _DOCS_PER_BATCH, len(keys))
        tokens = concat_by_codes(
            word_ids, codes[offsets[start] : offsets[end]], lengths[start:end]
        )
        return pa.record_batch({"key": keys[start:end], "tokens": tokens})

    release_memory()
    return map(encode_batch, range(0, len(keys), _DOCS_PER_BATCH))


def encode_in_chunks(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    waves: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 32 * MIB,
) -> list[DataFrame]:
    """Return the output of `encode` as up to `waves` chunks that share one word table.

    Writing the chunks sequentially requires shuffle space for only one chunk at a time.
    """
    blocks = build_word_blocks(
        docs, F.col(key_col), as_text(text_col), tokenizer.splitter(), block_bytes
    )
    chunk_key = block_partition_id("block") % waves
    blocks_per_chunk = dict(blocks.groupBy(chunk_key).count().collect()) or {0: 1}
    # Using as many shards as blocks caps each shard at roughly the size of one block dictionary.
    shards = sum(blocks_per_chunk.values())
    word_table = build_word_table(
        blocks.select(F.explode("words").alias("word")), tokenizer
    )
    entries = stored(
        map_large_batches(
            word_table, partial(_shard_word_table, shards=shards), _ENTRY_SCHEMA
        )
    )

    def encode_chunk(chunk: DataFrame) -> DataFrame:
        shard_dictionaries = partial(_shard_block_dictionaries, shards=shards)
        requests = map_large_batches(
            chunk.select("block", "words"), shard_dictionaries, _REQUEST_SCHEMA
        )
        responses = cogroup_large_batches(
            requests, entries, "shard", _join_shard, _RESPONSE_SCHEMA
        )
        schema = f"key {column_type_ddl(docs, key_col)}, tokens binary"
        encoded = cogroup_large_batches(
            chunk.drop("words"), responses, "block", _encode_block, schema
        )
        return encoded.withColumnRenamed("key", key_col)

    return [
        encode_chunk(blocks.filter(chunk_key == chunk_id))
        for chunk_id in sorted(blocks_per_chunk)
    ]


def encode(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key and the `tokens` for its full text, matching the tokenizer's output.

    Null and empty texts produce no tokens. Null keys and duplicate rows are encoded normally, other
    columns are ignored, and empty input returns no rows. A text that exceeds the block size
    produces an oversized block.
    """
    return encode_in_chunks(docs, tokenizer, 1, key_col, text_col)[0]


def _emit_id_lookup_rows(batches: Batches, id_limit: int) -> Batches:
    """Emit a lookup row for each token id below `id_limit` before its first use in the task."""
    is_unseen = np.arange(id_limit + 1) < id_limit
    for batch in batches:
        token_ids = _binary_to_token_ids(batch["tokens"])[0]
        new_ids = np.unique(token_ids[is_unseen.take(token_ids, mode="clip")]).astype(
            np.int64
        )
        is_unseen[new_ids] = False
        yield batch.take(pa.nulls(len(new_ids), pa.int32())).append_column(
            "id", pa.array(new_ids)
        )
        yield batch.append_column("id", pa.nulls(len(batch), pa.int64()))


def _decode_batches(batches: Batches, id_limit: int) -> Batches:
    """Cache the pieces joined to the lookup rows and use them to decode the data rows."""
    # Pieces are cached with a leading space. Unknown ids map to index 0, the empty string.
    pieces, piece_indices = pa.array([""]), np.zeros(id_limit + 1, np.int32)

    def decode_tokens(tokens: pa.Array) -> pa.Array:
        token_ids, lengths = _binary_to_token_ids(tokens)
        space_prefixed = concat_by_codes(
            pieces, piece_indices.take(token_ids, mode="clip"), lengths
        )
        return pc.binary_replace_slice(space_prefixed, 0, 1, b"").view(pa.string())

    for batch in batches:
        lookup_rows, data_rows = batch.filter(batch["piece"].is_valid()), batch.filter(
            batch["id"].is_null()
        )
        piece_indices[np.asarray(lookup_rows["id"])] = len(pieces) + np.arange(
            len(lookup_rows)
        )
        pieces = pa.concat_arrays(
            [pieces, pc.binary_replace_slice(lookup_rows["piece"], 0, 0, " ")]
        )
        if len(data_rows):
            texts = pa.concat_arrays(
                [decode_tokens(part) for part in slice_by_bytes(data_rows["tokens"])]
            )
            yield pa.record_batch({"row": data_rows["row"], "text": texts})


def decode(
    encoded: DataFrame,
    tokenizer: WordTokenizer,
    tokens_col: str = "tokens",
    text_col: str = "text",
) -> DataFrame:
    """Replace `tokens_col` with `text_col`, joining the pieces with spaces as the tokenizer does.

    Each task joins its distinct token ids to the piece table. That table is broadcast, so there is
    no shuffle and rows keep their partition and order.

    Special tokens are kept and unknown ids are skipped. Null or empty tokens decode to an empty
    string. Each input row produces one output row. Other columns pass through, except that an
    existing `text_col` is overwritten.
    """
    passthrough_cols = encoded.drop(tokens_col, text_col).columns
    row_struct = F.struct(
        *(
            encoded[f"`{name}`"].alias(f"c{i}")
            for i, name in enumerate(passthrough_cols)
        )
    )
    source = encoded.select(
        (row_struct if passthrough_cols else F.lit(0)).alias("row"),
        F.col(tokens_col).alias("tokens"),
    )
    row_field = f"row {column_type_ddl(source, 'row')}"
    emit_lookup_rows = partial(_emit_id_lookup_rows, id_limit=tokenizer.id_limit)
    decode_batches = partial(_decode_batches, id_limit=tokenizer.id_limit)
    with_lookup_rows = map_large_batches(
        source, emit_lookup_rows, f"{row_field}, tokens binary, id long"
    )
    joined = with_lookup_rows.join(
        F.broadcast(tokenizer.pieces(encoded.sparkSession)), "id", "left"
    )
    decoded = map_large_batches(joined, decode_batches, f"{row_field}, text string")
    return decoded.select(
        *(F.col("row")[f"c{i}"].alias(name) for i, name in enumerate(passthrough_cols)),
        F.col("text").alias(text_col),
    )
