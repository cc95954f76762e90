"""Split a corpus into dictionary-encoded blocks of whole documents.

Word-level operations can then run on the dictionaries, which store a word once per block instead
of once per occurrence. The encoded text takes just over one byte per word.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import Words, to_list_array, compress_integers
from isotherm.llm.tasks import (
    coalesce_batches,
    map_large_batches,
    stored,
    column_type_ddl,
)


def build_word_blocks(
    docs: DataFrame,
    label: Column,
    content: Column,
    split_words: Callable[[pa.Array], Words],
    block_bytes: int,
) -> DataFrame:
    """Group `docs` into blocks of about `block_bytes` bytes of `content`, without a shuffle.

    Each row has a unique `block` id, the document labels in `docs`, their word counts in `lengths`,
    the distinct `words` in descending frequency order, and the compressed `codes` that index into
    them. The result is materialised so that all downstream jobs see the same blocks.
    """
    source = docs.select(label.alias("label"), content.alias("content"))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, block_bytes):
            words = split_words(batch["content"])
            frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
            ranks = np.argsort(frequency_order).astype(np.int32)
            yield pa.record_batch(
                {
                    "docs": to_list_array(batch["label"], [batch.num_rows]),
                    "lengths": to_list_array(words.lengths, [batch.num_rows]),
                    "words": to_list_array(
                        words.distinct.take(frequency_order), [len(ranks)]
                    ),
                    "codes": [compress_integers(ranks[words.codes])],
                }
            )

    schema = (
        f"docs array<{column_type_ddl(source, 'label')}>, lengths array<long>, "
        "words array<string>, codes binary"
    )
    blocks = map_large_batches(source, build_blocks, schema)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


def block_partition_id(block_col: str) -> Column:
    """Extract the id of the partition that produced a block from its block id."""
    return F.shiftright(block_col, 33)
