"""Test encoding, decoding and packing against the tokenizers library applied to whole texts."""

import hashlib
import itertools
import math
import os
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from isotherm.llm import bpe, packing, queries
from isotherm.llm.tokenizer import (
    DEFAULT_FILE,
    TextEncoder,
    WordTokenizer,
    gather_token_ids,
)
from isotherm.session import changed_settings
from tests.llm.support import ODD_TEXTS, documents, prose, with_conflicting_columns

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark) -> WordTokenizer:
    return WordTokenizer(spark)


def encode_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_random_texts(count: int) -> list[str]:
    rng = Random(0)
    fragments = [*"aZé1.,'!<|> \n\xa0́中", "'s", "'ll", "the", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=20)) for _ in range(count)]


def test_per_word_encoding_matches_whole_text_encoding(spark, tokenizer, library):
    texts = ODD_TEXTS + make_random_texts(150)
    keys = [None, None, 7, 7, *range(len(texts) - 4)]
    docs = with_conflicting_columns(
        documents(spark, texts, keys), "tokens", "word", "block", "key", "label"
    )
    with changed_settings(spark, SMALL_BATCH_CONF):
        first, second = bpe.encode_in_chunks(docs, tokenizer, waves=2, block_bytes=2000)
    expected = Counter(
        (key, as_bytes(encode_token_ids(library, text)))
        for key, text in zip(keys, texts)
    )
    assert Counter(first.collect() + second.collect()) == expected
    assert Counter(bpe.encode(docs, tokenizer).collect()) == expected


def test_unicode_word_encoding_matches_library(tokenizer, library):
    letters = [chr(code_point) for code_point in range(0x21, 0x560)]
    rng = Random(0)
    words = (
        [f"{letter}a{letter}{rng.choice(letters)}" for letter in letters]
        + letters
        + [""]
    )
    expected = [encode_token_ids(library, word) for word in words]
    assert tokenizer.encode_words(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("remembered", [0, 20, 10**6])
def test_batch_encoding_matches_library_for_any_cache_size(
    tokenizer, library, monkeypatch, remembered
):
    monkeypatch.setattr("isotherm.llm.tokenizer._REMEMBERED_WORDS", remembered)
    punctuated = [
        f"a{a}{b}s É{a}\u0338"
        for a, b in itertools.product(string.punctuation, repeat=2)
    ]
    encoder = TextEncoder(tokenizer)
    for texts in (
        make_random_texts(50),
        [None],
        punctuated,
        ODD_TEXTS[:-1],
        make_random_texts(99),
    ):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == [
            encode_token_ids(library, text) for text in texts
        ]


def test_word_table_is_deduplicated(spark, tokenizer, library):
    words = spark.createDataFrame([("the",), ("The",), ("the",)] * 5, ["word"])
    expected = [(word, encode_token_ids(library, word)) for word in ("The", "the")]
    assert sorted(bpe.build_word_table(words, tokenizer).collect()) == expected


def test_splitter_merges_case_variants_for_uncased_tokenizer(tokenizer):
    words = tokenizer.splitter()(pa.array(["The the)\n THE", None, "Café, café-"]))
    assert words.distinct.to_pylist() == ["the", ")", "café", ",", "-"]
    assert words.codes.tolist() == [
        0,
        0,
        1,
        0,
        2,
        3,
        2,
        4,
    ] and words.lengths.tolist() == [4, 0, 4]


def test_splitter_preserves_case_for_cased_tokenizer(spark, library, tmp_path):
    cased = Tokenizer.from_str(library.to_str())
    cased.normalizer = NFC()
    cased.save(str(tmp_path / "cased.json"))
    words = WordTokenizer(spark, tmp_path / "cased.json").splitter()(
        pa.array(["The the"])
    )
    assert words.distinct.to_pylist() == ["The", "the"]


def test_split_text_encoding_matches_library(tokenizer, library):
    pairs = itertools.product(string.punctuation, repeat=2)
    punctuated = [f"{a}A{a}{b}S É{a}\u0338 ×{b} ÷{a}" for a, b in pairs]
    unicode_texts = [f"{char}. A{char}, I{char}" for char in map(chr, range(0x2100))]
    for texts in (
        [],
        [None],
        ["."],
        ["é", "."],
        make_random_texts(99),
        punctuated,
        unicode_texts,
        ODD_TEXTS * 5,
    ):
        words = tokenizer.splitter()(pa.array(texts, pa.string()))
        encoded = gather_token_ids(
            tokenizer.encode_words(words.distinct), words.codes, words.lengths
        )
        assert encoded.to_pylist() == [
            encode_token_ids(library, text) for text in texts
        ]


def test_join_does_not_explode_words_into_rows(spark, tokenizer, capsys):
    bpe.encode(documents(spark, [prose(1), prose(2)]), tokenizer).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "hashpartitioning(shard" in plan


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [" "], [None] * 9 + ["a"], ["a", "b c", None]]
)
def test_encoding_handles_empty_blocks_and_shards(spark, tokenizer, library, texts):
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        chunks = bpe.encode_in_chunks(
            documents(spark, texts), tokenizer, waves=2, block_bytes=1
        )
    expected = [
        (key, as_bytes(encode_token_ids(library, text)))
        for key, text in enumerate(texts)
    ]
    assert sorted(row for chunk in chunks for row in chunk.collect()) == expected


def test_decoding_preserves_token_order_and_other_columns_across_batches(
    spark, tokenizer, library
):
    id_lists = [
        [],
        [2**32 - 1],
        [10**6, 5, 6],
        *(encode_token_ids(library, text) for text in make_random_texts(9)),
    ]
    rows = [(None, None), *enumerate(map(as_bytes, id_lists))] * 2
    rows = spark.createDataFrame(rows, "id long, tokens binary")
    rows = with_conflicting_columns(rows, "row", "piece", "text")
    with changed_settings(spark, SMALL_BATCH_CONF):
        decoded = bpe.decode(rows.coalesce(2), tokenizer).collect()
    texts = [
        (None, ""),
        *enumerate(library.decode_batch(id_lists, skip_special_tokens=False)),
    ] * 2
    assert Counter(decoded) == Counter(
        (key, *["clash"] * 3, text) for key, text in texts
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(spark, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def naive_layout(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[tuple]:
    n_sequences = math.ceil(sum(lengths) / capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    pieces = []
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    while pending:
        pending.remove(longest := min(pending))
        remaining, item, start = -longest[0], *longest[1:]
        sequence_id = min(
            range(n_sequences), key=lambda i: (-min(free_space[i], remaining), costs[i])
        )
        length = min(remaining, free_space[sequence_id])
        pieces.append(
            (item, start, length, sequence_id, capacity - free_space[sequence_id])
        )
        free_space[sequence_id] -= length
        costs[sequence_id] += length + attention_weight * length**2
        if length < remaining:
            pending.append((length - remaining, item, start + length))
    return pieces


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    assert packing.balanced_layout(lengths, 16, 0.5) == naive_layout(lengths, 16, 0.5)


def test_layout_balances_attention_cost_rather_than_length():
    *_, (_, _, _, by_length, _) = packing.balanced_layout([5, 3, 3, 2], 8, 0)
    *_, (_, _, _, by_cost, _) = packing.balanced_layout([5, 3, 3, 2], 8, 1)
    assert (by_length, by_cost) == (0, 1)


def assert_contiguous(pieces: list, capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous from offset 0 and return the total padding."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets) * capacity - sum(end_offsets.values())


def test_packs_each_token_exactly_once_with_bounded_padding(spark, tokenizer, library):
    texts = (
        ODD_TEXTS
        + make_random_texts(100)
        + [prose(seed, seed) for seed in range(1, 80)]
    )
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "length", "tokens", "draw", "offset"
    )
    packed = packing.pack_documents(
        docs, tokenizer, end_id=1, capacity=64, group_sequences=400
    ).cache()
    pieces = packed.collect()
    for doc_id, doc_pieces in itertools.groupby(
        sorted(pieces), lambda piece: piece.doc_id
    ):
        ids, doc_pieces = encode_token_ids(library, texts[doc_id]) + [1], list(
            doc_pieces
        )
        assert b"".join(piece.tokens for piece in doc_pieces) == as_bytes(ids)
        assert all(
            piece.tokens == as_bytes(ids[piece.start : piece.start + piece.length])
            for piece in doc_pieces
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(ids)}
    assert len({piece.doc_id for piece in pieces}) == len(texts)
    n_groups = math.ceil(sum(piece.length for piece in pieces) / (400 * 64))
    assert n_groups > 1 and assert_contiguous(pieces, 64) < n_groups * 64

    sequences = {
        row.sequence_id: row.tokens
        for row in packing.assemble_sequences(packed, 64).collect()
    }
    assert {len(tokens) for tokens in sequences.values()} == {4 * 64}
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.tokens)
        for piece in pieces
    )
    packed.unpersist()


def test_packs_all_duplicate_rows_with_null_keys(spark, tokenizer, library):
    duplicates = documents(spark, [prose(3, 600)] * 300, ids=[None] * 300)
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        pieces = packing.pack_documents(
            duplicates, tokenizer, end_id=1, group_sequences=4
        ).collect()
    assert sum(piece.length for piece in pieces) == 300 * (
        len(encode_token_ids(library, prose(3, 600))) + 1
    )
    assert assert_contiguous(pieces, 2048) < 4 * 2048


def test_digests_match_library_output(spark, corpus, texts, library):
    expected = {
        doc_id: encode_token_ids(library, text) for doc_id, text in texts.items()
    }
    assert sorted(queries.token_round_trip(spark, corpus).collect()) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(as_bytes(ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in sorted(expected.items())
    ]
    pieces = queries.packed_pieces(spark, corpus).collect()
    assert assert_contiguous(pieces, 2048) < 2048
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in expected.values()
    )
    for piece in pieces:
        ids = [*expected[piece.doc_id], 1][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(as_bytes(ids))
