"""Wrapper for a pretrained BPE tokenizer that encodes each word independently."""

import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from isotherm.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    binary_from_offsets,
    dictionary_encode,
    list_lengths,
    raw_bytes,
    row_sums,
)
from isotherm.llm.tasks import BroadcastModel, slice_by_bytes

DEFAULT_FILE = "word_bpe_49k.json"
# A `tokens` column stores token IDs as raw bytes of this dtype, the format that trainers read.
TOKEN_DTYPE = np.dtype("<u4")

# Words end at whitespace, and where ASCII punctuation other than ' and | follows a Latin letter.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARK = r"[!-&(-/:-@\[-`{}~]"
_LETTER_MARK_BOUNDARY = f"({_LETTER})({_MARK})"
_IS_SPACE, _IS_MARK = 1, 2
_BYTE_CLASSES = bytes(
    _IS_SPACE * (char in string.whitespace) + _IS_MARK * bool(re.match(_MARK, char))
    for char in map(chr, range(256))
)
_IS_LETTER = np.array([bool(re.match(_LETTER, char)) for char in map(chr, range(256))])
_REMEMBERED_WORDS = 2**20
_SPLIT_TEST_CASE = (
    "It's  twoWords\there, Ölé\n42.",
    ["It's", "twoWords", "here", ",", "Ölé", "42."],
)
_WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic, where Unicode normalisation never composes two letters into one.
_SIMPLE_SCRIPTS = range(0x530)
_ID_LISTS = pa.list_(pa.int32())


def _is_after_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte `offsets` that follow a letter.

    U+00C0 to U+00FF are encoded as 0xC3 followed by the code point minus 0x40.
    """
    prev_byte = data.take(offsets - 1, mode="clip")
    lead_byte = data.take(offsets - 2, mode="clip")
    return np.where(
        lead_byte == 0xC3, _IS_LETTER[prev_byte | 0x40], _IS_LETTER[prev_byte]
    )


def _split_with_leading_whitespace(
    texts: pa.Array,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all words in `texts` with their leading whitespace, and the word count per text."""
    data, sizes = raw_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_space = byte_classes == _IS_SPACE
    punct_offsets = np.flatnonzero(byte_classes == _IS_MARK)
    is_boundary = np.zeros(len(data) + 1, bool)
    text_offsets = lengths_to_offsets(sizes)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[punct_offsets] = _is_after_letter(data, punct_offsets)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_from_offsets(data, boundaries), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def split_words(texts: pa.Array, caseless: str | None = None) -> Words:
    """Split `texts` into the words that a `WordTokenizer` encodes independently.

    Words matching the `caseless` regex are ASCII-lowercased. Null texts have no words.
    """
    word_chunks, lengths = zip(
        *map(_split_with_leading_whitespace, slice_by_bytes(texts))
    )
    raw_words = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    words = pc.ascii_ltrim_whitespace(raw_words.dictionary.cast(pa.string()))
    if caseless:
        words = pc.if_else(
            pc.match_substring_regex(words, caseless), pc.ascii_lower(words), words
        )
    codes, distinct = dictionary_encode(words)
    return Words(
        distinct, codes[np.asarray(raw_words.indices)], np.concatenate(lengths)
    )


def gather_token_ids(
    word_ids: pa.ListArray, codes: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build each text's token IDs by looking up its dictionary `codes` in the per-word IDs."""
    gathered = word_ids.take(codes)
    return to_list_array(gathered.flatten(), row_sums(list_lengths(gathered), lengths))


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return (
        word_list[i : i + _WORDS_PER_CALL]
        for i in range(0, len(word_list), _WORDS_PER_CALL)
    )


class _FastPathWordEncoder:
    """Batch-encodes alphabetic words in simple scripts using only the tokenizer's model.

    The library spends most of its time on normalisation and pre-tokenization. For these words, both
    can be precomputed per letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        suffix = tokenizer.model.end_of_word_suffix
        vocab = tokenizer.get_vocab()
        self._spelling = {}
        for char in filter(str.isalpha, map(chr, _SIMPLE_SCRIPTS)):
            normalised = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            parts = [
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            ]
            if len(parts) == 1 and parts[0][-1] + suffix in vocab:
                self._spelling[ord(char)] = parts[0]
        self.pattern = f"^[{''.join(map(chr, self._spelling))}]+$"
        upper = string.ascii_uppercase
        lower = string.ascii_lowercase
        self.ignores_case = upper.translate(self._spelling) == lower.translate(
            self._spelling
        )
        # Input words are already deduplicated, so the model's cache would only add overhead.
        tokenizer.model._resize_cache(0)
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self._word_ends = [vocab[piece] for piece in vocab if piece.endswith(suffix)]

    def encode(self, words: pa.Array) -> pa.ListArray:
        ids = [np.array([], np.int32)]
        for batch in _batch_words(words):
            (encoded,) = self._model.encode_batch_fast(
                [" ".join(batch).translate(self._spelling)]
            )
            ids.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(ids)
        return to_list_array(
            ids, np.diff(np.flatnonzero(np.isin(ids, self._word_ends)), prepend=-1)
        )


class WordTokenizer:
    """Loads a `tokenizers` definition file once and broadcasts it to the tasks that use it.

    `path` defaults to `word_bpe_49k.json` in `TOKENIZER_DIR`. The tokenizer must drop whitespace,
    use an end-of-word suffix and have no decoder configured.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
        self._definition = BroadcastModel(spark, path.read_text(encoding="utf-8"))
        (text, words), added_tokens = (
            _SPLIT_TEST_CASE,
            self._tokenizer.get_added_tokens_decoder().values(),
        )
        if (
            self._tokenizer.decoder
            or any(
                token.content.isalpha()
                or re.search(_LETTER_MARK_BOUNDARY, token.content)
                for token in added_tokens
            )
            or not getattr(self._tokenizer.model, "end_of_word_suffix", None)
            or self.encode_words(pa.array(words)).flatten()
            != self._in_full([text]).flatten()
        ):
            raise ValueError(f"{path.name} does not work word by word")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task has one core, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_words(self) -> _FastPathWordEncoder:
        return _FastPathWordEncoder(self._tokenizer)

    @cached_property
    def id_limit(self) -> int:
        """The largest token ID in the vocabulary, plus one."""
        return max(self._tokenizer.get_vocab(with_added_tokens=True).values()) + 1

    def _in_full(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def splitter(self) -> Callable[[pa.Array], Words]:
        """Return `split_words`, configured to lowercase words whose case the tokenizer ignores."""
        fast_path = self._plain_words
        return partial(
            split_words, caseless=fast_path.pattern if fast_path.ignores_case else None
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word, without adding special tokens."""
        is_simple = np.asarray(
            pc.match_substring_regex(words, self._plain_words.pattern)
        )
        simple_ids = self._plain_words.encode(words.filter(is_simple))
        ids = pa.concat_arrays(
            [simple_ids, *map(self._in_full, _batch_words(words.filter(~is_simple)))]
        )
        positions = np.where(
            is_simple, is_simple.cumsum(), len(simple_ids) + (~is_simple).cumsum()
        )
        return ids.take(positions - 1)

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as `id` and `piece` columns, bounded by the checked file size."""
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        table = pa.table({"id": list(vocab.values()), "piece": list(vocab)})
        return spark.createDataFrame(table)


class TextEncoder:
    """Encodes texts within one task, keeping a bounded cache of encoded words across batches."""

    def __init__(self, tokenizer: WordTokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, treating null as empty."""
        words = Words.of_texts(
            pc.replace_substring_regex(texts, _LETTER_MARK_BOUNDARY, r"\1 \2")
        )
        num_cached = min(len(self._words), _REMEMBERED_WORDS)
        codes, self._words = dictionary_encode(
            pa.concat_arrays([self._words[:num_cached], words.distinct])
        )
        new_ids = self._tokenizer.encode_words(self._words[num_cached:])
        self._ids = pa.concat_arrays([self._ids[:num_cached], new_ids])
        return gather_token_ids(
            self._ids, codes[num_cached:].take(words.codes), words.lengths
        )
