"""Exact word, repetition and character class counts, computed over batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from isotherm.llm.arrays import (
    Words,
    lengths_to_offsets,
    lengths_to_row_indices,
    pair_codes,
    raw_bytes,
    row_sums,
)

WINDOW_WORDS = 5

_STRETCH = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Character classes in match order: explicit character sets first, then Unicode categories.
_CLASS_CHARACTERS = {
    "space": " \t\x0b\x0c",
    "line_end": "\n\r",
    "pause": ".,;:",
    "emphasis": "!?",
    "symbol": "#*$%&|<>",
}
_CLASS_UNICODE_CATEGORIES = {
    "upper": ("Lu", "Lt"),
    "lower": ("Ll",),
    "uncased": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "other": ("",),
}
CHARACTER_CLASSES = (*_CLASS_CHARACTERS, *_CLASS_UNICODE_CATEGORIES)


def _character_class_index(character: str) -> int:
    category = unicodedata.category(character)
    matches = [character in members for members in _CLASS_CHARACTERS.values()]
    return (
        matches
        + [
            category.startswith(prefixes)
            for prefixes in _CLASS_UNICODE_CATEGORIES.values()
        ]
    ).index(True)


def _count_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class, in chunks to bound intermediate array sizes."""
    characters = str(raw_bytes(texts)[0], "utf-8")
    offsets = lengths_to_offsets(np.asarray(pc.utf8_length(texts).fill_null(0)))
    counts = np.zeros(len(texts) * len(CHARACTER_CLASSES), np.int64)
    for start in range(0, len(characters), _STRETCH):
        code_points = np.frombuffer(
            characters[start : start + _STRETCH].encode("utf-32-le"), "<u4"
        )
        class_lookup = np.bincount(code_points)
        present = np.flatnonzero(class_lookup)
        class_lookup[present] = [
            _character_class_index(chr(code_point)) for code_point in present
        ]
        lengths_in_chunk = np.diff(offsets.clip(start, start + _STRETCH))
        row_offsets = np.arange(0, len(counts), len(CHARACTER_CLASSES)).repeat(
            lengths_in_chunk
        )
        counts += np.bincount(
            row_offsets + class_lookup[code_points], minlength=len(counts)
        )
    return counts.reshape(len(texts), len(CHARACTER_CLASSES))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each dense code."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


class TextStats:
    """Per-text counts. Words are split on ASCII whitespace, and null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.words = Words.of_texts(texts)
        self.n_words = self.words.lengths
        self.owners = lengths_to_row_indices(self.n_words)
        self.classes = _count_classes(texts)
        self._own_words = pair_codes(self.owners, self.words.codes)

    def characters(self, *classes: str) -> np.ndarray:
        return self.classes[:, [CHARACTER_CLASSES.index(name) for name in classes]].sum(
            axis=1
        )

    def word_chars(self) -> np.ndarray:
        return self.classes.sum(axis=1) - self.characters("space", "line_end")

    def words_where(self, vocab_mask: pa.BooleanArray) -> np.ndarray:
        """Count each text's words selected by `vocab_mask`, a mask over the distinct words."""
        return row_sums(np.asarray(vocab_mask)[self.words.codes], self.n_words)

    def distinct_words(self) -> np.ndarray:
        return row_sums(_is_first_occurrence(self._own_words), self.n_words)

    def commonest_word(self) -> np.ndarray:
        """Return the count of the most frequent word in each text."""
        max_counts = np.zeros(len(self.n_words), np.int64)
        np.maximum.at(
            max_counts, self.owners, np.bincount(self._own_words)[self._own_words]
        )
        return max_counts

    def repeat_words(self) -> np.ndarray:
        """Count the words covered by 5-grams that occur more than once in the same text."""
        word_codes = ngrams = self._own_words
        starts = np.arange(len(word_codes))
        # An n-gram can only repeat if its prefix does, so most candidates are pruned early.
        for offset in range(1, WINDOW_WORDS):
            is_repeated = (np.bincount(ngrams)[ngrams] > 1) & (
                starts + offset < len(word_codes)
            )
            starts = starts[is_repeated]
            ngrams = pair_codes(ngrams[is_repeated], word_codes[starts + offset])
        starts = starts[np.bincount(ngrams)[ngrams] > 1]
        is_covered = np.zeros(len(word_codes), bool)
        is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
        return row_sums(is_covered, self.n_words)

    def min_hashes(self, shingle_words: int) -> np.ndarray:
        """Return each text's MinHash over word shingles, which near-duplicates tend to share.

        Texts shorter than one shingle all get the same value.
        """
        vocab = self.words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64)[
            self.words.codes
        ]
        hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
        for start in range(shingle_words):
            hashes = (
                hashes ^ word_hashes[start : start + len(hashes)]
            ) * _HASH_MULTIPLIER
        row_indices = self.owners[: len(hashes)]
        in_same_text = row_indices == self.owners[shingle_words - 1 :]
        min_hashes = np.full(len(self.n_words), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, row_indices[in_same_text], hashes[in_same_text])
        return min_hashes

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
        lines = Words.of_lists(pc.split_pattern(self._texts, "\n"))
        is_nonblank = np.asarray(
            pc.not_equal(pc.ascii_trim_whitespace(lines.distinct), "")
        )[lines.codes]
        is_duplicate = ~_is_first_occurrence(
            pair_codes(lengths_to_row_indices(lines.lengths), lines.codes)
        )
        return row_sums(is_nonblank, lines.lengths), row_sums(
            is_nonblank & is_duplicate, lines.lengths
        )
