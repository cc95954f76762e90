"""Ragged arrays for use inside tasks: all rows' values end to end, and each row's length."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_BYTE_WIDTH_THRESHOLDS = np.array([256**width for width in range(8)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row's values, 0 for an empty row."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(lengths), kind)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=kind
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Each row's values as their raw bytes."""
    return binary_from_offsets(values, lengths_to_offsets(lengths) * values.itemsize)


def binary_from_offsets(
    data: np.ndarray | pa.Buffer, bounds: np.ndarray
) -> pa.BinaryArray:
    """The bytes of `data` from each of the `bounds` to the next, without a copy."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_by_codes(
    parts: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """For each row, the bytes of the `parts` that its `codes` name, end to end."""
    _, bounds, data = parts.take(codes).buffers()
    return binary_from_offsets(
        data,
        np.frombuffer(bounds, np.int32, len(codes) + 1)[lengths_to_offsets(lengths)],
    )


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values, and how many each has; null is empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    bounds = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[bounds[0] : bounds[-1]], np.diff(bounds).astype(np.int64)


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values by first appearance; gives each value's number, and the values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return np.asarray(encoded.indices), encoded.dictionary


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense codes for pairs of dense codes."""
    return dictionary_encode(first.astype(np.int64) << 32 | second)[0]


class Words(NamedTuple):
    """The words of some texts, each stored as its place among the distinct ones."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        codes, distinct = dictionary_encode(lists.flatten())
        return cls(distinct, codes, list_lengths(lists))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        filled = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.of_lists(pc.ascii_split_whitespace(filled))


def compress_integers(numbers: np.ndarray) -> bytes:
    """Compress natural numbers that are mostly small.

    Numbers of equal width are stored together, byte by byte, which gives the compressor long
    stretches of one distribution.
    """
    numbers = numbers.astype("<u8").ravel()
    widths = np.zeros(len(numbers), np.uint8)
    for least in _BYTE_WIDTH_THRESHOLDS[
        _BYTE_WIDTH_THRESHOLDS <= numbers.max(initial=0)
    ]:
        widths += numbers >= least
    parts = [len(numbers).to_bytes(8, "little"), widths.tobytes()]
    for width in range(1, int(widths.max(initial=0)) + 1):
        chosen = numbers.compress(widths == width)
        parts.append(chosen.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that `pack` was given."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    widths, data = np.split(data[8:], data[:8].view("<i8"))
    widest = int(widths.max(initial=0))
    numbers = np.zeros(len(widths), np.int32 if widest < 4 else np.int64)
    for width in range(1, widest + 1):
        places = np.flatnonzero(widths == width)
        planes, data = np.split(data, [width * len(places)])
        planes = enumerate(planes.reshape(width, -1))
        numbers[places] = sum(
            plane.astype(numbers.dtype) << 8 * at for at, plane in planes
        )
    return numbers
