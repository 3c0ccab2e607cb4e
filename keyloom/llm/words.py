"""Vectorized splitting of text batches into words and characters, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    get_parent_indices,
    expand_ranges,
    segment_sum,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words stored as byte ranges of UTF-8 `data`. Text i contains the words at `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return get_parent_indices(self.bounds)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in 8-byte blocks."""
        block_bounds = lengths_to_bounds((self.ends - self.starts + 7) >> 3)
        word_indices = get_parent_indices(block_bounds)
        byte_offsets = self.starts[word_indices] + (
            (np.arange(len(word_indices)) - block_bounds[word_indices]) << 3
        )
        bytes_left = self.ends[word_indices] - byte_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[
            byte_offsets
        ]
        blocks &= _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return segment_sum(
            mix64(blocks + bytes_left.view(np.uint64) * GOLDEN_GAMMA), block_bounds
        )

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at the given indices as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return from_bytes(
            self.data[expand_ranges(self.starts[indices], lengths)],
            lengths_to_bounds(lengths),
        )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's bounds within them."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in characters for code in range(256))), bool
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and each text's bounds within them."""
    data, bounds = to_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_bounds(segment_sum(is_code_point_start(data), bounds))


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, cuts: np.ndarray | None = None
) -> Words:
    """Split texts into non-empty words on the ASCII `separators`, and also before each byte offset in `cuts`."""
    data, bounds = to_bytes(texts)
    in_word = ~is_one_of(data, separators)
    # continues_word[i] is true if bytes i - 1 and i belong to the same word.
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds if cuts is None else np.concatenate([bounds, cuts])] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
