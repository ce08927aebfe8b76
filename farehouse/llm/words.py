"""Vectorized tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """The flattened words of a batch of texts. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        self._in_word = in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = word_boundaries[0::2]
        self._text_starts = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64) + 1
        )
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow binary array."""
        return binary_array(self._data[self._in_word], lengths_to_offsets(self.lengths))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def starts(self) -> np.ndarray:
        """Each word's byte offset in its text."""
        return self._starts - np.repeat(self._text_starts[:-1], self.counts)

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary of distinct words, and each word's index into it."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self._data[1:], self._starts, self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an Arrow binary array; the inverse of ``binary_array``."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return each hash's bucket index in a table of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``, read in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    spans = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 + 8 * positions_within_runs(extra_block_counts)
    np.add.at(
        hashes,
        spans,
        mix64(
            hash_blocks(starts[spans] + block_offsets, lengths[spans] - block_offsets)
            ^ hashes[spans]
        ),
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty string."""
    data, offsets = bytes_and_offsets(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` unsigned values starting at each position, zero-padding past the end."""
    padded = np.pad(values.astype(np.uint64, copy=False), (0, length))
    hashes = np.full(len(values), length, np.uint64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(values)]
    return mix64(hashes)
