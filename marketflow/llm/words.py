"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marketflow.llm.arrays import RaggedArray, splitmix64, split_bytes

_LANE_BYTES = 8
_LANES_PER_WORD = 4
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def in_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a ``byte_class`` table."""
    return np.frombuffer(data.translate(table), np.bool_)


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as byte ranges of ``data``.

    Text ``i`` contains the words from index ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, word_class: bytes, lower: bool = True) -> WordSpans:
        """Tokenize UTF-8 texts into maximal runs of ``word_class`` bytes, optionally lowercasing A-Z first."""
        data = b"\n".join([b"", *texts, b"\n" * _LANE_BYTES])
        data = data.lower() if lower else data
        word_mask = in_class(data, word_class)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def per_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values by text."""
        return RaggedArray(values, self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = self.ends - self.starts
        lengths = lengths if max_bytes is None else np.minimum(lengths, max_bytes)
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def read_lane(idx: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                lanes[self.starts[idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, _LANE_BYTES)]
            )

        hashes = splitmix64(read_lane(slice(None), 0)) + lengths.astype(np.uint64)
        remaining = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LANE_BYTES * _LANES_PER_WORD, _LANE_BYTES):
            hashes[remaining] = splitmix64(hashes[remaining]) ^ read_lane(
                remaining, offset
            )
            remaining = remaining[lengths[remaining] > offset + _LANE_BYTES]
        for word_idx, start in zip(remaining, self.starts[remaining]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_idx]]
            )
        return splitmix64(hashes)

    def runs(self, width: int) -> RaggedArray:
        """Return the start index of each n-gram of ``width`` words. A shorter, non-empty text counts as one."""
        counts = self.counts
        return RaggedArray.ranges(
            self.offsets[:-1], np.maximum(counts - width + 1, np.minimum(counts, 1))
        )

    def shingles(self, width: int) -> RaggedArray:
        """Return a 64-bit hash of each n-gram in ``runs``. It depends only on the words, not on ``width``."""
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width), 0)
        combined = padded[width - 1 :]
        for offset in reversed(range(width - 1)):
            combined = (
                combined * _HASH_MULTIPLIER + padded[offset : offset + len(combined)]
            )
        starts = self.runs(width)
        return RaggedArray(
            splitmix64(combined[starts.values + width * starts.owners()]),
            starts.offsets,
        )

    def spelled(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return lists of strings, where list ``i`` has ``counts[i]`` words starting at ``start_indices[i]``."""
        word_indices = RaggedArray.ranges(start_indices, counts)
        words_and_separators = split_bytes(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        strings = (
            words_and_separators.take(2 * word_indices.values)
            .cast(pa.binary())
            .view(pa.string())
        )
        return pa.ListArray.from_arrays(
            pa.array(word_indices.offsets, pa.int32()), strings
        )
