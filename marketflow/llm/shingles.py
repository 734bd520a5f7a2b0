"""Build and hash word shingle sets for documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from marketflow.llm.arrays import RaggedArray
from marketflow.llm.words import NOT_SPACE, WordSpans


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's word shingles, in ascending order.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_size``
    words yields a single shingle, and a text with no words yields an empty set.
    """
    return (
        WordSpans.of(RaggedArray.of_bytes(texts), NOT_SPACE)
        .shingles(shingle_size)
        .distinct()
    )


def compute_fingerprints(shingle_sets: RaggedArray) -> pa.Array:
    """Return a 128-bit fingerprint identifying each shingle set."""
    return pa.array([xxhash.xxh3_128_digest(row) for row in shingle_sets], pa.binary())


def compute_short_hashes(shingle_sets: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each shingle set, for uses where collisions affect only performance."""
    return np.array(
        [xxhash.xxh3_64_intdigest(row) for row in shingle_sets], np.uint64
    ).view(np.int64)
