"""Latent semantic analysis: embed texts as low-dimensional unit vectors.

A text's terms are its hashed words and word shapes. Shapes capture what a bag of words loses:
capitalization, attached punctuation and consecutive repeated words. Terms are weighted by inverse
document frequency and projected onto the leading singular vectors of the term matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.arrays import RaggedArray, splitmix64, chunk_text_batches
from marketflow.llm.words import NOT_SPACE, WordSpans, byte_class

WORD_BUCKETS = 4_096
SHAPE_BUCKETS = 1_024
NUM_TERMS = WORD_BUCKETS + SHAPE_BUCKETS

_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 8
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")


def _build_char_shape_table() -> np.ndarray:
    """Map uppercase letters to "A", digits to "0", other letters to "a" and ASCII symbols to themselves."""
    table = np.arange(256, dtype=np.uint64)
    for first, last, shape in ("AZA", "aza", "090", "\x80\xffa"):
        table[ord(first) : ord(last) + 1] = ord(shape)
    return table


_CHAR_SHAPES = _build_char_shape_table()


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and one column per hashed term."""
    data = RaggedArray.of_bytes(texts)
    words = WordSpans.of(data, _WORD_BYTES)
    tokens = WordSpans.of(data, NOT_SPACE, lower=False)

    hashes = tokens.hashes()
    chars = np.frombuffer(tokens.data, np.uint8)
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[tokens.offsets] = 0
    shapes = (
        _CHAR_SHAPES[chars[tokens.starts]] << 16
        | _CHAR_SHAPES[chars[tokens.ends - 1]] << 8
        | is_repeat[:-1]
    )

    term_ids = [
        words.per_text(words.hashes() % WORD_BUCKETS),
        tokens.per_text(WORD_BUCKETS + splitmix64(shapes) % SHAPE_BUCKETS),
    ]
    flat_indices = np.concatenate(
        [ids.owners() * NUM_TERMS + ids.values.view(np.int64) for ids in term_ids]
    )
    return np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS).reshape(
        len(texts), NUM_TERMS
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 1e-9, norms, np.inf)


@dataclass(frozen=True)
class LatentSpace:
    """A projection of term counts that includes the IDF weights."""

    projection: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no terms in the space."""
        return _normalize_rows(np.sqrt(count_terms(texts)) @ self.projection)


def fit_latent_space(
    corpus: DataFrame, examples: DataFrame, dimensions: int
) -> LatentSpace:
    """Fit IDF weights on ``corpus`` and singular vectors on ``examples``; both need a ``text`` column.

    The singular vectors are computed by randomized subspace iteration, with one Spark pass per step.
    """
    doc_frequency = _sum_over_texts(
        corpus, (NUM_TERMS,), lambda counts: np.count_nonzero(counts, axis=0)
    )
    idf_weights = np.log((1 + corpus.count()) / (1 + doc_frequency)) + 0.1

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        def multiply_chunk(counts: np.ndarray) -> np.ndarray:
            tfidf = _normalize_rows(np.sqrt(counts) * idf_weights)
            return tfidf.T @ (tfidf @ basis)

        return _sum_over_texts(examples, basis.shape, multiply_chunk)

    sketch = np.random.default_rng(1).standard_normal(
        (NUM_TERMS, dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        sketch = multiply_by_gram(np.linalg.qr(sketch)[0])
    singular_vectors, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)
    components = np.where(singular_values > 1e-9, singular_vectors, 0.0)
    return LatentSpace(idf_weights[:, None] * components[:, :dimensions])


def _sum_over_texts(
    texts: DataFrame, shape: tuple[int, ...], map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``map_fn`` to each chunk's term counts and sum the resulting arrays of the given ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in chunk_text_batches(batches):
            total += map_fn(count_terms(chunk["text"]))
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": flat_indices, "value": total.ravel()[flat_indices]}
        )

    partial_sums = texts.select("text").mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result
