"""Score text quality with a k-nearest-neighbours (k-NN) classifier.

The training embeddings are broadcast, with their size bounded by ``max_examples`` and ``dimensions``.
Each task multiplies blocks of document embeddings by the full training matrix, so the neighbour
search is exact and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.arrays import RaggedArray, chunk_text_batches
from marketflow.llm.corpus import select_texts, sample_training_examples
from marketflow.llm.latent_space import LatentSpace, fit_latent_space

MAX_BROADCAST_BYTES = 256 * 2**20

_COSINES_PER_BLOCK = 2**20
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality classifier over labelled, unit-length embeddings."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the k-NN prediction (0 to 1) for its full text.

        Null or empty texts have no neighbours. Identical texts get the same score regardless of id, and
        duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
        """
        model_arrays = (self.space.projection, self.vectors, self.labels)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model_arrays)
        neighbours = self.neighbours

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            projection, vectors, labels = broadcast_model.value
            for chunk in chunk_text_batches(batches):
                scores = predict_knn(
                    LatentSpace(projection).embed(chunk["text"]),
                    vectors,
                    labels,
                    neighbours,
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return select_texts(documents).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each query's nearest ``neighbours`` vectors, weighted by cosine similarity.

    Ties with the k-th neighbour are included, and vectors with non-positive similarity are excluded. If
    no neighbour qualifies, fall back to the mean of all labels, or 0.5 if there are no labels.
    """
    if not len(labels):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = max(len(labels) - neighbours, 0)
    block_size = max(_COSINES_PER_BLOCK // len(labels), 1)
    for start in range(0, len(queries), block_size):
        cosines = queries[start : start + block_size] @ vectors.T
        min_cosine = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        query_idx, train_idx = np.divmod(
            np.flatnonzero(cosines >= min_cosine), len(labels)
        )
        weights = cosines[query_idx, train_idx]
        total, positive = (
            np.bincount(query_idx, w, len(cosines))
            for w in (weights, weights * labels[train_idx])
        )
        np.divide(
            positive, total, out=scores[start : start + block_size], where=total > 0
        )
    # Round because floating-point error in the matrix product depends on which block a row is in.
    return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a k-NN model on at most ``max_examples`` documents labelled in ``labels.quality``.

    Null labels, conflicting labels and labels with no matching document are ignored.
    """
    if (
        min(max_examples, dimensions, neighbours) < 1
        or 8 * max_examples * dimensions > MAX_BROADCAST_BYTES
    ):
        raise ValueError(
            f"sizes must be positive, and the vectors at most {MAX_BROADCAST_BYTES} bytes"
        )
    examples = sample_training_examples(documents, labels, "quality", max_examples)
    space = fit_latent_space(select_texts(documents), examples, dimensions)

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            vectors = RaggedArray.of_sizes(
                space.embed(chunk["text"]).ravel(), np.full(len(chunk), dimensions)
            )
            yield pa.record_batch(
                {"label": chunk["label"], "vector": vectors.to_lists()}
            )

    embeddings = examples.mapInArrow(
        embed_batches, "label int, vector array<double>"
    ).toArrow()
    vectors = RaggedArray.of_lists(embeddings["vector"]).values.reshape(-1, dimensions)
    return QualityModel(space, vectors, embeddings["label"].to_numpy(), neighbours)
