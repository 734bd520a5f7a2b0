"""Compute the leading principal component of a tall sparse matrix with a block Krylov method.

The matrix stays distributed in Spark, and its Gram matrix is never materialized. Each iteration
multiplies it by a few trial vectors in a single pass, so time and memory scale linearly with the
number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from marketflow.session import materialize

BLOCK_SIZE = 32
MAX_BASIS_BLOCKS = 8
TOLERANCE = 1e-8

_CELLS_PER_TILE = 2**20


def compute_leading_eigenpair(
    entries: DataFrame, num_cols: int, block: int = BLOCK_SIZE
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of ``X.T @ X`` and a unit eigenvector with a non-negative sum.

    ``entries`` holds ``X`` in coordinate format: ``row``, ``place`` (the zero-based column index, less
    than ``num_cols``) and ``value``.
    """
    if not num_cols:
        return 0.0, np.zeros(0)
    rows = materialize(
        entries.groupBy("row").agg(
            collect_list(struct("place", "value")).alias("cells")
        )
    )
    basis = products = np.zeros((num_cols, 0))
    directions = np.random.default_rng(0).standard_normal((num_cols, block))
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, _multiply_gram_matrix(rows, new_basis)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigvals)[: MAX_BASIS_BLOCKS * block]
        eigvals = eigvals[top_idx]
        basis = basis @ eigvecs[:, top_idx]
        products = products @ eigvecs[:, top_idx]
        directions = (products - basis * eigvals)[:, :block]
        if np.linalg.norm(directions[:, 0]) <= TOLERANCE * eigvals[0]:
            return float(eigvals[0]), np.copysign(1, basis[:, 0].sum()) * basis[:, 0]


def _multiply_gram_matrix(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ vectors`` as per-partition partial sums that are merged in a shuffle."""
    rows_per_tile = max(_CELLS_PER_TILE // len(vectors), 1)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(vectors)
        for batch in batches:
            for start in range(0, len(batch), rows_per_tile):
                sparse_rows = batch["cells"][start : start + rows_per_tile]
                col_indices, values = (
                    field.to_numpy() for field in sparse_rows.flatten().flatten()
                )
                tile = np.zeros((len(sparse_rows), len(vectors)))
                tile[pc.list_parent_indices(sparse_rows).to_numpy(), col_indices] = (
                    values
                )
                total += tile.T @ (tile @ vectors)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = rows.select("cells").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    summed = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return summed["value"].to_numpy().reshape(vectors.shape)
