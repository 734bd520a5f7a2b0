"""Range-partition an ordered table into contiguous slices with roughly equal row counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, split, when
from pyspark.sql.types import ArrayType

SliceBoundary = tuple
"""The values of the order columns at which a slice begins."""

# Smaller slices do not justify the overhead of a separate task.
MIN_SLICE_ROWS_SETTING = "spark.marketflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32


def sample_slice_boundaries(
    df: DataFrame, order: Sequence[str], row_weight: int = 1
) -> list[SliceBoundary]:
    """Return ascending boundaries that split ``df`` evenly on its numeric ``order`` columns.

    The slice count scales with table size; ``row_weight`` is the cost of a row relative to an ordinary
    row. Boundaries follow the data distribution rather than fixed time intervals, so a high-volume minute,
    or even millisecond, spans many slices. Sampling only affects load balancing: results are the same
    for any boundaries. At most about ``MAX_SLICES * SAMPLES_PER_SLICE`` values are collected to the driver.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    fraction = min(1.0, SAMPLES_PER_SLICE * row_weight / min_rows)
    sample = df.select(*order).sample(fraction, seed=1).persist()
    try:
        sample_size = max(sample.count(), 1)
        estimated_rows = row_weight * sample_size / fraction
        parallelism = min(
            SLICES_PER_CORE * spark.sparkContext.defaultParallelism,
            estimated_rows / min_rows,
        )
        num_slices = math.ceil(
            min(max(parallelism, estimated_rows / ROWS_PER_SLICE), MAX_SLICES)
        )
        subsample = sample.sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / sample_size), seed=2
        ).toArrow()
    finally:
        sample.unpersist()
    sorted_sample = subsample.sort_by([(name, "ascending") for name in order])
    boundary_indices = {
        i * len(sorted_sample) // num_slices for i in range(num_slices)
    } - {0}
    boundary_rows = sorted_sample.take(pa.array(boundary_indices, pa.int64()))
    return sorted({tuple(row.values()) for row in boundary_rows.to_pylist()})


def assign_slice_ids(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[SliceBoundary], name: str
) -> DataFrame:
    """Add the slice ID as column ``name``: the number of ascending ``boundaries`` at or before each row.

    The binary search is unrolled so that it stays in generated code. Each step passes through a
    single-row generator, because optimizing the steps as plain projections takes exponential time.
    """
    types = [ArrayType(df.schema[key].dataType) for key in order]
    df = df.withColumn(name, explode(lit([0])))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**power - 1 :: 2 ** (power + 1)]
        boundary = [
            get(_literal_array(values, dtype), name)
            for values, dtype in zip(zip(*midpoints), types)
        ]
        next_index = 2 * col(name) + when(
            _is_at_or_after(order, boundary), 1
        ).otherwise(0)
        df = df.withColumn(name, explode(array(next_index)))
    return df


def _literal_array(values: Sequence, array_type: ArrayType) -> Column:
    """Encode the values as a string that Spark constant-folds into a single array literal."""
    return split(lit(",".join(map(str, values))), ",").cast(array_type)


def _is_at_or_after(order: Sequence[str], boundary: Sequence[Column]) -> Column:
    first_col = col(order[0])
    if len(order) == 1:
        return first_col >= boundary[0]
    return (first_col > boundary[0]) | (
        (first_col == boundary[0]) & _is_at_or_after(order[1:], boundary[1:])
    )
