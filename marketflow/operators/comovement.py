"""Pairwise statistics for many time series, computed as a tiled matrix product.

A self-join would produce every pair at every time step. Instead, the time-by-series matrix is
partitioned into tiles of bounded size. Each task multiplies one tile and returns a single summary
per pair covering thousands of time steps. These partial aggregates are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from marketflow.functions.numbers import has_multiple_values
from marketflow.session import materialize

TILE_SERIES = 256
TILE_TIMES = 4096

_MOMENT_COLUMNS = ("mean_a", "mean_b", "scatter_a", "scatter_b", "scatter_ab")
_SUMMARY_SCHEMA = "a string, b string, n bigint, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)

# A scatter below this fraction of its raw sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _compute_two_pass_moments(a: np.ndarray, b: np.ndarray) -> tuple[float, ...]:
    """Compute moments in two passes, shifting by the first value so a constant series has exactly zero scatter."""
    shifted_a, shifted_b = a - a[0], b - b[0]
    centered_a = shifted_a - shifted_a.mean()
    centered_b = shifted_b - shifted_b.mean()
    means = a[0] + shifted_a.mean(), b[0] + shifted_b.mean()
    return (
        *means,
        centered_a @ centered_a,
        centered_b @ centered_b,
        centered_a @ centered_b,
    )


def _summarize_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the count, means and scatter for each pair of series over their common time steps."""
    row, times = pd.factorize(tile["time"])
    col, names = pd.factorize(tile["series"], sort=True)
    values, observed = np.zeros((2, len(times), len(names)))
    values[row, col], observed[row, col] = tile["value"], 1
    band = np.zeros(len(names), dtype=int)
    band[col] = tile["band"]

    counts = observed.T @ observed
    sums = values.T @ observed
    squares = (values**2).T @ observed
    on_diagonal = tile["low_band"].iat[0] == tile["high_band"].iat[0]
    a, b = np.nonzero(
        np.triu((counts > 0) & (on_diagonal | (band[:, None] != band)), 1)
    )
    n = counts[a, b]
    mean_a, mean_b = sums[a, b] / n, sums[b, a] / n
    scatter_a = squares[a, b] - n * mean_a**2
    scatter_b = squares[b, a] - n * mean_b**2
    scatter_ab = (values.T @ values)[a, b] - n * mean_a * mean_b
    moments = np.column_stack([mean_a, mean_b, scatter_a, scatter_b, scatter_ab])

    unstable = (scatter_a < _CANCELLATION_THRESHOLD * squares[a, b]) | (
        scatter_b < _CANCELLATION_THRESHOLD * squares[b, a]
    )
    for pair in np.flatnonzero(unstable & (n > 1)):
        overlap = observed[:, a[pair]] * observed[:, b[pair]] > 0
        moments[pair] = _compute_two_pass_moments(
            values[overlap, a[pair]], values[overlap, b[pair]]
        )
    return pd.DataFrame(
        {
            "a": names[a],
            "b": names[b],
            "n": n.astype(int),
            **dict(zip(_MOMENT_COLUMNS, moments.T)),
        }
    )


def _summarize_tiles(points: DataFrame, tile_series: int, tile_times: int) -> DataFrame:
    num_series, num_times = points.agg(
        approx_count_distinct("series"), approx_count_distinct("time")
    ).first()
    num_bands = max(1, math.ceil(num_series / tile_series))
    num_blocks = max(1, math.ceil(num_times / tile_times))
    tiled_points = points.withColumns(
        {
            "band": pmod(F.hash("series"), lit(num_bands)),
            "block": pmod(F.hash("time"), lit(num_blocks)),
            "other_band": explode(sequence(lit(0), lit(num_bands - 1))),
        }
    ).withColumns(
        {
            "low_band": least("band", "other_band"),
            "high_band": greatest("band", "other_band"),
        }
    )
    tiles = tiled_points.drop("other_band").groupBy("block", "low_band", "high_band")
    return tiles.applyInPandas(_summarize_tile, _SUMMARY_SCHEMA)


def pairwise_correlations(
    points: DataFrame,
    min_overlap: int = 1,
    tile_series: int = TILE_SERIES,
    tile_times: int = TILE_TIMES,
) -> DataFrame:
    """Compute the Pearson ``correlation`` of series ``a`` < ``b`` with ``n`` >= ``min_overlap`` common times.

    ``points`` has columns ``series``, ``time`` and ``value``, with at most one row per series and time,
    and is read twice. The correlation covers only the common times and is null if either series is
    constant over them. Series shorter than ``min_overlap`` are filtered out before tiling.
    """
    # Centering keeps the per-tile means small, so merging them in one aggregation preserves precision.
    series_stats = points.groupBy("series").agg(
        avg("value").alias("centre"), count("*").alias("length")
    )
    eligible = points.join(series_stats.where(F.col("length") >= min_overlap), "series")
    centered = materialize(
        eligible.selectExpr("series", "time", "value - centre AS value")
    )
    n = F.col("n")

    def merge_scatter(name: str, mean_x: str, mean_y: str) -> Column:
        product_of_sums = F.sum(n * F.col(mean_x)) * F.sum(n * F.col(mean_y))
        between = F.sum(n * F.col(mean_x) * F.col(mean_y)) - product_of_sums / F.sum(n)
        return F.sum(name) + when(
            has_multiple_values(mean_x) & has_multiple_values(mean_y), between
        ).otherwise(0.0)

    scale = merge_scatter("scatter_a", "mean_a", "mean_a") * merge_scatter(
        "scatter_b", "mean_b", "mean_b"
    )
    correlation = when(
        scale > 0, merge_scatter("scatter_ab", "mean_a", "mean_b") / sqrt(scale)
    )
    pairs = _summarize_tiles(centered, tile_series, tile_times).groupBy("a", "b")
    return pairs.agg(F.sum(n).alias("n"), correlation.alias("correlation")).where(
        n >= min_overlap
    )
