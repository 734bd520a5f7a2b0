"""Compare the generic operators with brute-force results, using far more slices than the data requires."""

from __future__ import annotations

import bisect
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, first, floor, last, lit, row_number

from marketflow.operators.asof import asof_join
from marketflow.operators.clustering import kmeans_label, standardize
from marketflow.operators.comovement import pairwise_correlations
from marketflow.operators.components import connected_components
from marketflow.operators.eigen import compute_leading_eigenpair
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.slicing import MAX_SLICES, assign_slice_ids
from marketflow.operators.smoothing import DecayedSum, with_decayed_sums
from marketflow.operators.timeline import SLICE_COLUMN, RunningAggregate, Timeline


@pytest.fixture(scope="module")
def series(sliced_spark):
    """Build skewed data with a hot key, a hot timestamp, a key too rare to be in every slice, and nulls."""
    rng = random.Random(0)
    rows = [
        (
            rng.choices(["hot", "mild", "rare", ""], [70, 24, 3, 3])[0],
            rng.choice([40, rng.randrange(-50, 100)]),
            row_id,
            rng.choice([None, rng.randrange(-9, 10)]),
        )
        for row_id in range(600)
    ]
    return sliced_spark.createDataFrame(
        rows, "key string, time long, id long, value long"
    ).cache()


def collect_sorted_by_id(df, *columns):
    return sorted(df.select("id", *columns).collect())


def test_slices_are_balanced_despite_timestamp_skew(series):
    timeline = Timeline.of(series, ["key"], ["time", "id"])
    sizes = [
        row["count"]
        for row in timeline.sliced(series).groupBy(SLICE_COLUMN).count().collect()
    ]
    assert len(sizes) >= 4
    assert max(sizes) <= 2 * 600 / len(sizes)


def test_slice_ids_match_bisect_right(spark):
    boundaries = [
        (Decimal("-1.5"), 3),
        (Decimal("0E-8"), 0),
        (Decimal("0E-8"), 2),
        (Decimal("1E-8"), 1),
    ]
    rows = [
        (Decimal(value), tiebreak)
        for value in ("-2", "-1.5", "0", "1E-8", "7")
        for tiebreak in range(5)
    ]
    df = spark.createDataFrame(rows, "value decimal(18,8), tie long")
    for value, tiebreak, slice_id in assign_slice_ids(
        df, ["value", "tie"], boundaries, "number"
    ).collect():
        assert slice_id == bisect.bisect_right(boundaries, (value, tiebreak))


def test_running_count_supports_max_slices(spark):
    timeline = Timeline(
        ("key",), ("id",), tuple((2 * slice_id,) for slice_id in range(1, MAX_SLICES))
    )
    df = spark.range(2 * MAX_SLICES).withColumn("key", lit("only"))
    actual = timeline.running(df, position=RunningAggregate.count())
    assert actual.where(F.col("position") != F.col("id") + 1).isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(series, keys):
    df = series.withColumn("period", floor(F.col("time") / 25))
    actual = Timeline.of(series, keys, ["time", "id"]).running(
        df,
        period="period",
        total=RunningAggregate.sum("value"),
        period_total=RunningAggregate.sum("value").per_period(),
        position=RunningAggregate.count(),
        record=RunningAggregate.max("value").before(),
        first=RunningAggregate.first("value"),
        last=RunningAggregate.last("value").before(),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "total": F.sum("value").over(window),
        "period_total": F.sum("value").over(window.partitionBy(*keys, "period")),
        "position": row_number().over(window),
        "record": F.max("value").over(preceding_window),
        "first": first("value", True).over(window),
        "last": last("value", True).over(preceding_window),
    }
    assert collect_sorted_by_id(actual, *expected) == collect_sorted_by_id(
        df.withColumns(expected), *expected
    )


def test_moving_windows_span_multiple_slices(series):
    def collect_window_ids(window):
        return collect_list("id").over(window.rowsBetween(-25, 3))

    timeline = Timeline.of(series, ["key"], ["time", "id"])
    actual = timeline.moving(
        series, before=25, after=3, ids=collect_window_ids(timeline.window())
    )
    expected = series.withColumn(
        "ids", collect_window_ids(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_sorted_by_id(actual, "ids") == collect_sorted_by_id(expected, "ids")


@pytest.mark.parametrize("tolerance", [None, 3])
def test_asof_join_matches_latest_row_within_tolerance(series, tolerance):
    left = series.where("id < 300")
    right = series.where("id >= 300").withColumn("source", F.col("id"))
    joined = asof_join(
        left,
        {"match": right},
        keys=["key"],
        on="time",
        tiebreak="id",
        tolerance=tolerance,
    )
    right_rows = right.collect()

    def find_match_id(row):
        candidates = [
            (right_row.time, right_row.id)
            for right_row in right_rows
            if right_row.key == row.key
            and 0 <= row.time - right_row.time <= (tolerance or math.inf)
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_by_id(joined, "match.source") == sorted(
        (row.id, find_match_id(row)) for row in left.collect()
    )


def test_percentiles_are_exact(series):
    percentiles = {"p1": 1, "p50": 50, "p70": 70, "p100": 100}
    rows = series.collect()
    actual = exact_percentiles(series, ["key"], "time", percentiles).collect()
    assert len(actual) == 4
    for key, *values in actual:
        times = sorted(row.time for row in rows if row.key == key)
        assert values == [
            times[-(-percentile * len(times) // 100) - 1]
            for percentile in percentiles.values()
        ]


def test_decayed_sums_keep_precision_over_long_run_of_zeros(spark):
    values = [
        random.Random(position).random() if position < 700 else 0.0
        for position in range(6000)
    ]
    df = spark.createDataFrame(
        [("a", *row) for row in enumerate(values, 1)], "key string, id long, x double"
    )
    decays = {"quick": 0.2, "slow": 0.95}
    sums = with_decayed_sums(
        df,
        ["key"],
        "id",
        **{name: DecayedSum(df.x, decay) for name, decay in decays.items()},
    )
    rows = collect_sorted_by_id(sums, *decays)
    for name, decay in decays.items():
        expected = list(
            itertools.accumulate(values, lambda acc, value: decay * acc + value)
        )
        assert [row[name] for row in rows] == pytest.approx(
            expected, rel=1e-10, abs=1e-300
        )


def test_correlations_merge_across_tiles(spark):
    rng = np.random.default_rng(0)
    data = {f"s{i}": dict(enumerate(rng.normal(size=60))) for i in range(6)}
    data["sparse"] = {time: data["s0"][time] + rng.normal() for time in range(0, 60, 7)}
    data["constant"] = dict.fromkeys(range(60), 0.1)
    data["nearly"] = dict(enumerate(1 + 1e-6 * rng.normal(size=60)))
    data["apart"] = {100: 1.0, 101: 2.0}
    points = spark.createDataFrame(
        [
            (name, time, float(value))
            for name, values in data.items()
            for time, value in values.items()
        ],
        "series string, time long, value double",
    )
    pairs = pairwise_correlations(points, tile_series=3, tile_times=16)
    actual = {(a, b): stats for a, b, *stats in pairs.collect()}
    assert sorted(actual) == list(
        itertools.combinations(sorted(data.keys() - {"apart"}), 2)
    )
    for (a, b), (n, correlation) in actual.items():
        common_times = data[a].keys() & data[b].keys()
        assert n == len(common_times)
        if "constant" in (a, b):
            assert correlation is None
        else:
            expected = np.corrcoef(
                [[data[name][time] for time in common_times] for name in (a, b)]
            )[0, 1]
            assert correlation == pytest.approx(expected, abs=1e-9)


def test_connected_components_handle_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (7, 7),
        (150, 100),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(60)),
        *((n, 100) for n in [*range(100, 130), 150]),
    ]


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([], 0),
        ([0.1] * 9, 1),
        ([0.1, 0.7] * 5, 2),
        ([0.0, 0.001, 0.002, 0.003, 9.0] * 3, 4),
    ],
)
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    points = standardize(
        spark.createDataFrame([(value,) for value in values], "x double"), z=F.col("x")
    )
    labels = points.select(kmeans_label(points, ["z"], 4)).distinct().collect()
    assert sorted(label for (label,) in labels) == list(range(clusters))


def test_kmeans_converges_and_assigns_outlier_its_own_cluster(spark):
    values = [*np.random.default_rng(0).normal(size=2_000).tolist(), 500.0]
    points = spark.createDataFrame([(value,) for value in values], "x double")
    actual = points.select(
        "x", kmeans_label(points, ["x"], 3).alias("cluster")
    ).toPandas()
    centroids = actual.groupby("cluster").x.mean().to_numpy()
    assert centroids.max() == 500
    assert (
        np.abs(actual.x.to_numpy()[:, None] - centroids).argmin(axis=1)
        == actual.cluster
    ).all()


def test_leading_eigenpair_converges_when_columns_far_exceed_block_size(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80, 50)) * (rng.random((80, 50)) < 0.3)
    entries = [
        (int(row), int(col), float(matrix[row, col]))
        for row, col in zip(*matrix.nonzero())
    ]
    sparse_df = spark.createDataFrame(entries, "row int, place int, value double")
    eigenvalue, eigenvector = compute_leading_eigenpair(sparse_df, 50, block=3)
    assert eigenvalue == pytest.approx(np.linalg.norm(matrix, 2) ** 2)
    assert (
        matrix.T @ matrix @ eigenvector
        == pytest.approx(eigenvalue * eigenvector, abs=1e-6)
        and eigenvector.sum() >= 0
    )
