"""Low-dimensional k-means that runs many restarts in few passes over the data.

All restarts run together on points pre-aggregated into grid cells, and the best result is then refined
on the full dataset. Both phases run to convergence, with one aggregation per iteration.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
)

from marketflow.operators.rows import top_n_per_group
from marketflow.session import materialize

GRID_STEP = 0.25
NUM_RESTARTS = 24

Centroids = list[list[float]]

# Relative cost changes this small come from floating-point summation order and do not count as improvement.
_EPSILON = 1e-12


def standardize(df: DataFrame, **features: Column) -> DataFrame:
    """Add the z-score of each feature, or 0 if the feature is constant."""
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features.values()
        )
    ).first()
    return df.withColumns(
        {
            name: (feature - mean) / stddev if has_variance else lit(0.0)
            for (name, feature), (mean, stddev, has_variance) in zip(
                features.items(), stats
            )
        }
    )


def kmeans_label(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit ``k`` clusters to standardized points and return an expression for each row's cluster label.

    Clusters 0 to k - 1 are all non-empty, unless there are fewer than ``k`` distinct points.
    """
    grid = array(*(floor(F.col(feature) / GRID_STEP) for feature in features)).alias(
        "cell"
    )
    means = (avg(feature).alias(feature) for feature in features)
    cells = materialize(points.groupBy(grid).agg(count("*").alias("weight"), *means))
    fits = list(
        _run_lloyd(cells, features, k, _sample_initial_centroids(cells, features, k))
    )
    if not fits:
        return lit(0)
    ((_, centroids),) = _run_lloyd(
        points.select(*features, lit(1).alias("weight")), features, k, [min(fits)[1]]
    )
    return _nearest_centroid(features, k, _centroids_literal([centroids])[0])["cluster"]


def _sample_initial_centroids(
    cells: DataFrame, features: Sequence[str], k: int
) -> list[Centroids]:
    """Draw a weighted sample of ``k`` cells, without replacement, for each restart."""
    candidates = cells.withColumn(
        "restart", explode(sequence(lit(1), lit(NUM_RESTARTS)))
    )
    uniform = (pmod(xxhash64("cell", "restart"), lit(2**52)) + 1) / 2**52
    sampled = top_n_per_group(
        candidates, ["restart"], [-log(uniform) / F.col("weight")], k
    )
    initial_centroids = sampled.groupBy("restart").agg(
        sort_array(collect_list(array(*features)))
    )
    return [centroids for _, centroids in initial_centroids.collect()]


def _run_lloyd(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    initial_centroids: Sequence[Centroids],
) -> Iterator[tuple[float, Centroids]]:
    """Run weighted Lloyd's algorithm for all initializations at once, yielding each final cost and centroids."""
    nearest = _nearest_centroid(features, k, F.col("centres"))
    weight = F.col("weight")
    point = array(*features)
    aggregates = [
        array(
            *(F.sum(weight * F.col(feature)) / F.sum(weight) for feature in features)
        ).alias("mean"),
        F.sum(weight * nearest["distance"]).alias("cost"),
        F.min(point).alias("least"),
        F.max(point).alias("greatest"),
    ]
    runs = [(math.inf, centroids) for centroids in initial_centroids]
    while runs:
        exploded_runs = posexplode(
            _centroids_literal([centroids for _, centroids in runs])
        ).alias("run", "centres")
        grouped = df.select("weight", *features, exploded_runs).groupBy(
            "run", nearest["cluster"].alias("cluster")
        )
        clusters_by_run = defaultdict(list)
        for cluster in sorted(grouped.agg(*aggregates).collect()):
            clusters_by_run[cluster.run].append(cluster)
        updates = [
            _update_centroids(clusters_by_run[run_idx], k, cost)
            for run_idx, (cost, _) in enumerate(runs)
        ]
        yield from (run for run, update in zip(runs, updates) if update is None)
        runs = list(filter(None, updates))


def _update_centroids(
    clusters: Sequence[Row], k: int, previous_cost: float
) -> tuple[float, Centroids] | None:
    """Return the cost and updated centroids, or None on convergence.

    If a cluster is empty, split the highest-cost cluster that has more than one distinct point.
    """
    splittable = [cluster for cluster in clusters if cluster.least != cluster.greatest]
    if len(clusters) < k and splittable:
        to_split = max(splittable, key=lambda cluster: cluster.cost)
        other_centroids = [
            cluster.mean for cluster in clusters if cluster is not to_split
        ]
        return math.inf, [*other_centroids, to_split.least, to_split.greatest]
    cost = sum(cluster.cost for cluster in clusters)
    return (
        (cost, [cluster.mean for cluster in clusters])
        if cost < previous_cost * (1 - _EPSILON)
        else None
    )


def _nearest_centroid(features: Sequence[str], k: int, centroids: Column) -> Column:
    def build_candidate(cluster_id: int) -> Column:
        deltas = [
            F.col(feature) - get(centroids, cluster_id)[dim]
            for dim, feature in enumerate(features)
        ]
        squared_distance = coalesce(
            sum(delta * delta for delta in deltas), lit(math.inf)
        )
        return struct(
            squared_distance.alias("distance"), lit(cluster_id).alias("cluster")
        )

    return array_min(array(*map(build_candidate, range(k))))


def _centroids_literal(runs: Sequence[Centroids]) -> Column:
    """Encode centroids as JSON that constant-folds to one literal, so iterations reuse the generated code."""
    return from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
