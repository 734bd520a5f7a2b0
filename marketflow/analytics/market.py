"""Market-wide analytics: top movers, breadth and cross-symbol correlation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    sqrt,
    when,
)

from marketflow.analytics.dashboards import get_top_row_per_group
from marketflow.analytics.records import (
    candle_timeline,
    get_closed_candles,
    listed,
    compute_minute_returns,
    with_returns,
)
from marketflow.functions.columns import all_not_null
from marketflow.functions.regression import correlation, slope
from marketflow.functions.time import MINUTE_MS, utc_date
from marketflow.operators.comovement import pairwise_correlations
from marketflow.operators.components import connected_components
from marketflow.operators.eigen import compute_leading_eigenpair
from marketflow.operators.rows import top_n_per_group, union_all
from marketflow.operators.timeline import RunningAggregate
from marketflow.session import materialize

MIN_COMMON_MINUTES = 10


def get_top_movers(snapshots: DataFrame, pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return daily top gainers and losers among listed pairs, by their last snapshot's 24-hour change."""
    value_cols = ["price_change_percent", "close", "quote_volume"]
    valid_snapshots = listed(
        snapshots.where(all_not_null("event_time", "price_change_percent")), pairs
    )
    grouped = valid_snapshots.groupBy(
        utc_date("event_time").alias("event_date"), "symbol"
    )
    latest_snapshots = get_top_row_per_group(
        grouped, ["event_time", "record_id"], value_cols
    )
    leaderboards = latest_snapshots.withColumn(
        "board", explode(lit(["gainers", "losers"]))
    )
    pct_change = col("price_change_percent")
    sort_key = when(col("board") == "gainers", -pct_change).otherwise(pct_change)
    return top_n_per_group(
        leaderboards, ["event_date", "board"], [sort_key, "symbol"], top_n
    ).select("event_date", "board", "rank_no", "symbol", *value_cols)


def compute_breadth_index(
    updates: DataFrame, pairs: DataFrame, quote_asset: str
) -> DataFrame:
    """Compute per-minute advance/decline counts and an equal-weight index for ``quote_asset`` pairs."""
    constituent_updates = listed(
        updates, pairs.where(col("quote_asset") == quote_asset)
    )
    close = col("close")
    prev_close = col("previous_close")
    minute_stats = (
        with_returns(get_closed_candles(constituent_updates))
        .groupBy("start_time")
        .agg(
            count_if(close > prev_close).alias("rising"),
            count_if(close < prev_close).alias("falling"),
            count_if(close == prev_close).alias("unchanged"),
            avg("log_return").alias("mean_return"),
        )
    )
    timeline = candle_timeline(updates).per()
    cumulative = timeline.running(
        materialize(minute_stats), growth=RunningAggregate.sum("mean_return")
    )
    index_level = 100 * exp("growth")
    return cumulative.select(
        "start_time", "rising", "falling", "unchanged", index_level.alias("index_level")
    )


def compute_lagged_beta(
    updates: DataFrame, benchmark: str, max_lag: int = 3
) -> DataFrame:
    """Compute each symbol's beta and correlation against ``benchmark`` returns at each minute lag."""
    returns = compute_minute_returns(updates)
    benchmark_returns = (
        compute_minute_returns(updates.where(col("symbol") == benchmark))
        .withColumn("lag_minutes", explode(lit(list(range(-max_lag, max_lag + 1)))))
        .select(
            (col("start_time") + col("lag_minutes") * MINUTE_MS).alias("start_time"),
            "lag_minutes",
            col("log_return").alias("leader_return"),
        )
    )
    return (
        returns.join(benchmark_returns, "start_time")
        .groupBy("symbol", "lag_minutes")
        .agg(
            count("*").alias("minute_count"),
            slope("log_return", "leader_return").alias("beta"),
            correlation("log_return", "leader_return").alias("correlation"),
        )
        .where(col("minute_count") >= MIN_COMMON_MINUTES)
    )


def _compute_pairwise_correlations(returns: DataFrame) -> DataFrame:
    correlations = pairwise_correlations(
        returns.toDF("series", "time", "value"), MIN_COMMON_MINUTES
    )
    return correlations.toDF("symbol_a", "symbol_b", "minute_count", "correlation")


def compute_return_correlation(updates: DataFrame) -> DataFrame:
    """Compute pairwise correlations of symbols' one-minute returns over their overlapping minutes."""
    return _compute_pairwise_correlations(materialize(compute_minute_returns(updates)))


def find_correlation_clusters(
    updates: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Find connected components of the return correlation graph, labeled by their minimum symbol."""
    returns = materialize(compute_minute_returns(updates))
    correlated_pairs = _compute_pairwise_correlations(returns).where(
        col("correlation") >= min_correlation
    )
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"))
    cluster_members = (
        union_all(
            [
                returns.select("symbol"),
                edges.select(
                    explode(array(*edges.columns)).alias("symbol"), lit(1).alias("link")
                ),
                connected_components(edges).withColumnRenamed("node", "symbol"),
            ]
        )
        .groupBy("symbol")
        .agg(
            coalesce(F.min("component"), "symbol").alias("cluster_symbol"),
            count("link").alias("link_count"),
        )
    )
    cluster_sizes = cluster_members.groupBy("cluster_symbol").agg(
        count("*").alias("cluster_size")
    )
    return cluster_members.join(cluster_sizes, "cluster_symbol").select(
        "symbol", "cluster_symbol", "cluster_size", "link_count"
    )


def compute_factor_loadings(updates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each listed pair's loading on the first principal component of L2-normalized returns."""
    spark = updates.sparkSession
    returns = materialize(compute_minute_returns(listed(updates, pairs)))
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("log_return") ** 2)).alias("norm"),
        )
        .where(col("norm") > 0)
        .toArrow()
        .sort_by("symbol")
    )
    num_symbols = len(symbol_stats)
    symbol_index = spark.createDataFrame(
        symbol_stats.append_column("place", pa.array(np.arange(num_symbols)))
    )
    normalized = returns.join(symbol_index, "symbol").select(
        "start_time", "place", col("log_return") / col("norm")
    )
    eigenvalue, eigenvector = compute_leading_eigenpair(
        normalized.toDF("row", "place", "value"), num_symbols
    )
    loadings = spark.createDataFrame(
        symbol_stats.append_column("loading", pa.array(eigenvector))
    )
    explained_variance_ratio = lit(eigenvalue / max(num_symbols, 1)).alias(
        "explained_share"
    )
    return loadings.select(
        "symbol", "return_count", "loading", explained_variance_ratio
    )
