"""Asset conversion: turnover in a common currency, lowest-cost routes and triangular arbitrage."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from marketflow.analytics.records import (
    spread_bps,
    filter_valid_quotes,
    filter_valid_trades,
)
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import BASIS_POINTS, double, ratio, sum_or_zero
from marketflow.functions.time import HOUR_MS, SECOND_MS, floor_time, utc_date
from marketflow.operators.asof import asof_join
from marketflow.session import materialize

AdjacencyList = dict[str, list[tuple[str, float]]]


def turnover_rollup(
    trades: DataFrame, pairs: DataFrame, reference_asset: str
) -> DataFrame:
    """Roll up turnover in ``reference_asset`` by pair, quote asset and day, with a grand total.

    Other quote assets are converted at their VWAP against ``reference_asset`` in the same hour.
    Trades with no conversion rate are counted as unconverted.
    """
    hourly_totals = (
        filter_valid_trades(trades)
        .groupBy("symbol", floor_time("trade_time", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("trades"),
            F.sum(double("quantity")).alias("quantity"),
            F.sum(double("price") * double("quantity")).alias("value"),
        )
        .join(pairs.select("symbol", "base_asset", "quote_asset"), "symbol")
    )
    is_direct_pair = col("quote_asset") == reference_asset
    hourly_rates = hourly_totals.where(is_direct_pair).select(
        col("base_asset").alias("quote_asset"),
        "hour",
        ratio("value", "quantity").alias("price"),
    )
    rate = when(is_direct_pair, 1.0).otherwise(col("price"))
    rollup_level = (
        when(grouping("trade_date") == 1, "total")
        .when(grouping("quote_asset") == 1, "day")
        .when(grouping("symbol") == 1, "quote_asset")
        .otherwise("pair")
    )
    group_cols = ["trade_date", "quote_asset", "symbol"]
    return (
        hourly_totals.join(hourly_rates, ["quote_asset", "hour"], "left")
        .withColumns({"trade_date": utc_date("hour"), "turnover": col("value") * rate})
        .rollup(*group_cols)
        .agg(
            rollup_level.alias("level"),
            F.sum("trades").alias("trade_count"),
            sum_or_zero(when(col("turnover").isNull(), col("trades"))).alias(
                "unconverted_count"
            ),
            sum_or_zero("turnover").alias("turnover"),
        )
        .select("level", *group_cols, "trade_count", "unconverted_count", "turnover")
    )


def triangular_arbitrage(
    quotes: DataFrame,
    pairs: DataFrame,
    reference_asset: str,
    max_age_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Find cross-pair quotes where a round trip through ``reference_asset`` is profitable before fees.

    A cross pair's base and quote assets both trade against ``reference_asset``; those pairs are its legs.
    """
    direct_pairs = pairs.where(col("quote_asset") == reference_asset)

    def select_legs(role: str) -> DataFrame:
        return direct_pairs.select(
            col("base_asset").alias(f"{role}_asset"), col("symbol").alias(f"{role}_leg")
        )

    cross_pairs = pairs.join(select_legs("base"), "base_asset").join(
        select_legs("quote"), "quote_asset"
    )
    cross_legs = cross_pairs.unpivot("symbol", ["base_leg", "quote_leg"], "role", "leg")
    prices = filter_valid_quotes(quotes).select(
        "record_id",
        "symbol",
        "arrival_time",
        col("best_bid_price").alias("bid"),
        col("best_ask_price").alias("ask"),
    )
    leg_prices = prices.withColumnRenamed("symbol", "leg").join(
        direct_pairs.select(col("symbol").alias("leg")), "leg", "left_semi"
    )
    matched = asof_join(
        prices.join(materialize(cross_legs), "symbol"),
        {"leg_quote": leg_prices},
        keys=["leg"],
        on="arrival_time",
        tiebreak="record_id",
        tolerance=max_age_ms,
    )
    triangles = (
        matched.where(all_not_null("leg_quote"))
        .groupBy(*prices.columns)
        .agg(
            *(
                F.max(when(col("role") == role, col("leg_quote")[side])).alias(
                    f"{role}_{side}"
                )
                for role in ("base_leg", "quote_leg")
                for side in ("bid", "ask")
            )
        )
    )

    def evaluate_round_trip(direction: str, proceeds: Column, cost: Column) -> Column:
        gain_bps = when(proceeds > cost, BASIS_POINTS * ratio(proceeds - cost, cost))
        return struct(lit(direction).alias("direction"), gain_bps.alias("gain_bps"))

    round_trips = array(
        evaluate_round_trip(
            "sell_cross", col("bid") * col("quote_leg_bid"), col("base_leg_ask")
        ),
        evaluate_round_trip(
            "buy_cross", col("base_leg_bid"), col("ask") * col("quote_leg_ask")
        ),
    )
    return (
        triangles.select("*", inline(round_trips))
        .where(all_not_null("gain_bps"))
        .select("record_id", "direction", "symbol", "arrival_time", "gain_bps")
    )


def _find_shortest_paths(
    graph: AdjacencyList, target: str, weight_func: Callable[[float], float]
) -> dict[str, tuple[float, str]]:
    """Return the shortest distance and next hop for each asset that can reach ``target`` (Dijkstra)."""
    routes: dict[str, tuple[float, str]] = {}
    frontier = [(0, target, target)]
    while frontier:
        distance, asset, next_hop = heapq.heappop(frontier)
        if asset not in routes:
            routes[asset] = distance, next_hop
            for neighbour, cost in graph.get(asset, ()):
                heapq.heappush(
                    frontier, (distance + weight_func(cost), neighbour, asset)
                )
    return routes


def find_conversion_routes(
    quotes: DataFrame, pairs: DataFrame, reference_asset: str
) -> DataFrame:
    """Find the daily lowest-cost and fewest-hop routes from each asset to ``reference_asset``.

    Each hop costs half the spread. Quotes are pre-aggregated to one cost per day and listed pair, so
    graph size is bounded by the number of pairs regardless of quote volume. Days are searched in parallel.
    """

    def find_daily_routes(daily_costs: pd.DataFrame) -> pd.DataFrame:
        graph: AdjacencyList = defaultdict(list)
        for base, quote, cost in zip(
            daily_costs["base_asset"], daily_costs["quote_asset"], daily_costs["cost"]
        ):
            graph[base].append((quote, cost))
            graph[quote].append((base, cost))
        cheapest = _find_shortest_paths(graph, reference_asset, lambda cost: cost)
        shortest = _find_shortest_paths(graph, reference_asset, lambda cost: 1)
        date = daily_costs["quote_date"].iat[0]
        no_route = (None, None)
        return pd.DataFrame(
            (
                date,
                asset,
                *cheapest.get(asset, no_route),
                shortest.get(asset, no_route)[0],
            )
            for asset in sorted(graph.keys() - {reference_asset})
        )

    return (
        filter_valid_quotes(quotes)
        .groupBy("symbol", utc_date("arrival_time").alias("quote_date"))
        .agg((avg(spread_bps()) / 2).alias("cost"))
        .join(pairs.select("symbol", "base_asset", "quote_asset"), "symbol")
        .groupBy("quote_date")
        .applyInPandas(
            find_daily_routes,
            "quote_date date, asset string, cost_bps double, next_asset string, min_hops int",
        )
    )
