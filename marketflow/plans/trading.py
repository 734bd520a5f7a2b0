"""Query plans for per-symbol trading analytics: order flow, execution costs, liquidity and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.analytics import book, distributions, flow, indicators, liquidity
from marketflow.sources.dataset import read_table


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the prevailing quote and report its price position relative to that quote."""
    return liquidity.trades_with_quotes(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "best_quotes"),
    )


def effective_spread_markout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective spread and five-second markout per symbol and day."""
    return liquidity.compute_execution_costs(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "best_quotes"),
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted quoted spread per five-minute window."""
    return liquidity.compute_time_weighted_spread(
        read_table(spark, data_dir, "best_quotes")
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance per minute from changes in the best bid and ask."""
    return liquidity.compute_order_flow_imbalance(
        read_table(spark, data_dir, "best_quotes")
    )


def market_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slippage against each symbol's latest book at 1, 10 and 100 times the typical trade size."""
    ladder = book.build_latest_ladder(read_table(spark, data_dir, "book_diffs"))
    return liquidity.market_order_costs(ladder, read_table(spark, data_dir, "trades"))


def book_level_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long price levels rest in each symbol's order book before they are removed."""
    return book.compute_level_lifetimes(read_table(spark, data_dir, "book_diffs"))


def taker_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taker orders that swept multiple price levels, with their slippage."""
    return flow.taker_sweeps(read_table(spark, data_dir, "trades"))


def cumulative_volume_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net taker volume and the running daily average price at each trade."""
    return flow.compute_volume_delta(read_table(spark, data_dir, "trades"))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily traded volume by price band."""
    return flow.compute_volume_profile(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "trading_pairs"),
    )


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by notional value per symbol and day."""
    return flow.get_largest_trades(read_table(spark, data_dir, "trades"))


def flow_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's taker flow imbalance over equal-volume buckets."""
    return flow.compute_flow_toxicity(read_table(spark, data_dir, "trades"))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per symbol, by day and across all days."""
    return distributions.estimate_trade_value_quantiles(
        read_table(spark, data_dir, "trades")
    )


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trade prices per day and trailing week."""
    return distributions.estimate_distinct_prices(read_table(spark, data_dir, "trades"))


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade sizes that occur in at least 2% of a symbol's trades."""
    return distributions.find_frequent_sizes(read_table(spark, data_dir, "trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from returns and from high-low ranges."""
    return indicators.compute_realized_volatility(
        read_table(spark, data_dir, "candle_updates")
    )


def return_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-minute value at risk and expected shortfall at the 5% level."""
    return indicators.compute_tail_risk(read_table(spark, data_dir, "candle_updates"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its time of recovery."""
    return indicators.max_drawdown(read_table(spark, data_dir, "candle_updates"))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intraday profile of volume, trade count and price range in 15-minute buckets."""
    return indicators.compute_intraday_profile(
        read_table(spark, data_dir, "candle_updates")
    )
