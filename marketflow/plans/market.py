"""Plans for cross-symbol and cross-asset analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.analytics import conversion, market
from marketflow.sources.dataset import read_table

# The exchange's valuation asset and its most actively traded pair.
UNIT_OF_ACCOUNT = "QUSX"
LEADING_PAIR = "KOVRUQUSX"


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five best- and five worst-performing listed pairs."""
    return market.get_top_movers(
        read_table(spark, data_dir, "ticker_snapshots"),
        read_table(spark, data_dir, "trading_pairs"),
    )


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining pairs per minute, and compute an equal-weight index of their returns."""
    return market.compute_breadth_index(
        read_table(spark, data_dir, "candle_updates"),
        read_table(spark, data_dir, "trading_pairs"),
        UNIT_OF_ACCOUNT,
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between symbols' one-minute returns."""
    return market.compute_return_correlation(
        read_table(spark, data_dir, "candle_updates")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of symbols linked directly or transitively by correlated returns."""
    return market.find_correlation_clusters(
        read_table(spark, data_dir, "candle_updates")
    )


def leader_beta_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the most actively traded pair at each lead and lag."""
    return market.compute_lagged_beta(
        read_table(spark, data_dir, "candle_updates"), LEADING_PAIR
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed pair's loading on the dominant market factor."""
    return market.compute_factor_loadings(
        read_table(spark, data_dir, "candle_updates"),
        read_table(spark, data_dir, "trading_pairs"),
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover in the unit of account by pair, quote asset and day, with a grand total."""
    return conversion.turnover_rollup(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "trading_pairs"),
        UNIT_OF_ACCOUNT,
    )


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a cross pair's quote deviates from the rate implied by its two direct pairs."""
    return conversion.triangular_arbitrage(
        read_table(spark, data_dir, "best_quotes"),
        read_table(spark, data_dir, "trading_pairs"),
        UNIT_OF_ACCOUNT,
    )


def cheapest_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest conversion route from each asset to the unit of account per day."""
    return conversion.find_conversion_routes(
        read_table(spark, data_dir, "best_quotes"),
        read_table(spark, data_dir, "trading_pairs"),
        UNIT_OF_ACCOUNT,
    )
