"""Plans that fit models or backtest trading strategies on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.analytics import anomalies, backtest, liquidity, models
from marketflow.sources.dataset import read_table


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of per-minute net taker quantity for each symbol."""
    return models.fit_price_impact(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "candle_updates"),
    )


def next_minute_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each symbol's next close is higher, on held-out minutes."""
    return models.forecast_direction(
        read_table(spark, data_dir, "candle_updates"),
        read_table(spark, data_dir, "trades"),
    )


def next_minute_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next high-low range on held-out minutes."""
    return models.forecast_range(read_table(spark, data_dir, "candle_updates"))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-minute volatility."""
    return models.fit_garch(read_table(spark, data_dir, "candle_updates"))


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-minute quote windows into four liquidity regimes."""
    return liquidity.cluster_liquidity_regimes(
        read_table(spark, data_dir, "best_quotes")
    )


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's minutes by anomaly score, with the top contributing signal."""
    tables = ("trades", "best_quotes", "book_diffs", "candle_updates")
    signals = anomalies.compute_minute_signals(
        *(read_table(spark, data_dir, table) for table in tables)
    )
    return anomalies.score_minutes(signals)


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies per symbol, net of fees, against buy-and-hold."""
    return backtest.backtest_crossover(read_table(spark, data_dir, "candle_updates"))
