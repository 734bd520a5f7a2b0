"""Plans that produce dashboard and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.analytics import bars, book, dashboards, indicators
from marketflow.sources.dataset import read_table


def ticker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 24-hour prices, change, volumes and spread."""
    return dashboards.ticker_overview(read_table(spark, data_dir, "ticker_snapshots"))


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first-level bid and ask size per symbol and five-minute window."""
    return dashboards.depth_profile(read_table(spark, data_dir, "depth_updates"))


def candle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles per symbol and minute, keeping the closed update or else the latest."""
    return dashboards.candle_series(read_table(spark, data_dir, "candle_updates"))


def trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy, sell and net quantity, value and average price per symbol and minute."""
    return dashboards.trade_flow(read_table(spark, data_dir, "trades"))


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into ten-second price and volume bars."""
    return bars.build_time_bars(read_table(spark, data_dir, "trades"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into bars of approximately equal volume rather than equal duration."""
    return bars.build_volume_bars(read_table(spark, data_dir, "trades"))


def price_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full trade history for a price chart 1,000 pixels wide."""
    return bars.downsample_prices(read_table(spark, data_dir, "trades"))


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up candles to 5-minute, 15-minute, hourly and daily intervals."""
    return bars.roll_up_candles(read_table(spark, data_dir, "candle_updates"))


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to five minutes in one-minute candles with the previous close."""
    return bars.fill_candle_gaps(read_table(spark, data_dir, "candle_updates"))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics for each candle."""
    return bars.compute_rolling_24h_stats(read_table(spark, data_dir, "candle_updates"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: a 20-candle moving average plus and minus two standard deviations."""
    return indicators.moving_average_bands(
        read_table(spark, data_dir, "candle_updates")
    )


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs, their difference (MACD) and its signal line."""
    return indicators.macd(read_table(spark, data_dir, "candle_updates"))


def rsi_atr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.compute_rsi_atr(read_table(spark, data_dir, "candle_updates"))


def order_book_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's latest order book, with cumulative depth."""
    return book.build_latest_ladder(read_table(spark, data_dir, "book_diffs"))


def order_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask, five-level depth and imbalance after each book update."""
    return book.compute_top_of_book(read_table(spark, data_dir, "book_diffs"))
