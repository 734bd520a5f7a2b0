"""Derived columns for each feed's table. Null inputs produce null outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketflow.feeds import Feed
from marketflow.functions.numbers import ratio
from marketflow.functions.time import iso_text


def spread() -> Column:
    """Return the bid-ask spread, which is negative when the quote is crossed."""
    return col("best_ask_price") - col("best_bid_price")


def trade_value() -> Column:
    """Return a trade's notional value in the pair's quote asset."""
    return col("price") * col("quantity")


def candle_return() -> Column:
    """Compute the open-to-close return as a ratio (tickers use a percentage), or null if open is 0."""
    return ratio(col("close") - col("open"), "open")


def candle_range() -> Column:
    """Return the high-low range, stored as ``volatility`` in the candle table."""
    return col("high") - col("low")


_DERIVED_COLUMNS = {
    "spread": spread,
    "trade_value": trade_value,
    "price_change_percent": candle_return,
    "volatility": candle_range,
    "trade_time_ts": partial(iso_text, "trade_time"),
    "event_time_ts": partial(iso_text, "event_time"),
    "start_time_ts": partial(iso_text, "start_time"),
    "close_time_ts": partial(iso_text, "close_time"),
}


def enrich(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's derived columns to a batch or stream, using the numeric type of its inputs."""
    return records.withColumns(
        {name: _DERIVED_COLUMNS[name]() for name in feed.derived}
    )
