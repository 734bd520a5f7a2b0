"""Tests for library parameters that the plans leave at their defaults."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from marketflow.analytics import dashboards, flow, indicators
from tests.support import make_table


def test_ticker_overview_respects_as_of_timestamp(spark):
    rows = [{"symbol": "A", "event_time": time, "close": time} for time in (3, 1, 2)]
    overview = dashboards.ticker_overview(
        make_table(spark, "ticker_snapshots", rows), as_of_ms=2
    )
    assert overview.select("event_time", "close").collect() == [(2, 2)]


def test_macd_with_custom_spans_matches_pandas_across_many_blocks(sliced_spark):
    rng = random.Random(0)
    closes = pd.Series([rng.randrange(900, 1100) for _ in range(3000)])
    rows = [
        {"symbol": "A", "start_time": n, "close": c, "is_closed": True}
        for n, c in closes.items()
    ]
    actual = indicators.macd(
        make_table(sliced_spark, "candle_updates", rows), fast=3, slow=200, signal=50
    )
    expected_macd = (
        closes.ewm(span=3, adjust=False).mean()
        - closes.ewm(span=200, adjust=False).mean()
    )
    actual = actual.orderBy("start_time").toPandas()
    assert list(actual.macd) == pytest.approx(list(expected_macd), abs=1e-9)
    assert list(actual.signal) == pytest.approx(
        list(expected_macd.ewm(span=50, adjust=False).mean()), abs=1e-9
    )


def test_single_trade_can_span_thousands_of_toxicity_buckets(spark):
    def make_trade(time, quantity, is_sell):
        return {
            "symbol": "A",
            "trade_time": time,
            "price": 1,
            "quantity": quantity,
            "buyer_is_maker": is_sell,
        }

    # The mean quantity is 2, giving 5,000 balanced buckets followed by 5,001 filled by a single buy.
    rows = [
        *(make_trade(time, 1, time % 2 == 0) for time in range(10_000)),
        make_trade(10_000, 10_002, False),
    ]
    buckets = flow.compute_flow_toxicity(
        make_table(spark, "trades", rows), trades_per_bucket=1, length=4000
    )
    expected = pd.Series([0] * 5000 + [1] * 5001).rolling(4000, min_periods=1).mean()
    assert list(buckets.orderBy("bucket_no").toPandas().toxicity) == pytest.approx(
        list(expected)
    )
