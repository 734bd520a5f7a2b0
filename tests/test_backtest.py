"""Test the crossover backtest on synthetic closes against hand-computed results and a sequential reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from marketflow.analytics.backtest import backtest_crossover
from tests.support import make_table


def run_backtest(spark, closes, fast_spans, slow_spans, fee):
    rows = [
        {
            "symbol": symbol,
            "start_time": 60_000 * minute**2,
            "close": close,
            "is_closed": True,
        }
        for symbol, series in closes.items()
        for minute, close in enumerate(series)
    ]
    result_df = backtest_crossover(
        make_table(spark, "candle_updates", rows), fast_spans, slow_spans, fee
    )
    return {row[:3]: row[3:] for row in result_df.collect()}


def reference_backtest(closes, fast_span, slow_span, fee):
    equity = 1
    peak = 1
    min_peak_ratio = 1
    is_long = False
    n_orders = 0
    for i in range(1, len(closes)):
        if is_long:
            equity *= closes[i] / closes[i - 1]
        fast_mean, slow_mean = (
            Fraction(sum(closes[:i][-span:]), span) for span in (fast_span, slow_span)
        )
        if is_long != (i >= slow_span and fast_mean > slow_mean):
            is_long = not is_long
            n_orders = n_orders + 1
            equity = equity * (1 - fee)
        peak = max(peak, equity)
        min_peak_ratio = min(min_peak_ratio, equity / peak)
    return n_orders, equity, min_peak_ratio, closes[-1] / closes[0]


def test_orders_lag_by_one_candle_and_equal_means_produce_no_signal(spark):
    closes = {
        "A": [1, 2, 4, 8, 6, 3, 9],
        "": [0.1] * 5,
        "ONE": [7],
        "TICK": [1, "1.00000001", 1],
    }
    results = run_backtest(spark, closes, [1], [2], 0.1)
    # The buy signal at 2 fills at 4, and the sell signal at 6 fills at 3. Equity peaks at 1.8 when the close is 8.
    assert results["A", 1, 2] == pytest.approx((2, 0.6075, 0.3375, 9))
    assert results["", 1, 2] == results["ONE", 1, 2] == (0, 1, 1, 1)
    assert results["TICK", 1, 2] == pytest.approx((1, 0.9, 0.9, 1))


def test_matches_reference_when_slices_are_shorter_than_spans(sliced_spark):
    rng = random.Random(0)
    closes = {
        symbol: rng.choices(range(8, 13), k=size)
        for symbol, size in zip("ABC", (90, 9, 30))
    }
    results = run_backtest(sliced_spark, closes, [2, 3], [4, 12], 0.01)
    assert len(results) == 12
    for (symbol, fast_span, slow_span), result in results.items():
        assert result == pytest.approx(
            reference_backtest(closes[symbol], fast_span, slow_span, 0.01), rel=1e-12
        )
