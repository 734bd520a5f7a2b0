"""Test plans on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pytest import approx

from marketflow.feeds import TRADE
from marketflow.functions.time import HOUR_MS, MINUTE_MS
from marketflow.plans import all_plans
from marketflow.sources.dataset import SCHEMAS, table_path
from tests.support import arrow_table

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PAIRS = [
    {
        "symbol": base + quote,
        "base_asset": base,
        "quote_asset": quote,
        "subscribed": True,
    }
    for base, quote in (("A", "QUSX"), ("B", "QUSX"), ("A", "B"))
]
VALID_TRADE = {
    "symbol": "AB",
    "price": 2,
    "quantity": 3,
    "trade_time": 0,
    "buyer_is_maker": True,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, **tables):
        for table in SCHEMAS:
            rows = {"trading_pairs": PAIRS, **tables}.get(table, [])
            pq.write_table(arrow_table(table, rows), table_path(str(tmp_path), table))
        return all_plans()[name](spark, str(tmp_path))

    return run_plan


def trade(symbol, price, quantity, trade_time=0):
    return {
        **VALID_TRADE,
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "trade_time": trade_time,
    }


def make_candles(*prices):
    return [
        {
            "symbol": "AB",
            "start_time": minute * MINUTE_MS,
            "close": price,
            "is_closed": True,
        }
        for minute, price in enumerate(prices)
    ]


def frames(*payloads):
    texts = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        {"frame_id": i, "received_at": EPOCH, "payload": text}
        for i, text in enumerate(texts)
    ]


def message(offset, payload, epoch_seconds=0, partition=0, topic=TRADE.topic):
    position = {"topic": topic, "partition_no": partition, "offset_no": offset}
    payload_bytes = (
        payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    )
    return {
        **position,
        "broker_time": EPOCH + timedelta(seconds=epoch_seconds),
        "payload": payload_bytes,
    }


def test_triangular_arbitrage(run):
    # Buy one A for 100, sell it for 2.1 B, then sell the B for 105. Six seconds later the legs are stale.
    quotes = [("AQUSX", 99, 100, 0), ("BQUSX", 50, 51, 0)]
    quotes += [("AB", 2.1, 2.2, 1), ("AB", 2, 2, 2), ("AB", 3, 3, 6_000)]
    rows = [
        dict(zip(("symbol", "best_bid_price", "best_ask_price", "arrival_time"), row))
        for row in quotes
    ]
    result_df = run("triangular_arbitrage", best_quotes=rows).select(
        "record_id", "direction", "gain_bps"
    )
    assert result_df.collect() == [(2, "sell_cross", approx(500))]


def test_turnover_rollup(run):
    # B has a VWAP of (10 + 60) / 4 = 17.5 in the first hour and no price in the second.
    trades = [
        trade("BQUSX", 10, 1),
        trade("BQUSX", 20, 3),
        trade("AB", 2, 4),
        trade("AB", 2, 4, HOUR_MS),
    ]
    result_df = run("turnover_rollup", trades=trades).where(
        "level IN ('pair', 'total')"
    )
    assert {row.symbol: row[-3:] for row in result_df.collect()} == {
        "BQUSX": (2, 0, 70),
        "AB": (2, 1, 140),
        None: (4, 1, 210),
    }


def test_max_drawdown(run):
    result_df = run(
        "max_drawdown", candle_updates=make_candles(10, 8, 20, 15, 12, 19, 20, 18)
    )
    assert result_df.collect() == [
        ("AB", approx(0.4), 2 * MINUTE_MS, 20, 4 * MINUTE_MS, 12, 6 * MINUTE_MS)
    ]


def test_return_tail_risk(run):
    # The worst 5% of the 40 returns are a 50% drop and a 20% drop.
    result_df = run(
        "return_tail_risk", candle_updates=make_candles(100, 50, 40, *[40] * 38)
    )
    max_loss_bps = 10_000 * math.log(2)
    var_bps = 10_000 * math.log(1.25)
    assert result_df.collect() == [
        (
            "AB",
            40,
            approx(var_bps),
            approx((max_loss_bps + var_bps) / 2),
            approx(max_loss_bps),
        )
    ]


def test_taker_sweeps_preserve_precision_for_small_slippage(run):
    sweep = run(
        "taker_sweeps",
        trades=[trade("AB", "99999.99999999", 1), trade("AB", 100_000, 3)],
    ).first()
    assert (sweep.side, sweep.quantity, sweep.first_price) == ("sell", 4, 100_000)
    assert sweep.slippage_bps == approx(10_000 * 1e-8 / 400_000, rel=1e-12, abs=0)


def test_market_order_costs(run):
    # The median trade size is 1. An order for 10 fills 4 at 100 and 6 at 110; an order for 100 exhausts the book.
    asks = [
        {"price": Decimal(100), "qty": Decimal(4)},
        {"price": Decimal(110), "qty": Decimal(16)},
    ]
    book = {
        "symbol": "AB",
        "event_time": 0,
        "first_update_id": 1,
        "last_update_id": 1,
        "asks": asks,
    }
    trades = [trade("AB", 100, size) for size in (1, 1, 9)]
    assert sorted(
        run("market_order_costs", book_diffs=[book], trades=trades).collect()
    ) == [
        ("AB", "buy", 1, 1, 1, 1, 100, approx(100), approx(0)),
        ("AB", "buy", 10, 10, 10, 2, 100, approx(106), approx(600)),
        ("AB", "buy", 100, 100, 20, 2, 100, approx(108), approx(800)),
    ]


def test_collect_all_feeds(run):
    valid = {
        "stream": "ab@trade",
        "data": {"s": "AB", "p": "1", "q": "2", "T": 0, "m": True},
    }
    unlisted = {**valid, "stream": "unlisted@trade"}
    empty = {"stream": "ab@ticker", "data": {}}
    result_df = run(
        "collect_all_feeds",
        raw_frames=frames(valid, valid, unlisted, empty, '{"stream": "ab@trade'),
    )
    assert set(result_df.collect()) == {
        ("trade", "published", 2),
        ("ticker", "missing_key", 1),
        (None, "bad_json", 1),
    }


def test_frames_to_book_ladder(run):
    def make_depth_frame(update_id, bids, asks):
        data = {"s": "AB", "E": 0, "U": update_id, "u": update_id, "b": bids, "a": asks}
        return {"stream": "ab@depth", "data": data}

    # The sequence gap after update 1 resets the book, and update 4 removes the bid at 9.
    updates = [
        make_depth_frame(1, [["5", "5"]], []),
        make_depth_frame(3, [["9", "1"], ["8", "2"]], [["10", "3"]]),
    ]
    updates.append(make_depth_frame(4, [["9", "0"], ["7", "4"]], []))
    assert sorted(
        run("frames_to_book_ladder", raw_frames=frames(*updates)).collect()
    ) == [
        ("AB", "ask", 1, 10, 3, 3),
        ("AB", "bid", 1, 8, 2, 2),
        ("AB", "bid", 2, 7, 4, 6),
    ]


def test_dead_letter_repair(run):
    payloads = [
        VALID_TRADE,
        {**VALID_TRADE, "price": "2.5"},
        {**VALID_TRADE, "price": "n/a"},
        b"{",
    ]
    result_df = run(
        "dead_letter_repair",
        topic_messages=[message(*args) for args in enumerate(payloads)],
    )
    assert result_df.collect() == [(TRADE.topic, 0, 1, "AB", ["price"])]


def test_topics_to_history(run):
    payloads = [
        VALID_TRADE,
        {**VALID_TRADE, "price": 0},
        {**VALID_TRADE, "symbol": None},
    ]
    result_df = run(
        "topics_to_history",
        topic_messages=[message(*args) for args in enumerate(payloads)],
    )
    failed_checks = result_df.where("failed_count > 0").collect()
    assert sorted(failed_checks) == [
        ("trades", "not_positive", 3, 1),
        ("trades", "null_field", 3, 1),
    ]


def test_live_open_candles(run):
    updates = [(0, 60_000, 5, True), (1, 61_000, 6, False), (1, 63_000, 7, False)]
    rows = [
        {
            "symbol": "AB",
            "start_time": minute * MINUTE_MS,
            "close": close,
            "is_closed": is_closed,
        }
        | dict.fromkeys(["event_time", "arrival_time"], timestamp_ms)
        for minute, timestamp_ms, close, is_closed in updates
    ]
    result_df = run("live_open_candles", candle_updates=rows).select(
        "start_time", "close", "is_closed"
    )
    assert result_df.collect() == [(MINUTE_MS, 7, False)]
