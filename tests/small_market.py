"""Generate a small synthetic market dataset with learnable signal and some dirty rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from marketflow.sources.dataset import SCHEMAS, table_path
from tests.support import arrow_table

START_MS = 1_736_207_100_000
DAY_OFFSETS = (0, 1, 2, 5, 8, 9)
MINUTES_PER_DAY = 75

# One-minute volatility per symbol. FLATQUSX is constant, and the last two are not in trading_pairs.
VOLATILITY = {
    "KOVRUQUSX": 4e-4,
    "BQUSX": 1e-3,
    "CQUSX": 2e-3,
    "FLATQUSX": 0,
    "": 1e-3,
    "é ": 3e-3,
}


def _generate_minute_rows(
    rng: random.Random,
    symbol: str,
    start_ms: int,
    open_price: float,
    close_price: float,
    buy_ratio: float,
):
    """Yield (table, row) pairs for one minute; ``buy_ratio`` is the probability that a taker buys."""
    wick_ratio = VOLATILITY[symbol] * rng.uniform(0.2, 0.8)
    prices = {
        "open": open_price,
        "close": close_price,
        "high": max(open_price, close_price) * (1 + wick_ratio),
        "low": min(open_price, close_price) * (1 - wick_ratio),
    }
    rounded_prices = {name: round(price, 4) for name, price in prices.items()}
    yield "candle_updates", {
        **rounded_prices,
        "start_time": start_ms,
        "is_closed": True,
    }
    for trade_time in range(start_ms, start_ms + 60_000, 6_000):
        fill = {
            "price": round(close_price + rng.gauss(0, 0.02), 2),
            "quantity": rng.randrange(1, 50),
        }
        yield "trades", {
            **fill,
            "trade_time": trade_time,
            "buyer_is_maker": rng.random() > buy_ratio,
        }
    for _ in range(rng.randrange(1, 6)):
        bid = round(close_price, 2)
        sizes = dict.fromkeys(["best_bid_qty", "best_ask_qty"], rng.randrange(5, 20))
        ask = round(bid + rng.choice([0, 0.01, 0.05]), 2)
        yield "best_quotes", {**sizes, "best_bid_price": bid, "best_ask_price": ask}
    yield "book_diffs", {
        "event_time": start_ms,
        "bids": [{"price": 99, "qty": rng.randrange(3)}],
    }


def _generate_dirty_rows(
    rng: random.Random, table: str, rows: list[dict]
) -> list[dict]:
    """Generate rows simulating an unparseable message, duplicates, null fields and non-positive prices."""
    price_columns = {
        "trades": "price",
        "best_quotes": "best_ask_price",
        "candle_updates": "close",
    }
    recent_rows = rows[len(rows) // 2 :]
    dirty_rows = [{"arrival_time": START_MS}, *rng.sample(recent_rows, 20)]
    for row in rng.sample(recent_rows, 20):
        dirty_rows.append(
            {**row, rng.choice(sorted(row.keys() - {"arrival_time"})): None}
        )
    if table in price_columns:
        dirty_rows += [
            {**row, price_columns[table]: rng.choice([0, -1])}
            for row in rng.sample(recent_rows, 10)
        ]
    return dirty_rows


def write_small_market(target_dir: Path) -> str:
    """Write a dataset whose returns depend on a common factor and the previous minute's taker imbalance."""
    rng, tables = random.Random(0), defaultdict(list)
    closes = dict.fromkeys(VOLATILITY, 100.0)
    imbalances = dict.fromkeys(VOLATILITY, 0.0)
    for start_ms in (
        START_MS + day * 86_400_000 + n * 60_000
        for day in DAY_OFFSETS
        for n in range(MINUTES_PER_DAY)
    ):
        market_factor = rng.gauss(0, 1)
        for symbol, volatility in VOLATILITY.items():
            open_price = closes[symbol]
            closes[symbol] *= math.exp(
                volatility * (market_factor + 2 * imbalances[symbol] + rng.gauss(0, 1))
            )
            imbalances[symbol] = rng.uniform(-1, 1)
            buy_ratio = (1 + imbalances[symbol]) / 2
            for table, row in _generate_minute_rows(
                rng, symbol, start_ms, open_price, closes[symbol], buy_ratio
            ):
                tables[table].append(
                    {**row, "symbol": symbol, "arrival_time": start_ms + 59_000}
                )
    for table, rows in tables.items():
        rows += _generate_dirty_rows(rng, table, rows)
    tables["trading_pairs"] = [
        {"symbol": symbol} for symbol in VOLATILITY if symbol.endswith("QUSX")
    ]
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables[table]), table_path(str(target_dir), table)
        )
    return str(target_dir)
