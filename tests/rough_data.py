"""Build a dirty copy of a sample dataset. All corruption and extra rows are synthetic test data."""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketflow.sources.dataset import SCHEMAS, table_path

HIGH_VOLUME_SYMBOL = "KOVRUQUSX"
NON_NULLABLE_COLUMNS = {"record_id", "arrival_time"}

_TRADE_TEMPLATE = (
    '{"stream":"kovruqusx@trade","data":{"s":%s,"t":%s,"p":%s,"q":"2","T":%s,"m":%s}}'
)
_DEPTH_TEMPLATE = '{"stream":"kovruqusx@depth","data":{"s":"X","E":1,"U":%s,"u":%s,"b":%s,"a":[["2","1"]]}}'
_VALID_FRAME = _TRADE_TEMPLATE % ('"KOVRUQUSX"', 1, '"1.5"', 1749513600000, "true")
EDGE_CASE_FRAMES = [
    _VALID_FRAME + " trailing",
    _VALID_FRAME + "}",
    _VALID_FRAME * 2,
    f"[{_VALID_FRAME}]",
    f" \n{_VALID_FRAME}\n",
    _VALID_FRAME.replace("@", "\\u0040"),
    _VALID_FRAME.replace('"', "'"),
    '{"stream":7,"data":{}}',
    '{"stream":"no-channel","data":{}}',
    '{"stream":"kovruqusx@","data":{"a":1}}',
    '{"stream":"kovruqusx@trade","data":[1]}',
    *(
        json.dumps(
            {"stream": "x@wide", "data": {**dict.fromkeys(range(60)), "z": value}}
        )
        for value in (1, "1")
    ),
    '{"stream":"kovruqusx@trade","data":"text"}',
    '{"stream":"kovruqusx@kline_1m","data":{"s":"X","E":1,"k":5}}',
    _TRADE_TEMPLATE % (5, 2, '"1"', '"1749513600000"', '"true"'),
    _TRADE_TEMPLATE % ('""', 3, "1E2", 1749513600000.5, 1),
    _TRADE_TEMPLATE % ('"X"', '"4"', '"0.000000005"', -1, "null"),
    *(
        _TRADE_TEMPLATE % ('"X"', 10 + i, price, 1749513600000, "false")
        for i, price in enumerate(
            [
                '"NaN"',
                '"Infinity"',
                '"1e999"',
                '"1d"',
                '"0x10"',
                "true",
                "[1]",
                '"-3"',
                '"1e10"',
                7,
            ]
        )
    ),
    *(
        _DEPTH_TEMPLATE % (update_id, update_id, bids)
        for update_id, bids in enumerate(
            ["null", '"x"', "[[]]", '[["1"]]', "[null]", '[[1,2],["n/a"]]']
        )
    ),
]
EDGE_CASE_MESSAGES = [
    b'{"symbol":"X","price":1,"quantity":2e0,"trade_time":0,"buyer_is_maker":true}',
    b'{"symbol":"X","price":1,"quantity":2,"trade_time":-1,"buyer_is_maker":true} x',
    b'{"symbol":"X","price":1,"quantity":2,"trade_time":-1,"buyer_is_maker":true}}',
    b'{"symbol":"\xff","price":1,"quantity":2,"trade_time":1,"buyer_is_maker":true}',
    b'{"symbol":5,"price":"NaN","quantity":true,"trade_time":1.0,"buyer_is_maker":1}',
    b'{"price":{"symbol":"inner"},"quantity":[1],"symbol":"outer","trade_time":-86400001}',
    b'{"symbol":["X"],"trade_time":9223372036854775808,"buyer_is_maker":"true"}',
    b'{"symbol":"X","trade_time":1741486500000,"trade_value":9,"trade_time_ts":"x"}',
    b'{"price":""}',
    b'[{"symbol":"X"}]',
    b"{'symbol':'X'}",
    b'"text"',
    b'""',
    b"[]",
    b" ",
]


def _extra_frames(rows: list[dict]) -> list[dict]:
    return [
        {**rows[-1], "frame_id": i, "payload": payload}
        for i, payload in enumerate(EDGE_CASE_FRAMES)
    ]


def _extra_messages(rows: list[dict]) -> list[dict]:
    base_row = {**rows[-1], "topic": "trade_automation", "partition_no": 9}
    messages = [
        {**base_row, "offset_no": 3 * i, "payload": payload}
        for i, payload in enumerate(EDGE_CASE_MESSAGES)
    ]
    return [*messages, {**messages[0], "topic": "another_topic"}]


def _extra_trades(rows: list[dict]) -> list[dict]:
    """Generate a single-millisecond burst, oversized trades and a far-future timestamp."""
    symbol_rows = [
        row
        for row in rows
        if row["symbol"] == HIGH_VOLUME_SYMBOL and None not in row.values()
    ]
    burst_times = {
        name: symbol_rows[100][name] for name in ("trade_time", "arrival_time")
    }
    return [
        *({**row, **burst_times} for row in symbol_rows),
        *(
            {**row, "symbol": "WHALE", "quantity": Decimal("9999999999.99999999")}
            for row in symbol_rows[:200]
        ),
        {**symbol_rows[200], "quantity": Decimal("5000")},
        {**symbol_rows[10], "trade_time": symbol_rows[10]["trade_time"] + 10**10},
    ]


def _extra_candles(rows: list[dict]) -> list[dict]:
    """Generate candles for one symbol with a constant price and one not aligned to minute boundaries."""
    symbol_rows = [
        row for row in rows if row["symbol"] == HIGH_VOLUME_SYMBOL and row["start_time"]
    ]
    flat_prices = dict.fromkeys(["open", "high", "low", "close"], Decimal("0.1"))
    return [
        *({**row, **flat_prices, "symbol": "FLAT"} for row in symbol_rows),
        *(
            {**row, "symbol": "OFFSET", "start_time": row["start_time"] + 7}
            for row in symbol_rows
        ),
    ]


def _extra_diffs(rows: list[dict]) -> list[dict]:
    """Generate a long, gap-free sequence of order book diffs with duplicate prices and invalid levels."""
    rng = random.Random(2)
    update_ids = sorted({row["last_update_id"] for row in rows} - {None})[::4]

    def generate_levels() -> list[dict]:
        indices = range(rng.randrange(5))
        return [
            {"price": rng.randrange(-1, 30), "qty": rng.choice([0, 0, 1, 2, -1, None])}
            for _ in indices
        ]

    return [
        {
            **rows[0],
            "symbol": "LONG",
            "event_time": 100 * i + rng.randrange(300),
            "first_update_id": previous_id + 1,
            "last_update_id": last_id,
            "bids": generate_levels(),
            "asks": generate_levels(),
        }
        for i, (previous_id, last_id) in enumerate(zip(update_ids, update_ids[1:]))
    ]


_EXTRA_ROW_GENERATORS = {
    "raw_frames": _extra_frames,
    "topic_messages": _extra_messages,
    "trades": _extra_trades,
    "candle_updates": _extra_candles,
    "book_diffs": _extra_diffs,
}


def write_dirty_dataset(source_dir: str, target_dir: Path) -> str:
    """Copy a dataset with added nulls, duplicates and edge cases, shuffled into several files per table."""
    rng = random.Random(1)
    for table in SCHEMAS:
        source = pq.read_table(table_path(source_dir, table))
        rows = source.to_pylist()
        extra_rows = (
            _EXTRA_ROW_GENERATORS[table](rows) if table in _EXTRA_ROW_GENERATORS else []
        )
        if "record_id" in source.column_names:
            extra_rows += rng.sample(rows, len(rows) // 20)
            extra_rows = [{**row, "record_id": i} for i, row in enumerate(extra_rows)]
            for row in rng.sample(rows, len(rows) // 10):
                row[rng.choice(sorted(row.keys() - NON_NULLABLE_COLUMNS))] = None
        rows += extra_rows
        rng.shuffle(rows)
        table_dir = Path(table_path(str(target_dir), table))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source.schema),
                table_dir / f"{part}.parquet",
            )
    return str(target_dir)
