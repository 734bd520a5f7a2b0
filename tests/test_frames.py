"""Tests for converting frames to messages and enriched rows, using synthetic valid and malformed frames."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketflow.feeds import CANDLE, DEPTH, FEEDS, QUOTE, TICKER, TRADE, Numbers
from marketflow.functions.time import iso_text
from marketflow.ingest.enrich import enrich
from marketflow.ingest.frames import (
    filter_capture_window,
    validate_frames,
    parse_frames,
    select_frames,
)
from marketflow.ingest.history import MAX_PARTITIONS, parse_history_records
from marketflow.ingest.messages import REJECTS_TOPIC, decode, encode
from marketflow.ingest.quarantine import (
    FrameQuarantine,
    dead_letters,
    repair_dead_letters,
)
from marketflow.sources.dataset import read_table, subscribed_pairs
from tests.support import dataset, make_table

MIDNIGHT = datetime(2025, 3, 9, tzinfo=timezone.utc)
EVENT = 1741498567089
EVENT_TEXT = "2025-03-09T05:36:07.089Z"

# Each payload has keys that differ from a required key only by case.
RAW_PAYLOADS = {
    TRADE: {
        "s": "AB",
        "t": 1,
        "p": "861.46",
        "q": "0.001",
        "T": EVENT,
        "m": False,
        "M": True,
    },
    QUOTE: {"u": 7, "s": "AB", "b": "86883.99", "B": "2", "a": "86884.00", "A": "3"},
    DEPTH: {
        "s": "AB",
        "E": EVENT,
        "U": 5,
        "u": 9,
        "b": [["1", "2"]],
        "a": [["3", "0"], ["4", "5"]],
    },
    TICKER: {
        **dict.fromkeys("ochlvpQBAOCL", "1"),
        **{
            "s": "AB",
            "P": "-1.5",
            "q": "2e10",
            "b": "7.5",
            "a": "7.25",
            "n": 4,
            "E": EVENT,
        },
    },
    CANDLE: {
        "s": "AB",
        "E": EVENT,
        "k": dict(
            t=0, T=59999, o="8", c="10", h="11", l="7", v="1", n=2, q="5", Q="3", x=True
        ),
    },
}
EXPECTED = {
    TRADE: {
        "buyer_is_maker": False,
        "trade_time_ts": EVENT_TEXT,
        "trade_value": Decimal("0.86146"),
    },
    QUOTE: {"best_bid_qty": 2, "best_ask_qty": 3, "spread": Decimal("0.01")},
    DEPTH: {
        "first_update_id": 5,
        "last_update_id": 9,
        "best_ask_qty": 0,
        "event_time_ts": EVENT_TEXT,
    },
    TICKER: {"price_change_percent": -1.5, "quote_volume": 2e10, "spread": -0.25},
    CANDLE: {
        "taker_buy_quote_volume": 3,
        "price_change_percent": 0.25,
        "volatility": 4,
        "start_time_ts": "1970-01-01T00:00:00.000Z",
        "close_time_ts": "1970-01-01T00:00:59.999Z",
    },
}
EXPECTED_FLOATS = {
    TRADE: {"trade_value": 0.8614600896835327},
    QUOTE: {"spread": 0.0078125},
}


def payload(feed, **overrides) -> str:
    data = {
        key: value
        for key, value in {**RAW_PAYLOADS[feed], **overrides}.items()
        if value is not ...
    }
    return json.dumps({"stream": f"ab@{feed.channel}", "data": data})


def frames(spark, payloads):
    rows = [
        {"frame_id": n, "received_at": MIDNIGHT, "payload": text}
        for n, text in enumerate(payloads)
    ]
    return make_table(spark, "raw_frames", rows)


def published(spark, payloads, numeric_types=Numbers.DECIMAL):
    messages = encode(
        validate_frames(parse_frames(frames(spark, payloads)), FEEDS, numeric_types),
        FEEDS,
    )
    return messages.withColumn("payload", col("value").cast("binary"))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.channel)
def test_frame_converts_to_expected_enriched_row(spark, feed):
    messages = published(spark, [payload(feed)]).where(col("topic") == feed.topic)
    for numeric_types, overrides in (
        (Numbers.DECIMAL, {}),
        (Numbers.FLOAT, EXPECTED_FLOATS.get(feed, {})),
    ):
        (row,) = enrich(decode(messages, feed, numeric_types), feed).collect()
        expected = EXPECTED[feed] | overrides
        assert list(row.asDict()) == feed.columns
        assert {name: row[name] for name in expected} == expected


def test_messages_serialize_unquoted_numbers_and_explicit_nulls(spark):
    valid, rejected = published(
        spark, [payload(TRADE, T=None), "{cut"], Numbers.DOUBLE
    ).collect()
    assert (valid.topic, valid.key) == (TRADE.topic, "AB")
    assert valid.value == (
        '{"symbol":"AB","price":861.46,"quantity":0.001,"trade_time":null,"buyer_is_maker":false}'
    )
    assert rejected.topic == REJECTS_TOPIC
    assert json.loads(rejected.value) == {
        "frame_id": 1,
        "received_at": "2025-03-09T00:00:00.000000Z",
        "channel": None,
        "reason": "bad_json",
        "payload": "{cut",
    }


AMOUNTS = st.integers(1 - 10**18, 10**18 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-8)
)


@settings(max_examples=3)
@given(st.lists(st.tuples(st.text(), AMOUNTS), min_size=50, max_size=100))
def test_symbol_and_price_round_trip_through_serialization(spark, trades):
    messages = published(
        spark, [payload(TRADE, s=symbol, p=str(price)) for symbol, price in trades]
    )
    assert (
        decode(messages, TRADE, Numbers.DECIMAL).select("symbol", "price").collect()
        == trades
    )


def test_quarantine_records_first_failure_reason_and_counts_all_frames(spark, folder):
    rejects = [
        (None, "bad_json"),
        (payload(TRADE)[:-1], "bad_json"),
        ('{"result": null}', "missing_key"),
        (payload(TRADE, T=..., p="n/a"), "missing_key"),
        (payload(DEPTH, b=[], a=...), "missing_key"),
        (payload(DEPTH, b=[["n/a", "1"]], a=[]), "empty_side"),
        (payload(DEPTH, b=[[]]), "bad_number"),
        (payload(TRADE, q=None), "bad_number"),
    ]
    other_payloads = [
        payload(TRADE, m=None),
        payload(QUOTE),
        '{"stream": "ab@aggTrade"}',
    ]
    batch_df = frames(spark, [text for text, _ in rejects] + other_payloads)
    quarantine = FrameQuarantine(folder)
    assert quarantine.screen(batch_df, "one") == (2, len(rejects), 1)
    assert quarantine.screen(batch_df, "one") is None
    assert (
        quarantine.table.read()
        .orderBy("frame_id")
        .select("payload", "reason")
        .collect()
        == rejects
    )


PAYLOAD_SUFFIXES = [
    ',"x":1',
    "}]",
    "}] junk",
    ',"body":{"symbol":"ZZ","price":9}',
    "]",
    ",{}",
    ',{"end_of_text":""}]',
]


def test_trailing_text_after_json_invalidates_frames_and_messages(spark):
    parsed_df = parse_frames(
        frames(spark, [payload(TRADE) + suffix for suffix in PAYLOAD_SUFFIXES])
    )
    assert [row.reason for row in validate_frames(parsed_df, FEEDS).collect()] == [
        "bad_json"
    ] * len(PAYLOAD_SUFFIXES)

    rows = [
        {"topic": TRADE.topic, "payload": f'{{"symbol":"AB"}}{suffix}'.encode()}
        for suffix in PAYLOAD_SUFFIXES
    ]
    messages = make_table(spark, "topic_messages", rows)
    assert [row.reason for row in dead_letters(messages).collect()] == [
        "malformed"
    ] * len(PAYLOAD_SUFFIXES)
    assert decode(messages, TRADE, Numbers.DECIMAL).collect() == [
        (None,) * len(TRADE.fields)
    ] * len(PAYLOAD_SUFFIXES)


def test_duplicate_json_key_uses_last_value(spark):
    messages = published(
        spark, [payload(TRADE).replace('"M": true', '"M": 1, "M": 1, "p": "7"')]
    )
    (row,) = decode(messages, TRADE, Numbers.DECIMAL, "topic").collect()
    assert (row.topic, row.price) == (TRADE.topic, 7)


@pytest.mark.parametrize("numbers", [Numbers.DECIMAL, Numbers.DOUBLE])
def test_parses_exponents_of_any_length(spark, numbers):
    prices = {
        "1e00001": 10,
        "5e-999999999": 0,
        "0e99999999999": 0,
        "1e999999999": None,
        "1e2147483647": None,
    }
    parsed_df = parse_frames(frames(spark, [payload(TRADE, p=text) for text in prices]))
    validated_df = validate_frames(parsed_df, [TRADE], numbers)
    assert [row.trade.price for row in validated_df.collect()] == list(prices.values())


def test_partition_outside_record_id_range_raises(spark):
    messages = make_table(
        spark, "topic_messages", [{"partition_no": MAX_PARTITIONS, "offset_no": 0}]
    )
    with pytest.raises(Exception, match="partitions of a topic"):
        parse_history_records(messages, TRADE).collect()


@pytest.mark.parametrize(
    ("start_second", "kept", "day"),
    [(0, [0, 299_999_999, 599_999_999], 9), (86_100, [-1, 0, 299_999_999], 8)],
)
def test_capture_window_is_half_open_and_may_cross_midnight(
    spark, start_second, kept, day
):
    offsets = [-1, 0, 299_999_999, 599_999_999, 600_000_000]
    rows = [
        {"frame_id": us, "received_at": MIDNIGHT + timedelta(microseconds=us)}
        for us in offsets
    ]
    captured = filter_capture_window(
        make_table(spark, "raw_frames", rows), start_second
    ).collect()
    assert [(row.frame_id, row.capture_date.day) for row in captured] == [
        (us, day) for us in kept
    ]


def test_iso_timestamps_are_utc_across_dst_and_before_epoch(spark):
    times = [
        -1,
        -86_400_001,
        2**41 + 1,
        *range(EVENT - 8 * 3_600_000, EVENT + 3_600_000, 1_800_000),
    ]
    df = spark.createDataFrame([(time,) for time in [*times, None]], "time long")
    expected = [
        (datetime(1970, 1, 1) + timedelta(milliseconds=t)).isoformat(
            "T", "milliseconds"
        )
        for t in times
    ]
    assert [text for (text,) in df.select(iso_text("time")).collect()] == [
        *(f"{t}Z" for t in expected),
        None,
    ]


def test_repaired_dead_letters_are_valid_messages(spark):
    repaired_df = repair_dead_letters(
        dead_letters(read_table(spark, dataset("sf0.01"), "topic_messages"), [TRADE]),
        [TRADE],
    )
    replayed_df = spark.createDataFrame(
        repaired_df.select("topic", col("value").alias("payload")).toArrow()
    )
    assert not replayed_df.isEmpty()
    assert dead_letters(replayed_df, [TRADE]).isEmpty()


def test_ingest_plan_parses_json_once_without_shuffle_or_python_udfs(spark, capsys):
    data_dir = dataset("sf0.001")
    selected_df = select_frames(
        read_table(spark, data_dir, "raw_frames"),
        subscribed_pairs(spark, data_dir),
        FEEDS,
    )
    encode(validate_frames(selected_df, FEEDS), FEEDS).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert "hashpartitioning" not in plan and "Python" not in plan
