"""Definitions of the five exchange feeds.

Each definition is the single source of truth for which keys are extracted from a raw frame, how
frames are validated, how topic messages are decoded and which columns are derived for the table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

TEXT = "string"
FLAG = "boolean"
COUNT = "int"
LONG = "bigint"
AMOUNT = "decimal(18,8)"
VOLUME = "decimal(28,8)"


class Numbers(Enum):
    """The numeric type used for prices, quantities and volumes."""

    DECIMAL = "decimal"
    DOUBLE = "double"
    FLOAT = "float"


@dataclass(frozen=True)
class Field:
    """A message field, with its case-sensitive path under a raw frame's ``data``."""

    name: str
    path: str
    type: str

    @property
    def is_number(self) -> bool:
        """Whether the exchange sends this field as a quoted decimal."""
        return self.type.startswith("decimal")

    @property
    def key(self) -> str:
        """The path without array indices."""
        return self.path.partition("[")[0]

    def type_as(self, numeric_type: Numbers) -> str:
        """Return the field's SQL type, using ``numeric_type`` for decimal fields."""
        return (
            numeric_type.value
            if self.is_number and numeric_type is not Numbers.DECIMAL
            else self.type
        )


@dataclass(frozen=True)
class Feed:
    """A market data feed: its source channel, broker topic, target table and schema."""

    channel: str
    topic: str
    table: str
    fields: tuple[Field, ...]
    derived: tuple[str, ...]
    time_column: str | None

    @property
    def columns(self) -> list[str]:
        """The table's column names: source fields followed by derived columns."""
        return [field.name for field in self.fields] + list(self.derived)

    def types(self, numeric_type: Numbers) -> dict[str, str]:
        """Map each source field to its SQL type, using ``numeric_type`` for decimal fields."""
        return {field.name: field.type_as(numeric_type) for field in self.fields}

    def with_fields(self, *fields: Field) -> Feed:
        """Return a copy of the feed with ``fields`` appended to its schema."""
        return replace(self, fields=self.fields + fields)


# Channels and keys are the exchange's wire format; topic, table and field names are the ones that
# existing consumers and dashboards expect.
TICKER = Feed(
    channel="ticker",
    topic="ticker_automation",
    table="ticker_index",
    fields=(
        Field("symbol", "s", TEXT),
        Field("open", "o", AMOUNT),
        Field("close", "c", AMOUNT),
        Field("high", "h", AMOUNT),
        Field("low", "l", AMOUNT),
        Field("price_change_percent", "P", AMOUNT),
        Field("volume", "v", VOLUME),
        Field("quote_volume", "q", VOLUME),
        Field("best_bid_price", "b", AMOUNT),
        Field("best_ask_price", "a", AMOUNT),
        Field("num_trades", "n", COUNT),
        Field("event_time", "E", LONG),
    ),
    derived=("event_time_ts", "spread"),
    time_column="event_time",
)

TRADE = Feed(
    channel="trade",
    topic="trade_automation",
    table="trade_index",
    fields=(
        Field("symbol", "s", TEXT),
        Field("price", "p", AMOUNT),
        Field("quantity", "q", AMOUNT),
        Field("trade_time", "T", LONG),
        Field("buyer_is_maker", "m", FLAG),
    ),
    derived=("trade_time_ts", "trade_value"),
    time_column="trade_time",
)

DEPTH = Feed(
    channel="depth",
    topic="depth_automation",
    table="depth_index",
    fields=(
        Field("symbol", "s", TEXT),
        Field("event_time", "E", LONG),
        Field("first_update_id", "U", LONG),
        Field("last_update_id", "u", LONG),
        Field("best_bid_price", "b[0][0]", AMOUNT),
        Field("best_bid_qty", "b[0][1]", AMOUNT),
        Field("best_ask_price", "a[0][0]", AMOUNT),
        Field("best_ask_qty", "a[0][1]", AMOUNT),
    ),
    derived=("event_time_ts",),
    time_column="event_time",
)

QUOTE = Feed(
    channel="bookTicker",
    topic="bookTicker_automation",
    table="bookticker_index",
    fields=(
        Field("update_id", "u", LONG),
        Field("symbol", "s", TEXT),
        Field("best_bid_price", "b", AMOUNT),
        Field("best_bid_qty", "B", AMOUNT),
        Field("best_ask_price", "a", AMOUNT),
        Field("best_ask_qty", "A", AMOUNT),
    ),
    derived=("spread",),
    time_column=None,
)

CANDLE = Feed(
    channel="kline_1m",
    topic="kline1m_automation",
    table="kline1m_index",
    fields=(
        Field("symbol", "s", TEXT),
        Field("event_time", "E", LONG),
        Field("start_time", "k.t", LONG),
        Field("close_time", "k.T", LONG),
        Field("open", "k.o", AMOUNT),
        Field("close", "k.c", AMOUNT),
        Field("high", "k.h", AMOUNT),
        Field("low", "k.l", AMOUNT),
        Field("volume", "k.v", VOLUME),
        Field("num_trades", "k.n", COUNT),
        Field("taker_buy_quote_volume", "k.Q", VOLUME),
        Field("is_closed", "k.x", FLAG),
    ),
    derived=(
        "price_change_percent",
        "volatility",
        "event_time_ts",
        "start_time_ts",
        "close_time_ts",
    ),
    time_column="event_time",
)

FEEDS = (TICKER, TRADE, DEPTH, QUOTE, CANDLE)

# The exchange's trade ID, unique per symbol. The standard trade message omits it.
TRADE_ID = Field("trade_id", "t", LONG)

# The ID assigned to a frame at capture. It has no path because it is not part of the payload.
FRAME_ID = Field("frame_id", "", LONG)
