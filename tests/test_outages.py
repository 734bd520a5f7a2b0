"""Test outage detection on synthetic data with injected gaps: two 30-minute captures, two hours apart."""

from __future__ import annotations

from marketflow.analytics.outages import detect_outages
from marketflow.sources.dataset import HISTORY_TABLES
from tests.support import make_table

CAPTURED_SECONDS = [*range(1_800), *range(9_000, 10_800)]


def history(spark, table, seconds, *extra_rows):
    if time_column := HISTORY_TABLES[table].time_column:
        rows = [{time_column: second * 1_000} for second in seconds]
    else:
        rows = [
            {"symbol": "A", "update_id": second, "arrival_time": second * 1_000}
            for second in seconds
        ]
    return make_table(spark, table, [*rows, *extra_rows])


def test_distinguishes_outages_from_pauses_and_low_frequency_feed_gaps(sliced_spark):
    late_quote = {"symbol": "A", "update_id": 5, "arrival_time": 9_550_000}
    feeds = {
        "trades": ([second for second in CAPTURED_SECONDS if not 600 < second < 960],),
        "best_quotes": (
            [second for second in CAPTURED_SECONDS if not 9_500 < second < 9_600],
            late_quote,
        ),
        "depth_updates": ([second for second in CAPTURED_SECONDS if second <= 10_700],),
        "candle_updates": (CAPTURED_SECONDS,),
        "ticker_snapshots": (CAPTURED_SECONDS[::60],),
    }
    gaps = detect_outages(
        {table: history(sliced_spark, table, *args) for table, args in feeds.items()}
    ).collect()
    assert {row[:5] for row in gaps if row.kind == "outage"} == {
        ("trades", 600_000, 960_000, 360_000, 359),
        ("best_quotes", 9_500_000, 9_600_000, 100_000, 99),
        ("depth_updates", 10_700_000, None, None, 99),
    }
    pauses = sorted(
        (row.table_name, row.resumed_at) for row in gaps if row.kind == "pause"
    )
    assert pauses == [(table, 9_000_000) for table in sorted(feeds)]
