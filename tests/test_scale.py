"""Tests for physical plan properties that affect performance at cluster scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import count_distinct

from marketflow.analytics import book
from marketflow.operators.timeline import SLICE_COLUMN
from marketflow.plans import all_plans
from tests.support import assert_same_rows, dataset, make_table


@pytest.fixture
def physical_plan(sliced_spark, capsys):
    def explain(name: str) -> str:
        all_plans()[name](sliced_spark, dataset("sf0.01")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["ticker_overview", "depth_profile", "candle_series", "trade_flow"]
)
def test_dashboard_uses_one_pruned_scan_and_one_pre_aggregated_shuffle(
    physical_plan, name
):
    plan = physical_plan(name)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan and "PushedFilters: [IsNotNull" in plan
    assert "arrival_time" not in plan


@pytest.mark.parametrize(
    "name",
    ["trades_with_quotes", "cumulative_volume_delta"],
)
def test_first_shuffle_is_pre_aggregated_or_partitioned_by_slice(physical_plan, name):
    plan = physical_plan(name)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    first_shuffles = [
        stage for stage in plan.split("Exchange ")[1:] if "FileScan" in stage
    ]
    assert first_shuffles
    for stage in first_shuffles:
        partitioning, child_operator = stage.splitlines()[:2]
        assert SLICE_COLUMN in partitioning or "partial_" in child_operator


@pytest.mark.parametrize(
    "name",
    [
        "trades_with_quotes",
        "order_book_history",
        "book_level_lifetimes",
        "moving_average_bands",
    ],
)
def test_results_are_independent_of_slice_count(spark, sliced_spark, name):
    unsliced_df, sliced_df = (
        all_plans()[name](session, dataset("sf0.001"))
        for session in (spark, sliced_spark)
    )
    assert_same_rows(sliced_df.toArrow(), unsliced_df.toArrow())


def test_book_slice_count_scales_with_updates_per_symbol(sliced_spark):
    def make_update(symbol, first_id, last_id):
        return {
            "symbol": symbol,
            "event_time": last_id,
            "first_update_id": first_id,
            "last_update_id": last_id,
        }

    rows = [make_update("busy", update_id, update_id) for update_id in range(2_000)]
    rows += [
        make_update("quiet", update_id, update_id + 99)
        for update_id in range(0, 2_000, 100)
    ]
    books_df = book._assign_books_and_slices(
        make_table(sliced_spark, "book_diffs", rows)
    )
    slice_counts = dict(
        books_df.groupBy("symbol").agg(count_distinct(SLICE_COLUMN)).collect()
    )
    assert slice_counts["quiet"] <= 2 < slice_counts["busy"]
