"""Validate approximate and model-based plans against brute force, error bounds or held-out data."""

from __future__ import annotations

import itertools
import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, when

from marketflow.analytics import (
    anomalies,
    conversion,
    distributions,
    liquidity,
    market,
    models,
)
from marketflow.plans import all_plans, plan_sql
from marketflow.sources.dataset import SCHEMAS, read_table, table_path
from tests.small_market import write_small_market
from tests.support import arrow_table, dataset, make_table, run_sql

RETURNS_SQL = """
    WITH candles AS (
        SELECT symbol, start_time, arg_max(close, record_id) AS close FROM candle_updates
        WHERE is_closed AND close > 0 GROUP BY ALL)
    SELECT c.symbol, c.start_time, ln(c.close / p.close) AS r,
           c.symbol IN (SELECT symbol FROM trading_pairs) AS listed
    FROM candles c JOIN candles p ON c.symbol = p.symbol AND c.start_time = p.start_time + 60000
    ORDER BY c.start_time"""
RANGES_SQL = """
    WITH candles AS (
        SELECT symbol, start_time, arg_max((high - low) / close * 10000, record_id) AS own
        FROM candle_updates WHERE is_closed AND low > 0 AND close BETWEEN low AND high GROUP BY ALL)
    SELECT c.*, n.own AS next
    FROM candles c JOIN candles n ON c.symbol = n.symbol AND c.start_time + 60000 = n.start_time"""
TRADES_SQL = """
    SELECT symbol, epoch_ms(trade_time)::DATE AS day, price, price::DOUBLE * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0"""


@pytest.fixture(scope="module", params=["made up", "sample"])
def data(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return dataset("sf0.01")
    return write_small_market(tmp_path_factory.mktemp("market"))


def expected(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def tables(spark, data_dir: str, *names: str):
    return [read_table(spark, data_dir, name) for name in names]


def test_value_quantile_rank_error_is_within_half_a_percent(spark, data):
    # Merge symbols so the groups are large enough to trigger sketch compaction.
    pooled_df = read_table(spark, data, "trades").withColumn(
        "symbol", right("symbol", lit(1))
    )
    trades = expected(TRADES_SQL, data).assign(symbol=lambda df: df.symbol.str[-1:])
    periods = pd.concat(
        [trades.assign(day=trades.day.astype(str)), trades.assign(day="all")]
    )
    groups = {
        key: np.sort(group.value) for key, group in periods.groupby(["symbol", "day"])
    }
    rows = distributions.estimate_trade_value_quantiles(pooled_df).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for symbol, period, count, *estimates in rows:
        values = groups[symbol, period]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_bounds = (
                math.floor((quantile - 0.005) * count),
                math.ceil((quantile + 0.005) * count) + 1,
            )
            low, high = values[np.clip(rank_bounds, 1, count) - 1]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


def test_distinct_price_counts_are_within_five_percent(spark, data):
    trades = expected(TRADES_SQL, data)
    daily_prices = {
        key: list(group.price) for key, group in trades.groupby(["symbol", "day"])
    }
    rows = distributions.estimate_distinct_prices(
        read_table(spark, data, "trades")
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_prices)
    for symbol, day, count, day_levels, week_levels in rows:
        weekly_prices = {
            price
            for lag in range(7)
            for price in daily_prices.get((symbol, day - timedelta(lag)), [])
        }
        assert count == len(daily_prices[symbol, day])
        assert day_levels == pytest.approx(
            len(set(daily_prices[symbol, day])), rel=0.05, abs=2
        )
        assert week_levels == pytest.approx(len(weekly_prices), rel=0.05, abs=2)


def test_routes_minimize_cost_and_are_null_for_unreachable_assets(spark):
    half_spreads = {"AU": 9, "BU": 1, "AB": 2, "CA": 0, "XY": 1}
    pairs = [
        {"symbol": name, "base_asset": name[0], "quote_asset": name[1]}
        for name in half_spreads
    ]
    quotes = [
        {
            "symbol": name,
            "best_bid_price": 10_000 - half,
            "best_ask_price": 10_000 + half,
            "arrival_time": 0,
        }
        for name, half in [
            *half_spreads.items(),
            ("AU", -1),
            ("unlisted", 1),
            (None, 1),
        ]
    ]
    routes = conversion.find_conversion_routes(
        make_table(spark, "best_quotes", quotes),
        make_table(spark, "trading_pairs", pairs),
        "U",
    )
    assert sorted(
        routes.select(
            "asset", F.round("cost_bps", 9), "next_asset", "min_hops"
        ).collect()
    ) == [
        ("A", 3, "B", 1),
        ("B", 1, "U", 1),
        ("C", 3, "A", 2),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]


def test_factor_loadings_match_leading_eigenvector(spark, data):
    listed_returns = expected(RETURNS_SQL, data).query("listed")
    returns = listed_returns.pivot(index="start_time", columns="symbol", values="r")
    returns = returns.loc[:, returns.abs().sum() > 0]
    normalized = (returns / np.sqrt((returns**2).sum())).fillna(0).to_numpy()
    gram_matrix = normalized.T @ normalized
    max_eigenvalue = np.linalg.eigvalsh(gram_matrix)[-1]

    inputs = tables(spark, data, "candle_updates", "trading_pairs")
    actual = market.compute_factor_loadings(*inputs).toPandas().sort_values("symbol")
    loadings = actual.loading.to_numpy()
    assert dict(zip(actual.symbol, actual.return_count)) == returns.count().to_dict()
    assert (
        np.linalg.norm(gram_matrix @ loadings - max_eigenvalue * loadings)
        <= 1e-6 * max_eigenvalue
    )
    assert np.linalg.norm(loadings) == pytest.approx(1) and loadings.sum() >= 0
    assert actual.explained_share.to_numpy() == pytest.approx(
        max_eigenvalue / len(loadings)
    )


def garch_loss(returns, alpha, beta):
    """Return the mean GARCH(1,1) loss and next-step variance. ``alpha`` and ``beta`` may be arrays."""
    long_run_variance = variance = np.mean(returns**2)
    total_loss = 0
    for value in returns:
        total_loss = total_loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return total_loss / len(returns), variance


def test_garch_finds_the_best_grid_point(sliced_spark, data):
    series = {
        symbol: group.r.to_numpy()
        for symbol, group in expected(RETURNS_SQL, data).groupby("symbol")
    }
    fits = models.fit_garch(read_table(sliced_spark, data, "candle_updates")).collect()
    assert {fit.symbol for fit in fits} == {
        name for name, r in series.items() if len(r) >= 10 and r.any()
    }
    grid = (
        np.array(
            [pair for pair in itertools.product(range(20), repeat=2) if sum(pair) < 20]
        ).T
        / 20
    )
    for fit in fits:
        loss, variance = garch_loss(series[fit.symbol], fit.alpha, fit.beta)
        assert (fit.loss, fit.next_vol) == pytest.approx(
            (loss, math.sqrt(variance)), rel=1e-9
        )
        assert loss <= garch_loss(series[fit.symbol], *grid)[0].min() + 1e-9


def test_regime_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data):
    regimes = liquidity.cluster_liquidity_regimes(
        read_table(spark, data, "best_quotes")
    ).toPandas()
    points = np.log1p(regimes[["quote_count", "spread_bps", "range_bps"]].to_numpy())
    points = (points - points.mean(0)) / points.std(0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(200):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        return compute_inertia(labels)

    assert set(regimes.regime) == {0, 1, 2, 3}
    assert compute_inertia(regimes.regime.to_numpy()) <= 1.02 * min(
        map(run_kmeans, range(10))
    )


def test_direction_forecast_beats_chance_on_held_out_minutes(spark, data):
    predictions = models.forecast_direction(
        *tables(spark, data, "candle_updates", "trades")
    ).toPandas()
    labels = predictions.went_up
    roc_auc = (
        predictions.probability_up.rank()[labels].mean() - (labels.sum() + 1) / 2
    ) / (~labels).sum()
    assert len(predictions) >= 500 and predictions.probability_up.between(0, 1).all()
    assert roc_auc >= 0.6
    assert ((predictions.probability_up - labels) ** 2).mean() < labels.var()


def test_range_forecast_beats_naive_baselines_on_held_out_minutes(sliced_spark, data):
    examples = expected(RANGES_SQL, data)
    minutes = sorted(set(examples.start_time))
    is_test = examples.start_time > minutes[-(-7 * len(minutes) // 10) - 1]
    predictions = models.forecast_range(
        read_table(sliced_spark, data, "candle_updates")
    ).toPandas()
    joined = predictions.merge(examples[is_test], on=["symbol", "start_time"])

    def compute_mse(forecast):
        return ((forecast - joined.next) ** 2).mean()

    assert len(joined) == len(predictions) == is_test.sum()
    assert joined.actual_bps.to_numpy() == pytest.approx(joined.next.to_numpy())
    assert compute_mse(joined.forecast_bps) < min(
        compute_mse(joined.own), compute_mse(examples.next[~is_test].mean())
    )


def test_forecasts_have_no_lookahead_bias(spark, data):
    def collect_forecasts(updates, trades):
        direction_rows = (
            models.forecast_direction(updates, trades).drop("went_up").collect()
        )
        range_rows = models.forecast_range(updates).drop("actual_bps").collect()
        return [
            {row[:2]: row[2] for row in rows} for rows in (direction_rows, range_rows)
        ]

    updates, trades = tables(spark, data, "candle_updates", "trades")
    original = collect_forecasts(updates, trades)
    cutoff_ms = sorted(time for _, time in original[0])[len(original[0]) // 2]
    factor = when(col("start_time") > cutoff_ms, 2).otherwise(1)
    perturbed = collect_forecasts(
        updates.withColumns({name: col(name) * factor for name in ("open", "high")}),
        trades.where(col("trade_time") < cutoff_ms + 60_000),
    )
    for before, after in zip(original, perturbed):
        past_keys = [key for key in before if key[1] <= cutoff_ms]
        assert [after[key] for key in past_keys] == pytest.approx(
            [before[key] for key in past_keys]
        )
        assert after != pytest.approx(before)


def test_injected_anomalies_rank_first_with_expected_reasons(sliced_spark, data):
    # Inject synthetic anomalies into four one-minute windows of a single symbol.
    def in_minute(minute, time_column):
        start_ms = 1_736_207_100_000 + minute * 60_000
        return (col("symbol") == "KOVRUQUSX") & col(time_column).between(
            start_ms, start_ms + 59_999
        )

    def scale_columns(df, condition, factor, *columns):
        scaled = {
            name: when(condition, col(name) * factor).otherwise(col(name))
            for name in columns
        }
        return df.withColumns(scaled)

    trades, quotes, diffs, updates = tables(
        sliced_spark, data, "trades", "best_quotes", "book_diffs", "candle_updates"
    )
    updates = scale_columns(
        updates, in_minute(2, "start_time"), Decimal("1.08"), "close", "high"
    )
    updates = scale_columns(
        updates, in_minute(4, "start_time"), Decimal("0.95"), "close", "low"
    )
    quotes = scale_columns(
        quotes, in_minute(6, "arrival_time"), 0, "best_bid_qty", "best_ask_qty"
    )
    trades = scale_columns(trades, in_minute(8, "trade_time"), 10**6, "quantity")
    new_symbol_trades = trades.where(in_minute(8, "trade_time")).withColumn(
        "symbol", lit("NEW")
    )
    signals = anomalies.compute_minute_signals(
        trades.union(new_symbol_trades), quotes, diffs, updates
    )
    all_rows = anomalies.score_minutes(signals).orderBy("rank_no").collect()
    scored_rows = [
        row for row in all_rows if any(deviation is not None for deviation in row[5:])
    ]
    assert {row[2:5] for row in all_rows if row not in scored_rows} == {
        (None, None, "short_history")
    }
    assert [row.rank_no for row in scored_rows] == list(range(1, len(scored_rows) + 1))
    assert {row.reason for row in scored_rows[:4]} == {
        "pump",
        "flash_fall",
        "thin_book",
        "volume_surge",
    }
    assert {row.symbol for row in scored_rows[:4]} == {"KOVRUQUSX"}


def test_estimates_of_empty_tables_are_empty(spark, tmp_path):
    for table in SCHEMAS:
        pq.write_table(arrow_table(table, []), table_path(str(tmp_path), table))
    for name, plan in all_plans().items():
        if not plan_sql(name):
            assert plan(spark, str(tmp_path)).isEmpty(), name
