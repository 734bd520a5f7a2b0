"""Models fitted to historical data: price impact, volatility clustering and next-minute forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    signum,
    sqrt,
    when,
)

from marketflow.analytics.records import (
    candle_timeline,
    is_close_in_range,
    get_closed_candles,
    compute_minute_returns,
    range_bps,
    signed_quantity,
    filter_valid_trades,
)
from marketflow.functions import regression
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import BASIS_POINTS, double, has_multiple_values
from marketflow.functions.time import MINUTE_MS, SECOND_MS, floor_time
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.rows import top_n_per_group
from marketflow.operators.smoothing import DecayedSum, with_decayed_sums
from marketflow.operators.timeline import RunningAggregate
from marketflow.session import materialize

MIN_POINTS = 10
TRAIN_PERCENT = 70
_CANDLE_KEYS = ["symbol", "start_time"]


def fit_price_impact(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Regress one-minute returns, in basis points, on net order flow for each symbol."""
    order_flow = (
        filter_valid_trades(trades)
        .groupBy("symbol", floor_time("trade_time", MINUTE_MS).alias("minute"))
        .agg(double(F.sum(signed_quantity())).alias("x"))
    )
    returns = compute_minute_returns(updates).select(
        "symbol",
        floor_time("start_time", MINUTE_MS).alias("minute"),
        (BASIS_POINTS * col("log_return")).alias("y"),
    )
    return (
        returns.join(order_flow, ["symbol", "minute"], "left")
        .fillna(0.0, "x")
        .groupBy("symbol")
        .agg(
            count("*").alias("point_count"),
            regression.slope("y", "x").alias("slope"),
            regression.intercept("y", "x").alias("intercept"),
            (regression.correlation("y", "x") ** 2).alias("r_squared"),
        )
        .where((col("point_count") >= MIN_POINTS) & all_not_null("slope"))
    )


def fit_garch(updates: DataFrame, grid_steps: int = 20) -> DataFrame:
    """Fit a maximum-likelihood GARCH(1,1) model per symbol and forecast next-minute volatility.

    The long-run variance v is the mean squared return, and alpha and beta are grid-searched over
    multiples of 1 / ``grid_steps``. The conditional variance is v plus alpha times a decayed sum of past
    innovations r^2 - v, so one sum per beta is reused for every alpha and the search takes a single pass.
    """
    timeline = candle_timeline(updates)
    squared_returns = materialize(compute_minute_returns(updates)).withColumn(
        "square", col("log_return") ** 2
    )
    symbol_stats = (
        squared_returns.groupBy("symbol")
        .agg(count("*").alias("return_count"), avg("square").alias("variance"))
        .where((col("return_count") >= MIN_POINTS) & (col("variance") > 0))
    )
    series = timeline.running(
        squared_returns,
        position=RunningAggregate.count(),
        previous=RunningAggregate.last("square").before(),
    ).join(materialize(symbol_stats), "symbol")

    variance, squared_return, decayed_sum = map(col, ("variance", "square", "memory"))
    alpha = col("alpha_step") / grid_steps
    beta = col("beta_step") / grid_steps
    innovation = coalesce(col("previous") - variance, lit(0.0))
    decayed_sums = {
        f"memory_{step}": DecayedSum(innovation, step / grid_steps)
        for step in range(1, grid_steps)
    }

    def loss(alpha_step: int) -> Column:
        conditional_variance = variance + decayed_sum * (alpha_step / grid_steps)
        is_stationary = col("beta_step") < grid_steps - alpha_step
        return avg(
            when(
                is_stationary,
                log(conditional_variance) + squared_return / conditional_variance,
            )
        )

    is_last = col("position") == col("return_count")
    candidates = (
        with_decayed_sums(series, ["symbol"], "position", **decayed_sums)
        .select(
            "*",
            posexplode(array(innovation, *decayed_sums)).alias("beta_step", "memory"),
        )
        .groupBy("symbol", "return_count", "variance", "beta_step")
        .agg(
            array(*map(loss, range(grid_steps))).alias("losses"),
            F.max(when(is_last, squared_return - variance + beta * decayed_sum)).alias(
                "memory"
            ),
        )
        .select("*", posexplode("losses").alias("alpha_step", "loss"))
        .where(all_not_null("loss"))
        .withColumns(
            {
                "alpha": alpha,
                "beta": beta,
                "next_vol": sqrt(variance + alpha * decayed_sum),
            }
        )
    )
    return top_n_per_group(candidates, ["symbol"], ["loss", "alpha", "beta"], 1).select(
        "symbol",
        "return_count",
        sqrt(variance).alias("long_run_vol"),
        "alpha",
        "beta",
        "loss",
        "next_vol",
    )


def _with_next_minute_value(
    candles: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the next minute's ``value_col`` as ``output_col``, dropping rows with no next-minute candle."""
    next_candles = candles.select(
        "symbol",
        (col("start_time") - MINUTE_MS).alias("start_time"),
        col(value_col).alias(output_col),
    )
    return candles.join(next_candles, _CANDLE_KEYS)


def _split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, training on the first ``TRAIN_PERCENT`` percent of minutes."""
    minutes = examples.select("start_time").distinct()
    cutoff = exact_percentiles(
        minutes, [], "start_time", {"last": TRAIN_PERCENT}
    ).first()["last"]
    is_training = col("start_time") <= lit(cutoff)
    return examples.where(is_training), examples.where(~is_training)


def _fit_linear_score(
    estimator, train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a linear model and return its score as a plain column expression."""
    vector = array_to_vector(array(*map(double, features)))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.alias("label"))
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def forecast_direction(updates: DataFrame, trades: DataFrame) -> DataFrame:
    """Predict the probability that a symbol's next close is higher, over the held-out test period.

    Fits a logistic regression on the taker imbalance of the minute and of its final seconds, the
    candle's direction, and market-wide direction and imbalance. Every feature lies in [-1, 1], so one
    model covers all symbols and is robust to bad prints. Rows with an unchanged close are excluded.
    """
    side = signum(signed_quantity())
    is_near_close = pmod("trade_time", lit(MINUTE_MS)) >= 40 * SECOND_MS

    def imbalance(sides: Column) -> Column:
        return F.sum(sides) / (count(sides) + 2)

    order_flow = (
        filter_valid_trades(trades)
        .groupBy("symbol", floor_time("trade_time", MINUTE_MS).alias("start_time"))
        .agg(
            imbalance(side).alias("flow"),
            imbalance(when(is_near_close, side)).alias("closing_flow"),
        )
    )
    candles = materialize(
        get_closed_candles(updates)
        .select(
            *_CANDLE_KEYS,
            "close",
            signum(col("close") - col("open")).alias("direction"),
        )
        .join(order_flow, _CANDLE_KEYS, "left")
        .fillna(0.0, ["direction", "flow", "closing_flow"])
    )
    market_features = candles.groupBy("start_time").agg(
        avg("direction").alias("market_direction"), avg("flow").alias("market_flow")
    )
    examples = materialize(
        _with_next_minute_value(candles, "close", "next_close")
        .where(col("next_close") != col("close"))
        .withColumn("went_up", col("next_close") > col("close"))
        .join(market_features, "start_time")
    )
    train_df, test_df = _split_by_time(examples)

    label = double("went_up")
    has_both_classes, positive_rate = train_df.agg(
        has_multiple_values(label), avg(label)
    ).first()
    probability = lit(positive_rate).cast("double")
    if has_both_classes:
        features = [
            "flow",
            "closing_flow",
            "direction",
            "market_direction",
            "market_flow",
        ]
        estimator = LogisticRegression(regParam=0.05, maxIter=20, tol=1e-4)
        probability = 1 / (
            1 + exp(-_fit_linear_score(estimator, train_df, features, label))
        )
    return test_df.select(*_CANDLE_KEYS, "went_up", probability.alias("probability_up"))


def forecast_range(
    updates: DataFrame, horizons: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Predict the next candle's high-low range in basis points, over the held-out test period.

    The forecast is a linear combination of moving averages of the range, one per candle count in
    ``horizons``, as in Corsi's heterogeneous autoregressive (HAR) model (2009).
    """
    timeline = candle_timeline(updates)
    ranges = get_closed_candles(updates, is_close_in_range()).select(
        *_CANDLE_KEYS, range_bps().alias("range_bps")
    )
    features = {
        f"mean_{horizon}": avg("range_bps").over(
            timeline.window().rowsBetween(1 - horizon, 0)
        )
        for horizon in horizons
    }
    features_df = timeline.moving(ranges, before=max(horizons) - 1, **features)
    train_df, test_df = _split_by_time(
        materialize(_with_next_minute_value(features_df, "range_bps", "actual_bps"))
    )

    label = col("actual_bps")
    has_label_variance, mean_range = train_df.agg(
        has_multiple_values(label), avg(label)
    ).first()
    forecast = lit(mean_range).cast("double")
    if has_label_variance:
        estimator = LinearRegression(solver="normal", regParam=0.01)
        forecast = greatest(
            _fit_linear_score(estimator, train_df, list(features), label), lit(0.0)
        )
    return test_df.select(*_CANDLE_KEYS, "actual_bps", forecast.alias("forecast_bps"))
