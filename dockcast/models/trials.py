"""Evaluate model settings on held-out data to support hyperparameter tuning.

A *variant* is a named set of model settings. Forecasts are backtested: each variant is refitted on earlier run dates,
using only the data available at the time, and compared with actual shipments. Suggestions are compared with their
held-out labels. Items are counted once, and every fit reuses those counts.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, sqrt, when

from dockcast.functions.quantities import ratio, deterministic_sum
from dockcast.horizon import validate_horizon, demand_days
from dockcast.models.hierarchy import LookbackConfig, build_reconciled_forecasts
from dockcast.models.suggestions import suggest_groups
from dockcast.models.volume import predict_volume
from dockcast.operators.forecast import get_current_forecast
from dockcast.session import materialize

Settings = Mapping[str, Any]
Variants = Mapping[str, Settings]

# Each fit is a sequence of small jobs, so running one fit at a time would leave most executors idle.
_MAX_CONCURRENT_FITS = 4


def get_backtest_run_dates(
    run_date: date, horizon_days: int, replays: int
) -> list[date]:
    """Return the latest run dates, newest first, whose horizons do not overlap and end before ``run_date``."""
    validate_horizon(horizon_days)
    return [
        run_date - timedelta(days=(horizon_days + 1) * step)
        for step in range(1, replays + 1)
    ]


def _evaluate_variants(
    score_fn: Callable[..., DataFrame], variants: Variants, *arg_grid: Sequence
) -> DataFrame:
    """Union the results of ``score_fn(settings, *args)`` for every ``variant`` and combination in ``arg_grid``."""
    cases = list(product(variants, *arg_grid))
    if not cases:
        raise ValueError("a trial needs at least one variant and one replay")

    def evaluate_case(case: tuple) -> DataFrame:
        name, *args = case
        return materialize(
            score_fn(variants[name], *args).select(lit(name).alias("variant"), "*")
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return reduce(DataFrame.union, pool.map(evaluate_case, cases))


def _compute_daily_errors(outcomes: DataFrame) -> DataFrame:
    """Sum the absolute and squared errors of ``predicted`` against ``actual`` per tier and target date."""
    error = col("predicted") - col("actual")
    return outcomes.groupBy("tier", "target_date").agg(
        count("*").alias("predictions"),
        F.sum("actual").alias("actual"),
        deterministic_sum(F.abs(error)).alias("absolute"),
        deterministic_sum(error * error).alias("squared"),
    )


def _summarize_variant_errors(errors: DataFrame) -> DataFrame:
    """Aggregate daily errors per tier and variant. A tied day counts in ``days_won`` for every tied variant."""
    min_error = F.min("absolute").over(Window.partitionBy("tier", "target_date"))
    by_variant = errors.withColumn("won", col("absolute") == min_error).groupBy(
        "tier", "variant"
    )
    return by_variant.agg(
        count("*").alias("days"),
        count_if("won").alias("days_won"),
        F.sum("predictions").alias("predictions"),
        F.sum("actual").alias("actual_packages"),
        ratio(deterministic_sum("absolute"), F.sum("actual")).alias("wape"),
        sqrt(deterministic_sum("squared") / F.sum("predictions")).alias("rmse"),
    )


def backtest_volume_variants(
    daily: DataFrame,
    variants: Variants,
    *,
    run_date: date,
    horizon_days: int,
    replays: int
) -> DataFrame:
    """Backtest variants of ``predict_volume`` on the warehouse-days in ``daily`` and return their error metrics.

    ``wape`` is the total absolute error divided by the shipped packages, or null if there were none.
    ``days_won`` counts the target days on which no other variant had a lower total absolute error.
    """
    past = materialize(daily.filter(col("ship_day") < run_date))
    actuals = past.select(
        "warehouse",
        col("ship_day").alias("target_date"),
        col("packages").alias("actual"),
    )

    def score_variant(settings: Settings, backtest_date: date) -> DataFrame:
        predictions = predict_volume(
            past, run_date=backtest_date, horizon_days=horizon_days, **settings
        )
        joined = predictions.join(actuals.hint("merge"), ["warehouse", "target_date"])
        outcomes = joined.withColumnRenamed("predicted_packages", "predicted")
        return _compute_daily_errors(outcomes.withColumn("tier", lit("warehouse")))

    return _summarize_variant_errors(
        _evaluate_variants(
            score_variant,
            variants,
            get_backtest_run_dates(run_date, horizon_days, replays),
        )
    )


def _aggregate_by_tier(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Sum predictions and actuals per group, warehouse and network. A key missing from one side counts as 0 there."""
    keys = ["target_date", "warehouse", "sog"]
    combined = predictions.select(
        *keys, col("reconciled_packages").alias("predicted"), lit(0).alias("actual")
    ).union(
        actuals.select("ship_day", "warehouse", "option_group", lit(0.0), "sub_total")
    )
    tier = (
        when(grouping("warehouse") == 1, "network")
        .when(grouping("sog") == 1, "warehouse")
        .otherwise("group")
    )
    return combined.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        tier.alias("tier"),
        deterministic_sum("predicted").alias("predicted"),
        F.sum("actual").alias("actual"),
    )


def backtest_hierarchy_variants(
    history: DataFrame,
    forecast: DataFrame,
    variants: Variants,
    *,
    run_date: date,
    horizon_days: int,
    replays: int
) -> DataFrame:
    """Backtest variants of ``LookbackConfig`` and return the same columns as ``backtest_volume_variants``.

    ``forecast`` contains all vintages, and each backtest run uses those available on its run date. Shipments
    have no org or region, so only the ``network``, ``warehouse`` and ``group`` tiers are scored.
    """
    past = materialize(history.filter(col("ship_day") < run_date))

    def score_variant(settings: Settings, backtest_date: date) -> DataFrame:
        as_of_forecast = get_current_forecast(forecast, run_date=backtest_date)
        lookback = LookbackConfig(**settings)
        nodes = build_reconciled_forecasts(
            past,
            as_of_forecast,
            run_date=backtest_date,
            horizon_days=horizon_days,
            lookback=lookback,
        )
        actuals = past.filter(
            col("ship_day").isin(demand_days(backtest_date, horizon_days))
        )
        return _compute_daily_errors(
            _aggregate_by_tier(nodes.filter(col("tier") == "group"), actuals)
        )

    return _summarize_variant_errors(
        _evaluate_variants(
            score_variant,
            variants,
            get_backtest_run_dates(run_date, horizon_days, replays),
        )
    )


def evaluate_suggestion_variants(
    method_counts: DataFrame, known_groups: DataFrame, variants: Variants
) -> DataFrame:
    """Count the labelled ``options`` with a suggestion, and the ``hits`` among them, per variant of ``suggest_groups``.

    ``brier`` is the Brier score, the mean squared difference between confidence and correctness (0 is best, 1 is worst).
    """
    is_hit = col("suggested_group") == col("known_group")
    error = col("confidence") - is_hit.cast("double")
    suggestions = _evaluate_variants(
        lambda settings: suggest_groups(method_counts, known_groups, **settings),
        variants,
    )
    by_variant = suggestions.filter(is_hit.isNotNull()).groupBy("variant")
    brier = deterministic_sum(error * error) / count("*")
    return by_variant.agg(
        count("*").alias("options"),
        count_if(is_hit).alias("hits"),
        brier.alias("brier"),
    )
