"""Predict each warehouse's mix over the horizon from multiple days of history instead of one sample day.

The prediction is the warehouse's exponentially weighted mix, shrunk towards the network mix when its
volume is low and adjusted for network-wide weekday seasonality. The decay half-life is selected by
holding out the last week and predicting it from the preceding weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from dockcast.functions import vectors
from dockcast.functions.columns import array_literal
from dockcast.functions.dates import day_spine, sample_day
from dockcast.functions.quantities import decay_weight, deterministic_sum
from dockcast.horizon import validate_horizon, sample_week
from dockcast.operators.mix import build_mix_vectors
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.session import materialize
from dockcast.settings import Groups

# Pseudo-counts, in packages, that shrink each warehouse's and each weekday's mix towards the network mix.
_WAREHOUSE_PRIOR, _WEEKDAY_PRIOR = 20.0, 200.0


class _NetworkMix(NamedTuple):
    """The overall network mix (``shares``) and a seasonal factor per weekday and group (``tilts``)."""

    shares: np.ndarray
    tilts: np.ndarray

    def predict(self, counts_col: str, date_col: str) -> Column:
        """Predict a warehouse's shares on ``date_col`` from its decay-weighted package counts in ``counts_col``."""
        smoothed = vectors.add_scaled(
            counts_col,
            lit(_WAREHOUSE_PRIOR),
            array_literal(self.shares.tolist(), "double"),
        )
        weekday_adjusted = vectors.elementwise_product(
            smoothed,
            array_literal(self.tilts.tolist(), "array<double>")[F.weekday(date_col)],
        )
        return vectors.normalize(weekday_adjusted)


def _fit_network_mix(daily_mix: DataFrame, num_groups: int) -> _NetworkMix:
    counts = np.zeros((7, num_groups))
    for weekday, sums in (
        daily_mix.groupBy(F.weekday("ship_day"))
        .agg(vectors.sum_vectors("counts", num_groups))
        .collect()
    ):
        counts[weekday] = sums
    shares = (counts.sum(axis=0) + 1) / (counts.sum() + num_groups)
    smoothed_counts = counts + _WEEKDAY_PRIOR * shares
    return _NetworkMix(
        shares, smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True) / shares
    )


def _with_decay_weights(
    daily_mix: DataFrame, as_of: date, half_life: Column
) -> DataFrame:
    """Add a ``weight`` column that decays exponentially with each day's age at the given ``half_life``."""
    return daily_mix.withColumn(
        "weight", decay_weight("ship_day", lit(as_of), half_life)
    )


def _weighted_group_counts(num_groups: int) -> Column:
    """Aggregate the package counts per group, weighting each day by ``weight``."""
    weighted_sums = (
        deterministic_sum(col("counts")[i] * col("weight"), decimals=20)
        for i in range(num_groups)
    )
    return array(*weighted_sums).alias("evidence")


def _select_half_life(
    daily_mix: DataFrame,
    network_mix: _NetworkMix,
    run_date: date,
    half_lives: Sequence[int],
) -> int:
    holdout_start = run_date - timedelta(weeks=1)
    candidates = explode(array_literal(list(half_lives), "int"))
    train_df = daily_mix.filter(col("ship_day") < holdout_start).withColumn(
        "half_life", candidates
    )
    validation_df = (
        _with_decay_weights(train_df, holdout_start, col("half_life"))
        .groupBy("warehouse", "half_life")
        .agg(_weighted_group_counts(len(network_mix.shares)))
        .join(daily_mix.filter(col("ship_day") >= holdout_start), "warehouse")
    )
    loss = col("total") * vectors.squared_distance(
        network_mix.predict("evidence", "ship_day"), "shares"
    )
    losses = dict(
        validation_df.groupBy("half_life").agg(deterministic_sum(loss)).collect()
    )
    return min(
        half_lives, key=lambda half_life: (losses.get(half_life, 0.0), -half_life)
    )


def predict_mix(
    history: DataFrame,
    groups: Groups,
    *,
    run_date: date,
    horizon_days: int,
    half_lives: Sequence[int] = (5, 14, 42)
) -> DataFrame:
    """Return ``predicted_share`` per warehouse, demand day and group, along with the sample day's ``sample_share``.

    Only days before the run date are read.
    """
    validate_horizon(horizon_days)
    daily_counts = build_mix_vectors(
        history.filter(col("ship_day") < run_date), WAREHOUSE_DAY_KEY, groups
    )
    daily_mix = materialize(daily_counts).withColumn(
        "shares", vectors.divided("counts", col("total"))
    )
    network_mix = _fit_network_mix(daily_mix, len(groups))
    half_life = _select_half_life(daily_mix, network_mix, run_date, half_lives)

    sample_entry = when(
        col("ship_day").isin(sample_week(run_date)), struct("ship_day", "shares")
    )
    shares_by_sample_day = map_from_entries(collect_list(sample_entry)).alias(
        "sample_week"
    )
    warehouses = (
        _with_decay_weights(daily_mix, run_date, lit(half_life))
        .groupBy("warehouse")
        .agg(_weighted_group_counts(len(groups)), shares_by_sample_day)
    )
    targets = warehouses.withColumn(
        "target_date", explode(day_spine(lit(run_date), lit(horizon_days + 1)))
    )
    shares = targets.select(
        "warehouse",
        "target_date",
        try_element_at("sample_week", sample_day("target_date", lit(run_date))).alias(
            "sampled"
        ),
        posexplode(network_mix.predict("evidence", "target_date")).alias(
            "slot", "predicted_share"
        ),
    )
    return shares.select(
        "warehouse",
        "target_date",
        get(array_literal(list(groups), "string"), "slot").alias("option_group"),
        get("sampled", "slot").alias("sample_share"),
        "predicted_share",
    )
