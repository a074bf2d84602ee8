"""Matrix balancing: scale a warehouse-by-group plan to match both the warehouse forecasts and the network mix.

Given the group factors, each warehouse's factor is determined by its demand. That leaves one unknown per
group and day, which Newton's method solves in a few passes, whereas iterative proportional fitting can
take thousands. Each pass collects one groups-by-groups matrix per day, regardless of network size.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    get,
    lit,
    posexplode,
    transform,
    weekday,
)

from dockcast.functions import vectors
from dockcast.functions.columns import array_literal
from dockcast.functions.dates import sample_day
from dockcast.horizon import demand_days, sample_days
from dockcast.operators.mix import build_mix_vectors
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.session import materialize
from dockcast.settings import Groups

# A Newton step is guaranteed to improve the fit if no ratio of two factors changes by more than e ** 1.5.
_MAX_LOG_STEP = 1.5
_DAMPINGS = np.geomspace(1e-15, 4, 200)


class BalancingError(RuntimeError):
    """Raised when the group totals do not converge to their targets."""


def _newton_step(second_moments: np.ndarray, target_shares: np.ndarray) -> np.ndarray:
    """Return the log-factor update towards ``target_shares``, with the least damping that keeps the step safe.

    ``second_moments[g, h]`` is the demand-weighted mean of group g's share times group h's share.
    """
    current_shares = second_moments.sum(axis=1)
    off_diagonal = second_moments - np.diag(second_moments.diagonal())
    jacobian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
    # Only ratios of factors matter, so the largest group's factor is held fixed.
    is_free = (target_shares > 0) & (
        np.arange(len(target_shares)) != target_shares.argmax()
    )
    step = np.zeros(len(target_shares))
    for damping in _DAMPINGS:
        damped_jacobian = jacobian + damping * np.diag(
            np.maximum(current_shares, target_shares)
        )
        step[is_free] = np.linalg.solve(
            damped_jacobian[np.ix_(is_free, is_free)],
            (target_shares - current_shares)[is_free],
        )
        if np.ptp(step) <= _MAX_LOG_STEP:
            break
    return step


def _allocate_by_factors(warehouse_days: DataFrame, factors: np.ndarray) -> DataFrame:
    """Allocate demand using ``factors``, returning ``packages`` per warehouse-day and group index (``slot``)."""
    day_factors = get(array_literal(factors.tolist(), "array<double>"), "day")
    with_shares = warehouse_days.withColumn(
        "parts", vectors.normalize(vectors.elementwise_product("weights", day_factors))
    )
    per_group = with_shares.select("*", posexplode("parts").alias("slot", "part"))
    return per_group.withColumn("packages", col("demand") * col("part"))


def _fit_factors(
    warehouse_days: DataFrame,
    network_counts: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit one factor per day and group so that the allocated demand has the same mix as ``network_counts``."""
    num_days, num_groups = network_counts.shape
    factors = (network_counts > 0).astype(float)
    moment_row = vectors.sum_vectors("parts", num_groups, weight="packages")
    for _ in range(max_passes):
        moment_sums = np.zeros((num_days, num_groups, num_groups))
        for day, group_index, row in (
            _allocate_by_factors(warehouse_days, factors)
            .groupBy("day", "slot")
            .agg(moment_row)
            .collect()
        ):
            moment_sums[day, group_index] = row
        converged = True
        for day in np.flatnonzero(moment_sums.any(axis=(1, 2))):
            second_moments = moment_sums[day] / moment_sums[day].sum()
            target_shares = network_counts[day] / network_counts[day].sum()
            if not np.allclose(
                second_moments.sum(axis=1), target_shares, rtol=tolerance, atol=0
            ):
                factors[day] *= np.exp(_newton_step(second_moments, target_shares))
                converged = False
        if converged:
            return factors
    raise BalancingError(
        f"the group sums are not within {tolerance} of their targets after {max_passes} passes"
    )


def build_balanced_plan(
    forecasts: DataFrame,
    history: DataFrame,
    groups: Groups,
    *,
    run_date: date,
    horizon_days: int,
    tolerance: float = 1e-10,
    max_passes: int = 80,
) -> DataFrame:
    """Return unrounded ``packages`` per target day, warehouse and group, matching warehouse and group totals.

    Each cell is seeded with its sample-day packages plus 1, so a warehouse without history can receive
    any group. Raises ``BalancingError`` if the totals do not converge within the relative ``tolerance``.
    """
    sample_history = history.filter(
        col("ship_day").isin(sample_days(run_date, horizon_days))
    )
    warehouse_mix = materialize(
        build_mix_vectors(sample_history, WAREHOUSE_DAY_KEY, groups)
    )
    counts_by_weekday = dict(
        warehouse_mix.groupBy(weekday("ship_day"))
        .agg(vectors.sum_vectors("counts", len(groups)))
        .collect()
    )
    zero_counts = [0] * len(groups)
    network_counts = np.array(
        [
            counts_by_weekday.get(day.weekday(), zero_counts)
            for day in demand_days(run_date, horizon_days)
        ]
    )
    counts = coalesce("counts", array_literal(zero_counts, "long"))
    warehouse_days = materialize(
        forecasts.groupBy("warehouse", "target_date")
        .agg(F.sum("metric_value").alias("demand"))
        .withColumn("day", datediff("target_date", lit(run_date)))
        .filter(
            (col("demand") > 0) & weekday("target_date").isin(list(counts_by_weekday))
        )
        .withColumn("ship_day", sample_day("target_date", lit(run_date)))
        .join(warehouse_mix, WAREHOUSE_DAY_KEY, "left")
        .select(
            "target_date",
            "warehouse",
            "day",
            "demand",
            transform(counts, lambda n: n + 1.0).alias("weights"),
        )
    )
    plan = _allocate_by_factors(
        warehouse_days,
        _fit_factors(warehouse_days, network_counts, tolerance, max_passes),
    ).filter(col("part") > 0)
    sog = get(array_literal(list(groups), "string"), "slot").alias("sog")
    return plan.select("target_date", "warehouse", sog, "packages")
