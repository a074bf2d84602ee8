"""Coherent hierarchical forecasts at the network, region, org, warehouse and group levels.

A node is identified by its ``path``, a prefix of (region, org, warehouse, group). Each node gets a base
forecast fitted on its shipments and, above the group level, on the supplied forecast.
``reconciliation`` then makes the forecasts add up, which shares information across levels.

A cold-start warehouse (forecast, but new or long inactive) has no error history to fit on. It uses its
supplied forecast, which is also added to all of its ancestors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from dockcast.functions import vectors
from dockcast.functions.columns import array_literal
from dockcast.functions.quantities import (
    coalesce_zero,
    ratio,
    deterministic_sum,
    sum_where,
)
from dockcast.horizon import demand_days, report_days
from dockcast.models.reconciliation import reconcile_forecasts
from dockcast.operators.joins import lookup_join
from dockcast.operators.mix import share_within
from dockcast.session import materialize

LEVELS = ["region", "org", "warehouse", "sog"]
TIERS = ["network", "region", "org", "warehouse", "group"]

_SLICE_KEYS = LEVELS[:3]


@dataclass(frozen=True)
class LookbackConfig:
    """Lookback windows for computing and weighting a node's three shipment-based candidate forecasts.

    The candidates are the same-weekday medians over the last ``short_weeks`` and ``long_weeks``, and the
    weekday mean over all history. They are weighted by their errors on the last ``scored_days``. Before the
    error covariance is estimated, each node's ``freak_days`` largest errors are winsorized to the next
    largest; otherwise one holiday would make the upper tiers, which are the most stable, look least reliable.
    """

    scored_days: int = 21
    short_weeks: int = 3
    long_weeks: int = 7
    freak_days: int = 2

    @property
    def single_days(self) -> int:
        """The number of recent days needed at daily granularity."""
        return self.scored_days + 7 * self.long_weeks


def _daily_vector(date_col: str, value_col: str, days: Sequence[date]) -> Column:
    """Aggregate ``value_col`` into an array over the consecutive ``days``, filling missing days with 0."""
    entry = when(
        col(date_col).between(days[0], days[-1]),
        struct(datediff(date_col, lit(days[0])), value_col),
    )
    by_day = array_repeat(map_from_entries(collect_list(entry)), len(days))
    return transform(
        by_day,
        lambda values, offset: coalesce_zero(try_element_at(values, offset)).cast(
            "double"
        ),
    )


def _build_actuals_series(
    counts: DataFrame, past_days: list[date], scoring_start: date
) -> DataFrame:
    """Build ``actuals`` per warehouse and group: values for ``past_days``, then seven weekday means, Monday first.

    The means cover every day from the warehouse's first ship day up to, but excluding, ``scoring_start``.
    """
    is_before_scoring = col("ship_day") < scoring_start
    weekday_sums = (
        coalesce_zero(
            sum_where(is_before_scoring & (weekday("ship_day") == day), "packages")
        )
        for day in range(7)
    )
    series = counts.groupBy("warehouse", "sog").agg(
        _daily_vector("ship_day", "packages", past_days).alias("days"),
        array(*weekday_sums).alias("weekdays"),
        F.min("ship_day").alias("first_day"),
    )
    num_weeks = (
        datediff(
            lit(scoring_start), F.min("first_day").over(Window.partitionBy("warehouse"))
        )
        / 7
    )
    weekday_means = vectors.divided("weekdays", greatest("weeks", lit(1.0)))
    return series.withColumn("weeks", num_weeks).select(
        "warehouse", "sog", concat("days", weekday_means).alias("actuals")
    )


def _build_leaf_nodes(actuals: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the ``actuals`` of each warehouse and group, keyed by full path.

    Shipments have no org. If several orgs forecast a warehouse, its actuals are allocated in proportion
    to their forecasts. A warehouse with no forecast gets a null region and org.
    """
    totals = slices.groupBy("warehouse").agg(
        deterministic_sum("volume").alias("total_volume")
    )
    series = actuals.join(totals, "warehouse", "left")
    matched = lookup_join(slices, series, ["warehouse"], spread_by=["region", "org"])
    leaves = matched.unionByName(
        series.filter(col("total_volume").isNull()), allowMissingColumns=True
    )
    inverse_share = coalesce(col("total_volume") / col("volume"), lit(1.0))
    return leaves.select(
        array(*LEVELS).alias("path"),
        vectors.divided("actuals", inverse_share).alias("actuals"),
    )


def _roll_up(nodes: DataFrame, vector_col: str, length: int) -> DataFrame:
    """Sum ``vector_col`` up the hierarchy, returning one level's nodes and all their ancestors."""
    per_depth = nodes.withColumn("depth", explode(sequence(lit(0), size("path"))))
    ancestors = per_depth.groupBy(F.slice("path", 1, col("depth")).alias("path"))
    return ancestors.agg(vectors.sum_vectors(vector_col, length).alias(vector_col))


def _build_hierarchy(
    actuals: DataFrame, slices: DataFrame, lookback: LookbackConfig, num_targets: int
) -> DataFrame:
    """Return every node with its ``actuals`` and its ``supplied`` forecast for the scored and target days."""
    supplied = _roll_up(
        slices.withColumn("path", array(*_SLICE_KEYS)),
        "supplied",
        lookback.scored_days + num_targets,
    )
    return _roll_up(
        _build_leaf_nodes(actuals, slices), "actuals", lookback.single_days + 7
    ).join(supplied, "path", "left")


def _weekday_medians(
    num_weeks: int, lookback: LookbackConfig, num_targets: int
) -> Column:
    """Return the median of the last ``num_weeks`` known same-weekday actuals for each scored and target day."""

    def median(latest_index: Column) -> Column:
        return sort_array(
            array(
                *(col("actuals")[latest_index - 7 * week] for week in range(num_weeks))
            )
        )[num_weeks // 2]

    last_week_start = lookback.single_days - 7
    scored_indices = range(last_week_start - lookback.scored_days, last_week_start)
    return transform(
        array_literal(
            [
                *scored_indices,
                *(last_week_start + day % 7 for day in range(num_targets)),
            ],
            "int",
        ),
        median,
    )


def _blend_forecasts(
    nodes: DataFrame, candidate: Column, scored_days: int
) -> DataFrame:
    """Blend ``candidate`` into each node's ``guess`` with a least-squares weight in [0, 1], fitted on the scored days."""
    shift = F.slice("shift", 1, scored_days)
    residuals = vectors.difference("observed", F.slice("guess", 1, scored_days))
    raw_weight = coalesce_zero(
        ratio(vectors.dot(shift, residuals), vectors.dot(shift, shift))
    )
    weight = least(greatest(raw_weight, lit(0.0)), lit(1.0))
    with_shift = nodes.withColumn("shift", vectors.difference(candidate, "guess"))
    return with_shift.withColumn("guess", vectors.add_scaled("guess", weight, "shift"))


def _base_forecasts(
    tree: DataFrame, days: list[date], lookback: LookbackConfig
) -> DataFrame:
    """Return each node's ``errors`` on the scored ``days`` and its ``base`` forecast for the target days that follow.

    Stable series keep the long-window median or move towards the all-history mean, while series that
    recently started, stopped or shifted move towards the short-window median. The bias-corrected supplied
    forecast is then blended in to the extent that it reduces the error on the scored days.
    """
    num_scored = lookback.scored_days
    num_targets = len(days) - lookback.scored_days
    observed = F.slice("actuals", lookback.single_days - num_scored + 1, num_scored)
    nodes = tree.withColumns(
        {
            "observed": observed,
            "guess": _weekday_medians(lookback.long_weeks, lookback, num_targets),
        }
    )
    weekday_mean_indices = array_literal(
        [lookback.single_days + day.weekday() for day in days], "int"
    )
    nodes = _blend_forecasts(
        nodes, transform(weekday_mean_indices, lambda i: col("actuals")[i]), num_scored
    )
    nodes = _blend_forecasts(
        nodes, _weekday_medians(lookback.short_weeks, lookback, num_targets), num_scored
    )

    def debias_supplied(fallback: Column, day_index: Column) -> Column:
        return coalesce(
            when(
                get("supplied", day_index) > 0, get("supplied", day_index) * col("bias")
            ),
            fallback,
        )

    past_supplied = F.slice("supplied", 1, num_scored)
    bias = ratio(
        vectors.dot("observed", transform(past_supplied, lambda value: signum(value))),
        vectors.total(past_supplied),
    )
    nodes = _blend_forecasts(
        nodes.withColumn("bias", bias), transform("guess", debias_supplied), num_scored
    )
    errors = vectors.difference(F.slice("guess", 1, num_scored), "observed")
    return nodes.select(
        "path",
        F.slice("guess", -num_targets, num_targets).alias("base"),
        errors.alias("errors"),
    )


def _clip_outlier_errors(nodes: DataFrame, num_outliers: int) -> DataFrame:
    sorted_abs_errors = sort_array(
        transform("errors", lambda error: F.abs(error)), asc=False
    )
    clipped = transform(
        "errors", lambda error: greatest(least(error, "limit"), -col("limit"))
    )
    return nodes.withColumn("limit", sorted_abs_errors[num_outliers]).withColumn(
        "errors", clipped
    )


def _cold_start_leaves(
    slices: DataFrame, counts: DataFrame, num_targets: int
) -> DataFrame:
    """Split the supplied forecast of ``slices`` across groups and return it as ``untried``.

    Uses the warehouse's historical mix, falling back to the network mix.
    """
    totals = (
        counts.groupBy("warehouse", "sog")
        .agg(F.sum("packages").alias("packages"))
        .filter("packages > 0")
    )
    group_totals = totals.groupBy("sog").sum("packages").collect() or [(None, 1)]
    network_total = sum(packages for _, packages in group_totals)
    network_mix = array(
        *(
            struct(
                lit(sog).cast("string").alias("sog"),
                lit(n / network_total).alias("share"),
            )
            for sog, n in group_totals
        )
    )
    shares = totals.withColumn("share", share_within("packages", ["warehouse"]))
    warehouse_mixes = shares.groupBy("warehouse").agg(
        collect_list(struct("sog", "share")).alias("mix")
    )
    with_mix = lookup_join(
        slices, warehouse_mixes, ["warehouse"], "left", spread_by=["region", "org"]
    )
    per_group = with_mix.select("*", inline(coalesce("mix", network_mix)))
    cold_start_forecast = transform(
        F.slice("supplied", -num_targets, num_targets),
        lambda value: value * col("share"),
    )
    return per_group.select(
        array(*LEVELS).alias("path"), cold_start_forecast.alias("untried")
    )


def build_reconciled_forecasts(
    history: DataFrame,
    forecasts: DataFrame,
    *,
    run_date: date,
    horizon_days: int,
    lookback: LookbackConfig = LookbackConfig()
) -> DataFrame:
    """Return ``base_packages`` and ``reconciled_packages`` per demand day for every node with shipments or a forecast.

    Only shipments before the run date are read. ``base_rmse`` is the node's error on the scored days, and
    is null for a node with only new or inactive warehouses. Negative reconciled group forecasts are
    clipped to 0 before the roll-up, so every node equals the sum of its children.
    """
    past_days = report_days(
        run_date - timedelta(days=lookback.single_days), lookback.single_days
    )
    days = past_days[-lookback.scored_days :] + demand_days(run_date, horizon_days)
    num_targets = horizon_days + 1
    past_shipments = history.filter(col("ship_day") < run_date).select(
        "warehouse", "ship_day", "option_group", "sub_total"
    )
    counts = materialize(
        past_shipments.toDF("warehouse", "ship_day", "sog", "packages")
    )

    daily_supplied = forecasts.groupBy(*_SLICE_KEYS, "target_date").agg(
        deterministic_sum("metric_value").alias("supplied")
    )
    supplied = daily_supplied.groupBy(*_SLICE_KEYS).agg(
        _daily_vector("target_date", "supplied", days).alias("supplied"),
        deterministic_sum("supplied").alias("volume"),
    )
    recent_counts = counts.filter((col("ship_day") >= days[0]) & (col("packages") > 0))
    active_warehouses = recent_counts.select(
        "warehouse", lit(True).alias("is_active")
    ).distinct()
    slices = materialize(
        lookup_join(
            supplied,
            active_warehouses,
            ["warehouse"],
            "left",
            spread_by=["region", "org"],
        )
    )
    inactive_slices = slices.filter(col("is_active").isNull())

    actuals = _build_actuals_series(counts, past_days, days[0]).join(
        inactive_slices.select("warehouse").distinct(), "warehouse", "left_anti"
    )
    tree = _build_hierarchy(
        materialize(actuals),
        slices.filter("is_active AND volume > 0"),
        lookback,
        num_targets,
    )
    nodes = materialize(_base_forecasts(tree, days, lookback))
    clipped_nodes = _clip_outlier_errors(nodes, lookback.freak_days)
    reconciled = reconcile_forecasts(
        clipped_nodes,
        depth=len(LEVELS),
        errors=lookback.scored_days,
        targets=num_targets,
    )
    non_negative = transform("reconciled", lambda value: greatest(value, lit(0.0)))
    leaves = reconciled.filter(size("path") == len(LEVELS)).withColumn(
        "reconciled", non_negative
    )
    per_day = (
        nodes.join(_roll_up(leaves, "reconciled", num_targets), "path")
        .join(
            _roll_up(
                _cold_start_leaves(inactive_slices, counts, num_targets),
                "untried",
                num_targets,
            ),
            "path",
            "full",
        )
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_days))))
    )
    cold_start_packages = coalesce_zero(get("untried", "offset"))
    return per_day.select(
        get(lit(TIERS), size("path")).alias("tier"),
        *(get("path", depth).alias(name) for depth, name in enumerate(LEVELS)),
        date_add(lit(run_date), col("offset")).alias("target_date"),
        (coalesce_zero(get("base", "offset")) + cold_start_packages).alias(
            "base_packages"
        ),
        sqrt(vectors.dot("errors", "errors") / lookback.scored_days).alias("base_rmse"),
        (coalesce_zero(get("reconciled", "offset")) + cold_start_packages).alias(
            "reconciled_packages"
        ),
    )
