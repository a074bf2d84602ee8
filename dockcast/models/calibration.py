"""Calibrate the supplied forecast against its historical errors, using only shipments before the run date."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sinh,
    transform,
    when,
)

from dockcast.functions.columns import array_literal
from dockcast.functions.quantities import coalesce_zero, ratio, sum_where
from dockcast.horizon import demand_days
from dockcast.models.noise import count_stddev
from dockcast.operators.forecast import (
    get_current_forecast,
    get_latest_vintages,
    sum_by_warehouse,
)
from dockcast.operators.forecast_quality import with_actuals
from dockcast.session import materialize

# Pseudo-count of perfectly forecast packages, which shrinks each warehouse's bias factor towards 1.
_PRIOR_PACKAGES = 20.0

# Errors are rounded up into log-scale buckets 0.5% apart, so a few thousand buckets cover every magnitude.
_STEPS_PER_LOG_UNIT = 200


def correct_bias(
    forecast: DataFrame, daily: DataFrame, *, run_date: date, horizon_days: int
) -> DataFrame:
    """Scale each warehouse's horizon forecast by a least-squares factor fitted on its past forecasts and actuals."""
    last_day = demand_days(run_date, horizon_days)[-1]
    totals = sum_by_warehouse(
        get_current_forecast(
            forecast.filter(col("target_date") <= last_day), run_date=run_date
        )
    )
    warehouse_days = with_actuals(
        totals, daily.filter(col("ship_day") < run_date), "left"
    )
    warehouse_window = Window.partitionBy("warehouse")
    # Squaring large forecasts overflows 64-bit integers; 38-digit decimals keep the sums exact.
    forecast_decimal = col("forecast_packages").cast("decimal(18,0)")
    sum_products = (
        F.sum(forecast_decimal * col("actual")).over(warehouse_window).cast("double")
    )
    sum_squares = (
        sum_where(col("actual").isNotNull(), forecast_decimal * forecast_decimal)
        .over(warehouse_window)
        .cast("double")
    )
    fitted = warehouse_days.select(
        "warehouse",
        "target_date",
        "forecast_packages",
        count("actual").over(warehouse_window).alias("training_days"),
        coalesce(ratio(sum_products, sum_squares), lit(1.0)).alias("factor"),
    )
    future_days = fitted.filter(col("target_date") >= run_date)
    return future_days.withColumn(
        "corrected_packages", col("factor") * col("forecast_packages")
    )


def _weekly_forecast_snapshots(forecast: DataFrame, run_date: date) -> DataFrame:
    """Return warehouse totals as of the run date and, for past days, as of the same weekday in earlier weeks.

    A past day appears once per ``lead_week``, so errors are measured at a comparable lead time.
    """
    run_date_col = lit(run_date)
    last_origin = date_sub(
        "target_date", pmod(datediff("target_date", run_date_col), lit(7))
    )
    weeks_back = sequence(
        lit(0),
        greatest((datediff(last_origin, "forecast_date") / 7).cast("int"), lit(0)),
    )
    past_origins = transform(weeks_back, lambda weeks: date_sub(last_origin, 7 * weeks))
    origins = when(col("target_date") < run_date_col, past_origins).otherwise(
        array(run_date_col)
    )
    totals = sum_by_warehouse(
        get_latest_vintages(forecast.withColumn("run_date", explode(origins))),
        also_by=["run_date"],
    )
    return totals.withColumn(
        "lead_week", floor(datediff("target_date", "run_date") / 7).cast("int")
    )


def _error_quantile(expected_col: str, coverage: float) -> Column:
    """Aggregate to the ``coverage`` quantile of the errors, in standard deviations above ``expected_col``."""
    z_score = (col("actual") - col(expected_col)) / count_stddev(expected_col)
    return sinh(
        percentile(ceil(asinh(z_score) * _STEPS_PER_LOG_UNIT), coverage)
        / _STEPS_PER_LOG_UNIT
    )


def _with_debiased_forecast(warehouse_days: DataFrame) -> DataFrame:
    """Add ``expected``, the bias-corrected forecast, and ``is_known``, whether the bias could be estimated."""
    # Totals at longer leads omit series whose vintages do not reach that far, which must not count as bias.
    is_bias_sample = col("actual").isNotNull() & (col("lead_week") == 0)
    warehouse_window = Window.partitionBy("warehouse")
    actual_total = sum_where(is_bias_sample, "actual").over(warehouse_window)
    forecast_total = sum_where(is_bias_sample, "forecast_packages").over(
        warehouse_window
    )
    bias = (coalesce_zero(actual_total) + _PRIOR_PACKAGES) / (
        coalesce_zero(forecast_total) + _PRIOR_PACKAGES
    )
    return warehouse_days.withColumns(
        {
            "is_known": actual_total.isNotNull(),
            "expected": bias * col("forecast_packages"),
        }
    )


def _safety_margin(warehouse_days: DataFrame, coverage: float) -> Column:
    """Return the standard deviations to add to ``expected``, estimated per lead week from days with actuals."""
    raw_and_debiased_quantiles = array(
        _error_quantile("forecast_packages", coverage),
        _error_quantile("expected", coverage),
    )
    quantiles_by_week = dict(
        warehouse_days.dropna(subset="actual")
        .groupBy("lead_week")
        .agg(raw_and_debiased_quantiles)
        .collect()
    )
    margins = [
        (
            quantiles_by_week[min(quantiles_by_week)]
            if quantiles_by_week
            else [NormalDist().inv_cdf(coverage)] * 2
        )
    ]
    for week in range(1, max(quantiles_by_week, default=0) + 1):
        margins.append(quantiles_by_week.get(week, margins[-1]))
    week = least("lead_week", lit(len(margins) - 1))
    return array_literal(margins, "array<double>")[week][col("is_known").cast("int")]


def compute_upper_bounds(
    forecast: DataFrame, daily: DataFrame, *, run_date: date, coverage: float = 0.9
) -> DataFrame:
    """Return an upper bound per warehouse and future day that should hold on a ``coverage`` fraction of days.

    The bound is the bias-corrected forecast plus a safety margin: the quantile of network-wide past
    errors at that lead time, or at the nearest shorter lead time with data. A warehouse without history
    uses the error quantile of the uncorrected forecasts. If the whole network has no history, the
    standard normal quantile is used.
    """
    past_actuals = daily.filter(col("ship_day") < run_date)
    warehouse_days = materialize(
        _with_debiased_forecast(
            with_actuals(
                _weekly_forecast_snapshots(forecast, run_date), past_actuals, "left"
            )
        )
    )
    upper_bound = greatest(
        col("expected")
        + _safety_margin(warehouse_days, coverage) * count_stddev("expected"),
        lit(0.0),
    )
    future_days = warehouse_days.filter(col("target_date") >= run_date)
    return future_days.select(
        "warehouse",
        "target_date",
        "forecast_packages",
        upper_bound.alias("upper_packages"),
    )
