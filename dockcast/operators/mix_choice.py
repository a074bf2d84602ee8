"""Select the single warehouse whose mix an org should use for planning.

Each candidate's mix from one week earlier is backtested against every warehouse-day in its org. The error is the
total variation distance (half the sum of absolute share differences), which equals one minus the *overlap* (the
sum of the smaller share per group). With each group's shares sorted, two running sums give a candidate's overlap
with all warehouses. This avoids a pairwise self-join, so the work is linear rather than quadratic in the number
of warehouses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, unix_date, when

from dockcast.functions.keys import warehouse_code
from dockcast.functions.quantities import coalesce_zero
from dockcast.operators.joins import lookup_join
from dockcast.session import materialize

_LAG_DAYS = 7
# Candidates whose errors are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9
# Round away floating-point error from the running sums so that a perfect candidate's error is exactly 0.
_DECIMALS = 13


def _shift_candidates_one_week(df: DataFrame) -> DataFrame:
    """Shift ``ship_day`` forward a week to the day it would predict, and rename ``warehouse`` to ``candidate``."""
    return df.withColumn("ship_day", date_add("ship_day", _LAG_DAYS)).withColumnRenamed(
        "warehouse", "candidate"
    )


def _compute_weighted_overlaps(shares: DataFrame) -> DataFrame:
    """Compute the weighted overlap per org and candidate, across all warehouse-days the candidate has a mix for."""
    combined_df = shares.unionByName(
        _shift_candidates_one_week(shares).withColumn("weight", lit(0.0)),
        allowMissingColumns=True,
    )
    group_window = Window.partitionBy("org", "ship_day", "option_group")
    running_window = group_window.orderBy("share")
    weight = col("weight")
    share = col("share")
    larger_shares_weight = F.sum(weight).over(group_window) - F.sum(weight).over(
        running_window
    )
    overlaps = combined_df.withColumn(
        "overlap",
        F.sum(weight * share).over(running_window) + share * larger_shares_weight,
    )
    return (
        overlaps.dropna(subset="candidate")
        .groupBy("org", "candidate")
        .agg(F.sum("overlap").alias("overlap"))
    )


def _summarize_test_days(warehouse_days: DataFrame) -> DataFrame:
    """Return the warehouse-day count and weight per org and day, where the org also shipped a week earlier."""
    org_days = warehouse_days.groupBy("org", "ship_day").agg(
        count("*").alias("tests"), F.sum("weight").alias("weight")
    )
    lag_window = (
        Window.partitionBy("org")
        .orderBy(unix_date("ship_day"))
        .rangeBetween(-_LAG_DAYS, -_LAG_DAYS)
    )
    return org_days.withColumn("is_test", count("*").over(lag_window) > 0).filter(
        "is_test"
    )


def compute_candidate_errors(
    warehouse_orgs: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the share of past volume each ``candidate`` would have misallocated, and flag each org's best as ``chosen``.

    A shared warehouse's volume is split equally among its orgs. Days for which the candidate has no mix are
    dropped and count as fully misallocated. Ties go to the first candidate in code point order.
    """
    memberships = materialize(
        warehouse_orgs.select(
            "org", warehouse_code("warehouse_id").alias("warehouse")
        ).distinct()
    )
    org_counts = lookup_join(
        memberships,
        memberships.groupBy("warehouse").agg(count("*").alias("orgs")),
        ["warehouse"],
    )
    org_history = lookup_join(
        history.filter(col("day_total") > 0), org_counts, ["warehouse"], fans_out=True
    )
    weight = (col("day_total") / col("orgs")).alias("weight")
    shares = materialize(
        org_history.select(
            "org", "warehouse", "ship_day", "option_group", "share", weight
        )
    )

    warehouse_days = shares.select("org", "warehouse", "ship_day", "weight").distinct()
    test_days = _summarize_test_days(warehouse_days)
    org_totals = test_days.groupBy("org").agg(
        F.sum("tests").alias("tests"), F.sum("weight").alias("weight")
    )
    candidate_days = (
        _shift_candidates_one_week(warehouse_days)
        .drop("weight")
        .join(test_days, ["org", "ship_day"])
    )
    coverage = candidate_days.groupBy("org", "candidate").agg(
        F.sum("tests").alias("covered")
    )
    errors = (
        lookup_join(
            memberships.withColumnRenamed("warehouse", "candidate"),
            org_totals,
            ["org"],
            "left",
        )
        .join(coverage, ["org", "candidate"], "left")
        .join(_compute_weighted_overlaps(shares), ["org", "candidate"], "left")
        .select(
            "org",
            "candidate",
            coalesce_zero("tests").alias("test_days"),
            (coalesce_zero("tests") - coalesce_zero("covered")).alias("dropped_days"),
            F.abs(
                F.round(1 - coalesce_zero("overlap") / col("weight"), _DECIMALS)
            ).alias("misplaced_share"),
        )
    )
    org_window = Window.partitionBy("org")
    flagged_df = errors.withColumn(
        "best",
        col("misplaced_share")
        <= F.min("misplaced_share").over(org_window) + _TIE_TOLERANCE,
    )
    chosen_candidate = F.min(when(col("best"), col("candidate"))).over(org_window)
    return flagged_df.select(
        *errors.columns, col("candidate").eqNullSafe(chosen_candidate).alias("chosen")
    )
