"""Retrospective checks on logged runs: sample completeness and reconciliation of routed against planned volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockcast.functions.dates import cutoff_day
from dockcast.functions.keys import warehouse_code
from dockcast.functions.quantities import coalesce_zero, sum_where
from dockcast.operators.joins import semi_join_keys, lookup_join
from dockcast.operators.lookups import PACKAGE_ID_COLUMNS
from dockcast.operators.mix import ENTITY_DAY_KEY, share_within
from dockcast.operators.runs import explode_demand_days, with_mix_scope
from dockcast.operators.shipments import filter_with_package_key


def compute_sample_completeness(runs: DataFrame, grouped_items: DataFrame) -> DataFrame:
    """Compare packages loaded before the run date with the final count, per run and non-empty sample day.

    ``misplaced_share`` is the fraction of demand that would move to another group if the run were
    repeated with the late-arriving data. It is null if nothing was loaded before the run date.
    """
    samples = (
        with_mix_scope(explode_demand_days(runs))
        .select("run_title", "run_date", *ENTITY_DAY_KEY)
        .distinct()
    )
    # Collect the date bounds as literals so the scan can skip files that no run sampled.
    first_day, last_day = samples.agg(F.min("ship_day"), F.max("ship_day")).first()
    items = filter_with_package_key(grouped_items).filter(
        col("ship_day").between(first_day, last_day)
    )
    counts_by_load_date = (
        semi_join_keys(
            items, samples.select(*ENTITY_DAY_KEY), spread_by=PACKAGE_ID_COLUMNS
        )
        .groupBy(*ENTITY_DAY_KEY, "option_group", "package_key")
        .agg(F.min("loaded_at").cast("date").alias("loaded_on"))
        .groupBy(*ENTITY_DAY_KEY, "option_group", "loaded_on")
        .count()
    )
    sample_key = ["run_title", "sample_day"]
    group_counts = (
        lookup_join(
            samples, counts_by_load_date, ENTITY_DAY_KEY, spread_by=["run_title"]
        )
        .groupBy("run_title", col("ship_day").alias("sample_day"), "option_group")
        .agg(
            coalesce_zero(sum_where(col("loaded_on") < col("run_date"), "count")).alias(
                "known"
            ),
            F.sum("count").alias("final"),
        )
        .withColumn(
            "shift",
            F.abs(
                share_within("known", sample_key) - share_within("final", sample_key)
            ),
        )
    )
    return group_counts.groupBy(*sample_key).agg(
        F.sum("known").alias("known_packages"),
        F.sum("final").alias("final_packages"),
        (F.sum("shift") / 2).alias("misplaced_share"),
    )


def compare_routed_to_planned(
    runs: DataFrame, plans: DataFrame, routed: DataFrame
) -> DataFrame:
    """Compare planned and routed package totals per run and demand day."""
    join_keys = ["run_title", "target_date"]
    planned_totals = plans.groupBy(*join_keys).agg(
        F.sum("nb_packages").alias("planned_packages")
    )
    routed_with_date = routed.withColumn("target_date", cutoff_day("cutoff_ts"))
    routed_totals = routed_with_date.groupBy(*join_keys).agg(
        F.sum("nb_packages").alias("routed_packages")
    )
    daily_totals = (
        explode_demand_days(runs)
        .select(*join_keys)
        .join(planned_totals, join_keys, "left")
        .join(routed_totals, join_keys, "left")
        .fillna(0)
    )
    return daily_totals.withColumn(
        "difference", col("routed_packages") - col("planned_packages")
    )


def find_routing_shortfalls(
    runs: DataFrame, plans: DataFrame, routing_results: DataFrame
) -> DataFrame:
    """Return the warehouse-days with fewer routed than planned packages, matching results on each run's ``run_id``.

    Demand that is negative or has no warehouse cannot be routed and is excluded. ``ungrouped_packages``
    is the planned volume without a delivery-speed group, which routing is most likely to drop.
    """
    join_keys = ["run_title", "warehouse", "demand_day"]
    warehouse = warehouse_code("warehouse_id").alias("warehouse")
    routable = plans.filter(
        "warehouse IS NOT NULL AND nb_packages > 0"
    ).withColumnRenamed("warehouse", "warehouse_id")
    planned_totals = routable.groupBy(
        "run_title", warehouse, col("target_date").alias("demand_day")
    ).agg(
        F.sum("nb_packages").alias("planned_packages"),
        sum_where(col("sog").isNull(), "nb_packages").alias("ungrouped_packages"),
    )
    routed_totals = routing_results.groupBy("run_id", warehouse, "demand_day").agg(
        F.sum("nb_packages").alias("routed_packages")
    )
    routed_by_title = lookup_join(
        routed_totals, runs.select("run_id", "run_title"), ["run_id"]
    ).drop("run_id")
    shortfall = col("planned_packages") - col("routed_packages")
    return (
        planned_totals.join(routed_by_title, join_keys, "left")
        .fillna(0)
        .withColumn("shortfall", shortfall)
        .filter(shortfall > 0)
    )
