"""Change-point detection on each warehouse's weekly mix.

Spark aggregates the items to one count vector per warehouse and week. The optimal segmentation is then
found exactly, by dynamic programming over an array that grows by only 52 entries a year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    col,
    collect_list,
    concat,
    count,
    element_at,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from dockcast.functions import vectors
from dockcast.functions.dates import week_start
from dockcast.operators.mix import build_mix_vectors
from dockcast.settings import Groups


def _segment_cost(first_week: Column, last_week: Column) -> Column:
    """Return the negative log-likelihood of ``first_week`` through ``last_week`` under their pooled mix."""
    packages = last_week["total_through"] - first_week["total_before"]
    terms = zip_with(
        last_week["through"],
        first_week["before"],
        lambda cum_end, cum_start: when(
            cum_end > cum_start,
            (cum_end - cum_start) * log(packages / (cum_end - cum_start)),
        ),
    )
    return vectors.total(array_compact(terms))


def _optimal_segmentation(weeks: Column, penalty: float) -> Column:
    """Return the minimum-cost segmentation of ``weeks`` as a struct of its ``cost`` and segment ``starts``."""

    def append_solution(solutions: Column, last_week: Column) -> Column:
        # solutions[k] is the optimal segmentation of the first k weeks; each candidate adds a final segment to one.
        def with_final_segment(prefix: Column, k: Column) -> Column:
            cost = prefix["cost"] + penalty + _segment_cost(weeks[k], last_week)
            return struct(
                cost.alias("cost"),
                array_append(prefix["starts"], weeks[k]["week"]).alias("starts"),
            )

        return concat(
            solutions, array(array_min(transform(solutions, with_final_segment)))
        )

    base_case = struct(
        lit(0.0).alias("cost"), array().cast("array<date>").alias("starts")
    )
    initial = array(base_case).cast("array<struct<cost:double,starts:array<date>>>")
    return aggregate(
        weeks, initial, append_solution, lambda solutions: element_at(solutions, -1)
    )


def detect_mix_change_points(
    history: DataFrame, groups: Groups, *, penalty: float = 15.0
) -> DataFrame:
    """Return the Mondays on which each warehouse's mix changes. Each segment adds ``penalty`` to the cost."""
    cumulative_window = Window.partitionBy("warehouse").orderBy("week")
    weekly_counts = build_mix_vectors(
        history, ["warehouse", week_start("ship_day").alias("week")], groups
    ).withColumns(
        {
            "through": array(
                *(
                    F.sum(col("counts")[i]).over(cumulative_window)
                    for i in range(len(groups))
                )
            ),
            "total_through": F.sum("total").over(cumulative_window),
        }
    )
    prefix_sums = struct(
        "week",
        "through",
        "total_through",
        vectors.difference("through", "counts").alias("before"),
        (col("total_through") - col("total")).alias("total_before"),
    )
    warehouses = weekly_counts.groupBy("warehouse").agg(
        count("*").alias("weeks_used"),
        sort_array(collect_list(prefix_sums)).alias("weeks"),
    )
    return warehouses.withColumn(
        "best", _optimal_segmentation(col("weeks"), penalty)
    ).select(
        "warehouse",
        "weeks_used",
        col("best.cost").alias("total_cost"),
        F.slice("best.starts", 2, size("best.starts")).alias("change_weeks"),
    )
