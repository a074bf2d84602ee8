"""Suggest a group for each ship option based on the ship methods of its items.

The model is multinomial naive Bayes. Its statistics are additive, so an option's own contribution can be
subtracted and a single fit yields all leave-one-out predictions. Each option is scored only against the
groups with which it shares a method.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    floor,
    lit,
    log1p,
    struct,
    when,
)

from dockcast.functions.quantities import deterministic_sum
from dockcast.operators.joins import lookup_join
from dockcast.operators.lookups import filter_by_group_types
from dockcast.session import materialize

# Weights are integer thousandths of an item, which keeps the leave-one-out subtraction exact.
_WEIGHT_PER_ITEM = 1000
# Additive smoothing: the prior weight of every method in every group.
_SMOOTHING = 100


def get_known_groups(
    option_groups: DataFrame, group_types: str | Sequence[str]
) -> DataFrame:
    """Return each option's most frequent group name among the distinct dimension rows, breaking ties by name."""
    mappings = (
        filter_by_group_types(option_groups, group_types)
        .dropna(subset=["ship_option", "group_name"])
        .distinct()
    )
    group_counts = mappings.groupBy("ship_option", "group_name").count()
    most_frequent_group = F.min(struct(-col("count"), "group_name"))["group_name"]
    return group_counts.groupBy("ship_option").agg(
        most_frequent_group.alias("known_group")
    )


def _build_suggestion_struct(confidence: Column, group: Column) -> Column:
    return struct(group.alias("suggested_group"), confidence.alias("confidence"))


def _leave_one_out_sum(group_sum_col: str, option_col: str) -> Column:
    """Return a group's sum, excluding the current option's contribution if it is labelled with that group."""
    return col(group_sum_col) - when(
        col("group") == col("known_group"), col(option_col)
    ).otherwise(0)


def _compute_group_log_likelihoods(usage: DataFrame) -> DataFrame:
    """Compute the log-likelihood of each option's method weights per candidate ``group``, up to a constant."""
    labelled = usage.dropna(subset="known_group").withColumnRenamed(
        "known_group", "group"
    )
    method_weights = labelled.groupBy("group", "ship_method").agg(
        F.sum("weight").alias("group_weight")
    )
    group_totals = labelled.groupBy("group").agg(F.sum("weight").alias("group_total"))
    option_totals = usage.groupBy("ship_option").agg(F.sum("weight").alias("total"))
    method_count = usage.agg(count_distinct("ship_method")).scalar()

    leave_one_out_weight = _leave_one_out_sum("group_weight", "weight")
    support = (
        lookup_join(usage, method_weights, ["ship_method"], spread_by=["ship_option"])
        .filter(leave_one_out_weight > 0)
        .groupBy("ship_option", "known_group", "group")
        .agg(
            F.sum(
                floor(col("weight") * log1p(leave_one_out_weight / _SMOOTHING))
            ).alias("support")
        )
    )
    candidates = lookup_join(
        support, group_totals, ["group"], spread_by=["ship_option"]
    ).join(option_totals, "ship_option")
    size_penalty = col("total") * log1p(
        _leave_one_out_sum("group_total", "total") / (method_count * _SMOOTHING)
    )
    return candidates.withColumn(
        "score", (col("support") - size_penalty) / _WEIGHT_PER_ITEM
    )


def _select_most_likely_groups(scores: DataFrame) -> DataFrame:
    """Return each option's highest-scoring group and its posterior probability."""
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("ship_option")))
    best_group = F.min(struct(-col("score"), "group"))["group"]
    by_option = scores.withColumn("odds", odds).groupBy("ship_option")
    return by_option.agg(
        _build_suggestion_struct(1 / deterministic_sum("odds"), best_group).alias(
            "likeliest"
        )
    )


def _leave_one_out_majority_group(options: DataFrame) -> Column:
    """Return the most common label among the other options and its share, as a fallback when there is no evidence."""
    group_sizes = options.dropna(subset="known_group").groupBy("known_group").count()
    labelled_count = group_sizes.agg(F.sum("count")).scalar().alias("labelled")
    # The top two groups are enough: after leaving out one option, one of them is still the largest.
    top_groups = (
        group_sizes.select("*", labelled_count)
        .orderBy(desc("count"), "known_group")
        .take(2)
    )
    if not top_groups:
        return lit(None)
    other_count = lit(top_groups[0].labelled) - col("known_group").isNotNull().cast(
        "int"
    )
    candidates = [
        struct(
            (col("known_group").eqNullSafe(name).cast("long") - size).alias("lack"),
            lit(name).alias("group"),
        )
        for name, size, _ in top_groups
    ]
    best = array_min(array(*candidates))
    return when(
        best["lack"] < 0,
        _build_suggestion_struct(-best["lack"] / other_count, best["group"]),
    )


def count_items_by_option_method(items: DataFrame) -> DataFrame:
    """Materialize the item ``count`` per ship option and method, the only item data that the model needs."""
    return materialize(
        items.dropna(subset="ship_option").groupBy("ship_option", "ship_method").count()
    )


def suggest_groups(
    method_counts: DataFrame, known_groups: DataFrame, *, max_evidence: float = 30
) -> DataFrame:
    """Return the item count, ``known_group`` and leave-one-out suggestion for each option in ``method_counts``.

    All of an option's items contribute, but their combined weight is scaled to below ``max_evidence`` items so
    that a high-volume option cannot dominate its group. Pass infinity to disable the scaling.
    """
    options = materialize(
        method_counts.groupBy("ship_option")
        .agg(F.sum("count").alias("item_rows"))
        .join(known_groups, "ship_option", "left")
    )
    weight = ceil(
        col("count") * _WEIGHT_PER_ITEM / (1 + col("item_rows") / max_evidence)
    )
    usage = lookup_join(
        method_counts.dropna(subset="ship_method"),
        options,
        ["ship_option"],
        spread_by=["ship_method"],
    )
    predictions = _select_most_likely_groups(
        _compute_group_log_likelihoods(materialize(usage.withColumn("weight", weight)))
    )
    suggestions = options.join(predictions, "ship_option", "left").withColumn(
        "suggestion", coalesce("likeliest", _leave_one_out_majority_group(options))
    )
    return suggestions.select("ship_option", "item_rows", "known_group", "suggestion.*")
