"""Jobs that fit and evaluate models on the shipment history."""

import math

from pyspark.sql import DataFrame, SparkSession

from dockcast.models import (
    change_points,
    clusters,
    hierarchy,
    mix,
    suggestions,
    trials,
    volume,
)
from dockcast.operators.forecast import get_current_forecast
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source
from dockcast.stores.keyed import KeyedTable


def mix_change_points(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Detect the weeks in which a warehouse's mix shifted, making earlier history unrepresentative."""
    return change_points.detect_mix_change_points(
        Inputs(spark, source, run).mix_history(), run.groups
    )


def warehouse_mix_clusters(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster warehouses by mix and write each cluster's mean mix to the ``cluster_mixes`` table."""
    clustering = clusters.cluster_warehouses(
        Inputs(spark, source, run).mix_history(), run.groups
    )
    KeyedTable(
        spark, resolve_output_dir(spark, output_dir, "cluster_mixes"), ["cluster_id"]
    ).write(clustering.means)
    return clustering.warehouses


def learned_volume_forecast(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Predict each warehouse's package volume over the horizon from history, to cross-check the input forecast."""
    return volume.predict_volume(
        Inputs(spark, source, run).daily_packages(), **run.horizon
    )


def learned_option_mix(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Predict each warehouse's mix over the horizon, improving on the same-day-last-week baseline."""
    return mix.predict_mix(
        Inputs(spark, source, run).mix_history(), run.groups, **run.horizon
    )


def option_group_suggestions(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Suggest groups for unmapped ship options and cross-check mapped ones, based on their ship methods."""
    inputs = Inputs(spark, source, run)
    known_groups_df = suggestions.get_known_groups(
        inputs.table("option_groups"), run.group_types
    )
    return suggestions.suggest_groups(
        suggestions.count_items_by_option_method(inputs.table("shipment_items")),
        known_groups_df,
    )


def hierarchical_forecast_reconciliation(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Forecast at network, region, org, warehouse and group level, and reconcile the totals across levels."""
    inputs = Inputs(spark, source, run)
    current_forecast_df = get_current_forecast(
        inputs.package_forecast(), run_date=run.run_date
    )
    return hierarchy.build_reconciled_forecasts(
        inputs.mix_history(), current_forecast_df, **run.horizon
    )


def volume_model_trial(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    variants: trials.Variants | None = None,
    replays: int = 2,
) -> DataFrame:
    """Backtest variants of the volume model; by default, with and without outlier clipping."""
    variants = variants or {"default": {}, "spikes_kept": {"outlier_spreads": math.inf}}
    return trials.backtest_volume_variants(
        Inputs(spark, source, run).daily_packages(),
        variants,
        replays=replays,
        **run.horizon
    )


def hierarchy_model_trial(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    variants: trials.Variants | None = None,
    replays: int = 2,
) -> DataFrame:
    """Backtest variants of the reconciled forecast; by default, with and without trimming outlier errors."""
    inputs = Inputs(spark, source, run)
    variants = variants or {
        "freak_errors_cut": {"freak_days": 2},
        "freak_errors_kept": {"freak_days": 0},
    }
    history_df = inputs.mix_history()
    forecast_df = inputs.package_forecast()
    return trials.backtest_hierarchy_variants(
        history_df, forecast_df, variants, replays=replays, **run.horizon
    )


def suggestion_model_trial(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    variants: trials.Variants | None = None,
) -> DataFrame:
    """Measure suggestion model variants' accuracy on held-out labels; by default, with and without an evidence cap."""
    inputs = Inputs(spark, source, run)
    variants = variants or {
        "evidence_limited": {"max_evidence": 30},
        "all_evidence": {"max_evidence": math.inf},
    }
    known_groups_df = suggestions.get_known_groups(
        inputs.table("option_groups"), run.group_types
    )
    return trials.evaluate_suggestion_variants(
        suggestions.count_items_by_option_method(inputs.table("shipment_items")),
        known_groups_df,
        variants,
    )
