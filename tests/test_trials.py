"""Tests that model trials are scored on held-out data only and match independently computed metrics."""

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from dockcast import DEFAULT_RUN
from dockcast.models.trials import get_backtest_run_dates
from dockcast.models.volume import predict_volume
from dockcast.plans import learning, shipments_sql
from dockcast.plans.inputs import Inputs
from tests.builders import make_forecast_row, item, jan, option, packages, make_source
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def test_backtest_windows_are_contiguous_and_end_before_run_date():
    assert get_backtest_run_dates(jan(19), horizon_days=3, replays=3) == [
        jan(15),
        jan(11),
        jan(7),
    ]
    assert get_backtest_run_dates(jan(19), horizon_days=0, replays=2) == [
        jan(18),
        jan(17),
    ]


def test_trial_with_zero_replays_raises(spark, empty):
    with pytest.raises(ValueError, match="at least one"):
        learning.volume_model_trial(spark, empty, replays=0)


def test_volume_trial_metrics_match_python_reference(spark, awkward):
    actuals = {
        (warehouse, day): count
        for warehouse, day, _, count in fetch_sql_rows(
            awkward, shipments_sql.DAILY_PACKAGES
        )
    }
    daily_df = Inputs(spark, awkward, DEFAULT_RUN).daily_packages()
    variants = {
        "tight": {"outlier_spreads": 0.1},
        "loose": {"outlier_spreads": math.inf},
    }
    errors = {}
    daily_abs_errors = {name: Counter() for name in variants}
    for name, params in variants.items():
        rows = collect_rows(
            predict_volume(daily_df, run_date=jan(15), horizon_days=3, **params)
        )
        errors[name] = {
            row[:2]: row[4] - actuals[row[:2]] for row in rows if row[:2] in actuals
        }
        for (_, day), error in errors[name].items():
            daily_abs_errors[name][day] += abs(error)

    expected = []
    for name, error_by_day in daily_abs_errors.items():
        days_won = sum(
            error == min(other[day] for other in daily_abs_errors.values())
            for day, error in error_by_day.items()
        )
        scored_count = len(errors[name])
        actual_total = sum(actuals[key] for key in errors[name])
        rmse = math.sqrt(
            sum(error**2 for error in errors[name].values()) / scored_count
        )
        expected.append(
            (
                "warehouse",
                name,
                len(error_by_day),
                days_won,
                scored_count,
                actual_total,
                error_by_day.total() / actual_total,
                rmse,
            )
        )
    assert daily_abs_errors["tight"] != daily_abs_errors["loose"]
    assert_same_rows(
        learning.volume_model_trial(spark, awkward, variants=variants, replays=1),
        expected,
    )


def test_each_tier_is_scored_on_held_out_day(spark):
    training_items = [
        row
        for days_ago in range(1, 100)
        for row in packages(jan(18) - timedelta(days=days_ago), std=10)
    ]
    holdout_items = packages(jan(18), std=6, odd=2) + packages(jan(18), "NEW", std=3)
    late_forecast = make_forecast_row(
        jan(18), 500.0, warehouse_id="LATE", forecast_date=jan(19)
    )
    source = make_source(
        spark,
        forecast=[late_forecast],
        shipment_items=training_items + holdout_items + packages(jan(19), std=40),
    )
    run = replace(DEFAULT_RUN, horizon_days=0)
    actual = collect_rows(
        learning.hierarchy_model_trial(
            spark, source, run, variants={"default": {}}, replays=1
        )
    )
    assert {tier: metrics for tier, _, *metrics in actual} == {
        "network": pytest.approx([1, 1, 1, 11, 1 / 11, 1]),
        "warehouse": pytest.approx([1, 1, 2, 11, (2 + 3) / 11, math.sqrt((4 + 9) / 2)]),
        "group": pytest.approx(
            [1, 1, 3, 11, (4 + 2 + 3) / 11, math.sqrt((16 + 4 + 9) / 3)]
        ),
    }


def test_limited_evidence_scores_better_when_one_option_dominates_its_group(spark):
    methods_by_option = {"huge": ["air"] * 2000, "a": ["bike"] * 20, "b": ["bike"] * 20}
    methods_by_option |= {
        name: ["van"] * 19 + ["bike"] for name in ("c", "d", "unlabelled")
    }
    labels = {"huge": "FAST", "a": "FAST", "b": "FAST", "c": "SLOW", "d": "SLOW"}
    items = [
        item(1, jan(8), name, ship_method=method)
        for name, methods in methods_by_option.items()
        for method in methods
    ]
    source = make_source(
        spark,
        shipment_items=items,
        option_groups=[option(*label) for label in labels.items()],
    )
    unlimited, limited = sorted(
        collect_rows(learning.suggestion_model_trial(spark, source))
    )
    assert (unlimited[:3], limited[:3]) == (
        ("all_evidence", 5, 3),
        ("evidence_limited", 5, 5),
    )
    # "huge" shares no ship method with other options, so it gets their most frequent label with probability 0.5.
    assert (unlimited[3], limited[3]) == pytest.approx(
        ((2 + 0.25) / 5, 0.25 / 5), abs=1e-3
    )
