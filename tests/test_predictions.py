"""Test that the ML jobs outperform naive baselines on held-out days and do not leak future data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import pytest
from pyspark.sql.functions import col

from dockcast import DEFAULT_RUN
from dockcast.models.hierarchy import TIERS
from dockcast.plans import forecasts, forecasts_sql, learning, mixes_sql, shipments_sql
from dockcast.sources.tables import read_table
from tests.builders import make_forecast_row, item, jan, option, packages, make_source
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

RUN_DATE = DEFAULT_RUN.run_date
DEMAND_DAYS = DEFAULT_RUN.demand_days
SAMPLE_WEEK = DEFAULT_RUN.sample_week


@pytest.fixture(scope="module")
def rows_from(spark):
    """Return a function that collects a job's output for a data folder, cached so each model is fitted once."""
    return cache(lambda job, folder: job(spark, folder).collect())


def fetch_daily_packages(folder: str) -> dict:
    return {
        (warehouse, day): count
        for warehouse, day, _, count in fetch_sql_rows(
            folder, shipments_sql.DAILY_PACKAGES
        )
    }


def fetch_group_counts(folder: str) -> dict:
    """Return package counts by option group for each warehouse-day that has packages."""
    group_counts = defaultdict(Counter)
    for warehouse, day, group, count, total, _ in fetch_sql_rows(
        folder, mixes_sql.OPTION_MIX_HISTORY
    ):
        if total:
            group_counts[warehouse, day][group] = count
    return dict(group_counts)


@pytest.mark.parametrize(
    "job",
    [
        learning.learned_volume_forecast,
        learning.learned_option_mix,
        learning.hierarchical_forecast_reconciliation,
        forecasts.forecast_upper_bounds,
    ],
)
def test_predictions_ignore_future_shipments_and_row_order(
    spark, rows_from, awkward, job
):
    source = {
        name: read_table(spark, awkward, name).repartition(3)
        for name in ("forecast", "option_groups")
    }
    history_df = (
        read_table(spark, awkward, "shipment_items")
        .filter(col("ship_day") < RUN_DATE)
        .repartition(5)
    )
    assert_same_rows(
        job(spark, source | {"shipment_items": history_df}), rows_from(job, awkward)
    )


def test_volume_forecast_covers_every_warehouse_with_history(rows_from, folder):
    actual = fetch_daily_packages(folder)
    history_days = Counter(warehouse for warehouse, day in actual if day < RUN_DATE)
    rows = rows_from(learning.learned_volume_forecast, folder)
    expected = [
        (
            warehouse,
            day,
            num_days,
            actual.get((warehouse, SAMPLE_WEEK[day.weekday()]), 0),
        )
        for warehouse, num_days in history_days.items()
        for day in DEMAND_DAYS
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)


def test_volume_forecast_outperforms_sample_day_baseline(rows_from, medium):
    actual = fetch_daily_packages(medium)
    eval_rows = [
        row
        for row in rows_from(learning.learned_volume_forecast, medium)
        if row[:2] in actual
    ]
    naive_error, model_error = (
        sum(abs(row[column] - actual[row[:2]]) for row in eval_rows)
        for column in (3, 4)
    )
    assert len(eval_rows) >= 50 and model_error < 0.85 * naive_error


def test_predicted_mix_is_complete_for_every_warehouse_with_packages(rows_from, folder):
    actual = fetch_group_counts(folder)
    rows = rows_from(learning.learned_option_mix, folder)
    expected, totals = [], Counter()
    for warehouse in {warehouse for warehouse, day in actual if day < RUN_DATE}:
        for day in DEMAND_DAYS:
            sample = actual.get((warehouse, SAMPLE_WEEK[day.weekday()]))
            expected += [
                (warehouse, day, g, sample and sample[g] / sample.total())
                for g in DEFAULT_RUN.groups
            ]
    assert_same_rows([row[:4] for row in rows], expected)
    for warehouse, day, _, _, share in rows:
        assert 0 <= share <= 1
        totals[warehouse, day] += share
    assert list(totals.values()) == pytest.approx([1] * len(totals), rel=1e-12)


def test_predicted_mix_outperforms_sample_day_baseline(rows_from, medium):
    actual = fetch_group_counts(medium)
    naive_error = 0
    model_error = 0
    for warehouse, day, group, sample_share, predicted_share in rows_from(
        learning.learned_option_mix, medium
    ):
        if sample_share is not None and (counts := actual.get((warehouse, day))):
            actual_share = counts[group] / counts.total()
            naive_error += counts.total() * (sample_share - actual_share) ** 2
            model_error += counts.total() * (predicted_share - actual_share) ** 2
    assert 0 < model_error < 0.8 * naive_error


def test_every_upcoming_forecast_has_upper_bound(rows_from, folder):
    rows = rows_from(forecasts.forecast_upper_bounds, folder)
    upcoming = [
        row
        for row in fetch_sql_rows(folder, forecasts_sql.WAREHOUSE_FORECASTS)
        if row[1] >= RUN_DATE
    ]
    assert_same_rows([row[:3] for row in rows], upcoming)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_upper_bounds_have_about_90_percent_coverage_and_lower_pinball_loss(
    rows_from, medium
):
    actual = fetch_daily_packages(medium)
    eval_rows = [
        row
        for row in rows_from(forecasts.forecast_upper_bounds, medium)
        if row[:2] in actual
    ]
    point_errors, bound_errors = (
        [actual[row[:2]] - row[column] for row in eval_rows] for column in (2, 3)
    )
    assert (
        len(eval_rows) >= 100
        and 0.82 <= sum(error <= 0 for error in bound_errors) / len(eval_rows) <= 0.96
    )
    assert sum(max(9 * error, -error) for error in bound_errors) < sum(
        max(9 * error, -error) for error in point_errors
    )


def test_upper_bound_has_margin_without_history(spark):
    source = make_source(
        spark, forecast=[make_forecast_row(jan(30), 100.0)], shipment_items=[]
    )
    [(_, _, forecast, upper_bound)] = collect_rows(
        forecasts.forecast_upper_bounds(spark, source)
    )
    assert forecast == 100 and 110 < upper_bound < 150


def get_lookback_dates(min_days_ago: int, max_days_ago: int) -> list:
    return [
        RUN_DATE - timedelta(days=days_ago)
        for days_ago in range(min_days_ago, max_days_ago + 1)
    ]


def test_upper_bound_adapts_to_large_forecast_errors(spark):
    rows = [
        make_forecast_row(day, 0.0, forecast_date=day)
        for day in get_lookback_dates(0, 10)
    ]
    items = [row for day in get_lookback_dates(1, 10) for row in packages(day, std=500)]
    [(*_, upper_bound)] = collect_rows(
        forecasts.forecast_upper_bounds(
            spark, make_source(spark, forecast=rows, shipment_items=items)
        )
    )
    assert upper_bound == pytest.approx(500, rel=0.01)


def test_margin_is_calibrated_per_lead_week(spark):
    def make_vintages(day):
        return [
            make_forecast_row(
                day, 50.0 - 10 * week, forecast_date=day - timedelta(weeks=week)
            )
            for week in range(4)
        ]

    fridays = get_lookback_dates(-21, 28)[::7]
    items = [row for day in fridays for row in packages(day, std=50)]
    source = make_source(
        spark,
        forecast=[row for day in fridays for row in make_vintages(day)],
        shipment_items=items,
    )
    bounds = sorted(
        row[2:] for row in collect_rows(forecasts.forecast_upper_bounds(spark, source))
    )
    assert bounds == [
        (forecast, pytest.approx(50, rel=0.01)) for forecast in (20, 30, 40, 50)
    ]


def reconcile_for_run_date(spark, **tables) -> dict:
    rows = learning.hierarchical_forecast_reconciliation(
        spark, make_source(spark, **tables)
    ).collect()
    return {
        (row.tier, row.warehouse, row.sog): row.reconciled_packages
        for row in rows
        if row.target_date == RUN_DATE
    }


def test_reconciliation_preserves_forecasts_for_new_and_inactive_warehouses(spark):
    volumes = {"WH0": 1.0, "IDLE": 500.0, "NEW": 1000.0}
    rows = [
        make_forecast_row(RUN_DATE, volume, warehouse_id=warehouse)
        for warehouse, volume in volumes.items()
    ]
    items = [item(1, day) for day in get_lookback_dates(1, 300)]
    items += [
        item(1, day, "eco", warehouse_id="IDLE") for day in get_lookback_dates(71, 170)
    ]
    reconciled = reconcile_for_run_date(spark, forecast=rows, shipment_items=items)
    expected = {
        ("WH0", "STANDARD"): 1,
        ("IDLE", "ECONOMY"): 500,
        ("NEW", "STANDARD"): 750,
        ("NEW", "ECONOMY"): 250,
    }
    assert {
        key[1:]: value for key, value in reconciled.items() if key[0] == "group"
    } == pytest.approx(expected)
    assert reconciled["network", None, None] == pytest.approx(1501)


def test_reopened_warehouse_forecast_uses_older_history(spark):
    items = [
        row
        for day in get_lookback_dates(1, 6) + get_lookback_dates(100, 400)
        for row in packages(day, std=10)
    ]
    recent_items = [row for row in items if row["ship_day"] in get_lookback_dates(1, 6)]
    full_history, recent_only = (
        reconcile_for_run_date(spark, forecast=[], shipment_items=rows)
        for rows in (items, recent_items)
    )
    assert full_history["network", None, None] > 2 > recent_only["network", None, None]


def test_reconciled_nodes_equal_sum_of_children(rows_from, awkward):
    nodes, child_sums = {}, Counter()
    for tier, *path, day, _, _, reconciled in rows_from(
        learning.hierarchical_forecast_reconciliation, awkward
    ):
        path = tuple(path[: TIERS.index(tier)])
        assert (path, day) not in nodes and 0 <= reconciled < math.inf
        nodes[path, day] = reconciled
        if path:
            child_sums[path[:-1], day] += reconciled
    assert {
        key: value for key, value in nodes.items() if len(key[0]) < 4
    } == pytest.approx(dict(child_sums))
    assert {day for _, day in nodes} == set(DEMAND_DAYS)


def test_reconciled_groups_outperform_base_forecasts_and_sample_day_baseline(
    rows_from, medium
):
    actual = fetch_group_counts(medium)
    base = Counter()
    reconciled = Counter()
    for row in rows_from(learning.hierarchical_forecast_reconciliation, medium):
        if row.tier == "group":
            base[row.warehouse, row.target_date, row.sog] += row.base_packages
            reconciled[
                row.warehouse, row.target_date, row.sog
            ] += row.reconciled_packages

    def get_actual(warehouse, day, group):
        return actual.get((warehouse, day), {}).get(group, 0)

    naive = {
        (warehouse, day, group): get_actual(
            warehouse, SAMPLE_WEEK[day.weekday()], group
        )
        for warehouse, day, group in base
    }
    errors = [
        sum((value - get_actual(*key)) ** 2 for key, value in forecast.items())
        for forecast in (reconciled, base, naive)
    ]
    assert errors == sorted(errors)


def test_suggestions_match_known_groups(rows_from, medium):
    rows = rows_from(learning.option_group_suggestions, medium)
    matches = [
        known == suggested
        for _, item_count, known, suggested, _ in rows
        if known and item_count >= 30
    ]
    assert len(matches) >= 30 and sum(matches) >= 0.9 * len(matches)


def test_every_shipped_option_has_suggestion(rows_from, folder):
    votes = defaultdict(Counter)
    for name, _, _, group_type, group in set(
        fetch_sql_rows(folder, "FROM option_groups")
    ):
        if group_type == "outbound" and group is not None:
            votes[name][group] += 1
    item_counts = Counter(
        name
        for (name,) in fetch_sql_rows(folder, "SELECT ship_option FROM shipment_items")
        if name is not None
    )
    labels = {
        name: min(
            votes[name], key=lambda group: (-votes[name][group], group), default=None
        )
        for name in item_counts
    }
    rows = rows_from(learning.option_group_suggestions, folder)
    assert_same_rows(
        [row[:3] for row in rows],
        [(name, item_counts[name], labels[name]) for name in item_counts],
    )
    assert all(
        group in set(labels.values()) - {None} and 0 <= confidence <= 1
        for *_, group, confidence in rows
    )


def collect_group_suggestions(
    spark, ship_methods: dict[str, list], labels: dict[str, str]
) -> dict:
    items = [
        item(1, jan(8), name, ship_method=method)
        for name, methods in ship_methods.items()
        for method in methods
    ]
    source = make_source(
        spark,
        shipment_items=items,
        option_groups=[option(*label) for label in labels.items()],
    )
    return {
        row[0]: row[3:]
        for row in collect_rows(learning.option_group_suggestions(spark, source))
    }


@pytest.mark.parametrize("own_methods", [["air", "air", "van"], ["kite"], [None]])
def test_option_label_does_not_leak_into_its_own_suggestion(spark, own_methods):
    methods = {
        "own": own_methods,
        "a": ["air", "air", "van"],
        "b": ["air"],
        "c": ["van", "van", "air"],
    }
    other_labels = {"a": "FAST", "b": "FAST", "c": "SLOW"}
    [(group, _)] = {
        collect_group_suggestions(spark, methods, other_labels | {"own": label})["own"]
        for label in ("FAST", "SLOW", "ALONE")
    }
    assert group == "FAST"


def test_no_suggestion_without_another_labelled_option(spark):
    suggestions = collect_group_suggestions(
        spark, {"a": ["air"], "b": ["van"]}, {"a": "FAST"}
    )
    assert suggestions == {"a": (None, None), "b": ("FAST", 1.0)}
