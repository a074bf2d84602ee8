"""Check balancing, change point detection, clustering and reconciliation against single-machine references."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from dockcast import DEFAULT_RUN
from dockcast.models import balancing, clusters, reconciliation
from dockcast.plans import learning, mixes_sql, network, network_sql
from dockcast.session import session_settings
from dockcast.stores.keyed import KeyedTable
from tests.builders import jan
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

GROUPS = DEFAULT_RUN.groups
HISTORY_SCHEMA = "warehouse string, ship_day date, option_group string, sub_total long"
DEMAND_SCHEMA = "warehouse string, target_date date, metric_value double"


def fetch_mix_history(data_dir: str) -> list[tuple]:
    return [row[:4] for row in fetch_sql_rows(data_dir, mixes_sql.OPTION_MIX_HISTORY)]


def assert_balanced(
    plan: list[tuple], demand: list[tuple], history: list[tuple]
) -> None:
    """Assert that both marginal totals match and each cell is its seed weight times a warehouse and a group factor."""
    cells = {row[:3]: row[3] for row in plan}
    num_checked = 0
    for target_date in DEFAULT_RUN.demand_days:
        warehouse_demand, cell_counts, group_totals = Counter(), Counter(), Counter()
        for warehouse, day, value in demand:
            warehouse_demand[warehouse] += value * (day == target_date)
        for warehouse, day, group, count in history:
            if day == DEFAULT_RUN.sample_week[target_date.weekday()]:
                cell_counts[warehouse, group] += count
                group_totals[group] += count
        warehouse_demand, group_totals = +warehouse_demand, +group_totals
        if warehouse_demand and group_totals:
            matrix = np.array(
                [
                    [cells[target_date, warehouse, group] for group in group_totals]
                    for warehouse in warehouse_demand
                ]
            )
            shares = np.array(list(group_totals.values())) / group_totals.total()
            np.testing.assert_allclose(
                matrix.sum(axis=1), list(warehouse_demand.values()), rtol=1e-9
            )
            np.testing.assert_allclose(
                matrix.sum(axis=0), shares * warehouse_demand.total(), rtol=1e-9
            )
            factors = matrix / [
                [1 + cell_counts[warehouse, group] for group in group_totals]
                for warehouse in warehouse_demand
            ]
            np.testing.assert_allclose(
                factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], rtol=1e-9
            )
            num_checked += matrix.size
    assert len(plan) == num_checked > 0


def test_balanced_plan(spark, folder):
    demand = fetch_sql_rows(
        folder,
        f"SELECT warehouse, target_date, metric_value FROM ({network_sql.CURRENT_DEMAND})",
    )
    assert_balanced(
        collect_rows(network.demand_plan_balanced(spark, folder)),
        demand,
        fetch_mix_history(folder),
    )


def test_balancing_handles_single_group_warehouses(spark):
    history = [
        ("A", jan(12), "SAME", 10**8),
        ("B", jan(12), None, 10**7),
        ("C", jan(12), "ECONOMY", 3),
    ]
    demand = [
        ("A", jan(19), 1.0),
        ("B", jan(19), 1e9),
        ("C", jan(19), 0.5),
        ("A", jan(20), 5.0),
    ]
    input_dfs = spark.createDataFrame(demand, DEMAND_SCHEMA), spark.createDataFrame(
        history, HISTORY_SCHEMA
    )
    assert_balanced(
        collect_rows(
            balancing.build_balanced_plan(*input_dfs, GROUPS, **DEFAULT_RUN.horizon)
        ),
        demand,
        history,
    )
    with pytest.raises(balancing.BalancingError, match="after 2 passes"):
        balancing.build_balanced_plan(
            *input_dfs, GROUPS, **DEFAULT_RUN.horizon, max_passes=2
        )


def test_change_points_minimise_cost_over_all_segmentations(spark, folder):
    weekly_counts = defaultdict(lambda: defaultdict(Counter))
    for warehouse, day, group, count in fetch_mix_history(folder):
        if count:
            weekly_counts[warehouse][day - timedelta(days=day.weekday())][
                group
            ] += count
    rows = collect_rows(learning.mix_change_points(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(weekly_counts)
    for warehouse, weeks_used, total_cost, change_weeks in rows:
        weeks, segment_costs = sorted(weekly_counts[warehouse]), {}
        for start, end in combinations(range(len(weeks) + 1), 2):
            counts = sum(
                (weekly_counts[warehouse][week] for week in weeks[start:end]), Counter()
            )
            segment_costs[start, end] = 15 + sum(
                n * math.log(counts.total() / n) for n in counts.values()
            )
        costs = {
            tuple(weeks[split] for split in splits): sum(
                segment_costs[bounds] for bounds in pairwise([0, *splits, len(weeks)])
            )
            for num_splits in range(len(weeks))
            for splits in combinations(range(1, len(weeks)), num_splits)
        }
        assert weeks_used == len(weeks)
        assert [total_cost, costs[tuple(change_weeks)]] == pytest.approx(
            [min(costs.values())] * 2, rel=1e-10
        )


def test_clusters_converge_and_are_no_worse_than_quartile_baseline(
    spark, folder, tmp_path
):
    counts = defaultdict(lambda: np.zeros(len(GROUPS)))
    for warehouse, _, group, count in fetch_mix_history(folder):
        counts[warehouse][GROUPS.index(group)] += count
    profiles = {
        warehouse: count / count.sum()
        for warehouse, count in counts.items()
        if count.any()
    }
    rows = collect_rows(
        learning.warehouse_mix_clusters(spark, folder, output_dir=str(tmp_path))
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (name, counts[name].sum()) for name in profiles
    )

    centroids = {
        cluster_id: np.mean(
            [profiles[row[0]] for row in rows if row[2] == cluster_id], axis=0
        )
        for _, _, cluster_id, _ in rows
    }
    assert set(centroids) <= {0, 1, 2, 3}
    for warehouse, _, cluster_id, distance in rows:
        assert distance == pytest.approx(
            math.dist(profiles[warehouse], centroids[cluster_id]), abs=1e-12
        )
        assert (
            distance
            <= min(
                math.dist(profiles[warehouse], centroid)
                for centroid in centroids.values()
            )
            + 0.01
        )
    ranked = sorted(
        profiles, key=lambda name: (profiles[name][GROUPS.index("STANDARD")], name)
    )
    quartiles = [
        [profiles[name] for i, name in enumerate(ranked) if 4 * i // len(ranked) == q]
        for q in range(4)
    ]
    assert (
        sum(row[3] ** 2 for row in rows)
        <= sum(len(quartile) * np.var(quartile, axis=0).sum() for quartile in quartiles)
        + 1e-12
    )

    stored_df = KeyedTable(spark, f"{tmp_path}/cluster_mixes", ["cluster_id"]).read()
    assert_same_rows(
        stored_df,
        [
            (cluster_id, *share)
            for cluster_id, centroid in centroids.items()
            for share in zip(GROUPS, centroid.tolist())
        ],
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert sorted(
            collect_rows(learning.warehouse_mix_clusters(spark, folder))
        ) == sorted(rows)


def test_clustering_handles_fewer_distinct_mixes_than_clusters(spark):
    history = [
        ("A", jan(8), "SAME", 3),
        ("B", jan(8), "SAME", 5),
        ("C", jan(8), None, 1),
        ("D", jan(8), None, 0),
    ]
    clustering = clusters.cluster_warehouses(
        spark.createDataFrame(history, HISTORY_SCHEMA), GROUPS
    )
    a, b, c = sorted(collect_rows(clustering.warehouses))
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_reconciliation_matches_dense_minimum_trace_formula(spark):
    rng, num_days = np.random.default_rng(3), 12
    leaves = random.Random(3).sample(
        [(a, b, c) for a in "xy" for b in ("p", "q", None) for c in ("1", "2", None)],
        13,
    )
    paths = list(dict.fromkeys(leaf[:depth] for leaf in leaves for depth in range(4)))
    summing_matrix = np.array(
        [[leaf[: len(path)] == path for leaf in leaves] for path in paths], dtype=float
    )
    correlated_errors = rng.normal(size=(len(leaves), num_days)) + rng.normal(
        size=num_days
    )
    errors = summing_matrix @ correlated_errors + rng.normal(
        size=(len(paths), num_days)
    )
    base_forecasts = summing_matrix @ rng.uniform(
        20, 40, (len(leaves), 2)
    ) + rng.normal(0, 3, (len(paths), 2))

    covariance = errors @ errors.T / num_days
    scaled_errors = errors / np.sqrt(np.diag(covariance))[:, None]
    products = scaled_errors[:, None, :] * scaled_errors[None, :, :]
    off_diagonal = ~np.eye(len(paths), dtype=bool)
    shrinkage = (products.var(axis=2, ddof=1) / num_days)[off_diagonal].sum() / (
        products.mean(axis=2) ** 2
    )[off_diagonal].sum()
    assert 0.05 < shrinkage < 0.95
    precision = np.linalg.inv(
        shrinkage * np.diag(np.diag(covariance)) + (1 - shrinkage) * covariance
    )
    expected = summing_matrix @ np.linalg.solve(
        summing_matrix.T @ precision @ summing_matrix,
        summing_matrix.T @ precision @ base_forecasts,
    )

    rows = list(zip(map(list, paths), base_forecasts.tolist(), errors.tolist()))
    nodes_df = spark.createDataFrame(
        rows, "path array<string>, base array<double>, errors array<double>"
    )
    reconciled_df = reconciliation.reconcile_forecasts(
        nodes_df, depth=3, errors=num_days, targets=2
    )
    actual = {tuple(path): values for path, values in collect_rows(reconciled_df)}
    assert len(actual) == len(paths)
    np.testing.assert_allclose([actual[path] for path in paths], expected, rtol=1e-9)
