"""Test invariants that must hold for any input, using tables of edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from dockcast.operators.forecast import FORECAST_COLUMNS
from dockcast.plans import audits, forecasts, loads, mixes, network, steps
from dockcast.sources.schemas import SCHEMAS
from dockcast.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "scope", "share"),
    [
        (mixes.option_mix_trailing_weeks, ["warehouse", "ship_day"], "share"),
        (mixes.option_mix_smoothed, ["warehouse", "weekday_no"], "smoothed_share"),
    ],
)
def test_mix_shares_sum_to_one(spark, awkward, job, scope, share):
    totals = [
        row[-1]
        for row in collect_rows(
            job(spark, awkward).dropna(subset=share).groupBy(*scope).sum(share)
        )
    ]
    assert totals and totals == pytest.approx([1] * len(totals), rel=1e-12)


def test_rounding_error_is_at_most_half_a_package_per_group(spark, awkward):
    allocations_df = (
        steps.allocate_packages(spark, awkward)
        .filter(F.abs("metric_value") < 1e13)
        .dropna(subset="share")
    )
    totals_df = allocations_df.groupBy(*FORECAST_COLUMNS).agg(
        F.sum("nb_packages"), count("*")
    )
    errors = [
        (abs(allocated - forecast), num_groups)
        for *_, forecast, allocated, num_groups in collect_rows(totals_df)
    ]
    assert errors and all(error <= num_groups / 2 for error, num_groups in errors)


def test_exact_totals_plan_sums_to_forecast(spark, awkward):
    grouped = network.demand_plan_exact_totals(spark, awkward).groupBy(
        "warehouse", "target_date", "forecast_packages"
    )
    totals = collect_rows(grouped.sum("nb_packages"))
    assert totals and all(expected == planned for *_, expected, planned in totals)


def test_rollup_totals_match_across_tiers(spark, awkward):
    totals = {tier: Counter() for tier in ("warehouse", "org", "region", "network")}
    for row in network.demand_rollup(spark, awkward).collect():
        totals[row.tier][row.target_date, row.sog] += row.nb_packages
    assert (
        totals["warehouse"]
        == totals["org"]
        == totals["region"]
        == totals["network"]
        != Counter()
    )


def test_history_load_preserves_row_count(spark, awkward):
    loaded_count = sum(
        row.item_rows for row in loads.shipment_history_load(spark, awkward).collect()
    )
    assert loaded_count == read_table(spark, awkward, "shipment_items").count()


@pytest.mark.parametrize(
    "job",
    [
        network.demand_plan_fallback_mix,
        mixes.carrier_share_by_group,
        forecasts.forecast_accuracy_by_lead,
        forecasts.forecast_double_counting,
        audits.multi_group_packages,
    ],
)
def test_output_is_invariant_to_duplicates_and_repartitioning(spark, awkward, job):
    tables = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    duplicated_tables = {
        name: df.unionByName(df).repartition(5) for name, df in tables.items()
    }
    assert_same_rows(job(spark, duplicated_tables), job(spark, tables))
