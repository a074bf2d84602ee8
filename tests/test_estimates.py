"""Check that the approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from dockcast.operators import departures, sketches
from dockcast.operators.shipments import with_keys
from dockcast.plans import (
    carriers,
    carriers_sql,
    mixes,
    mixes_sql,
    shipments,
    shipments_sql,
)
from tests.builders import jan
from tests.support import collect_rows, fetch_sql_rows


def assert_estimates_within_tolerance(
    estimated: list[tuple], exact: list[tuple]
) -> None:
    """Assert that estimated counts are close to the exact counts. Each row holds key columns followed by a count."""
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(exact_counts) and {
        row[:-1] for row in estimated
    } == set(exact_counts)
    errors = [
        (abs(row[-1] - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in estimated
    ]
    assert all(
        error <= max(0.15 * count, 5) and (count or not error)
        for error, count in errors
    )
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def assert_quantiles_within_tolerance(quantiles: list[int], loads: list[int]) -> None:
    loads, rank_tolerance = sorted(loads), 0.01 * len(loads) + 1
    assert quantiles == sorted(quantiles)
    for load, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
        min_rank = bisect_left(loads, load) + 1
        max_rank = bisect_right(loads, load)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(loads)
            <= max_rank + rank_tolerance
        )


def test_region_mix_estimates(spark, folder):
    rows = collect_rows(mixes.approx_network_mix(spark, folder))
    assert_estimates_within_tolerance(
        [row[:-1] for row in rows],
        fetch_sql_rows(folder, mixes_sql.EXACT_REGION_PACKAGES),
    )
    totals = defaultdict(int)
    for region, day, _, packages, _ in rows:
        totals[region, day] += packages
    for region, day, _, packages, share in rows:
        assert share == (
            packages / totals[region, day] if totals[region, day] else None
        )


def test_counts_from_stored_sketches_stay_accurate_after_rerun(spark, folder, tmp_path):
    for _ in range(2):
        counts_df = shipments.package_count_summaries(
            spark, folder, output_dir=str(tmp_path)
        )
        assert_estimates_within_tolerance(
            collect_rows(counts_df),
            fetch_sql_rows(folder, shipments_sql.SUMMARISED_PACKAGE_COUNTS),
        )


def test_sketches_have_bounded_size_and_deduplicate_packages_across_days(spark):
    items_df = spark.range(400_000).select(
        col("id").alias("shipment_id"),
        lit(1).alias("package_id"),
        lit("WH0").alias("warehouse_id"),
        explode(lit([jan(8), jan(9)])).alias("ship_day"),
    )
    sketches_df = sketches.build_daily_sketches(with_keys(items_df))
    assert all(len(sketch) < 9000 for *_, sketch in collect_rows(sketches_df))
    assert [
        row[-1]
        for row in collect_rows(sketches.estimate_counts_from_sketches(sketches_df))
    ] == [pytest.approx(400_000, rel=0.05)] * 4


def test_departure_load_quantiles(spark, folder):
    loads = defaultdict(list)
    for _, carrier, _, cutoff_minute, packages in fetch_sql_rows(
        folder, carriers_sql.DEPARTURE_LOADS
    ):
        loads[carrier, cutoff_minute.weekday()].append(packages)
    rows = collect_rows(carriers.departure_load_quantiles(spark, folder))
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(values), max(values)) for key, values in loads.items()
    )
    for carrier, weekday, _, _, *quantiles in rows:
        assert_quantiles_within_tolerance(quantiles, loads[carrier, weekday])


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    cutoff_minute = lit("2024-01-19").cast("timestamp_ntz").alias("cutoff_minute")
    loads_df = spark.range(100_000).select(
        lit("C1").alias("carrier"), cutoff_minute, F.hash("id").alias("packages")
    )
    [(*_, p50, p90, p99)] = collect_rows(departures.estimate_load_quantiles(loads_df))
    assert_quantiles_within_tolerance(
        [p50, p90, p99],
        [packages for (packages,) in collect_rows(loads_df.select("packages"))],
    )
