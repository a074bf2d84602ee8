"""Test that incremental updates to a stored table read only the affected rows and the index."""

import random
from pathlib import Path

import pytest

from dockcast import DEFAULT_RUN
from dockcast.operators.bitmaps import count_bitmap_keys, package_bitmaps
from dockcast.operators.shipments import with_keys
from dockcast.plans import mixes, runs, shipments, shipments_sql
from dockcast.plans.inputs import Inputs
from dockcast.sources.tables import read_table, override_tables
from dockcast.stores import keyed
from dockcast.stores.bitmaps import BitmapTable, loaded_before
from dockcast.stores.keyed import KeyedTable
from dockcast.stores.mix import MixTable
from dockcast.stores.routing import RoutingResults
from dockcast.stores.runs import RunTable
from tests.builders import (
    at,
    make_forecast_row,
    make_df,
    item,
    jan,
    logged_run,
    packages,
    routed,
    make_source,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    unreadable,
)


def list_data_files(table_dir: Path, version: str = "*") -> list[Path]:
    return list(table_dir.glob(f"rows/version={version}/**/*.parquet"))


def test_incremental_run_does_not_read_existing_plans(spark, tmp_path):
    def run_demand_plan(*run_log):
        history = packages(jan(12), std=1)
        forecast = [make_forecast_row(jan(19), 4.0)]
        source = make_source(
            spark, plan_runs=list(run_log), forecast=forecast, shipment_items=history
        )
        return runs.demand_plan_all_runs(
            spark, source, output_dir=str(tmp_path), new_only=True
        )

    run_demand_plan()
    table = RunTable(spark, f"{tmp_path}/demand_plans")
    schema = table.state().schema
    for day in range(1, 21):
        table.replace(
            spark.createDataFrame(
                [(f"day {day}", jan(day), "WH0", None, None, None, 1, 1)], schema
            )
        )
    assert "Join" not in get_physical_plan(table.read())
    with unreadable(list_data_files(tmp_path / "demand_plans")):
        plans_df = run_demand_plan(logged_run(21, "today"), logged_run(22, "day 7"))
        assert collect_rows(table.read_run("day 7").select("units")) == [(4,)]
        assert collect_rows(table.read_run("unknown")) == []
    expected = {f"day {day}": 1 for day in range(1, 21)} | {"today": 4, "day 7": 4}
    assert_same_rows(plans_df.select("run_title", "units"), expected.items())
    assert len(table.state().versions) == 20


def test_new_attempt_reads_only_superseded_attempt(spark, tmp_path):
    table = RoutingResults(spark, str(tmp_path))
    run_log_df = make_df(spark, "plan_runs", [*map(logged_run, range(4), "abca")])

    def load_results(*run_ids: int) -> None:
        rows = [
            routed(None, 5, run_id=run_id, scenario_id=name)
            for run_id in run_ids
            for name in ("baseline", "scenario")
        ]
        table.load(
            make_df(spark, "routing_results", rows),
            run_log_df,
            baseline="baseline",
            scenario="scenario",
        )

    load_results(1, 2)
    with unreadable(list_data_files(tmp_path)):
        load_results(0)
        load_results(3)
    assert_same_rows(table.current().select("run_id"), [(1,), (2,), (3,)] * 2)
    assert_same_rows(
        table.set_aside().select("run_id", "status"), [(0, "superseded")] * 2
    )


def test_outlook_merge_does_not_read_existing_data(spark, tmp_path):
    def merge_outlook(run_id: int, org: str):
        volume = [routed("2024-01-19 10:00", run_id, run_title=org)]
        source = make_source(
            spark, plan_runs=[logged_run(run_id, org, org=org)], routed_volume=volume
        )
        return runs.carrier_outlook_merge(spark, source, output_dir=str(tmp_path))

    merge_outlook(1, "O1")
    with unreadable(list_data_files(tmp_path / "carrier_outlook")):
        outlook_df = merge_outlook(2, "O2")
    assert_same_rows(outlook_df.select("org", "packages"), [("O1", 1), ("O2", 2)])


@pytest.mark.parametrize(
    "small_index", [0, 1000], ids=["rarely reviewed", "always reviewed"]
)
def test_compaction_skips_large_version_and_does_not_restore_deleted_rows(
    spark, tmp_path, monkeypatch, small_index
):
    monkeypatch.setattr(keyed, "_MOST_VERSIONS", 3)
    monkeypatch.setattr(keyed, "_SMALL_INDEX", small_index)
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), ["key"]),
        dict.fromkeys(range(200), -1),
        random.Random(2),
    )
    table.write(spark.createDataFrame(expected.items(), "key int, value int"))
    with unreadable(list_data_files(tmp_path)):
        for batch_id in range(8):
            deleted_key, *upserted_keys = rng.sample(range(8), 1 + batch_id % 3)
            rows = [(key, batch_id) for key in upserted_keys]
            table.replace(
                *(
                    spark.createDataFrame(data, "key int, value int")
                    for data in (rows, [(deleted_key, 0)])
                )
            )
            expected = {
                key: value for key, value in expected.items() if key != deleted_key
            } | dict(rows)
            assert len(table.state().versions) <= 3
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.index().select("key", "row_count"), [(key, 1) for key in expected]
    )


@pytest.mark.parametrize("separator", ["", ":", "0", "-\n"])
def test_bitmap_distinct_count_is_exact(spark, separator):
    ids = [
        0,
        1,
        2,
        7,
        10,
        12,
        23,
        63,
        64,
        100,
        107,
        123,
        1007,
        1023,
        1102,
        10007,
        -1,
        -12,
        2**31 - 1,
    ]
    pairs = [
        (shipment, package)
        for shipment in [*ids, *range(900, 1100), 2**63 - 1, -(2**63)]
        for package in ids
    ]
    rows = [
        item(shipment, None, package_id=package)
        for shipment, package in [*pairs, (1, None)]
    ]
    items_df = make_df(spark, "shipment_items", rows)
    counts_df = count_bitmap_keys(
        package_bitmaps(with_keys(items_df, separator), []), []
    )
    assert collect_rows(counts_df) == [
        (len({f"{shipment}{separator}{package}" for shipment, package in pairs}),)
    ]


def deliveries(spark, folder: str):
    """Return three sources whose shipment items are non-overlapping incremental batches, split by load time."""
    items_df = read_table(spark, folder, "shipment_items")
    cutoffs = map(at, ("2024-01-19", "2024-01-23 12:00"))
    before_first, before_second = map(loaded_before, cutoffs)
    return [
        override_tables(spark, folder, shipment_items=items_df.filter(condition))
        for condition in (before_first, before_second & ~before_first, ~before_second)
    ]


def test_refresh_needs_only_new_items_and_recovers_from_partial_failure(
    spark, awkward, tmp_path, monkeypatch
):
    first_batch, second_batch, third_batch = deliveries(spark, awkward)
    mixes.option_mix_late_refresh(spark, first_batch, output_dir=str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MixTable, "replace", lambda *_, **__: 1 / 0)
        mixes.option_mix_late_refresh(spark, second_batch, output_dir=str(tmp_path))
    for source in (second_batch, third_batch):
        mixes.option_mix_late_refresh(spark, source, output_dir=str(tmp_path))
    expected_df = Inputs(spark, awkward, DEFAULT_RUN).mix_history()
    assert_same_rows(MixTable(spark, f"{tmp_path}/mix_history").read(), expected_df)


def test_incremental_package_counts_match_full_recompute(spark, awkward, tmp_path):
    for source in deliveries(spark, awkward):
        counts_df = shipments.exact_package_counts(
            spark, source, output_dir=str(tmp_path)
        )
    assert_matches_sql(counts_df, awkward, shipments_sql.EXACT_PACKAGE_COUNTS)


def test_initial_bitmap_load_writes_directly_to_table_without_staging(spark, tmp_path):
    items_df = with_keys(
        make_df(
            spark, "shipment_items", packages(jan(12), std=3) + packages(jan(13), std=2)
        )
    )
    bitmaps_df = BitmapTable(spark, str(tmp_path)).add(items_df)
    assert {Path(uri).name for uri in bitmaps_df.inputFiles()} == {
        file.name for file in list_data_files(tmp_path)
    }
    assert_same_rows(
        count_bitmap_keys(bitmaps_df, ["ship_day"]), [(jan(12), 3), (jan(13), 2)]
    )
