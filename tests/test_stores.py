"""Tests for stored tables: replacement by key, failure recovery, and per-table merge logic.

The malformed input lines are synthetic.
"""

from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from dockcast import DEFAULT_RUN
from dockcast.operators.joins import BROADCAST_LIMIT
from dockcast.operators.run_reports import sum_reported_lanes
from dockcast.operators.runs import get_latest_runs
from dockcast.plans import loads, mixes, runs
from dockcast.plans.inputs import Inputs
from dockcast.session import session_settings
from dockcast.sources.lines import LINE_KEY
from dockcast.stores.forecast import ForecastTable
from dockcast.stores.keyed import KeyedTable, ValidatedTable
from dockcast.stores.mix import MixTable
from dockcast.stores.outlook import OutlookTable
from dockcast.stores.routing import RoutingResults
from dockcast.stores.runs import RunTable
from dockcast.stores.versions import VersionedFolder, get_version_dir
from tests.builders import (
    OPTIONS,
    at,
    make_forecast_row,
    make_df,
    item,
    jan,
    logged_run,
    packages,
    routed,
    make_source,
    make_file_lines,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_stage_metrics,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


@pytest.fixture(params=[(), ("value",)], ids=["flat", "partitioned"])
def table(spark, tmp_path, request):
    return KeyedTable(spark, str(tmp_path), ["key"], partition_by=request.param)


def test_replace_overwrites_all_rows_for_matching_keys_only(table, pairs):
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)))
    snapshot_df = table.read()
    for _ in range(2):
        table.replace(pairs(("a", 7), (None, 8), (None, 8)))
    expected = [("a", 7), ("b", 3), (None, 8), (None, 8), ("", 5)]
    assert_same_rows(table.read(), expected)
    assert ("a", 1) in collect_rows(snapshot_df)
    table.compact()
    assert len(table.state().versions) == 1
    assert_same_rows(table.read(), expected)


def test_key_can_be_deleted_and_reinserted(table, pairs):
    table.write(pairs(("a", 1), ("b", 2)))
    table.replace(pairs(), keys=pairs(("a", None)))
    assert collect_rows(table.read()) == [("b", 2)]
    table.replace(pairs(("a", 3)))
    assert_same_rows(table.read(), [("a", 3), ("b", 2)])


def test_failed_replace_leaves_table_unchanged(table, pairs):
    table.write(pairs(("a", 1)), {"load": 1})
    failing_keys_df = pairs(("a", 2)).filter(raise_error(lit("stopped")).isNull())
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            pairs(("a", 2), ("b", 2)), keys=failing_keys_df, notes={"load": 2}
        )
    assert (collect_rows(table.read()), table.state().notes) == (
        [("a", 1)],
        {"load": 1},
    )
    table.replace(pairs(("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


def test_write_preserves_unrelated_files(table, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table.write(pairs(("a", 1)))
    table.write(pairs(("b", 2)))
    assert collect_rows(table.read()) == [("b", 2)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_latest_returns_highest_version(spark, tmp_path):
    folder = VersionedFolder(spark, f"file://{tmp_path}/with a blank/")
    for number in range(1, 13):
        with folder.publish({"number": number}):
            pass
    assert folder.manifest(folder.latest()) == {"number": 12}


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        table.read()


def test_reloading_ship_day_replaces_only_that_day(spark, tmp_path):
    undated_item = item(3, None, warehouse_id="W ")
    initial_items = [
        item(1, jan(8), warehouse_id="WH0 "),
        item(None, jan(9)),
        item(2, jan(9)),
        undated_item,
    ]
    for items in (initial_items, [item(4, jan(9)), item(4, jan(9))]):
        loads.shipment_history_load(
            spark, make_source(spark, shipment_items=items), output_dir=str(tmp_path)
        )
    history = ValidatedTable(spark, f"{tmp_path}/shipment_history", ["ship_day"])
    assert_same_rows(
        history.accepted().select("shipment_id", "warehouse_id"),
        [(1, "WH0"), (4, "WH0"), (4, "WH0")],
    )
    assert collect_rows(
        history.quarantined().select("shipment_id", "warehouse_id", "status")
    ) == [(3, "W ", "no_day")]
    partition_filters = [
        line
        for line in get_physical_plan(
            history.accepted().filter(col("ship_day") == jan(8))
        ).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert any(
        "2024-01-08" in line and "accepted" in line for line in partition_filters
    )


def make_feed_line(value: str, target_date: str = "2024-01-20") -> str:
    return f"R1,O1,2024-01-18,{target_date},WH0,out,shipments,{value}"


def test_feed_load_is_idempotent(spark, tmp_path):
    file_a = make_file_lines("a.csv", make_feed_line("5"), make_feed_line("five"))
    file_b = make_file_lines("b.csv", make_feed_line("6"))
    for lines in (file_a + file_a, file_b, file_a):
        loads.forecast_feed_load(
            spark, make_source(spark, forecast_feed=lines), output_dir=str(tmp_path)
        )
    table = ValidatedTable(spark, f"{tmp_path}/forecast_lines", LINE_KEY)
    assert_same_rows(
        table.accepted().select("file_name", "metric_value"),
        [("a.csv", 5.0), ("b.csv", 6.0)],
    )
    assert collect_rows(table.quarantined().select("line_text", "status")) == [
        (make_feed_line("five"), "bad_value")
    ]


def test_manual_demand_lines_report_first_failed_validation(spark):
    status_by_line = {
        "WH0 \tNone\t9\t01\t2024\t007\t8\r": "ok",
        "\r": "blank",
        "WH0 SAME 9 1 2024 7 8": "field_count",
        "warehouse \tsog\td\tm\ty\tn\tu": "header",
        " \tsame\t9\t1\t2024\t7\t8": "no_warehouse",
        "WH0\tsame\t32\t1\t2024\t7\t8": "bad_sog",
        "WH0\tSAME\t190\t01\t2024\tx\t8": "bad_date",
        "WH0\tSAME\t9\t1\t2024\t7\t8\r\r": "bad_number",
    }
    lines = sorted(
        collect_rows(
            loads.demand_file_import(
                spark,
                make_source(spark, manual_demand=make_file_lines("d", *status_by_line)),
            )
        )
    )
    assert [line[2] for line in lines] == list(status_by_line.values())
    assert [line[3:] for line in lines] == [("WH0", None, jan(9), 7, 8)] + [
        (None,) * 5
    ] * 7


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_feed_upsert_is_independent_of_file_order(spark, tmp_path, order):
    existing_rows = [make_forecast_row(jan(19), 1.0), make_forecast_row(jan(20), 99.0)]
    files = [
        make_file_lines(
            "z.csv",
            make_feed_line("2"),
            make_feed_line("3", "2024-01-21"),
            received="2024-01-18 08:00",
        ),
        make_file_lines(
            "a.csv",
            make_feed_line("5"),
            make_feed_line("4"),
            make_feed_line("6", "2024-01-21"),
            received="2024-01-18 09:00",
        ),
    ]
    for file_index in order:
        source = make_source(
            spark, forecast=existing_rows, forecast_feed=files[file_index]
        )
        merged_df = loads.forecast_feed_upsert(spark, source, output_dir=str(tmp_path))
    expected = [
        (jan(19), 1.0, "kept", None),
        (jan(20), 4.0, "updated", "a.csv"),
        (jan(21), 6.0, "inserted", "a.csv"),
    ]
    assert_same_rows(
        merged_df.select("target_date", "metric_value", "outcome", "source_file"),
        expected,
    )


# The vintages fit within both broadcast limits; the changed keys fit only within the first.
@pytest.mark.parametrize("limit", ["1000000", "200"])
def test_upsert_shuffles_unchanged_vintages_only_for_initial_load(
    spark, tmp_path, limit
):
    existing_rows = [
        make_forecast_row(
            jan(day), 1.0, forecast_date=jan(vintage), warehouse_id=f"WH{number}"
        )
        for vintage in range(1, 19)
        for day in (19, 20)
        for number in range(25)
    ]
    feed = make_file_lines(
        "a.csv", *(make_feed_line("2", f"2024-01-{day}") for day in (19, 20, 21))
    )
    source = write_tables(tmp_path, forecast=existing_rows, forecast_feed=feed)
    with session_settings(
        spark, {BROADCAST_LIMIT: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        stages = collect_stage_metrics(
            spark,
            lambda: loads.forecast_feed_upsert(
                spark, source, output_dir=source
            ).collect(),
        )
        table = ForecastTable(spark, f"{source}/forecast")
        assert_same_rows(
            table.read().groupBy("outcome").count(),
            [("kept", 898), ("updated", 2), ("inserted", 1)],
        )
    assert sum(stage.rows_shuffled for stage in stages) < 1.3 * len(existing_rows)
    assert [(size.entries, size.stored, size.live) for size in table.state().sizes] == [
        (900, 900, 898),
        (3, 3, 3),
    ]


@pytest.mark.parametrize("limit", ["1000000", "200"])
def test_forecast_table_handles_nulls_duplicates_and_empty_feed(spark, tmp_path, limit):
    def upsert_feed(feed: list[dict]) -> None:
        loads.forecast_feed_upsert(
            spark,
            make_source(spark, forecast=existing_rows, forecast_feed=feed),
            output_dir=str(tmp_path),
        )

    def make_null_key_df(*values: float):
        rows = [(*[None] * 7, value, "kept", None) for value in values]
        return spark.createDataFrame(rows, table.state().schema.toNullable())

    existing_rows = [make_forecast_row(jan(day), 1.0) for day in (*range(1, 21), 20)]
    existing_rows += [
        make_forecast_row(jan(1), 3.0, warehouse_id="WH0 "),
        make_forecast_row(None, 9.0),
        make_forecast_row(jan(2), None),
    ]
    table = ForecastTable(spark, f"{tmp_path}/forecast")
    with session_settings(spark, {BROADCAST_LIMIT: limit}):
        upsert_feed([])
        upsert_feed(
            make_file_lines(
                "a.csv",
                make_feed_line("2"),
                None,
                "",
                make_feed_line("4", "2024-01-21"),
            )
            * 2
        )
        table.replace(make_null_key_df(7.0))
        table.replace(make_null_key_df(8.0, 8.0))
        changed_rows = [
            (jan(1), 3.0),
            (jan(20), 2.0),
            (jan(21), 4.0),
            (None, 8.0),
            (None, 8.0),
        ]
        expected = changed_rows + [(jan(day), 1.0) for day in range(2, 20)]
        assert_same_rows(table.read().select("target_date", "metric_value"), expected)
    assert [(size.stored, size.live) for size in table.state().sizes] == [
        (20, 19),
        (2, 2),
        (1, 0),
        (2, 2),
    ]


def test_demand_upsert_replaces_all_rows_for_planned_warehouse_days(spark, tmp_path):
    manual_lines = [
        "WH0\tSTANDARD\t19\t1\t2024\t5\t5",
        "WH0\tSAME\t19\t1\t2024\t6\t6",
        "WH0\t\t20\t1\t2024\t7\t7",
    ]
    source = make_source(
        spark,
        manual_demand=make_file_lines("d", *manual_lines),
        forecast=[make_forecast_row(jan(19), 40.0)],
        shipment_items=packages(jan(12), std=3, odd=1),
    )
    merged_df = loads.demand_table_upsert(spark, source, output_dir=str(tmp_path))
    expected = [
        ("WH0", jan(19), "STANDARD", 30, "plan", 5),
        ("WH0", jan(19), None, 10, "plan", None),
        ("WH0", jan(20), None, 7, "manual", None),
    ]
    assert_same_rows(merged_df, expected)
    rerun_df = loads.demand_table_upsert(spark, source, output_dir=str(tmp_path))
    assert_same_rows(rerun_df, expected)


def test_mix_refresh_applies_late_arriving_items_once(spark, tmp_path):
    late_load_ts = at("2024-01-21 06:00")
    items = [
        *packages(jan(8), std=2, eco=1),
        item(7, jan(8), "eco", loaded_at=at("2024-01-19 00:00")),
        item(1, jan(9)),
        item(1, jan(9), loaded_at=late_load_ts),
    ]

    def refresh(items):
        source = make_source(spark, shipment_items=items)
        changes_df = mixes.option_mix_late_refresh(
            spark, source, output_dir=str(tmp_path)
        )
        assert_same_rows(table.read(), Inputs(spark, source, DEFAULT_RUN).mix_history())
        return changes_df

    table = MixTable(spark, f"{tmp_path}/mix_history")
    assert_same_rows(
        refresh(items),
        [("WH0", jan(8), "STANDARD", 2, 2, 0.5), ("WH0", jan(8), "ECONOMY", 1, 2, 0.5)],
    )
    assert table.complete_before() == late_load_ts
    assert collect_rows(refresh(items)) == []
    late_item = item(1, jan(2), "odd", loaded_at=late_load_ts)
    assert collect_rows(refresh([*items, late_item])) == [
        ("WH0", jan(2), None, None, 1, 1.0)
    ]


def test_mix_refresh_is_noop_after_full_build(spark, tmp_path):
    source = write_tables(
        tmp_path, shipment_items=packages(jan(20), std=2), option_groups=OPTIONS
    )
    mixes.option_mix_history(spark, source, output_dir=f"{tmp_path}/out")
    assert (
        collect_rows(
            mixes.option_mix_late_refresh(spark, source, output_dir=f"{tmp_path}/out")
        )
        == []
    )
    assert MixTable(spark, f"{tmp_path}/out/mix_history").complete_before() == at(
        "2024-01-20 20:00"
    )


def test_outlook_is_independent_of_merge_order(spark, tmp_path):
    run_log = [logged_run(9, "older", run_date=jan(18)), logged_run(1, "newer")]
    volume = [
        routed("2024-01-19 10:00", 1, run_title="older", carrier="gone"),
        routed("2024-01-20 10:00", 2, run_title="older"),
        routed("2024-01-19 10:00", None, run_title="newer"),
        routed("2024-01-25 10:00", 4, run_title="newer"),
    ]
    expected = [
        ("O1", jan(19), "C1", "S1", "newer", 0),
        ("O1", jan(20), "C1", "S1", "older", 2),
    ]
    for first, second in permutations(run_log):
        outlook = OutlookTable(spark, f"{tmp_path}/{first['run_title']}")
        for run in (first, second, first):
            runs_df = get_latest_runs(make_df(spark, "plan_runs", [run]))
            outlook.merge(
                sum_reported_lanes(runs_df, make_df(spark, "routed_volume", volume)),
                runs_df,
            )
        assert_same_rows(outlook.read().drop("run_date", "run_id"), expected)


def test_outlook_falls_back_to_older_run_for_days_dropped_by_rerun(spark, tmp_path):
    run_log = [
        logged_run(1, "older", run_date=jan(18)),
        logged_run(2, "newer"),
        logged_run(3, "newer", horizon_days=1),
    ]
    volume = [
        routed(f"{jan(day)} 10:00", 1, run_title=title)
        for day in (19, 20, 21)
        for title in ("older", "newer")
    ]
    versions = []
    for logged_runs in (run_log[:2], run_log):
        source = make_source(spark, plan_runs=logged_runs, routed_volume=volume)
        outlook_df = runs.carrier_outlook_merge(spark, source, output_dir=str(tmp_path))
        versions.append(
            VersionedFolder(spark, f"{tmp_path}/carrier_outlook/rows").latest()
        )
    assert_same_rows(
        outlook_df.select("cutoff_day", "run_title"),
        [(jan(19), "newer"), (jan(20), "older")],
    )
    assert (
        versions[1] == versions[0] + 1
    ), "the withdrawal and its replacement must be one change"


def test_rerun_replaces_only_its_own_plan_even_when_empty(spark, tmp_path):
    def plan_all_runs(*run_log):
        source = make_source(
            spark,
            plan_runs=list(run_log),
            forecast=[make_forecast_row(jan(19), 4.0)],
            shipment_items=packages(jan(12), std=1),
        )
        return runs.demand_plan_all_runs(
            spark, source, output_dir=str(tmp_path)
        ).select("run_title", "units")

    rejected_runs = KeyedTable(spark, f"{tmp_path}/refused_runs", ["run_title"])
    initial_df = plan_all_runs(
        logged_run(1, "a"), logged_run(2, "b"), logged_run(3, "c", horizon_days=-1)
    )
    assert_same_rows(initial_df, [("a", 4), ("b", 4)])
    assert collect_rows(rejected_runs.read().select("run_title")) == [("c",)]
    rerun_df = plan_all_runs(
        logged_run(4, "b", horizon_days=-1), logged_run(5, "c", units_per_package=2.0)
    )
    assert_same_rows(rerun_df, [("a", 4), ("c", 8)])
    assert collect_rows(rejected_runs.read().select("run_title")) == [("b",)]
    assert collect_rows(
        RunTable(spark, f"{tmp_path}/demand_plans").read_run("c").select("units")
    ) == [(8,)]


@pytest.fixture
def plan_log(spark, tmp_path):
    def plan_all_runs(forecast_value: float, *run_log: dict, new_only: bool = True):
        history = packages(jan(12), std=1)
        source = make_source(
            spark,
            plan_runs=list(run_log),
            forecast=[make_forecast_row(jan(19), forecast_value)],
            shipment_items=history,
        )
        plans_df = runs.demand_plan_all_runs(
            spark, source, output_dir=str(tmp_path), new_only=new_only
        )
        return plans_df.select("run_title", "units")

    return plan_all_runs


def test_new_only_plans_only_new_and_changed_attempts(plan_log):
    unchanged_runs = [logged_run(1, "a"), logged_run(2, "b")]
    plan_log(4.0, *unchanged_runs, logged_run(3, "c"))
    run_log = [
        *unchanged_runs,
        logged_run(3, "c", units_per_package=2.0),
        logged_run(4, "b"),
        logged_run(5, "d"),
    ]
    expected = [("a", 4), ("b", 5), ("c", 10), ("d", 5)]
    assert_same_rows(plan_log(5.0, *run_log), expected)
    assert_same_rows(plan_log(6.0, *run_log), expected)
    assert_same_rows(
        plan_log(6.0, *run_log, new_only=False),
        [("a", 6), ("b", 6), ("c", 12), ("d", 6)],
    )


def test_attempt_is_replanned_after_failed_write(plan_log, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunTable, "replace", raise_interrupted)
        plan_log(4.0, logged_run(1, "a"))
    assert_same_rows(plan_log(4.0, logged_run(1, "a")), [("a", 4)])


def test_rerun_replaces_only_its_own_report(spark, tmp_path):
    def build_reports(run_log, volume):
        source = make_source(spark, plan_runs=run_log, routed_volume=volume)
        return runs.carrier_report_all_runs(spark, source, output_dir=str(tmp_path))

    volume = [routed("2024-01-19 10:00", 1, run_title=title) for title in "ab"]
    build_reports([logged_run(1, "a", horizon_days=1), logged_run(2, "b")], volume)
    rerun_df = build_reports(
        [logged_run(3, "b", run_date=jan(20), horizon_days=1)], volume
    )
    expected = [("a", "date_2024_01_19", 1), ("b", "date_2024_01_20", None)]
    assert_same_rows(rerun_df.select("run_title", "day_label", "packages"), expected)


def count_scanned_rows(spark, root: str) -> int:
    version_dirs = [
        get_version_dir(f"{root}/rows", version)
        for version in KeyedTable(spark, root, []).state().versions
    ]
    return sum(
        pq.read_metadata(file).num_rows
        for version_dir in version_dirs
        for file in Path(version_dir).rglob("*.parquet")
    )


def test_read_amplification_stays_within_2x_after_repeated_updates(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    live_rows = {str(key): -1 for key in range(9)}
    table.write(pairs(*live_rows.items()))
    for step in range(20):
        updates = {str((step + offset) % 8): step for offset in range(3)}
        table.replace(pairs(*updates.items()))
        live_rows |= updates
        assert count_scanned_rows(spark, str(tmp_path)) <= 2 * len(live_rows)
    assert_same_rows(table.read(), live_rows.items())


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (runs.demand_plan_all_runs, "demand_plans"),
        (runs.carrier_report_all_runs, "carrier_reports"),
        (loads.shipment_history_load, "shipment_history"),
    ],
)
def test_reruns_do_not_increase_scanned_rows(spark, small, tmp_path, job, name):
    scanned_counts = set()
    for _ in range(3):
        job(spark, small, output_dir=str(tmp_path))
        scanned_counts.add(count_scanned_rows(spark, f"{tmp_path}/{name}"))
    assert len(scanned_counts) == 1 and 0 not in scanned_counts


@pytest.mark.parametrize(
    "deliveries", [[(1, 4), (2, 3, None), (1,)], [(3, None, 2), (4, 1, None)]]
)
def test_routing_results_use_latest_complete_attempt_regardless_of_load_order(
    spark, tmp_path, deliveries
):
    run_log = [*map(logged_run, (1, 2, 3, 4), "aaab")]
    scenarios = {
        run_id: ["baseline", "scenario", "scenario"] for run_id in (1, 2, 4, None)
    } | {3: ["baseline", None]}
    for run_ids in deliveries:
        results = [
            routed(None, 5, run_id=run_id, scenario_id=name)
            for run_id in run_ids
            for name in scenarios[run_id]
        ]
        source = make_source(spark, plan_runs=run_log, routing_results=results)
        runs.routing_results_load(spark, source, output_dir=str(tmp_path))
    table = RoutingResults(spark, f"{tmp_path}/routing_results")
    assert_same_rows(
        table.current().select("run_title", "run_id"), [("a", 2), ("b", 4)] * 3
    )
    assert table.current("a").count() == 3
    expected = [(1, "superseded"), (None, "unlogged")] * 3 + [(3, "incomplete")] * 2
    assert_same_rows(table.set_aside().select("run_id", "status"), expected)
