"""Tests of reports against hand-computed results on small inputs covering nulls, ties and boundary values."""

from datetime import date, timedelta

import pytest

from dockcast.plans.catalog import JOBS
from tests.builders import (
    OPTIONS,
    at,
    make_forecast_row,
    item,
    jan,
    logged_run,
    option,
    packages,
    routed,
    make_source,
)
from tests.support import assert_same_rows, collect_rows

NAN, INFINITY = float("nan"), float("inf")
SERIES_KEY = ("R1", "O1", "WH0", "out", "shipments")


@pytest.fixture
def result(request, spark):
    """Return a function that runs a job on the given tables and collects its rows.

    The job is looked up by test name, so tests using this fixture must be named ``test_<job name>``.
    """
    return lambda **tables: collect_rows(
        JOBS[request.node.name.removeprefix("test_")](
            spark, make_source(spark, **tables)
        )
    )


def method(ship_method: str | None, carrier: str | None) -> dict:
    return dict(ship_method=ship_method, region_id=1, entity_id=1, carrier=carrier)


def make_forecast_vintage(
    forecast_day: int, value: float | None, target_day: int = 20, **overrides
) -> dict:
    return make_forecast_row(
        jan(target_day), value, forecast_date=jan(forecast_day), **overrides
    )


def test_forecast_current(result):
    valid_rows = [
        make_forecast_vintage(10, 9.0),
        make_forecast_vintage(19, 2.0),
        make_forecast_vintage(19, 3.0, warehouse_id="WH0 "),
        make_forecast_vintage(20, 8.0),
    ]
    invalid_rows = [
        make_forecast_vintage(18, value, 21)
        for value in (NAN, INFINITY, -1.0, 1e12 + 1, None)
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *invalid_rows,
        make_forecast_vintage(17, 1e12, 21),
        make_forecast_vintage(17, 0.0, 22),
        make_forecast_vintage(18, 5.0, 22, flow=None),
    ]
    expected = [
        (jan(20), jan(19), 3.0, 2),
        (jan(21), jan(17), 1e12, 1),
        (jan(22), jan(17), 0.0, 1),
    ]
    assert_same_rows(result(forecast=rows), [SERIES_KEY + row for row in expected])


def test_forecast_revisions(result):
    revisions = [
        make_forecast_vintage(10, 5.0),
        make_forecast_vintage(11, 1.0),
        make_forecast_vintage(11, 9.0),
        make_forecast_vintage(12, 9.0),
        make_forecast_vintage(13, NAN),
        make_forecast_vintage(25, 2.0),
    ]
    rows = [
        *revisions,
        make_forecast_vintage(10, 1.0, 21),
        make_forecast_vintage(10, 2.0, 21),
    ]
    assert result(forecast=rows) == [(*SERIES_KEY, jan(20), 4, 5.0, 2.0, 1, 1, 7.0)]


def test_forecast_coverage_gaps(result):
    items = [
        item(1, jan(8)),
        item(None, jan(10), warehouse_id="WH0 "),
        item(1, jan(10)),
        item(1, None),
    ]
    rows = [make_forecast_vintage(1, 4.0, day) for day in (7, 8, 9, 11)] + [
        make_forecast_vintage(2, 4.0, 9),
        make_forecast_vintage(2, 0.0, 10),
    ]
    expected = [
        ("WH0", jan(9), "no_shipments", 0, 2),
        ("WH0", jan(10), "no_forecast", 2, 0),
    ]
    assert_same_rows(result(forecast=rows, shipment_items=items), expected)


def test_forecast_bias_correction(result):
    rows = [
        make_forecast_vintage(1, 2.5, 8),
        make_forecast_vintage(1, 4.0, 9),
        make_forecast_vintage(1, 99.0, 10),
        make_forecast_vintage(1, 10.0, 19),
        make_forecast_vintage(1, 1.0, 23),
    ]
    rows.append(make_forecast_vintage(1, 3.5, 22, warehouse_id="NEW"))
    items = packages(jan(8), std=3) + packages(jan(9), std=6) + packages(jan(19), std=1)
    expected = [("WH0", jan(19), 10, 2, 1.5, 15.0), ("NEW", jan(22), 4, 0, 1.0, 4.0)]
    assert_same_rows(result(forecast=rows, shipment_items=items), expected)


def test_daily_package_volume(result):
    colliding_items = [
        item(1, jan(1), package_id=23),
        item(12, jan(1), None, package_id=3, warehouse_id="WH0 "),
    ]
    items = [
        *colliding_items,
        *packages(jan(2), std=2),
        item(None, jan(7)),
        *packages(jan(8), std=4) * 2,
    ]
    items += [
        item(1, jan(8), warehouse_id=" WH0"),
        item(1, jan(8), warehouse_id=None),
        item(1, None),
    ]
    expected = [
        ("WH0", jan(1), 2, 1, None, 1),
        ("WH0", jan(2), 2, 2, None, 3),
        ("WH0", jan(7), 1, 0, None, 3),
        ("WH0", jan(8), 8, 4, 1, 6),
        (" WH0", jan(8), 1, 1, None, 1),
    ]
    assert_same_rows(result(shipment_items=items), expected)


def test_unusual_sample_days(result):
    weekly_counts = {jan(1): [10, 10, 10, 10, 15, 16, 4], jan(2): [1, 1, 1, 1, 30]}
    items = [
        row
        for start_date, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for row in packages(start_date + timedelta(weeks=week), std=count)
    ]
    expected = [
        ("WH0", date(2024, 2, 5), 16, 10.0, 0.0, "high"),
        ("WH0", date(2024, 2, 12), 4, 10.0, 0.0, "low"),
    ]
    assert_same_rows(result(shipment_items=items), expected)


def test_late_arrival_profile(result):
    load_times = [
        (1, "07 23:59"),
        (1, "20 08:00"),
        (2, "08 23:59"),
        (3, "08 00:00"),
        (4, "09 00:00"),
        (None, "30 00:00"),
    ]
    items = [
        item(shipment_id, jan(8), loaded_at=at(f"2024-01-{load_time}"))
        for shipment_id, load_time in load_times
    ]
    assert_same_rows(
        result(shipment_items=items),
        [("WH0", -1, 1, 0.25), ("WH0", 0, 2, 0.75), ("WH0", 1, 1, 1.0)],
    )


def test_option_breakdown_weekly(result):
    options = [
        option("a", "G"),
        option("a", "G"),
        option("b", "G"),
        option("c", "G"),
        option("d", None),
    ]
    items = [
        item(9, jan(7), "a"),
        *packages(jan(8), a=2, b=2, c=1, unknown=1),
        item(0, jan(14), "a"),
    ]
    items += [item(1, jan(22), "a"), item(None, jan(22), "d")]
    expected = [
        (jan(1), "G", "a", 1, 1, None),
        (jan(8), "G", "a", 2, 1, 1),
        (jan(8), "G", "b", 2, 1, None),
        (jan(8), "G", "c", 1, 3, None),
        (jan(22), "G", "a", 1, 1, None),
        (jan(22), None, "d", 0, 1, None),
    ]
    assert_same_rows(
        result(shipment_items=items, option_groups=options),
        [("WH0", *row) for row in expected],
    )


def test_units_per_package(result):
    items = [
        item(1, jan(8)),
        item(1, jan(8)),
        item(1, jan(9)),
        item(2, jan(9)),
        item(None, jan(9)),
    ]
    actual = result(
        shipment_items=[*items, item(1, jan(8), "odd")], option_groups=OPTIONS * 2
    )
    assert_same_rows(
        actual, [("WH0", "STANDARD", 4, 2, 2.0, 3), ("WH0", None, 1, 1, 1.0, 1)]
    )


def test_method_lookup(result):
    methods = [
        method("ground", "C1"),
        method("ground", "C1"),
        method("ground", None),
        method(None, "C2"),
    ]
    items = [
        item(1, jan(8)),
        item(2, jan(8), ship_method=None),
        *[item(3, jan(8), ship_method="ground ")] * 2,
    ]
    expected = [
        *((1, 1, "ground", 1, 1, True, carrier) for carrier in ("C1", "C1", None)),
        (2, 1, None, 1, 1, False, None),
        *[(3, 1, "ground ", 1, 1, False, None)] * 2,
    ]
    assert_same_rows(result(shipment_items=items, method_groups=methods), expected)


def test_dimension_key_audit(result):
    options = [
        option("std", "A"),
        option("std", None),
        option("eco", "A"),
        option("eco", "A", group_type="inbound"),
    ]
    methods = [method("air", "C1")] * 3 + [method(None, "C1")] * 2
    items = [item(1, jan(8)), item(1, jan(8)), item(1, jan(8), entity_id=2)]
    actual = result(option_groups=options, method_groups=methods, shipment_items=items)
    assert_same_rows(
        actual, [("option", "std", 1, 1, 2, 2, 2), ("method", "air", 1, 1, 3, 1, 0)]
    )


def test_unmapped_option_audit(result):
    options = [
        *OPTIONS,
        option("in", "STANDARD", group_type="inbound"),
        option("eco", None),
    ]
    items = [item(1, jan(8), name) for name in ("std", "STD", "in", "eco")] + [
        item(1, jan(9), "eco")
    ]
    items += [item(None, None, None), item(1, jan(8), entity_id=2)]
    expected = [
        (None, 1, 1, "null_key", 1, 0, None, None),
        ("STD", 1, 1, "unknown_option", 1, 1, jan(8), jan(8)),
        ("std", 1, 2, "other_scope", 1, 1, jan(8), jan(8)),
        ("in", 1, 1, "no_outbound", 1, 1, jan(8), jan(8)),
        ("eco", 1, 1, "unlisted_group", 2, 1, jan(8), jan(9)),
    ]
    assert_same_rows(result(option_groups=options, shipment_items=items), expected)


def test_input_profile(result):
    flows = [" a", "a", "A ", "😀😀😀", None]
    values = [NAN, NAN, 0.0, -0.0, None]
    rows = [
        make_forecast_row(jan(19), value, flow=flow)
        for flow, value in zip(flows, values)
    ]
    profile = {
        row[:2]: row[2:]
        for row in result(
            forecast=rows, shipment_items=[], method_groups=[], routed_volume=[]
        )
    }
    assert len(profile) == 8 + 9 + 4 + 5 + 6
    assert profile["forecast", "flow"] == (5, 1, 4, 2, 3)
    assert profile["forecast", "metric_value"] == (5, 1, 2, None, None)
    assert profile["routed_volume", "carrier"] == (0, 0, 0, 0, None)


def test_planning_calendar(result):
    sunday_run = logged_run(
        1, "a", run_date=date(2023, 12, 31), start_date=jan(5), horizon_days=1
    )
    expected = [
        (
            1,
            0,
            date(2023, 12, 31),
            "31",
            "12",
            "2023",
            date(2023, 12, 24),
            "Sunday",
            "date_2024_01_05",
        ),
        (1, 1, jan(1), "01", "01", "2024", date(2023, 12, 18), "Monday", None),
        (2, 0, jan(19), "19", "01", "2024", jan(12), "Friday", None),
    ]
    run_log = [
        sunday_run,
        logged_run(2, "a", horizon_days=0),
        logged_run(3, "b", horizon_days=-1),
    ]
    assert_same_rows(result(plan_runs=run_log), expected)


def test_run_demand_losses(result):
    rows = [
        make_forecast_vintage(18, 5.0, 19),
        make_forecast_vintage(18, 2.5, 20),
        make_forecast_vintage(17, NAN, 19),
        make_forecast_vintage(20, 9.0, 21),
    ] * 2
    run_log = [
        logged_run(1, "a"),
        logged_run(2, "idle", org="O2"),
        logged_run(3, "refused", horizon_days=-1),
    ]
    actual = result(
        plan_runs=run_log, forecast=rows, shipment_items=packages(jan(12), std=1, odd=1)
    )
    assert_same_rows(
        actual, [("a", 3, 1, 7, 2, 4, 2, -1), ("idle", 0, 0, 0, 0, 0, 0, 0)]
    )


def test_run_report_coverage(result):
    run_log = [
        logged_run(1, "a"),
        logged_run(2, "a", horizon_days=1),
        *map(logged_run, (3, 4, 5), "bcd"),
    ]
    counts_by_cutoff = {"2024-01-19 23:59": 1, "2024-01-20 00:00": 2, None: 4}
    volume = [
        routed(cutoff, count, run_title=title)
        for cutoff, count in counts_by_cutoff.items()
        for title in ("a", "d", "e")
    ]
    volume += [
        routed(None, 9, run_title=title, scenario_id="baseline")
        for title in ("a", "c", None)
    ]
    expected = [
        ("a", 2, "complete", 1, 2, 4),
        ("b", 1, "not_routed", 0, 0, 0),
        ("c", 1, "no_scenario", 0, 0, 0),
        ("d", 1, "no_baseline", 3, 0, 4),
        ("e", 0, "unlogged", 0, 3, 4),
    ]
    assert_same_rows(result(plan_runs=run_log, routed_volume=volume), expected)


def test_routed_vs_planned(result):
    volume = [
        routed("2024-01-19 10:00", 7),
        routed("2024-01-20 00:00", 2),
        routed("2024-01-21 00:00", 5),
    ]
    actual = result(
        plan_runs=[logged_run(1, "run-a", horizon_days=1)],
        forecast=[make_forecast_row(jan(19), 8.0)],
        shipment_items=packages(jan(12), std=3, odd=1),
        routed_volume=[
            *volume,
            routed("2024-01-19 10:00", 9, scenario_id="baseline"),
            routed(None, 9),
        ],
    )
    assert_same_rows(
        actual, [("run-a", jan(19), 8, 7, -1), ("run-a", jan(20), 0, 2, 2)]
    )


def test_routing_shortfalls(result):
    forecast_by_warehouse = {
        "WH0": 8.0,
        "WH1 ": 4.0,
        "WH2": 4.0,
        "WH3": -4.0,
        None: 4.0,
    }
    routed_counts = [(2, "WH0 ", 5), (2, "WH0", 1), (2, "WH1", 4), (1, "WH2", 4)]
    actual = result(
        plan_runs=[logged_run(1, "a"), logged_run(2, "a")],
        forecast=[
            make_forecast_row(jan(19), value, warehouse_id=code)
            for code, value in forecast_by_warehouse.items()
        ],
        shipment_items=packages(jan(12), std=3, odd=1),
        routing_results=[
            routed(None, n, run_id=run_id, warehouse_id=code, demand_day=jan(19))
            for run_id, code, n in routed_counts
        ],
    )
    assert_same_rows(
        actual, [("a", "WH0", jan(19), 8, 2, 6, 2), ("a", "WH2", jan(19), 4, 1, 0, 4)]
    )


def test_warehouse_register_audit(result):
    warehouse_orgs = [
        dict(warehouse_id=code, org="O1", region="R1")
        for code in ("WH0", "WH0 ", "NEW", "QUIET")
    ]
    rows = [
        make_forecast_vintage(18, 1.0),
        make_forecast_vintage(18, 1.0, org="O2"),
        make_forecast_vintage(18, 1.0, warehouse_id="NEW"),
    ]
    rows.append(make_forecast_vintage(18, NAN, warehouse_id="QUIET"))
    items = [item(1, jan(8)), item(1, jan(9)), item(1, jan(8), warehouse_id="WILD")]
    expected = [
        ("WILD", None, "unplanned", jan(8)),
        ("WH0", "O2", "unregistered", jan(9)),
        ("QUIET", "O1", "not_forecast", None),
        ("NEW", "O1", "never_shipped", None),
    ]
    assert_same_rows(
        result(warehouse_orgs=warehouse_orgs, forecast=rows, shipment_items=items),
        expected,
    )


def test_carrier_run_changes(result):
    run_log = [
        logged_run(9, "old", run_date=jan(18)),
        logged_run(1, "unrouted"),
        logged_run(2, "new"),
    ]
    counts_by_run = {"old": {18: 1, 19: 5, 20: 3}, "new": {19: 5, 20: None, 21: 1}}
    volume = [
        routed(f"{jan(day)} 10:00", count, run_title=title, carrier=None)
        for title, daily_counts in counts_by_run.items()
        for day, count in daily_counts.items()
    ]
    assert result(plan_runs=run_log, routed_volume=volume) == [
        ("new", None, "S1", jan(20), "old", 3, 0)
    ]


def test_scenario_vs_baseline(result):
    counts_by_scenario = {
        "baseline": [(19, 2), (19, 2), (20, 0), (21, None)],
        "scenario": [(19, 6), (19, -1), (21, 3)],
    }
    volume = [
        routed(f"{jan(day)} 10:00", n, scenario_id=scenario)
        for scenario, rows in counts_by_scenario.items()
        for day, n in rows
    ]
    volume += [routed(None, 9), routed("2024-01-19 10:00", 9, scenario_id="Scenario")]
    expected = [
        (jan(19), 4, 5, 1, 0.25),
        (jan(20), 0, None, 0, None),
        (jan(21), None, 3, 3, None),
    ]
    assert_same_rows(
        result(routed_volume=volume), [("run-a", "C1", "S1", *row) for row in expected]
    )


def test_routed_vs_shipped(result):
    volume = [
        routed("2024-01-19 10:00", 5),
        routed("2024-01-21 23:59", 4, carrier=None),
        routed("2024-01-22 00:00", 9),
    ]
    items = [*packages(jan(19), "WH9", std=2) * 2, item(1, jan(21), ship_method="bike")]
    methods = [method("ground", "C1"), method("ground", "C2")]
    expected = [
        ("C1", jan(19), 5, 2, 3),
        ("C2", jan(19), 0, 2, -2),
        (None, jan(21), 4, 1, 3),
    ]
    assert_same_rows(
        result(routed_volume=volume, shipment_items=items, method_groups=methods),
        expected,
    )


def test_cutoff_timetable_history(result):
    cutoffs = {
        1: ["09:30", "08:00:59"],
        2: ["08:00", "09:30", "09:30"],
        3: [],
        4: ["08:00", "09:30"],
        5: ["10:00"],
    }
    cutoffs[6] = cutoffs[1]
    run_log = [
        logged_run(day, str(day), run_date=jan(day), horizon_days=1) for day in cutoffs
    ]
    volume = [
        routed(f"{jan(day + 1)} {time}", 1, run_title=str(day))
        for day in cutoffs
        for time in cutoffs[day]
    ]
    volume += [
        routed("2024-01-03 00:00", 1, run_title="1"),
        routed("2024-01-01 07:00", 1, run_title="1", sort_code=""),
    ]
    usual_cutoffs = ["08:00", "09:30"]
    expected = [
        (jan(1), jan(5), usual_cutoffs, 3),
        (jan(5), jan(6), ["10:00"], 1),
        (jan(6), None, usual_cutoffs, 1),
    ]
    assert_same_rows(
        result(plan_runs=run_log, routed_volume=volume),
        [("O1", "C1", "S1", *row) for row in expected],
    )


def test_mix_warehouse_choice_minimizes_allocation_error(spark):
    items = [
        *packages(jan(1), "A", std=3, eco=1),
        *packages(jan(1), "HUB", std=1, odd=1),
        *packages(jan(8), "A", std=1, eco=1),
        *packages(jan(8), "HUB", std=4),
    ]
    pairs = [
        ("A", "O1"),
        ("A ", "O1"),
        ("HUB", "O1"),
        ("IDLE", "O1"),
        ("HUB", "O2"),
        ("IDLE", "O3"),
    ]
    warehouse_orgs = [
        dict(warehouse_id=warehouse, org=org, region="R1") for warehouse, org in pairs
    ]
    expected = [
        ("O1", "A", 2, 0, 0.25, True),
        ("O1", "HUB", 2, 0, 0.5, False),
        ("O1", "IDLE", 2, 2, 1.0, False),
        ("O2", "HUB", 1, 0, 0.5, True),
        ("O3", "IDLE", 0, 0, None, False),
    ]
    choice_df = JOBS["mix_warehouse_choice"](
        spark, make_source(spark, shipment_items=items, warehouse_orgs=warehouse_orgs)
    )
    assert_same_rows(choice_df, expected)
