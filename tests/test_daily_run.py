"""Tests for the daily run, using small tables with hand-computed expected results."""

from dataclasses import replace
from pathlib import Path

import pytest

from dockcast import DEFAULT_RUN
from dockcast.operators import forecast, lookups, mix
from dockcast.plans.inputs import Inputs
from tests.builders import (
    OPTIONS,
    make_forecast_row,
    item,
    jan,
    option,
    routed,
    make_source,
)
from tests.support import assert_same_rows

FORECAST = [
    make_forecast_row(jan(18), 999.0),
    make_forecast_row(jan(19), 10.0),
    make_forecast_row(jan(19), 10.0),
    make_forecast_row(jan(19), 14.0, forecast_date=jan(17)),
    make_forecast_row(jan(19), 999.0, metric_name="units"),
    make_forecast_row(jan(20), 9.0, warehouse_id="WH1"),
    make_forecast_row(jan(21), 50.0),
    make_forecast_row(jan(22), 1.0),
    make_forecast_row(jan(23), 999.0),
]
ITEMS = [
    item(1, jan(12), package_id=23),
    item(12, jan(12), package_id=3),
    item(20, jan(12)),
    item(20, jan(12)),
    item(30, jan(12), "next", ship_method="bike"),
    item(40, jan(12), "same", warehouse_id="WH0 "),
    item(41, jan(12), "same", package_id=None),
    item(50, jan(12), warehouse_id="WH01"),
    item(51, jan(12), entity_id=2),
    item(52, jan(12), "unlisted"),
    item(53, jan(12), region_id=2),
    item(60, jan(13), "eco"),
    item(61, jan(13), "eco"),
    item(62, jan(13), "odd"),
    item(70, jan(8)),
    item(70, jan(8), "two"),
    item(80, jan(15), "eco"),
]
ROUTED = [
    routed("2024-01-19 14:30:00", 5),
    routed("2024-01-19 14:30:45", 2),
    routed("2024-01-21 14:30:00", 4),
    routed("2024-01-20 09:05:00", 0),
    routed("2024-01-22 18:00:00", 8, carrier="C2", sort_code="S2"),
    routed("2024-01-20 23:59:59", 3, carrier="C2", sort_code=None),
    routed("2024-01-19 14:30:00", 100, scenario_id="baseline"),
    routed("2024-01-19 14:30:00", 100, run_title="run-b"),
]
EXPECTED_SUMMARY = [("demand", 10, 33), ("staged_demand", 10, 33), ("report", 4, 14)]


@pytest.fixture(scope="module")
def source(spark):
    out_of_scope_options = [
        option("std", "ECONOMY", group_type="inbound"),
        option("std", "ECONOMY", entity_id=2),
    ]
    return make_source(
        spark,
        forecast=FORECAST,
        shipment_items=ITEMS,
        routed_volume=ROUTED,
        option_groups=OPTIONS + out_of_scope_options,
        method_groups=[dict(ship_method="ground", region_id=1, entity_id=1)] * 2,
    )


def test_method_join_fan_out_does_not_change_daily_mix(spark, source):
    grouped_df = Inputs(spark, source, DEFAULT_RUN).grouped()
    joined_df = lookups.join_methods(grouped_df, source["method_groups"])
    assert joined_df.count() > grouped_df.count()
    assert_same_rows(
        mix.compute_daily_mix(joined_df), mix.compute_daily_mix(grouped_df)
    )


def test_negative_horizon_raises(source):
    with pytest.raises(ValueError, match="negative"):
        replace(DEFAULT_RUN, horizon_days=-1)
    with pytest.raises(ValueError, match="negative"):
        forecast.forecast_slice(
            source["forecast"], run_date=jan(19), horizon_days=-1, metric="shipments"
        )


def read_data_lines(output_dir: Path) -> list[str]:
    """Return the sorted non-header lines of all data files a downstream consumer would find under ``output_dir``."""
    patterns = ("demand.txt", "report.csv", "part-*.csv")
    files = [
        path
        for pattern in patterns
        for path in output_dir.rglob(pattern)
        if path.is_file()
    ]
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def read_run_parameters(output_dir: Path) -> dict[str, str]:
    return dict(
        line.split("\t")
        for line in (output_dir / "parameters.txt").read_text().splitlines()
    )
