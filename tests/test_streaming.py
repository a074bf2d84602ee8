"""Tests that streaming jobs match their batch equivalents regardless of batching, arrival order and restarts."""

import random
import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockcast import DEFAULT_RUN
from dockcast.operators.shipments import with_keys
from dockcast.plans import loads_sql, mixes_sql
from dockcast.sources.tables import read_table, read_table_stream
from dockcast.stores.keyed import KeyedTable
from dockcast.stores.packages import SeenPackages
from dockcast.streaming.forecast import DemandPlanStream, ForecastFeedStream
from dockcast.streaming.job import await_termination
from dockcast.streaming.routing import CarrierVolumeStream
from dockcast.streaming.shipments import ForecastOverrunStream, OptionMixStream
from tests.builders import (
    OPTIONS,
    make_arrow_table,
    make_forecast_row,
    make_df,
    item,
    jan,
    packages,
    routed,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


class Inbox:
    """A streaming source directory in which each file is read as one micro-batch."""

    def __init__(self, spark, tmp_path, table: str) -> None:
        self.table = table
        self.folder = tmp_path / "inbox"
        self.deliveries = 0
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            self.deliveries += 1
            pq.write_table(
                make_arrow_table(self.table, rows),
                self.folder / f"{self.deliveries}.parquet",
            )

    def replay_with_a_restart(self, source: str, start_job) -> list[dict]:
        rows = pq.read_table(f"{source}/{self.table}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        for batches in ([rows[0::3]], [rows[1::3], rows[2::3]]):
            self.deliver(*batches)
            await_termination(start_job(self.stream))
        return rows


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_cls: job_cls(spark, f"{tmp_path}/job", state_partitions=2)


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a runner that fails a job after it writes a micro-batch but before the checkpoint commit."""
    original_replace = KeyedTable.replace

    def write_then_fail(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        raise InterruptedError

    def run_until_failure(start_job) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "replace", write_then_fail)
            await_termination(start_job())

    return run_until_failure


@pytest.mark.usefixtures("no_broadcasts")
def test_streaming_mix_matches_batch_mix_history(spark, awkward, tmp_path, new_job):
    job = new_job(OptionMixStream)
    options_df = read_table(spark, awkward, "option_groups")
    inbox = Inbox(spark, tmp_path, "shipment_items")
    inbox.replay_with_a_restart(
        awkward, lambda items_df: job.start(items_df, options_df, DEFAULT_RUN)
    )
    assert_matches_sql(job.mix(), awkward, mixes_sql.OPTION_MIX_HISTORY)


def test_restart_with_incompatible_settings_raises(spark, awkward, tmp_path, new_job):
    job = new_job(OptionMixStream)
    items_df = Inbox(spark, tmp_path, "shipment_items").stream
    options_df = read_table(spark, awkward, "option_groups")
    for day in (19, 20):
        await_termination(
            job.start(items_df, options_df, replace(DEFAULT_RUN, run_date=jan(day)))
        )
    with pytest.raises(ValueError, match="another key_separator"):
        job.start(items_df, options_df, replace(DEFAULT_RUN, key_separator=":"))


def test_forecast_deduplication_normalizes_nans_and_signed_zeros(
    spark, tmp_path, new_job
):
    [noncanonical_nan] = struct.unpack(">d", bytes.fromhex("fff8000000000123"))
    job = new_job(DemandPlanStream)
    inbox = Inbox(spark, tmp_path, "forecast")
    for values in ([float("nan"), 0.0, None], [noncanonical_nan, -0.0, None]):
        inbox.deliver([make_forecast_row(jan(19), value) for value in values])
    mix_df = spark.createDataFrame(
        [(jan(12), "SAME", 1.0)], "ship_day date, option_group string, share double"
    )
    await_termination(job.start(inbox.stream, mix_df, DEFAULT_RUN))
    assert_same_rows(job.demand().select("nb_packages"), [(None,), (0,), (None,)])


def test_feed_keeps_latest_line_and_quarantines_invalid_lines_once(
    spark, awkward, tmp_path, new_job
):
    job = new_job(ForecastFeedStream)
    Inbox(spark, tmp_path, "forecast_feed").replay_with_a_restart(awkward, job.start)
    lines_by_key = defaultdict(list)
    invalid_lines = []
    for file_name, line_no, received_at, status, *fields in fetch_sql_rows(
        awkward, loads_sql.PARSED_FORECAST_LINES
    ):
        region, org, vintage, target_date, warehouse, flow, metric, value = fields
        if status == "ok":
            key = (region, org, warehouse.rstrip(" "), flow, metric, target_date)
            lines_by_key[key].append(
                (
                    (vintage, received_at, file_name, line_no),
                    (vintage, value, file_name),
                )
            )
        else:
            invalid_lines.append((file_name, line_no, status))
    assert_same_rows(
        job.newest(), [(*key, *max(lines)[1]) for key, lines in lines_by_key.items()]
    )
    assert_same_rows(
        job.quarantined().select("file_name", "line_no", "status"), invalid_lines
    )


@pytest.mark.usefixtures("daylight_saving")
def test_hourly_totals_include_all_late_arriving_rows(
    spark, awkward, tmp_path, new_job
):
    job = new_job(CarrierVolumeStream)
    rows = Inbox(spark, tmp_path, "routed_volume").replay_with_a_restart(
        awkward, job.start
    )
    hourly_counts = defaultdict(list)
    for row in rows:
        if row["cutoff_ts"]:
            hour = row["cutoff_ts"].replace(minute=0, second=0, microsecond=0)
            hourly_counts[
                row["run_title"], row["scenario_id"], row["carrier"], hour
            ].append(row["nb_packages"])
    expected = [
        (
            *key,
            len(counts),
            None if set(counts) == {None} else sum(filter(None, counts)),
        )
        for key, counts in hourly_counts.items()
    ]
    assert_same_rows(job.totals(), expected)
    assert_same_rows(
        job.undated(), [tuple(row.values()) for row in rows if not row["cutoff_ts"]]
    )


def test_replayed_batch_is_not_double_counted(
    spark, tmp_path, new_job, stop_after_next_write
):
    job = new_job(CarrierVolumeStream)
    inbox = Inbox(spark, tmp_path, "routed_volume")
    for inject_failure in (False, True):
        inbox.deliver([routed("2024-01-19 14:30", 5)])
        if inject_failure:
            stop_after_next_write(lambda: job.start(inbox.stream))
        await_termination(job.start(inbox.stream))
    assert collect_rows(job.totals().select("row_count", "packages")) == [(2, 10)]


def test_empty_input_yields_empty_outputs_and_preserves_session_conf(
    spark, tmp_path, new_job
):
    original_conf = spark.conf.getAll
    job = new_job(CarrierVolumeStream)
    await_termination(job.start(Inbox(spark, tmp_path, "routed_volume").stream))
    assert collect_rows(job.totals()) == collect_rows(job.undated()) == []
    assert spark.conf.getAll == original_conf


def test_alert_fires_once_in_batch_that_exceeds_threshold(
    spark, tmp_path, new_job, stop_after_next_write
):
    job = new_job(ForecastOverrunStream)
    inbox = Inbox(spark, tmp_path, "shipment_items")
    forecasts = [("WH0", jan(19), 5), ("WH1", jan(19), 0)]
    forecast_df = spark.createDataFrame(
        forecasts, "warehouse string, target_date date, forecast_packages long"
    )

    def start_job():
        return job.start(inbox.stream, forecast_df, DEFAULT_RUN)

    def run_and_collect_alerts(*batches):
        inbox.deliver(*batches)
        await_termination(start_job())
        return sorted(
            collect_rows(
                job.alerts().select("warehouse", "shipped_packages", "raised_in_batch")
            )
        )

    items_at_threshold = packages(jan(19), std=6)
    ignored_items = [
        *packages(jan(19), "unforecast", std=9),
        item(None, jan(19), warehouse_id="WH1"),
    ]
    assert run_and_collect_alerts(items_at_threshold * 2 + ignored_items) == []
    inbox.deliver([*items_at_threshold, item(70, jan(19), warehouse_id="WH0 ")])
    stop_after_next_write(start_job)
    assert run_and_collect_alerts() == [("WH0", 7, 1)]
    assert run_and_collect_alerts(
        [item(80, jan(19)), item(80, jan(19), warehouse_id="WH1")]
    ) == [("WH0", 8, 1), ("WH1", 1, 2)]


def test_state_store_adds_packages_without_tracking_total_rows(
    spark, tmp_path, new_job
):
    job = new_job(OptionMixStream)
    inbox = Inbox(spark, tmp_path, "shipment_items")
    inbox.deliver(packages(jan(19), std=50) * 2)
    [query] = job.start(
        inbox.stream, make_df(spark, "option_groups", OPTIONS), DEFAULT_RUN
    )
    await_termination([query])
    state_operators = query.lastProgress.stateOperators
    assert sorted(operator.numRowsUpdated for operator in state_operators) == [1, 50]
    assert all(operator.numRowsTotal <= 0 for operator in state_operators)
    assert collect_rows(job.mix().select("option_group", "sub_total")) == [
        ("STANDARD", 50)
    ]


def make_forecast_df(spark, package_count: int):
    schema = "warehouse string, target_date date, forecast_packages long"
    return spark.createDataFrame([("WH0", jan(19), package_count)], schema)


def test_alerts_track_packages_in_key_sets_instead_of_state_store(
    spark, tmp_path, new_job
):
    job = new_job(ForecastOverrunStream)
    inbox = Inbox(spark, tmp_path, "shipment_items")
    for batch in (
        packages(jan(19), std=50) * 2,
        [item(None, jan(19))],
        packages(jan(19), std=80),
    ):
        inbox.deliver(batch)
        [query] = job.start(inbox.stream, make_forecast_df(spark, 5), DEFAULT_RUN)
        await_termination([query])
        assert (
            sum(
                operator.numRowsUpdated
                for operator in query.lastProgress.stateOperators
            )
            == 0
        )
    seen_packages_df = SeenPackages(spark, f"{tmp_path}/job/packages").read()
    assert_same_rows(
        seen_packages_df.select("batch_id", "packages"), [(0, 50), (2, 30)]
    )
    assert collect_rows(job.alerts().select("shipped_packages", "raised_in_batch")) == [
        (80, 0)
    ]


def test_alert_restart_without_packages_table_raises(spark, tmp_path, new_job):
    forecast_df = make_forecast_df(spark, 5)
    items_df = Inbox(spark, tmp_path, "shipment_items").stream
    KeyedTable(spark, f"{tmp_path}/job/alerts", ["warehouse"]).create(
        forecast_df.schema
    )
    with pytest.raises(ValueError, match="not the packages behind them"):
        new_job(ForecastOverrunStream).start(items_df, forecast_df, DEFAULT_RUN)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skewed_day_has_exact_counts_and_bounded_key_sets(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    store, seen_keys = SeenPackages(spark, str(tmp_path), keys_per_set=20), set()
    colliding_items = [item(1, jan(18), package_id=23), item(12, jan(18), package_id=3)]
    batches = [
        [
            *packages(jan(19), std=15),
            *packages(jan(19), "WH1", std=3),
            colliding_items[0],
        ],
        [
            *packages(jan(19), std=300),
            *packages(jan(20), std=2) * 100,
            colliding_items[1],
        ],
        [
            item(7, jan(19)),
            item(299, jan(19)),
            item(300, jan(19)),
            *packages(jan(19), "WH1", std=4),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        batch_keys = {
            (
                row["warehouse_id"],
                row["ship_day"],
                f"{row['shipment_id']}{row['package_id']}",
            )
            for row in rows
        }
        updated_days = {key[:2] for key in batch_keys - seen_keys}
        seen_keys |= batch_keys
        counts = Counter(key[:2] for key in seen_keys)
        items_df = with_keys(make_df(spark, "shipment_items", rows))
        expected = [(*day, counts[day]) for day in updated_days]
        assert_same_rows(store.add(items_df, batch_id), expected)
    assert_same_rows(store.add(items_df, batch_id), expected)
    set_sizes = [len(keys) for [keys] in collect_rows(store.read().select("keys"))]
    assert sum(set_sizes) == len(seen_keys) and max(set_sizes) <= 40
