"""Tests for archiving and compacting the stored shipment history."""

from dataclasses import replace
from pathlib import Path

import pytest

from dockcast import DEFAULT_RUN
from dockcast.controls import ControlTotalError
from dockcast.plans import loads
from dockcast.stores.history import ShipmentHistory
from dockcast.stores.versions import VersionedFolder
from tests.builders import at, make_df, item, jan, make_source
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_stage_metrics,
    unreadable,
)

INITIAL_ITEMS = [
    item(1, jan(day), loaded_at=at("2024-01-17 06:00")) for day in (2, 2, 9, 15, 16)
]
LATE = [item(2, jan(day), loaded_at=at("2024-01-25 06:00")) for day in (2, 15)]


def make_shipment_history(spark, base_dir: Path) -> ShipmentHistory:
    return ShipmentHistory(
        spark, f"{base_dir}/live_history", f"{base_dir}/archived_history"
    )


def list_live_file_days(base_dir: Path) -> list[str]:
    """Return the partition day of month for every data file in the live history, including unreferenced files."""
    return sorted(
        file.parent.name[-2:] for file in base_dir.glob("live_history/**/*.parquet")
    )


def test_retention_archives_old_partitions_with_late_rows_and_is_idempotent(
    spark, tmp_path
):
    def run_retention(items: list[dict], day: int):
        source = make_source(spark, shipment_items=items)
        run_config = replace(DEFAULT_RUN, run_date=jan(day))
        return loads.shipment_history_retention(
            spark, source, run_config, str(tmp_path)
        )

    run_retention([*INITIAL_ITEMS, item(None, jan(2))], 19)
    with unreadable(
        [
            *tmp_path.glob("live_history/*/*-16/*.parquet"),
            *tmp_path.glob("archived*/*/*/*.parquet"),
        ]
    ):
        run_retention(INITIAL_ITEMS + LATE, 26)
    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    expected = [
        ("archive", jan(19), "WH0", jan(2), 2, 1),
        ("archive", jan(26), "WH0", jan(2), 1, 1),
        ("archive", jan(26), "WH0", jan(9), 1, 1),
        ("live", None, "WH0", jan(15), 2, 2),
        ("live", None, "WH0", jan(16), 1, 1),
    ]
    assert_same_rows(run_retention(INITIAL_ITEMS + LATE, 26), expected)
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun
    assert [
        partition_dir[-2:]
        for partition_dir in make_shipment_history(spark, tmp_path).expired()
    ] == ["09", "15"]


def test_archived_and_compacted_files_from_same_job_are_deleted(spark, tmp_path):
    history = make_shipment_history(spark, tmp_path)
    for items in (INITIAL_ITEMS, LATE):
        history.load(make_df(spark, "shipment_items", items))
    history.maintain(jan(26), file_bytes=100)
    assert list_live_file_days(tmp_path) == ["15", "15", "16"]
    history.maintain(jan(26))
    assert list_live_file_days(tmp_path) == ["15", "16"] and history.expired() == []
    assert_same_rows(
        history.live().select("shipment_id", "ship_day"),
        [(1, jan(15)), (2, jan(15)), (1, jan(16))],
    )


def test_rows_stay_live_until_archive_write_is_verified(spark, tmp_path, monkeypatch):
    history = make_shipment_history(spark, tmp_path)
    original_write = ShipmentHistory._write
    items_df = make_df(spark, "shipment_items", INITIAL_ITEMS)
    history.load(items_df)
    with monkeypatch.context() as patch, pytest.raises(
        ControlTotalError, match="1 rows of 2024-01-02 instead of 2"
    ):
        patch.setattr(
            ShipmentHistory,
            "_write",
            lambda self, df, *args: original_write(self, df.distinct(), *args),
        )
        history.maintain(jan(19))
    assert_same_rows(history.live(), items_df)
    assert collect_rows(history.archive()) == []
    history.maintain(jan(19))
    assert_same_rows(
        history.live().union(history.archive().drop("archived_on")), items_df
    )


def test_loading_remainder_of_partially_ingested_batch_raises(spark, tmp_path):
    history = make_shipment_history(spark, tmp_path)
    history.load(make_df(spark, "shipment_items", INITIAL_ITEMS[:2]))
    with pytest.raises(ControlTotalError, match="more items were loaded"):
        history.load(make_df(spark, "shipment_items", INITIAL_ITEMS))


def test_latest_load_control_total_includes_all_partitions_and_duplicates(
    spark, tmp_path
):
    history = make_shipment_history(spark, tmp_path)
    earlier_items = [
        item(3, jan(day), loaded_at=at("2024-01-03")) for day in (1, 9, 17)
    ]
    stored_items = [
        *earlier_items,
        *INITIAL_ITEMS,
        item(None, jan(18), None, warehouse_id=None, loaded_at=None),
    ]
    for items in ([], stored_items, []):
        history.load(make_df(spark, "shipment_items", items))
    with pytest.raises(
        ControlTotalError, match="more items were loaded at 2024-01-17T06:00:00"
    ):
        history.load(
            make_df(spark, "shipment_items", stored_items + INITIAL_ITEMS[:1] + LATE)
        )
    assert_same_rows(history.live(), make_df(spark, "shipment_items", stored_items))
    history.load(make_df(spark, "shipment_items", stored_items + LATE))
    assert_same_rows(
        history.live(), make_df(spark, "shipment_items", stored_items + LATE)
    )


def test_load_and_maintain_read_each_row_once(spark, tmp_path):
    def count_rows_read(action) -> int:
        return sum(stage.rows_read for stage in collect_stage_metrics(spark, action))

    history = make_shipment_history(spark, tmp_path)
    path = f"{tmp_path}/items"
    days_by_load_time = {"2024-01-17 06:00": (2, 15), "2024-01-25 06:00": (9, 15)}
    bulk_items = [
        item(n, jan(day), loaded_at=at(load_time))
        for load_time, days in days_by_load_time.items()
        for day in days
        for n in range(250)
    ]
    make_df(spark, "shipment_items", [*bulk_items, item(1, jan(25))]).write.parquet(
        path
    )
    items_df = spark.read.parquet(path)
    history.load(items_df.filter("loaded_at < '2024-01-18'"))
    # Allow a margin because Spark also counts one input row per Parquet footer read.
    assert count_rows_read(lambda: history.load(items_df)) < len(bulk_items) + 20
    assert count_rows_read(lambda: history.maintain(jan(26))) < len(bulk_items) + 20
    assert (
        list_live_file_days(tmp_path) == ["15", "25"]
        and history.archive().count() == 500
    )


def test_compaction_derives_file_count_from_partition_size_in_manifest(spark, tmp_path):
    history = make_shipment_history(spark, tmp_path)
    versions = VersionedFolder(spark, f"{tmp_path}/live_history")
    for hour in range(3):
        items = [
            item(n, jan(day), loaded_at=at(f"2024-01-17 0{hour}:00"))
            for day in (15, 16)
            for n in range(20)
        ]
        history.load(make_df(spark, "shipment_items", items))
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
    manifest_stats = [
        part[2:5] for part in versions.manifest(versions.latest())["parts"]
    ]
    assert sorted(manifest_stats) == sorted([20, 1, size] for size in file_sizes)
    history.maintain(jan(26), file_bytes=5 * max(file_sizes) // 2)
    assert (
        list_live_file_days(tmp_path) == ["15", "15", "16", "16"]
        and history.live().count() == 120
    )
