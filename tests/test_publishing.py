"""Test control totals, the manifest of complete files, and the outbox. All file corruption is simulated."""

import json
import shutil
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from dockcast.controls import ControlTotalError
from dockcast.files import FileSystem
from dockcast.operators.releases import build_report_records
from dockcast.operators.runs import get_latest_runs
from dockcast.plans import runs
from dockcast.session import session_settings
from dockcast.sources.schemas import DEMAND_FILE_SCHEMA
from dockcast.stores.keyed import KeyedTable
from dockcast.stores.outbox import Outbox
from tests.builders import (
    make_forecast_row,
    make_df,
    jan,
    logged_run,
    packages,
    routed,
    make_source,
)
from tests.support import assert_same_rows, collect_rows, collect_stage_metrics


def make_demand_plan_df(spark, *package_counts: int | None):
    rows = [("WH0", None, "19", "01", "2024", count, 1) for count in package_counts]
    return spark.createDataFrame(rows, DEMAND_FILE_SCHEMA)


def make_non_atomic_rename(move_slots: list[Path | None]):
    """Simulate an object store's file-by-file rename, failing once ``move_slots`` has no ``None`` entry left."""

    def move(_, source: str, target: str) -> None:
        for file in [
            path
            for path in (Path(source), *sorted(Path(source).glob("[!.]*")))
            if path.is_file()
        ]:
            move_slots[move_slots.index(None)] = file
            target_path = Path(target, file.relative_to(source))
            target_path.parent.mkdir(parents=True, exist_ok=True)
            file.rename(target_path)
        shutil.rmtree(source, ignore_errors=True)

    return move


def read_outbox_reports(outbox_dir: Path) -> dict[str, str]:
    return {
        file.name.split("-")[1]: file.read_bytes().decode()
        for file in outbox_dir.glob("*.csv")
    }


def test_newer_attempt_replaces_or_withdraws_only_its_own_report(spark, tmp_path):
    def run_release(packages_by_run: dict[int, int]):
        run_log = [
            logged_run(run_id, title, horizon_days=1)
            for run_id, title in enumerate("abcdbc")
        ]
        results = [
            routed(
                "2024-01-19 14:30",
                count,
                run_id=run_id,
                scenario_id=scenario_id,
                sort_code='S,"1',
            )
            for run_id, count in packages_by_run.items()
            for scenario_id in ("baseline", "scenario")
        ]
        inputs = dict(
            forecast=[make_forecast_row(jan(19), 100.0)],
            shipment_items=packages(jan(12), std=1),
        )
        source = make_source(
            spark, plan_runs=run_log, routing_results=results, **inputs
        )
        return runs.carrier_report_release(spark, source, output_dir=str(tmp_path))

    def make_csv(count: int) -> str:
        return f',carrier,sort_code,cpt_time,date_2024_01_19\n0,C1,"S,""1", 14:30,{count}\n'

    run_release({0: 105, 1: 100, 2: 100})
    assert read_outbox_reports(tmp_path / "outbox") == {
        "a": make_csv(105),
        "b": make_csv(100),
        "c": make_csv(100),
    }
    for _ in range(2):
        run_release({0: 105, 1: 100, 2: 100, 4: 95, 5: 94})
    assert read_outbox_reports(tmp_path / "outbox") == {
        "a": make_csv(105),
        "b": make_csv(95),
    }
    [archive_dir] = tmp_path.glob("outbox.archive/version=*[2-9]/previous")
    assert read_outbox_reports(archive_dir) == {"b": make_csv(100), "c": make_csv(100)}
    manifest_df = Outbox(spark, f"{tmp_path}/outbox").manifest()
    assert_same_rows(
        manifest_df.select("run_title", "run_id", "records", "packages"),
        [("a", 0, 1, 105), ("b", 4, 1, 95)],
    )
    unreleased_df = KeyedTable(
        spark, f"{tmp_path}/unreleased_runs", ["run_title"]
    ).read()
    assert_same_rows(
        unreleased_df.select("run_title", "status"), [("c", "held"), ("d", "waiting")]
    )


def make_attempts_and_records(spark, titles: dict[int, str]):
    attempts_df = get_latest_runs(
        make_df(spark, "plan_runs", [*map(logged_run, titles, titles.values())])
    )
    results = [routed("2024-01-20 09:00", run_id, run_id=run_id) for run_id in titles]
    return attempts_df, build_report_records(
        attempts_df, make_df(spark, "routing_results", results)
    )


def test_interrupted_release_is_completed_by_next_release(spark, tmp_path, monkeypatch):
    outbox = Outbox(spark, f"{tmp_path}/out box")
    original_move = FileSystem.move
    titles = ["../_a", "b" * 300]
    old_batch, new_batch = (
        make_attempts_and_records(spark, dict(enumerate(titles, start)))
        for start in (1, 3)
    )
    outbox.release(*old_batch)

    def fail_on_draft_move(fs: FileSystem, source: str, target: str) -> None:
        if "/draft/" in source:
            raise InterruptedError
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", fail_on_draft_move)
        outbox.release(*new_batch)
    assert collect_rows(outbox.read()) == []
    for batch in (new_batch, old_batch):
        outbox.release(*batch)
    records_df = outbox.read().filter("row_index = 0").drop("row_index")
    assert_same_rows(records_df, zip(titles, ["C1,S1, 09:00,,3,", "C1,S1, 09:00,,4,"]))
    assert len(list(tmp_path.glob("out box/*.csv"))) == 2


def test_report_with_control_total_mismatch_is_not_released(spark, tmp_path):
    outbox, (attempts_df, records_df) = Outbox(
        spark, f"{tmp_path}/outbox"
    ), make_attempts_and_records(spark, {1: "a"})
    with pytest.raises(ControlTotalError, match="the report of 'a'"):
        outbox.release(
            attempts_df, records_df.withColumn("packages", col("packages") + 1)
        )
    assert (
        read_outbox_reports(tmp_path / "outbox") == {}
        and collect_rows(outbox.manifest()) == []
    )


def test_small_reports_are_written_in_parallel(spark, tmp_path, monkeypatch):
    titles = {run_id: f"t{run_id}" for run_id in range(40)}
    original_move = FileSystem.move
    task_ids = set()

    def move_and_record_task(fs: FileSystem, source: str, target: str) -> None:
        if "/draft/" in source:
            task_ids.add(Path(source).name.split("-")[1])
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_and_record_task)
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    outbox.release(*make_attempts_and_records(spark, titles))
    assert len(task_ids) == spark.sparkContext.defaultParallelism
    records_df = outbox.read().filter("row_index = 0").drop("row_index")
    assert_same_rows(
        records_df,
        [(title, f"C1,S1, 09:00,,{run_id},") for run_id, title in titles.items()],
    )


def test_small_reports_share_tasks_and_are_scanned_once_per_read(spark, tmp_path):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    titles = {run_id: f"t{run_id}" for run_id in range(40)}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        release_stages = collect_stage_metrics(
            spark, lambda: outbox.release(*make_attempts_and_records(spark, titles))
        )
        read_stages = collect_stage_metrics(spark, lambda: outbox.read().collect())
    for stages in (release_stages, read_stages):
        [scan] = (stage for stage in stages if "Scan text" in stage.operators)
        assert scan.rows_read == 2 * len(titles) and scan.tasks <= len(titles) / 4


@pytest.mark.parametrize("older_manifest", [False, True])
def test_edge_case_records_round_trip_across_releases(spark, tmp_path, older_manifest):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    manifest_ddl = "run_title string, run_id long, file_name string, records long, packages long, checksum long"
    if older_manifest:
        manifest_table = KeyedTable(
            spark, f"{tmp_path}/outbox/_manifest", ["run_title"]
        )
        manifest_table.create(StructType.fromDDL(f"{manifest_ddl}, in_place boolean"))
    attempts_df = get_latest_runs(
        make_df(spark, "plan_runs", [logged_run(1, "a"), logged_run(2, "empty")])
    )
    # These sort codes are synthetic test data.
    results = [
        routed("2024-01-20 09:00", 1, run_id=1, sort_code=code)
        for code in (None, 'S\n\n"1', 'S\n\n"1')
    ]
    outbox.release(
        attempts_df,
        build_report_records(attempts_df, make_df(spark, "routing_results", results)),
    )
    outbox.release(*make_attempts_and_records(spark, {3: "b"}))
    header = (
        "carrier,sort_code,cpt_time,date_2024_01_19,date_2024_01_20,date_2024_01_21"
    )
    expected = [
        ("a", 0, "C1,, 09:00,,1,"),
        ("a", 1, 'C1,"S\n\n""1", 09:00,,2,'),
        ("b", 0, "C1,S1, 09:00,,3,"),
    ]
    assert_same_rows(
        outbox.read(),
        expected + [(title, None, header) for title in ("a", "b", "empty")],
    )
    assert outbox.manifest().columns == StructType.fromDDL(manifest_ddl).names


def test_report_with_unclosed_quote_is_not_released(spark, tmp_path):
    outbox, (attempts_df, records_df) = Outbox(
        spark, f"{tmp_path}/outbox"
    ), make_attempts_and_records(spark, {1: "a"})
    with pytest.raises(ControlTotalError, match="the report of 'a'"):
        # Inject an unclosed quote to simulate a malformed record.
        outbox.release(
            attempts_df,
            records_df.withColumn("record_text", concat(lit('"'), "record_text")),
        )
