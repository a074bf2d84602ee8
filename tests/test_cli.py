"""Tests for the command-line interface."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from dockcast import cli
from dockcast.plans import network
from dockcast.plans.catalog import DATABASE_JOBS, JOBS, STREAM_JOBS
from tests.builders import make_arrow_table, routed
from tests.support import assert_same_rows

RUN_ARGS = [
    "--run-date",
    "2024-01-19",
    "--title",
    "run-a",
    "--warehouse",
    "WH0",
    "--entity",
    "1",
]


def test_mix_table_option_replaces_shipment_items_input(spark, small, tmp_path):
    cli.main(
        [
            "option_mix_history",
            "--source",
            small,
            *RUN_ARGS,
            "--output-dir",
            str(tmp_path),
        ]
    )
    spark.read.parquet(f"{small}/forecast.parquet").write.parquet(
        f"{tmp_path}/no_items/forecast.parquet"
    )
    options = [
        "--mix-table",
        f"{tmp_path}/mix_history",
        "--save-to",
        f"{tmp_path}/plan",
    ]
    cli.main(
        ["demand_plan_own_mix", "--source", f"{tmp_path}/no_items", *RUN_ARGS, *options]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/plan"),
        network.demand_plan_own_mix(spark, small),
    )


def test_streaming_job_processes_only_new_files_on_each_run(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_id, packages in enumerate([5, 7]):
        batch = make_arrow_table(
            "routed_volume", [routed("2024-01-19 14:30", packages)]
        )
        pq.write_table(batch, f"{tmp_path}/inbox/{batch_id}.parquet")
        dir_args = ["--inbox", f"{tmp_path}/inbox", "--output-dir", f"{tmp_path}/out"]
        cli.main(
            [
                "stream_carrier_volume",
                *dir_args,
                "--state-partitions",
                "1",
                "--save-to",
                f"{tmp_path}/{batch_id}",
            ]
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/1").select("row_count", "packages"), [(2, 12)]
    )


def test_help_lists_every_job():
    assert set(JOBS | DATABASE_JOBS | STREAM_JOBS) <= set(
        cli.build_parser().format_help().split()
    )
