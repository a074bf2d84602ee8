"""Command-line interface: ``dockcast JOB ...``, with options derived from each job's signature."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from dockcast.plans.catalog import DATABASE_JOBS, JOBS, STREAM_JOBS
from dockcast.session import build_session
from dockcast.settings import RunSettings
from dockcast.sources.tables import override_tables
from dockcast.stores.mix import MixTable

_COMMANDS = JOBS | DATABASE_JOBS | STREAM_JOBS


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# argparse settings for each job parameter other than the session and the run settings.
_OPTIONS = {
    "source": {
        "required": True,
        "help": "folder that holds NAME.parquet for each input table",
    },
    "connection": {
        "required": True,
        "type": _read_json_file,
        "help": "JSON file of Spark's JDBC options, such as url",
    },
    "table_names": {
        "type": json.loads,
        "help": "JSON object of the database's names for the input tables",
    },
    "slices": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "connections that read each table (default: 4)",
    },
    "freeze": {
        "action": "store_true",
        "help": "have the database copy each input aside before it is fetched",
    },
    "query": {"required": True, "help": "the SELECT statement to fetch"},
    "slice_by": {
        "required": True,
        "nargs": "+",
        "help": "columns to cut slices by; later ones divide ties",
    },
    "scratch_schema": {
        "help": "schema in which the database may keep a copy meanwhile (default: the user's)"
    },
    "table": {
        "default": argparse.SUPPRESS,
        "help": "the database's table of items (default: shipment_items)",
    },
    "outbox_dir": {
        "help": "folder that planners take reports from (default: OUTPUT_DIR/outbox)"
    },
    "tolerance": {
        "type": float,
        "default": argparse.SUPPRESS,
        "help": "allowed share off the plan (default: 0.05)",
    },
    "archive_dir": {
        "help": "folder for the days that leave the live history (default: OUTPUT_DIR/archived_history)"
    },
    "file_bytes": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "size to merge files to (default: 128 MiB)",
    },
    "inbox": {
        "required": True,
        "help": "folder that the stream's Parquet files arrive in",
    },
    "output_dir": {
        "required": True,
        "help": "folder for the tables and files that the job keeps",
    },
    "handover_dir": {
        "help": "folder that the routing system reads (default: OUTPUT_DIR/handover)"
    },
    "single_file": {
        "action": "store_true",
        "help": "write each delimited output as one part",
    },
    "new_only": {
        "action": "store_true",
        "help": "plan only the attempts that OUTPUT_DIR has no record of",
    },
    "variants": {
        "type": json.loads,
        "help": "JSON object of the model settings to compare, each under a name",
    },
    "replays": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "earlier run dates to fit and score (default: 2)",
    },
    "state_partitions": {
        "type": int,
        "help": "tasks that share the stream's state; fixed by the first start",
    },
}


def _add_run_arguments(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group(
        "run settings", argument_default=argparse.SUPPRESS
    )
    group.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help='the run\'s "today"'
    )
    group.add_argument(
        "--title", required=True, help="the run's title in the routing system"
    )
    group.add_argument(
        "--warehouse", required=True, help="warehouse whose history gives the mix"
    )
    group.add_argument(
        "--entity",
        required=True,
        type=int,
        help="legal entity whose shipments count towards the mix",
    )
    group.add_argument(
        "--horizon-days", type=int, help="days to plan after the run date (default: 3)"
    )
    group.add_argument(
        "--start-date",
        type=date.fromisoformat,
        help="first report day (default: the run date)",
    )
    group.add_argument(
        "--metric", help="forecast metric that counts packages (default: shipments)"
    )
    group.add_argument(
        "--scenario", help="routing result to report (default: scenario)"
    )
    group.add_argument(
        "--baseline", help="routing result to compare with (default: baseline)"
    )
    group.add_argument(
        "--group-types",
        nargs="+",
        help="grouping schemes to plan by (default: outbound)",
    )
    group.add_argument(
        "--units-per-package",
        type=float,
        help="factor from packages to units (default: 1)",
    )
    group.add_argument(
        "--key-separator",
        help="text between the two ids of a package key (default: none)",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="dockcast", description="Shipment demand planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters:
            if parameter == "run":
                _add_run_arguments(subparser)
            elif parameter != "spark":
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
            if parameter == "source":
                subparser.add_argument(
                    "--mix-table",
                    help="table written by option_mix_history, to save recounting it",
                )
        subparser.add_argument(
            "--save-to",
            help="new folder for the returned rows as Parquet (default: print the first)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save or print its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = _COMMANDS[options.pop("job")]
    save_to = options.pop("save_to")
    if settings := {
        field.name: options.pop(field.name)
        for field in fields(RunSettings)
        if field.name in options
    }:
        try:
            options["run"] = RunSettings(**settings)
        except ValueError as error:
            parser.error(str(error))
    spark = build_session()
    if mix_table := options.pop("mix_table", None):
        options["source"] = override_tables(
            spark, options["source"], mix_history=MixTable(spark, mix_table).read()
        )
    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)
