"""Command-line interface: ``python -m dockcast.llm REPORT ...``, with options derived from each report's signature."""

import argparse
import inspect
from collections.abc import Sequence

from dockcast.llm import jobs
from dockcast.session import build_session

_REPORTS = (
    jobs.language_id,
    jobs.quality_grades,
    jobs.exact_dedup,
    jobs.near_dedup,
    jobs.suffix_dedup,
    jobs.benchmark_contamination,
    jobs.token_counts,
    jobs.license_scan,
    jobs.secret_scan,
    jobs.source_mix,
    jobs.benchmark_search,
    jobs.balanced_shards,
    jobs.manifest_check,
)

# argparse settings for each keyword-only report parameter.
_OPTIONS = {
    "model_dir": {
        "help": "folder whose model is used; without one there, a model is fitted and saved"
    },
    "output_dir": {
        "help": "folder for what the report keeps: its digest index, shards or manifest"
    },
    "tokenizer_file": {
        "help": "byte-level BPE tokenizer (default: byte_bpe_50k.json in TOKENIZER_DIR)"
    },
    "context_length": {
        "type": int,
        "help": "most tokens that fit the context (default: 512)",
    },
    "top": {"type": int, "help": "documents to return per item (default: 50)"},
    "shards": {"type": int, "help": "number of shards (default: 8)"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report, using the report's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="python -m dockcast.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        docstring = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder that holds NAME.parquet for each input table",
        )
        for name, default in (report.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **_OPTIONS[name]
            )
        subparser.add_argument(
            "--save-to",
            help="new folder for the report as Parquet (default: print the first rows)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Generate one report, then save or print it."""
    options = vars(build_parser().parse_args(argv))
    report, source, save_to = (
        options.pop(name) for name in ("report", "source", "save_to")
    )
    report_df = report(build_session(), source, **options)
    if save_to:
        report_df.write.parquet(save_to)
    else:
        report_df.show(truncate=False)
