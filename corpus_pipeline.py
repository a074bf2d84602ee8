"""From raw documents to a shuffled training mix: filter by quality, deduplicate, decontaminate, mix.

Every stage takes the session, the previous stage's output, and the directory of input tables.
All stages but the last return a subset of their input rows with every column preserved. Empty input
produces empty output, and no stage truncates long texts.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockcast.llm import jobs
from dockcast.llm.decontamination import drop_contaminated
from dockcast.llm.exact_duplicates import drop_exact_duplicates
from dockcast.llm.near_duplicates import drop_near_duplicates
from dockcast.llm.quality import drop_low_quality
from dockcast.llm.stages import StageCheckpoints, fingerprint
from dockcast.session import build_session, store

_INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than junk or toxic. If there are no labels, keep all of them.

    A long text is scored by its worst passage, and a 50% probability passes. Null and empty texts have no features,
    so they are classified by the model's thresholds alone. Duplicate rows all get the same prediction.
    """
    return drop_low_quality(
        docs, jobs.fit_quality_model(spark, docs, sf_dir), min_grade=jobs.CLEAN
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal.

    Long texts are compared by a digest of their full contents. If rows tie on both text and id, one is kept.
    """
    return drop_exact_duplicates(docs, jobs.digest_index(spark))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept.

    The similarity threshold is inclusive, and long texts are compared on all their shingles.
    Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain at least half of any benchmark item. Rows with no words are kept.

    The overlap may occur anywhere in a long text. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document chunk, with its shard and position.

    Long texts are split into blocks, and rows with no words produce no output. Null counts as a separate source,
    and duplicate rows count as separate documents.
    """
    return jobs.build_training_mix(docs).texts(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint every stage's result in ``output_dir``.

    A rerun skips completed stages as long as the input tables are unchanged.
    """
    input_fingerprint = fingerprint(
        spark, [f"{sf_dir}/{table}.parquet" for table in _INPUT_TABLES]
    )
    checkpoints = StageCheckpoints(spark, output_dir, input_fingerprint)
    docs = jobs.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoints.advance(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print the word counts of the largest sources in the mix."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="folder that holds NAME.parquet for each input table",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder for each stage's result; the mix is in mixing",
    )
    args = parser.parse_args(argv)
    mix_df = run_with_checkpoints(build_session(), args.source, args.output_dir)
    mix_df.groupBy("source").sum("n_words").toDF("source", "words").sort(
        "words", ascending=False
    ).show(truncate=False)


if __name__ == "__main__":
    main()
