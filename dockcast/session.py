"""Spark session setup and helpers for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockcast.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, Spark's cluster-sized defaults make scheduling overhead dominate the runtime for small tables.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

# Target compressed input size per task and output file.
_TARGET_PARTITION_BYTES = 4 * 1024 * 1024


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("dockcast").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in (_LOCAL_DEFAULTS | shuffle_conf).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="dockcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or under a new shared directory if it is unset."""
    base_dir = (
        output_dir or f"{get_shared_dir(spark).rstrip('/')}/dockcast-{uuid.uuid4().hex}"
    )
    return f"{base_dir.rstrip('/')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    # Assign new expression IDs; otherwise joining the result back to its source can be an ambiguous self-join.
    return df.checkpoint().toDF(*df.columns)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use instead of ``materialize`` for wide or large results that need column pruning.

    Upstream shuffle files are cleaned up immediately, and the table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    FileSystem(spark, path).discard_at_exit(path)
    return spark.read.schema(df.schema).parquet(path)


def store_coalesced(df: DataFrame) -> DataFrame:
    """Like ``store``, but coalesce to a partition count based on input size or core count, whichever is larger.

    For a small result, writing one file per shuffle partition costs far more than the computation. Each task
    processes its partitions sequentially, so coalescing needs no extra memory.
    """
    spark = df.sparkSession
    input_files = df.inputFiles()
    if len(input_files) >= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return store(df)
    num_partitions = (
        sum(FileSystem(spark, uri).stamp(uri)[0] for uri in input_files)
        // _TARGET_PARTITION_BYTES
    )
    return store(
        df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
