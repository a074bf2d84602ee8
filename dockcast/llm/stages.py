"""Checkpointing for corpus pipelines, so that an interrupted run resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from dockcast.stores.versions import VersionedFolder


def fingerprint(spark: SparkSession, table_paths: Sequence[str]) -> str:
    """Return a string that changes when a table file is added, removed or rewritten. Only file metadata is read."""
    files = spark.read.load(list(table_paths), "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


class StageCheckpoints:
    """Checkpoints each stage under ``output_dir/NAME/version=N``, with a manifest of its row count and lineage.

    ``origin`` identifies the inputs of the first stage, for example by ``fingerprint``. A checkpoint is reused
    only if it was computed from the stage's current input, so recomputing a stage invalidates all downstream
    stages. Stage code and configuration are not tracked: use a new directory after changing them. Checkpoints
    are published atomically and never deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, output_dir: str, origin: str) -> None:
        self._spark = spark
        self._output_dir = output_dir.rstrip("/")
        self._origin = origin

    def advance(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the next stage's output from its checkpoint, calling ``compute`` only if it is missing or stale."""
        versions = VersionedFolder(self._spark, f"{self._output_dir}/{name}")
        if (
            not versions.exists()
            or versions.manifest(versions.latest())["made_from"] != self._origin
        ):
            manifest = {"id": uuid.uuid4().hex, "made_from": self._origin}
            with versions.publish(manifest) as version:
                compute().write.parquet(
                    versions.path(version), mode="append", compression="zstd"
                )
                manifest["rows"] = self._spark.read.parquet(
                    versions.path(version)
                ).count()
        version = versions.latest()
        self._origin = versions.manifest(version)["id"]
        return self._spark.read.parquet(versions.path(version))
