"""Atomic publishing of outputs on any file system that Spark can write to.

This module never deletes files, so a mistyped path cannot cause data loss and every earlier output can be restored.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from dockcast.files import FileSystem

MANIFEST_FILE = "_manifest.json"
# Set to false where a directory rename is implemented as a copy, as on object stores.
FIXED_PATHS_KEY = "spark.dockcast.fixedPaths"

_VERSION_PREFIX = "version="


def get_version_dir(root: str, version: int) -> str:
    """Return the directory of a version, zero-padded so that lexicographic order matches write order."""
    return f"{root}/{_VERSION_PREFIX}{version:08d}"


class VersionedFolder:
    """A folder in which each write creates a new ``version=N`` directory that supersedes earlier ones.

    A version is committed only once its manifest exists, and the manifest is written last. A job that
    fails mid-write therefore leaves readers on the previous version.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def path(self, version: int) -> str:
        """Return the directory of the given version."""
        return get_version_dir(self.root, version)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._newest_published() is not None

    def latest(self) -> int:
        """Return the latest published version number."""
        version = self._newest_published()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def manifest(self, version: int) -> dict[str, Any]:
        """Read the manifest of the given version."""
        return json.loads(self._files.read_text(self._manifest_path(version)))

    @contextmanager
    def publish(self, manifest: Mapping[str, Any]) -> Iterator[int]:
        """Reserve and yield the next version number, then commit the version if the ``with`` block succeeds.

        The block may add entries to ``manifest`` before it is written.
        """
        version = next(self._started(), 0) + 1
        # This write fails if a concurrent writer has already reserved the same version.
        self._files.write_text(f"{self.path(version)}/_reserved", "")
        yield version
        pending_path = f"{self._manifest_path(version)}.pending"
        self._files.write_text(
            pending_path, json.dumps(manifest, indent=2, default=str)
        )
        self._files.move(pending_path, self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path(version)}/{MANIFEST_FILE}"

    def _started(self) -> Iterator[int]:
        """Return all version numbers, including unpublished ones, in descending order."""
        names = reversed(self._files.names(self.root))
        return (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _newest_published(self) -> int | None:
        return next(
            (
                version
                for version in self._started()
                if self._files.exists(self._manifest_path(version))
            ),
            None,
        )


class Publication(NamedTuple):
    """The path of a set of files for downstream systems, and the control totals recorded in its manifest."""

    path: str
    totals: dict[str, int]


def get_publication(spark: SparkSession, folder: str) -> Publication:
    """Return the latest publication that ``replacing`` committed to ``folder``, or raise if there is none."""
    fs = FileSystem(spark, folder)
    folder = folder.rstrip("/")
    if not fs.exists(f"{folder}/{MANIFEST_FILE}"):
        versions = VersionedFolder(spark, folder)
        folder = versions.path(versions.latest())
    return Publication(
        folder, json.loads(fs.read_text(f"{folder}/{MANIFEST_FILE}"))["totals"]
    )


def _unpublish_files(
    fs: FileSystem, folder: str, names: Sequence[str], backup_dir: str
) -> None:
    for name in (MANIFEST_FILE, *reversed(names)):
        if fs.exists(f"{folder}/{name}"):
            fs.make_folder(backup_dir)
            fs.move(f"{folder}/{name}", f"{backup_dir}/{name}")


@contextmanager
def replacing(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[Publication]:
    """Replace the published files. The ``with`` block writes to the yielded staging path and sets the control totals.

    ``_manifest.json`` is the commit marker: it is moved out first and moved in last, and the files are complete
    and consistent only while it is present. Replaced files are retained, and other files in the folder are untouched.

    By default, files are staged under ``folder.archive`` and renamed to the fixed paths ``folder/name``. With
    ``FIXED_PATHS_KEY`` set to false, no data is renamed. Files are written directly to ``folder/version=N``, the
    manifest alone commits the version, and readers use the highest committed version.
    """
    fs = FileSystem(spark, folder)
    folder = folder.rstrip("/")
    totals = {}
    use_fixed_paths = spark.conf.get(FIXED_PATHS_KEY, "true").lower() != "false"
    versions = VersionedFolder(
        spark, f"{folder}.archive" if use_fixed_paths else folder
    )
    manifest = {"names": names, "totals": totals}
    with versions.publish(manifest) as version:
        staging_dir, backup_dir = (
            f"{versions.path(version)}/{subdir}" for subdir in ("draft", "previous")
        )
        manifest["version"] = version
        yield Publication(
            staging_dir if use_fixed_paths else versions.path(version), totals
        )
        if use_fixed_paths:
            fs.write_text(
                f"{staging_dir}/{MANIFEST_FILE}", json.dumps(manifest, indent=2)
            )
            _unpublish_files(fs, folder, names, backup_dir)
            fs.make_folder(folder)
            for name in (*names, MANIFEST_FILE):
                fs.move(f"{staging_dir}/{name}", f"{folder}/{name}")
    if not use_fixed_paths:
        # Files previously published at the fixed paths would shadow every version.
        _unpublish_files(fs, folder, names, backup_dir)
