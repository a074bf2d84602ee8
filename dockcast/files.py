"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def stamp(self, uri: str) -> tuple[int, int]:
        """Return a file's size and modification time, given its URI from ``DataFrame.inputFiles``."""
        status = self._system.getFileStatus(self._path(self._jvm.java.net.URI(uri)))
        return status.getLen(), status.getModificationTime()

    def usage(self, directory: str) -> tuple[int, int]:
        """Return a directory's file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")

    def discard(self, directory: str) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._path(directory), True)

    def discard_at_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(temp_dir))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails rather than overwriting an existing ``target``."""
        target_path = self._path(target)
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
