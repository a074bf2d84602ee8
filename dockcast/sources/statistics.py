"""Measured table sizes, kept in the shared folder for as long as the table's files stay the same."""

import hashlib
import json
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame

from dockcast.files import FileSystem
from dockcast.operators.joins import Size, measure_size
from dockcast.session import get_shared_dir

# A table of more files is no dimension, and asking after each would take longer than a job.
_MAX_FILES = 200


def _fingerprint_table(table: DataFrame, paths: list[str]) -> str:
    """A digest that changes when a file is added, removed or rewritten, or when other columns are read."""
    files = FileSystem(table.sparkSession, paths[0])
    stamps = [(path, *files.stamp(path)) for path in sorted(paths)]
    return hashlib.sha256(json.dumps([table.dtypes, stamps]).encode()).hexdigest()


def get_table_size(table: DataFrame) -> Size | None:
    """The size of a table that is read whole from its files. Only files never seen before start a job."""
    paths = table.inputFiles()
    if not 0 < len(paths) <= _MAX_FILES:
        return None
    record = f"{get_shared_dir(table.sparkSession).rstrip('/')}/dockcast-sizes/{_fingerprint_table(table, paths)}.json"
    files = FileSystem(table.sparkSession, record)
    if files.exists(record):
        return Size(**json.loads(files.read_text(record)))
    size = measure_size(table)
    draft = f"{record}.{uuid.uuid4().hex}"
    files.write_text(draft, json.dumps(size._asdict()))
    # Another job may have just recorded the same figures.
    with suppress(OSError):
        files.move(draft, record)
    return size
