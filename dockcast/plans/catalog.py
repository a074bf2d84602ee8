"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dockcast.plans import (
    audits,
    carriers,
    daily,
    extracts,
    forecasts,
    learning,
    loads,
    mixes,
    network,
    runs,
    shipments,
    steps,
    streams,
)

Job = Callable[..., DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


_BATCH_JOBS = _collect_public_functions(
    daily,
    runs,
    network,
    mixes,
    shipments,
    forecasts,
    carriers,
    loads,
    extracts,
    audits,
    learning,
    steps,
)

DATABASE_JOBS = {
    name: job
    for name, job in _BATCH_JOBS.items()
    if "connection" in inspect.signature(job).parameters
}
JOBS = {name: job for name, job in _BATCH_JOBS.items() if name not in DATABASE_JOBS}
STREAM_JOBS = _collect_public_functions(streams)
