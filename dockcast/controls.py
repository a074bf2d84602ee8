"""Control totals: metrics collected during a write and reconciled against their expected values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dockcast.functions.columns import ColumnOrName, as_column

Totals = Mapping[str, int]


class ControlTotalError(RuntimeError):
    """Raised when output is not published because rows were lost, added or changed during processing."""


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(as_column(amount).cast("decimal(38)"))


def write_with_totals(
    df: DataFrame, write_fn: Callable[[DataFrame], None], **aggregates: Column
) -> Totals:
    """Call ``write_fn`` and return integer aggregates of the written rows, without an extra pass over the data.

    ``write_fn`` must not shuffle: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    write_fn(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return {name: int(value or 0) for name, value in observation.get.items()}


def check_totals(label: str, expected: Totals, actual: Totals) -> None:
    """Raise a single ``ControlTotalError`` listing every total that differs from its expected value."""
    errors = [
        f"{actual[name]} {name} instead of {total}"
        for name, total in expected.items()
        if actual[name] != total
    ]
    if errors:
        raise ControlTotalError(f"{label} has {', '.join(errors)}")
