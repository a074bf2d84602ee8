"""Arithmetic on package quantities. Undefined results become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, rint, when

from dockcast.functions.columns import ColumnOrName, as_column

# Upper bound on any realistic forecast. It also excludes NaN and infinity.
MAX_FORECAST = 1e12

_LONG_RANGE = 2.0**63


def is_valid_forecast(metric_value: ColumnOrName) -> Column:
    """Check that a forecast value is between 0 and ``MAX_FORECAST`` inclusive; null input returns null."""
    return as_column(metric_value).between(0.0, MAX_FORECAST)


def whole(amount: ColumnOrName) -> Column:
    """Round half to even and cast to long; return null if the value is not finite or would overflow."""
    amount = as_column(amount)
    return when(
        (amount >= -_LONG_RANGE) & (amount < _LONG_RANGE), rint(amount).cast("long")
    )


def allocate_packages(metric_value: ColumnOrName, share: ColumnOrName) -> Column:
    """Return a group's share of a forecast in whole packages. The share is computed first and never rounded."""
    return whole(as_column(metric_value) * as_column(share))


def packages_to_units(packages: ColumnOrName, factor: ColumnOrName) -> Column:
    """Convert an already rounded package count to whole units."""
    return whole(as_column(packages).cast("double") * as_column(factor))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(amount, lit(0))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Aggregate: sum the rows that match the condition; return null if none has a non-null value."""
    return F.sum(when(condition, as_column(amount)))


def deterministic_sum(amount: ColumnOrName, decimals: int = 12) -> Column:
    """Aggregate: sum doubles as decimals so that the result is bit-identical regardless of row order."""
    return F.sum(as_column(amount).cast(f"decimal(38,{decimals})")).cast("double")


def decay_weight(
    day: ColumnOrName, as_of_date: Column, half_life_days: Column | float
) -> Column:
    """Return an exponential decay weight that is 1 on ``as_of_date`` and halves every ``half_life_days`` of age."""
    return F.pow(lit(0.5), datediff(as_of_date, day) / half_life_days)
