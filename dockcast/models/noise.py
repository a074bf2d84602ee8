"""Noise model for the irreducible variation in daily package counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from dockcast.functions.columns import ColumnOrName, as_column

_DAY_TO_DAY_VARIATION = 0.15


def count_stddev(expected: ColumnOrName) -> Column:
    """Return the standard deviation of a daily count: Poisson noise plus a term proportional to volume.

    The Poisson term dominates at low volumes. Dividing errors by the result puts large and small
    warehouses on the same scale. It is always at least one package.
    """
    expected = as_column(expected)
    return sqrt(1 + expected + F.pow(_DAY_TO_DAY_VARIATION * expected, 2))
