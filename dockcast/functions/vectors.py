"""Vector arithmetic on short numeric arrays, such as one value per delivery-speed group."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, expr, lit, size, zip_with

from dockcast.functions.columns import ColumnOrName


def _repeat_like(scalar: Column, vector: ColumnOrName) -> Column:
    """Repeat a scalar to the vector's length. Inside a lambda, an expensive scalar would be recomputed per element."""
    return array_repeat(scalar, size(vector))


def total(vector: ColumnOrName) -> Column:
    """Return the sum of the elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise product."""
    return zip_with(left, right, lambda a, b: a * b)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise difference."""
    return zip_with(left, right, lambda a, b: a - b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product."""
    return total(elementwise_product(left, right))


def divided(vector: ColumnOrName, divisor: Column) -> Column:
    """Divide every element by a scalar."""
    return zip_with(vector, _repeat_like(divisor, vector), lambda a, b: a / b)


def normalize(vector: ColumnOrName) -> Column:
    """Scale the vector so that its elements sum to 1."""
    return divided(vector, total(vector))


def add_scaled(base: ColumnOrName, factor: Column, step: ColumnOrName) -> Column:
    """Return ``base + factor * step``."""
    return zip_with(
        base, elementwise_product(step, _repeat_like(factor, base)), lambda a, b: a + b
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance."""
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def sum_vectors(col_name: str, length: int, weight: str | None = None) -> Column:
    """Aggregate: sum the array column ``col_name`` element-wise, optionally weighted by the ``weight`` column."""
    weight_sql = f" * `{weight}`" if weight else ""
    return expr(
        f"array({', '.join(f'sum(`{col_name}`[{i}]{weight_sql})' for i in range(length))})"
    )
