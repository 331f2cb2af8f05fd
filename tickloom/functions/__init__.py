"""Column expressions composed from Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, to be selected as a column.

    Spark inlines a regular column's expression into every downstream filter on it, and may push
    that filter below a repartition. It does neither with a generator's output.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row however often it is referenced."""
    return get(transform(array(expr), func), 0)
