"""Numeric column helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit, pmod

from tickloom.functions import ColumnOrName, as_column


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN. Supports Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def is_usable_price(price: ColumnOrName = "price_usd") -> Column:
    """Check whether a price is finite and positive, as ratios and logarithms require."""
    price = as_column(price)
    return (price > 0) & (price <= sys.float_info.max)


def clamp(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return least(greatest(value, low), high)
