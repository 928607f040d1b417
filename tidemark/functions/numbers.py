"""Integer division. Spark's ``/`` casts to ``double``, which loses precision on 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or two intervals, truncating toward zero."""
    return call_function("div", dividend, divisor)


def ceil_divide(count: Column, size: int) -> Column:
    """Divide ``count`` by ``size``, rounding up."""
    return int_divide(count + (size - 1), lit(size))
