"""Ratio and rounding helpers that use integer arithmetic so that ties round consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or two intervals, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive divisor, rounding half away from zero."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(dividend * 2 + rounding_offset, divisor * 2)


def ratio_to_tenths(dividend: Column, divisor: Column) -> Column:
    """Round the exact ratio of two integers to one decimal place; null if the divisor is zero."""
    return F.when(divisor > 0, divide_half_up(dividend * 10, divisor) / 10)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place; null for a zero total."""
    return ratio_to_tenths(part * 100, total)


def count_where(condition: Column | str) -> Column:
    """Count the rows where ``condition`` is true, treating null as false."""
    condition = F.col(condition) if isinstance(condition, str) else condition
    return F.count(F.when(condition, 1))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning zero if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
