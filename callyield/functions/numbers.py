"""Arithmetic helpers that preserve precision and handle empty groups safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, try_divide, zeroifnull

from callyield.schemas import TOTAL_AMOUNT


def total_amount(amount: Column | str) -> Column:
    """Sum monetary amounts as a decimal, so the total is order-independent. Returns 0 if empty."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_AMOUNT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division by a positive divisor, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))
