"""Integer division, which unlike ``/`` stays exact for any 64-bit value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide, rounding toward zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide, rounding toward negative infinity."""
    return truncating_div(
        dividend.cast("long") - F.pmod(dividend, F.lit(divisor)), divisor
    )
