"""Measures shared by the fraud reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_fraud() -> Column:
    """Return true for confirmed fraud, false for any other label and null for a null label."""
    return F.col("isfraud") == 1


def payment_count() -> Column:
    return F.count("*").alias("payment_count")


def fraud_count() -> Column:
    return F.count_if(is_fraud()).alias("fraud_count")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def to_cents(amount_col: str) -> Column:
    """Round an amount to integer cents so that it can be compared exactly."""
    return F.rint(F.col(amount_col) * 100).cast("long")
