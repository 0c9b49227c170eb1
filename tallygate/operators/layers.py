"""Transformations between the bronze, silver and gold layers.

Every transformation is a projection: it preserves the row count, needs no shuffle, and passes
unrelated columns through unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import EPOCH, STEPS_PER_DAY, step_date
from tallygate.functions.measures import is_fraud
from tallygate.schemas import ACCOUNT_COLUMNS


def cast_step(payments: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Cast ``step`` to int. An invalid value fails the job, or becomes null if ``lenient``."""
    step = F.col("step")
    return payments.withColumn(
        "step", step.try_cast("int") if lenient else step.cast("int")
    )


def account_type_alias(payments: DataFrame) -> DataFrame:
    """Copy the payment ``type`` to ``accounttype``, the column name that reports use."""
    return payments.withColumn("accounttype", F.col("type"))


def step_to_date(
    payments: DataFrame, epoch: date = EPOCH, steps_per_day: int = STEPS_PER_DAY
) -> DataFrame:
    """Add the calendar ``date`` derived from ``step``."""
    return payments.withColumn("date", step_date(F.col("step"), epoch, steps_per_day))


def drop_identifiers(
    payments: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Drop the account identifier columns, if present, so that reports cannot expose them."""
    return payments.drop(*columns)


def fraud_flag(silver: DataFrame) -> DataFrame:
    """Add ``fraud_flag``: 1 for confirmed fraud, 0 for other labels, null without a label."""
    return silver.withColumn("fraud_flag", is_fraud().cast("int"))


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    return (
        bronze.transform(cast_step)
        .transform(account_type_alias)
        .transform(step_to_date)
        .transform(drop_identifiers)
    )


def bronze_to_gold(bronze: DataFrame) -> DataFrame:
    return fraud_flag(bronze_to_silver(bronze))
