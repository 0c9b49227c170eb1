"""A baseline of hourly payment volume, against which missing or doubled deliveries stand out."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import STEPS_PER_DAY, STEPS_PER_WEEK
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.schemas import DOUBLE, INT, LONG, build_schema

_FORECAST_SCHEMA = build_schema(step=INT, actual_count=LONG, forecast=DOUBLE)
_DAYS_PER_WEEK = 7


def forecast_hourly_volume(
    payments: DataFrame, first_step: int, history_weeks: int = 8
) -> DataFrame:
    """Forecast and actual count for each hour of the week from ``first_step``.

    The cluster counts the payments per hour, which leaves 168 numbers a week to fit.
    """
    start = first_step - history_weeks * STEPS_PER_WEEK
    end = first_step + STEPS_PER_WEEK
    hourly = (
        payments.filter(F.col("step").between(start, end - 1)).groupBy("step").count()
    )
    counts = np.zeros(end - start, dtype=np.int64)
    for step, count in hourly.collect():
        counts[step - start] = count

    history, actual = np.split(counts, [first_step - start])
    forecast = _forecast_next_week(
        history.reshape(history_weeks, _DAYS_PER_WEEK, STEPS_PER_DAY)
    )
    rows = zip(
        range(first_step, end), actual.tolist(), forecast.ravel().tolist(), strict=True
    )
    return create_local_dataframe(payments.sparkSession, rows, _FORECAST_SCHEMA)


def _forecast_next_week(history: np.ndarray) -> np.ndarray:
    """Weekday level times linear growth times hour share, from counts by week, weekday and hour.

    Days far from their weekday's median are the very faults to be spotted, and are not learnt from.
    """
    days = history.sum(axis=2)
    usual = np.quantile(days, 0.5, axis=0, method="higher")
    is_normal = np.abs(days - usual) <= np.maximum(0.5 * usual, 3 * np.sqrt(usual))
    level = days.mean(axis=0, where=is_normal)
    by_hour = history[is_normal].sum(axis=0)

    is_informative = is_normal & (level > 0)
    weeks, weekdays = np.nonzero(is_informative)
    growth = 1.0
    if len(set(weeks)) > 1:
        trend = np.polyfit(weeks, days[is_informative] / level[weekdays], deg=1)
        growth = max(np.polyval(trend, len(history)), 0.0)
    return np.outer(level * growth, by_hour / max(by_hour.sum(), 1))
