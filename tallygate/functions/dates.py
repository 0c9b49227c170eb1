"""Step, date and timestamp conversions, all independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.integers import floor_div, truncating_div

# The feed measures time in steps: whole hours since midnight UTC on the epoch date.
EPOCH = date(2020, 1, 1)
STEPS_PER_DAY = 24
STEPS_PER_WEEK = 7 * STEPS_PER_DAY

SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3_600


def step_date(
    step: Column, epoch: date = EPOCH, steps_per_day: int = STEPS_PER_DAY
) -> Column:
    """Convert a step to a date. Days truncate toward zero, so steps -23 to 23 map to the epoch."""
    return F.date_add(F.lit(epoch), truncating_div(step, steps_per_day).cast("int"))


def step_to_week(step: Column) -> Column:
    """Convert a step to the number of whole weeks since the epoch."""
    return floor_div(step, STEPS_PER_WEEK)


def hours_after_midnight(day: Column, hours: Column) -> Column:
    """Return the timestamp ``hours`` after midnight UTC on ``day``."""
    midnight_seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(
        midnight_seconds + hours.cast("long") * _SECONDS_PER_HOUR
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor_div(F.unix_micros(timestamp), SECONDS_PER_DAY * _MICROS_PER_SECOND)
    return F.date_from_unix_date(days.cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), _MICROS_PER_SECOND)


def resolve_run_time(now: datetime | None) -> datetime:
    """Return the run timestamp for a job's rows: ``now`` in UTC, or the current time if None."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)
