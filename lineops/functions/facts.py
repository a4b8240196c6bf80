"""Per-row facts of the task log and exact rounding helpers.

Times of day are integer seconds since midnight. Minute differences count
minute boundaries crossed (``floor(b / 60) - floor(a / 60)``), so 08:00:59 to
08:01:00 is one minute; Spark's ``timestampdiff`` would count elapsed minutes
and give zero, so it is not used anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINAL_TASK = "T14"
FIRST_TASK = "T1"
SHIFT_MINUTES = 540


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def idiv(a: Column, b: Column) -> Column:
    """Integral division of two integer columns (truncates; callers keep both sides >= 0)."""
    return F.call_function("div", a, b)


def minute_index(seconds: str | Column) -> Column:
    """Minute of the day that a time in seconds falls in."""
    return F.floor(_c(seconds) / F.lit(60))


def duration_min(start: str | Column = "start_time", end: str | Column = "actual_end_time") -> Column:
    """Whole minutes from start to actual end, counting minute boundaries; NULL for an open task."""
    return (minute_index(end) - minute_index(start)).cast("int")


def time_point(seconds: str | Column, date: str | Column = "task_date") -> Column:
    """Seconds since 1970-01-01 of a date plus a time of day."""
    return F.unix_date(_c(date)).cast("long") * 86400 + _c(seconds).cast("long")


def rolled(end: str | Column = "actual_end_time", start: str | Column = "start_time") -> Column:
    """A time of day as seconds of the start's date: a day later if it lies more than 12 hours below the start.

    Night work ends after midnight, so 00:10 after a start at 23:50 is ten minutes past 24:00. An end that is only a
    little below its start is a recording error and stays as it is.
    """
    return _c(end) + F.when(_c(end) < _c(start) - 43200, 86400).otherwise(0)


def worked_min() -> Column:
    """Minutes from start to actual end over midnight; NULL for an open task or one that ends before it starts."""
    seconds = rolled() - F.col("start_time")
    return F.when(seconds >= 0, seconds / F.lit(60.0))


def variance_min(scheduled: str | Column = "scheduled_end_time", end: str | Column = "actual_end_time") -> Column:
    """Minutes from the scheduled to the actual end; positive is late, NULL for an open task."""
    return (minute_index(end) - minute_index(scheduled)).cast("int")


def duration_sec(start: str | Column = "start_time", end: str | Column = "actual_end_time") -> Column:
    """Seconds from start to actual end; NULL for an open task, negative values kept."""
    return (_c(end) - _c(start)).cast("int")


def is_on_time(end: str | Column = "actual_end_time", scheduled: str | Column = "scheduled_end_time") -> Column:
    """True when the task ended on or before its scheduled end; NULL for an open task."""
    return _c(end) <= _c(scheduled)


def is_late(end: str | Column = "actual_end_time", scheduled: str | Column = "scheduled_end_time") -> Column:
    """True when the task ended after its scheduled end; NULL for an open task."""
    return _c(end) > _c(scheduled)


def is_open(end: str | Column = "actual_end_time") -> Column:
    """True when the task has no recorded end."""
    return _c(end).isNull()


def status(end: str | Column = "actual_end_time", scheduled: str | Column = "scheduled_end_time") -> Column:
    """'open', 'on_time' or 'late'."""
    return (
        F.when(is_open(end), F.lit("open"))
        .when(is_on_time(end, scheduled), F.lit("on_time"))
        .otherwise(F.lit("late"))
    )


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def on_time_count() -> Column:
    return count_if(is_on_time())


def late_count() -> Column:
    return count_if(is_late())


def open_count() -> Column:
    return count_if(is_open())


def rounded_percent(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 decimals, exactly.

    ``num`` and ``den`` are non-negative integer counts. Rounding a double would
    turn 1.005 into 1.0 or 1.01 depending on its binary form; integer arithmetic
    does not. NULL when ``den`` is 0 or NULL.
    """
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    return F.when(d > 0, idiv(n * 20000 + d, d * 2) / F.lit(100.0))


def rounded_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half away from zero to 2 decimals, exactly, for integer ``num`` and ``den > 0``."""
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    q = idiv(F.abs(n) * 200 + d, d * 2)
    return F.when(d > 0, F.signum(n) * q / F.lit(100.0))


def unrounded_percent(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a double; NULL when ``den`` is 0."""
    return F.try_divide(_c(num) * F.lit(100.0), _c(den).cast("double"))


def round_half_up(x: str | Column, digits: int = 2) -> Column:
    """Half-away-from-zero rounding of a real value, applied once at output."""
    return F.round(_c(x), digits)


def week_start(d: str | Column = "task_date") -> Column:
    """Monday of the week holding the date."""
    return F.trunc(_c(d), "week")


def month_start(d: str | Column = "task_date") -> Column:
    return F.trunc(_c(d), "month")


def quarter_start(d: str | Column = "task_date") -> Column:
    return F.trunc(_c(d), "quarter")


def year_start(d: str | Column = "task_date") -> Column:
    return F.trunc(_c(d), "year")


GRAINS = ("day", "week", "month", "quarter")


def period_start(grain: str, d: str | Column = "task_date") -> Column:
    """First date of the period of the given grain (day, week starting Monday, month, quarter, year)."""
    if grain == "day":
        return _c(d)
    if grain in ("week", "month", "quarter", "year"):
        return F.trunc(_c(d), grain)
    raise ValueError(f"unknown grain {grain!r}")


def iso_weekday(d: str | Column = "task_date") -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_c(d)) + 1).cast("int")


def age_years(birthday: str | Column, as_of) -> Column:
    """Difference of calendar years between the birthday and ``as_of``."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(_c(birthday))).cast("int")
