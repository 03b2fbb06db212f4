"""Date functions. All are independent of the session time zone and, unless strict, never raise on invalid input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    minute,
    raise_error,
    second,
    timestamp_add,
    when,
)

from cupel.functions.measures import integer_divide
from cupel.functions.text import unpadded_length

# Birth dates before this date are treated as placeholders or typos.
EARLIEST_BIRTHDATE = date(1924, 1, 1)


def is_eight_digit_number(number: Column) -> Column:
    """Check whether a number is positive and has eight digits, like a ``yyyyMMdd`` date."""
    return number.between(10_000_000, 99_999_999)


def parse_int_date(number: Column, strict: bool = False) -> Column:
    """Parse a ``yyyyMMdd`` integer, returning null unless it has eight digits and is a valid date.

    With ``strict``, an eight-character value that is not a valid date, such as 20230230, fails the job.

    This runs three times per order line, so it uses date arithmetic instead of string parsing. An out-of-range day
    rolls over into another month and is detected because the day of month no longer matches.
    """
    digits = number.try_cast("int")
    year = integer_divide(digits, 10_000)
    month = integer_divide(digits, 100) % 100
    day = digits % 100
    month_offset = ((year - 2000) * 12 + month - 1).cast("int")
    candidate = date_add(add_months(expr("DATE '2000-01-01'"), month_offset), day - 1)
    parsed = when(
        is_eight_digit_number(digits)
        & month.between(1, 12)
        & (dayofmonth(candidate) == day),
        candidate,
    )
    if not strict:
        return parsed
    message = concat(lit("impossible date: "), number.cast("string"))
    return coalesce(parsed, when(unpadded_length(number) == 8, raise_error(message)))


def null_if_future(day: Column, today: date) -> Column:
    """Replace dates after ``today`` with null."""
    return when(day <= lit(today), day)


def to_month_index(day: Column) -> Column:
    """Convert a date to a sequential month index. Subtracting two indexes counts the month boundaries crossed."""
    return F.year(day) * 12 + F.month(day) - 1


def get_month_start_before(day: date, months: int) -> date:
    """Return the first day of the month ``months`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed between two ``timestamp_ntz`` values: 0.9 s to 1.1 s counts as one."""

    def second_of_day(timestamp: Column) -> Column:
        return (hour(timestamp) * 60 + minute(timestamp)) * 60 + second(timestamp)

    days = datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * (24 * 60 * 60) + second_of_day(end) - second_of_day(start)
