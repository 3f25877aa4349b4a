"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofweek,
    floor,
    hour,
    lit,
    struct,
    unix_date,
    when,
)

from idcohort.params import DAY_PATTERN, DateRange, Day

DAY_PARTS = 6


def date_literal(day: date | None) -> Column:
    """Create a date literal. Unlike ``lit``, it supports any year, e.g. 0001 for no lower bound."""
    return lit(day and day.isoformat()).cast("date")


def in_date_range(days: Day | DateRange, column: str = "dt") -> Column:
    """Build a predicate for a day or date range that supports partition and row group pruning."""
    date_range = DateRange.of(days)
    if date_range.start == date_range.end:
        return col(column) == date_literal(date_range.start)
    return col(column).between(
        date_literal(date_range.start), date_literal(date_range.end)
    )


def day_span(start_col: str, end_col: str) -> Column:
    """Aggregate the minimum ``start_col`` and maximum ``end_col`` into bounds for ``in_span``.

    The bounds are days since the epoch, because Spark supports a wider date range than Python.
    """
    return struct(unix_date(F.min(start_col)), unix_date(F.max(end_col)))


def in_span(span: Row, column: str = "dt") -> Column:
    """Check whether a date is within a ``day_span``. An empty table's span matches no dates."""
    return col(column).between(*[date_from_unix_date(lit(day)) for day in span])


def week_ending(column: str = "dt") -> Column:
    """Return the last day of the Sunday-to-Saturday week containing the date."""
    return date_add(column, 7 - dayofweek(column))


def parse_date_strict(column: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for invalid dates or other formats."""
    date_str = col(column)
    return when(date_str.rlike(rf"\A{DAY_PATTERN}\z"), date_str.try_cast("date"))


def day_part(column: str = "ts") -> Column:
    """Return a timestamp's zero-based bucket among ``DAY_PARTS`` equal time-of-day buckets."""
    return floor(hour(column) / (24 // DAY_PARTS))
