"""Date utilities that are independent of the session time zone and locale."""

import calendar
from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    expr,
    lit,
    timestamp_add,
    trunc,
    when,
)


def resolve_as_of_date(as_of: date | None) -> date:
    """Return the given as-of date, defaulting to today's date in UTC."""
    return as_of or datetime.now(timezone.utc).date()


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def days_of_month(day: date) -> list[date]:
    """Return all dates in the month containing ``day``."""
    return [day.replace(day=offset + 1) for offset in range(month_end(day).day)]


def previous_quarter(day: date) -> tuple[date, date]:
    """Return the first and last day of the calendar quarter before the one containing ``day``."""
    current_start = date(day.year, day.month - (day.month - 1) % 3, 1)
    return months_before(current_start, 3), current_start - timedelta(days=1)


def try_parse_shard_date(text: Column) -> Column:
    """Parse exactly eight digits as a yyyyMMdd date, returning null for any other input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_shard_date(column: str) -> Column:
    """Parse a yyyyMMdd date, failing the job on malformed input regardless of ANSI mode.

    This runs on every row of every job, so it uses arithmetic, at a quarter of a date parser's cost.
    """
    number = f"try_cast({column} AS int)"
    is_eight_digits = f"{number} > 10000 AND lpad(string({number}), 8, '0') = {column}"
    date_expr = f"make_date(int({number} div 10000), int({number} div 100 % 100), {number} % 100)"
    error_expr = f"raise_error(concat_ws(' ', 'malformed session date', {column}))"
    return expr(f"coalesce(if({is_eight_digits}, {date_expr}, NULL), {error_expr})")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in ``days``, in a form that supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"`{column}` IN ({date_literals})") if days else lit(False)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the start of its month, a cheaper grouping key than the month label."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(day, "yyyy-MM")


def months_apart(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    years = F.year(end_date) - F.year(start_date)
    return (years * 12 + F.month(end_date) - F.month(start_date)).cast("long")


def millis_to_utc_timestamp(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MILLISECOND", epoch_millis, epoch)
