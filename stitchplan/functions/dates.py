"""Date expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date


def month_start_before(moment: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``moment``."""
    year, month = divmod(12 * moment.year + moment.month - 1 - months, 12)
    return date(year, month + 1, 1)


def day(moment: str) -> str:
    """Cast a timestamp expression to a date."""
    return f"CAST({moment} AS date)"


def calendar_days_between(start: str, end: str) -> str:
    """Return SQL for the number of calendar days from start to end, ignoring the time of day."""
    return f"datediff({day(end)}, {day(start)})"


def week_start(moment: str) -> str:
    """Return SQL for the Sunday on or before ``moment``."""
    return f"date_sub({day(moment)}, dayofweek({day(moment)}) - 1)"


def year_week(moment: str) -> str:
    """Return SQL for a year-week label like ``2024-41``.

    Weeks start on Sunday; days before the year's first Sunday are in week 00.
    """
    week_expr = f"(dayofyear({day(moment)}) + 7 - dayofweek({day(moment)})) div 7"
    return f"concat(year({day(moment)}), '-', lpad({week_expr}, 2, '0'))"


def format_timestamp(moment: str) -> str:
    """Format a timestamp expression like ``2024-10-05 00:00:00``, without fractional seconds."""
    return f"substring_index(CAST({moment} AS string), '.', 1)"
