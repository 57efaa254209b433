"""Date expressions.

Documents store dates as ISO text in three zone styles
(``...T10:00:00.000+0000``, ``...Z``, ``...+0200``). Two readings exist:
the calendar day as written (first ten characters) and the UTC day of the
instant. Unreadable values give null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted timestamp layouts, tried in order.
TIMESTAMP_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSXX",
    "yyyy-MM-dd'T'HH:mm:ssXX",
)

#: Output layout of report dates.
REPORT_DATE_FORMAT = "dd/MM/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_as_written(col: Column | str) -> Column:
    """The calendar day of the first ten characters, or null."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def parse_timestamp(col: Column | str) -> Column:
    """The instant of an ISO timestamp with its written zone, or null."""
    c = _c(col)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in TIMESTAMP_PATTERNS])


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of an ISO timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(parse_timestamp(col)) / 86400).cast("int"))


def format_day(col: Column | str) -> Column:
    """A date rendered as day/month/year."""
    return F.date_format(_c(col), REPORT_DATE_FORMAT)


def check_period(start: str, end: str, max_days: int | None = 365) -> None:
    """Reject a reversed period, or one longer than ``max_days`` days."""
    import datetime as _dt

    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    if last < first:
        raise ValueError(f"period end {end} is before its start {start}")
    if max_days is not None and (last - first).days > max_days:
        raise ValueError(f"period {start} to {end} is longer than {max_days} days")
