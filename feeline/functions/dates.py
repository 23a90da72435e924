"""Date and timestamp expressions, all independent of the session time zone."""

import re
from datetime import UTC, date, datetime

# Sentinel end date for open-ended ranges. End dates are exclusive, so no rule covers it.
END_OF_TIME = "DATE'9999-12-31'"
# Exclusive end of a range that must cover every date, including END_OF_TIME.
AFTER_END_OF_TIME = f"date_add({END_OF_TIME}, 1)"
# The first day on which a rule no longer applies.
RULE_END = f"coalesce(ends_at, {END_OF_TIME})"

_ZONE_NAME = re.compile(r"[\w/+:-]+")


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a timestamp literal. A naive datetime is treated as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return f"TIMESTAMP'{tz_aware.isoformat()}'"


def month_start(day: str) -> str:
    """Truncate ``day`` to the first day of its month."""
    return f"trunc({day}, 'MM')"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def utc_date(timestamp: str) -> str:
    """Return the calendar date of ``timestamp`` in UTC."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def local_date(timestamp: str, zone: str) -> str:
    """Return the calendar date of ``timestamp`` in ``zone``, accounting for daylight saving."""
    if not _ZONE_NAME.fullmatch(zone):
        raise ValueError(f"not a time zone: {zone!r}")
    return utc_date(f"from_utc_timestamp({timestamp}, '{zone}')")


def days_to_anniversary(day: str, origin: str) -> str:
    """Count the days between ``day`` and the nearest anniversary of ``origin``, before or after.

    The origin itself is excluded, and 29 February maps to the 28th in non-leap years.
    """
    years = (
        f"greatest(year({day}) - year({origin}) + {offset}, 1)" for offset in (-1, 0, 1)
    )
    distances = (f"abs(datediff({day}, add_months({origin}, 12 * {n})))" for n in years)
    return f"least({', '.join(distances)})"
