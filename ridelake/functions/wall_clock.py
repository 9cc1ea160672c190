"""Date and time arithmetic on timestamps without a time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400


def year_month(timestamp: str) -> Column:
    """Format a timestamp or date as a six-character YYYYMM string."""
    return expr(f"lpad(string(year({timestamp}) * 100 + month({timestamp})), 6, '0')")


def month_start(timestamp: str) -> Column:
    """Return the first day of a timestamp's month, a much cheaper grouping key than a string."""
    return expr(f"trunc(date({timestamp}), 'month')")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, treating every day as 86,400 seconds."""
    return expr(f"bigint(({end}) - ({start}))")
