"""Parse numbers and timestamps from staged strings. Invalid values become null.

Every cast is guarded by a format check. Spark's casts are more lenient than the file format (they
accept tabs, time zone names and dates without a time), and a failed cast is far more expensive than
a failed check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Placeholder used in the source files for a missing station or coordinate.
NULL_TOKEN = "NULL"

MAX_DEGREES = 1000

_INTEGER = r"^ *[+-]?\d+ *\z"
_COMMON_COORDINATE_FORMAT = r"^-?\d\d?\.\d++\z"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
_TIME_OF_DAY = r" \d\d?:\d\d(?::\d\d(?:\.\d+)?)?\z"
_YEAR_FIRST_TIMESTAMP = rf"^(?!0000)\d\d\d\d-\d\d?-\d\d?{_TIME_OF_DAY}"
_MONTH_FIRST_TIMESTAMP = rf"^\d\d?/\d\d?/(?!0000)\d\d\d\d{_TIME_OF_DAY}"


def all_present(*columns: str) -> Column:
    """Return true if none of the columns is null or the string ``NULL``, otherwise false."""
    condition = " AND ".join(
        f"{column} IS NOT NULL AND {column} != '{NULL_TOKEN}'" for column in columns
    )
    return expr(condition)


def read_integer(text: str) -> Column:
    """Parse a 32-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    is_parseable = f"{_has_digits_at_ends(text)} OR {text} RLIKE r'{_INTEGER}'"
    return expr(f"if({is_parseable}, try_cast({text} AS int), NULL)")


def digits_or_null(text: str) -> Column:
    """Parse a digits-only 32-bit integer, such as a birth year or gender code."""
    return expr(f"if({_has_digits_at_ends(text)}, try_cast({text} AS int), NULL)")


def is_coordinate(text: str) -> Column:
    """Return true if the string is a decimal with absolute value below 1000, otherwise false."""
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_COMMON_COORDINATE_FORMAT}' THEN true
             WHEN {text} RLIKE r'{_DECIMAL}' THEN abs(try_cast({text} AS double)) < {MAX_DEGREES}
             ELSE false END
        """)


def parse_coordinate(text: str, decimal_type: str) -> Column:
    """Parse degrees directly from a string to ``decimal_type``, rounding half away from zero."""
    return when(is_coordinate(text), expr(f"try_cast({text} AS {decimal_type})"))


def parse_mixed_timestamp(text: str) -> Column:
    """Parse a wall-clock timestamp formatted as ``2019-07-15 09:07:22.9560`` or ``7/15/2019 9:07``.

    Seconds are optional and fractional seconds are truncated. No time zone conversion is applied.
    """
    reordered = rf"regexp_replace({text}, r'^(\d+)/(\d+)/(\d+)', '$3-$1-$2')"
    year_first = f"""
        CASE WHEN NOT contains({text}, '/') THEN if({text} RLIKE r'{_YEAR_FIRST_TIMESTAMP}', {text}, NULL)
             WHEN {text} RLIKE r'{_MONTH_FIRST_TIMESTAMP}' THEN {reordered}
        END
    """
    return expr(f"try_cast(substring_index({year_first}, '.', 1) AS timestamp_ntz)")


def _has_digits_at_ends(text: str) -> str:
    """Return a SQL predicate that checks whether the first and last characters are digits.

    This avoids a regex, since the integer cast already rejects non-digits in between.
    """
    return f"({text} >= '0' AND {text} < ':' AND contains('0123456789', substring({text}, -1)))"
