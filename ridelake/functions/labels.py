"""Dimension labels used for grouping in reports and dashboards."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Published label values. Dashboards filter on these exact spellings, including "3th".
GENDERS = {1: "Male", 2: "Female"}
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ORDINAL_SUFFIXES = ("st", "nd")


@dataclass(frozen=True)
class OperatingYears:
    """``count`` consecutive 12-month periods, starting in ``start_month`` of ``first_year``."""

    first_year: int
    start_month: int
    count: int
    suffixes: tuple[str, ...] = ORDINAL_SUFFIXES

    def labels(self) -> list[str]:
        """The years' names in order, such as ``1st yr Jun 2013 - May 2014``."""
        first_month = MONTH_NAMES[self.start_month - 1]
        last_month = MONTH_NAMES[self.start_month - 2]
        labels = []
        for index in range(self.count):
            suffix = self.suffixes[index] if index < len(self.suffixes) else "th"
            year = self.first_year + index
            end_year = year if self.start_month == 1 else year + 1
            labels.append(
                f"{index + 1}{suffix} yr {first_month} {year} - {last_month} {end_year}"
            )
        return labels


# The system launched in June 2013, and the published reports cover its first seven years.
REPORTED_YEARS = OperatingYears(first_year=2013, start_month=6, count=7)


def gender_label(code: str) -> Column:
    """Map code 1 to ``Male``, code 2 to ``Female`` and anything else to null."""
    when_clauses = " ".join(
        f"WHEN {value} THEN '{label}'" for value, label in GENDERS.items()
    )
    return expr(f"CASE {code} {when_clauses} END")


def season_label(month: str) -> Column:
    """Return the meteorological season for a month number."""
    season_by_month = {
        number: name for name, numbers in SEASON_MONTHS.items() for number in numbers
    }
    return _label_at_index(
        [season_by_month[number] for number in sorted(season_by_month)], f"{month} - 1"
    )


def operating_year_start(
    timestamp: str, years: OperatingYears = REPORTED_YEARS
) -> Column:
    """Return the calendar year in which the operating year of a timestamp or date starts."""
    return expr(_operating_year_start_sql(timestamp, years))


def operating_year_label(
    timestamp: str, years: OperatingYears = REPORTED_YEARS
) -> Column:
    """Return the operating year label for a timestamp or date, or null if outside ``years``."""
    return _label_at_index(
        years.labels(),
        f"{_operating_year_start_sql(timestamp, years)} - {years.first_year}",
    )


def is_in_operating_years(
    timestamp: str, years: OperatingYears = REPORTED_YEARS
) -> Column:
    """Return true if a timestamp or date falls within the given operating years."""
    start_date = f"make_date({years.first_year}, {years.start_month}, 1)"
    return expr(
        f"{timestamp} >= {start_date} AND {timestamp} < add_months({start_date}, {12 * years.count})"
    )


def _operating_year_start_sql(timestamp: str, years: OperatingYears) -> str:
    return f"year({timestamp}) - int(month({timestamp}) < {years.start_month})"


def _label_at_index(labels: list[str], index: str) -> Column:
    quoted = ", ".join(f"'{label}'" for label in labels)
    return expr(f"get(array({quoted}), {index})")
