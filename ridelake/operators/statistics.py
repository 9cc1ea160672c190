"""Means, standard deviations and z-score bounds that are independent of partitioning.

Floating-point sums depend on summation order, so a value right at a z-score threshold could
fall on either side from run to run. The sums here are exact, and so are the resulting bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType, IntegralType

MOMENTS_DDL = "no_values bigint, total decimal(38,0), total_squares decimal(38,0)"

# Squaring a decimal with higher precision would cause rounding.
_MAX_DIGITS = 18


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics for integer or decimal columns in one pass, ignoring nulls.

    Returns one row per column with ``column_name``, ``no_values``, the exact ``total`` and
    ``total_squares``, and the ``mean`` and sample ``stddev``. Raises ``TypeError`` for types
    that cannot be summed exactly.
    """
    data_types = {name: df.schema[name].dataType for name in columns}
    scale = max(map(_decimal_scale, data_types.values()))

    def build_stats_expr(name: str) -> str:
        factor = (
            name if isinstance(data_types[name], DecimalType) else f"bigint({name})"
        )
        return f"""
        struct('{name}' AS column_name,
               count({name}) AS no_values,
               sum(CAST({name} AS decimal(38,{scale}))) AS total,
               sum(CAST({factor} * {name} AS decimal(38,{2 * scale}))) AS total_squares,
               avg(double({name})) AS mean,
               stddev_samp({name}) AS stddev)
        """

    stats_exprs = ", ".join(map(build_stats_expr, columns))
    return df.selectExpr(f"array({stats_exprs}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def _decimal_scale(kind: DataType) -> int:
    if isinstance(kind, IntegralType):
        return 0
    if isinstance(kind, DecimalType) and kind.precision <= _MAX_DIGITS:
        return kind.scale
    raise TypeError(
        f"Cast {kind.simpleString()} to a decimal of at most {_MAX_DIGITS} digits"
    )


@dataclass(frozen=True)
class Moments:
    """The exact count, sum and sum of squares of a numeric sample."""

    count: int
    total: Fraction | int
    total_squares: Fraction | int

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> list[Moments]:
        """Compute the moments of each given integer or decimal column."""
        stats_by_column = {
            row.column_name: row for row in column_stats(df, columns).collect()
        }
        return [cls.from_row(stats_by_column[name]) for name in columns]

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build moments from a row with the ``MOMENTS_DDL`` columns."""
        if not row.no_values:
            return cls(0, 0, 0)
        return cls(row.no_values, Fraction(row.total), Fraction(row.total_squares))

    @property
    def mean(self) -> float | None:
        """The mean, or ``None`` for an empty sample."""
        return float(self.total / self.count) if self.count else None

    @property
    def stddev(self) -> float | None:
        """The sample standard deviation, or ``None`` for fewer than two values."""
        return math.sqrt(self._variance) if self.count > 1 else None

    def without(self, value: int, count: int) -> Moments:
        """Return the moments after removing ``count`` occurrences of ``value``."""
        return Moments(
            self.count - count,
            self.total - count * value,
            self.total_squares - count * value**2,
        )

    def band(self, max_z: float) -> tuple[int, int] | None:
        """Return the smallest and largest integers whose absolute z-score is at most ``max_z``.

        Returns ``None`` if the standard deviation is zero or undefined, as z-scores are then
        undefined.
        """
        if not self.stddev:
            return None
        # Solve |x - mean| <= max_z * stddev in integers by scaling by the mean's denominator.
        numerator, denominator = Fraction(self.total, self.count).as_integer_ratio()
        margin = math.isqrt(
            math.floor((Fraction(str(max_z)) * denominator) ** 2 * self._variance)
        )
        return (
            -((margin - numerator) // denominator),
            (numerator + margin) // denominator,
        )

    def z_score(self, value_expr: str) -> Column:
        """Return the z-score of a SQL expression, or null if ``stddev`` is zero or undefined."""
        if not self.stddev:
            return expr("double(NULL)")
        return expr(f"({value_expr} - {self.mean!r}D) / {self.stddev!r}D")

    @property
    def _variance(self) -> Fraction:
        numerator = self.count * self.total_squares - self.total**2
        return Fraction(numerator, self.count * (self.count - 1))
