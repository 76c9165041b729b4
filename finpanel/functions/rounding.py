"""Rounding helpers: half-even on doubles for KPIs, and exact half-up for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BILLION = 1_000_000_000


def round_to_four_places(value: str) -> Column:
    """Round a double to four places, half-even in floating point. Integer values are unchanged."""
    return expr(f"IF(({value}) = rint({value}), {value}, rint(({value}) * 1e4) / 1e4)")


def stored_kpi(value: str) -> Column:
    """Round like ``round_to_four_places`` and cast to ``decimal(8,4)``; null on overflow."""
    unscaled = f"try_cast(try_cast(rint(({value}) * 1e4) AS INT) AS DECIMAL(8, 0))"
    return expr(f"CAST({unscaled} * 0.0001 AS DECIMAL(8, 4))")


def widen_to_decimal_sql(amount: str) -> str:
    """Return SQL that casts a 64-bit amount to decimal so that summing it cannot overflow."""
    return f"CAST({amount} AS DECIMAL(22, 0))"


def to_billions(amount: str) -> Column:
    """Convert an integer amount to billions, rounded to two places, half away from zero."""
    return expr(f"double(round(CAST({amount} AS DECIMAL(33, 0)), -7) * 0.000000001)")


def to_percent(kpi: str) -> Column:
    """Convert a four-place decimal KPI to a percentage."""
    return expr(f"double({kpi} * 100)")


def round_to_two_places(kpi: str) -> Column:
    """Round a decimal KPI to two places, half away from zero."""
    return expr(f"double(round({kpi}, 2))")


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Divide exact numbers and round once to two places, half away from zero.

    Decimal division rounds its result, so a value just below the midpoint could be rounded up.
    Subtracting the remainder first truncates the quotient to three places and avoids this double
    rounding. Returns null for a zero divisor.
    """
    scaled = f"CAST({numerator} AS DECIMAL(34, 4)) * 1000"
    divisor = f"CAST({denominator} AS DECIMAL(34, 4))"
    thousandths = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return expr(f"double(round({thousandths} * 0.001, 2))")


def rounded_mean(kpi: str, times: int = 1) -> Column:
    """Compute the mean of a decimal KPI, multiplied by ``times`` and rounded once to two places."""
    return rounded_quotient(f"sum({kpi}) * {times}", f"count({kpi})")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles without rounding; null for a zero divisor."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def unrounded_mean(kpi: str) -> Column:
    """Compute the mean of a decimal KPI from its exact sum, so it is independent of row order."""
    return safe_ratio(f"sum({kpi})", f"count({kpi})")


def clip_to_range(value: str, low: float = -1.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]`` as a double, preserving nulls."""
    clipped = f"greatest(double({low}), least(double({high}), double({value})))"
    return expr(f"IF(({value}) IS NULL, NULL, {clipped})")
