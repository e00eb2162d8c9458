"""Decimal arithmetic that is deterministic regardless of partitioning.

Floating-point sums are order-dependent, so a mean on a rounding tie could round differently between
runs. Values are therefore scaled to integer hundredths, or *units*, which sum exactly. The single
division that follows is correctly rounded, so ties remain detectable for totals of up to 2**52
units, at a fraction of the cost of ``DecimalType``. Larger totals are limited to double precision,
as are the results.

``to_units`` and ``exact_mean`` are for input table measures, which have one decimal place and are
below a million. The ``wide_`` functions accept any double and use its printed decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

# Stored measures have one decimal place; an interpolated median needs a second.
DECIMAL_PLACES = 2

# Holds all 17 significant digits of any double from ``_SMALL_VALUE_THRESHOLD`` up to 1e13.
_WIDE_DECIMAL_TYPE = "decimal(37,24)"
_SMALL_VALUE_THRESHOLD = 1e-7


def to_units(value: Column | str) -> Column:
    """Scale a stored measure to hundredths, cast to long so that sums stay exact."""
    return _to_hundredths(value).cast("long")


def mean_of_units(total: Column, count: Column) -> Column:
    """Compute the unrounded mean from a total in hundredths; null when ``count`` is zero."""
    return try_divide(total, count * 10**DECIMAL_PLACES)


def exact_sum(value: Column | str) -> Column:
    """Aggregate: return the exact decimal sum of a stored measure as a double."""
    return F.sum(to_units(value)) / 10**DECIMAL_PLACES


def exact_mean(value: Column | str) -> Column:
    """Aggregate: return the unrounded decimal mean of a stored measure as a double."""
    return mean_of_units(F.sum(to_units(value)), F.count(value))


def wide_sum(name: str) -> Column:
    """Aggregate: return the decimal sum of values of any magnitude and scale."""
    return _to_wide_units(name) / 10**DECIMAL_PLACES


def wide_unrounded_mean(name: str) -> Column:
    """Aggregate: return the unrounded decimal mean of values of any magnitude and scale."""
    return mean_of_units(_to_wide_units(name), F.count(name))


def wide_mean(name: str) -> Column:
    """Aggregate: return the decimal mean of arbitrary doubles, rounded half-even to two places."""
    int_sum, frac_sum, small_sum = _wide_partial_sums(name)
    approx_mean = try_divide(
        int_sum + frac_sum.cast("double") + small_sum, F.count(name)
    )
    # Rounding only depends on which side of the nearest tie the mean is, which needs no division.
    tie = rint(approx_mean - 0.5) + 0.5
    residual = (
        (int_sum - tie * F.count(name)).try_cast("decimal(15,1)") + frac_sum
    ).cast("double") + small_sum
    return round_half_even(
        coalesce(tie + signum(residual) / 4, approx_mean), DECIMAL_PLACES
    )


def wide_midpoint(a: Column, b: Column) -> Column:
    """Return the double nearest to the decimal midpoint of two numbers."""
    decimal_sum = when(
        greatest(F.abs(a), F.abs(b)) >= _SMALL_VALUE_THRESHOLD,
        a.try_cast(_WIDE_DECIMAL_TYPE) + b.try_cast(_WIDE_DECIMAL_TYPE),
    )
    return coalesce(decimal_sum.cast("double") / 2, a / 2 + b / 2)


def round_half_even(units: Column, places: int) -> Column:
    """Convert possibly fractional hundredths to a value, rounding ties to even."""
    rounded = rint(units / 10 ** (DECIMAL_PLACES - places))
    # Adding zero normalises -0.0 to 0.0.
    return rounded / 10**places + 0.0


def round_half_away(units: Column, places: int) -> Column:
    """Convert possibly fractional hundredths to a value, rounding ties away from zero."""
    return F.round(units / 10 ** (DECIMAL_PLACES - places)) / 10**places


def average_units(value: Column | str) -> Column:
    """Aggregate or window: return the mean, in hundredths, of two-decimal values of any size."""
    return avg(_to_hundredths(value))


def rounded_mean(value: Column | str, places: int = 1) -> Column:
    """Aggregate: return the mean of ``value`` for reporting, rounding ties away from zero."""
    return round_half_away(average_units(value), places)


def rounded_difference(
    value: Column | str, base: Column | str, places: int = 1
) -> Column:
    """Return ``value - base``, rounding ties away from zero."""
    return round_half_away(_to_hundredths(value) - _to_hundredths(base), places)


def percent_difference(
    value: Column | str, base: Column | str, places: int = 1
) -> Column:
    """Return ``value - base`` as a percentage of ``base``, or null if ``base`` is zero.

    Ties are rounded away from zero.
    """
    base_units = _to_hundredths(base)
    scaled_difference = (_to_hundredths(value) - base_units) * (
        100.0 * 10**DECIMAL_PLACES
    )
    return round_half_away(try_divide(scaled_difference, base_units), places)


def _to_hundredths(value: Column | str) -> Column:
    return rint((col(value) if isinstance(value, str) else value) * 10**DECIMAL_PLACES)


def _to_wide_units(name: str) -> Column:
    int_sum, frac_sum, small_sum = _wide_partial_sums(name)
    exact_total = (int_sum.try_cast("decimal(15,0)") + frac_sum).cast("double")
    return coalesce(exact_total, int_sum + frac_sum.cast("double")) + small_sum


def _wide_partial_sums(name: str) -> tuple[Column, Column, Column]:
    """Return three partial sums that add up to the total in hundredths.

    They cover the integer hundredths, the fractional remainders, and values too small for the
    decimal type. Typical values have no remainder and so avoid the cost of decimal arithmetic.
    """
    value = f"`{name}`"
    rounded = f"rint(`{name}` * 100) / 100"
    remainder = f"try_cast({value} AS {_WIDE_DECIMAL_TYPE}) - try_cast({rounded} AS {_WIDE_DECIMAL_TYPE})"
    frac_sum = expr(
        f"sum(CAST(try_cast({remainder} AS decimal(24,24)) * 100 AS decimal(26,22))) "
        f"FILTER (WHERE {value} != {rounded} AND abs({value}) >= {_SMALL_VALUE_THRESHOLD})"
    )
    small_sum = F.sum(when(F.abs(name) < _SMALL_VALUE_THRESHOLD, col(name) * 100))
    return F.sum(_to_hundredths(name)), zeroifnull(frac_sum), zeroifnull(small_sum)
