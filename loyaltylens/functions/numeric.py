"""Exact rounding of ratios.

Money, ratings and scores stay decimal end to end.  Means and percentages are
computed from integers (unscaled sums and counts) with integer floor division,
then rounded half up once, so no intermediate rounding or binary floating point
can move a value that later feeds a rank or a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def _floor_div(x: Column, y: Column) -> Column:
    """floor(x / y) for integral decimals with y > 0, exactly."""
    return ((x - F.pmod(x, y)) / y).cast(WHOLE)


def div_round_half_up(num: Column, den: Column, scale: int, precision: int = 38, num_scale: int = 0) -> Column:
    """Round ``(num / 10**num_scale) / den`` half up (away from zero) to ``scale`` places.

    ``num`` and ``den`` must be integral.  Null when ``den`` is 0 or either is null.
    """
    n = num.cast(WHOLE) * F.lit(10**scale).cast(WHOLE)
    d = den.cast(WHOLE) * F.lit(10**num_scale).cast(WHOLE)
    a, b = F.abs(n), F.abs(d)
    q = _floor_div(a * 2 + b, b * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = (signed.cast(WHOLE) / F.lit(10**scale).cast(WHOLE)).cast(DecimalType(precision, scale))
    return F.when(d != 0, value)


def percent(numerator: Column, denominator: Column, precision: int = 10, zero_when_empty: bool = True) -> Column:
    """100 x numerator / denominator for counts, rounded half up to 2 places from the exact ratio.

    A zero or null denominator gives 0 (or null when ``zero_when_empty`` is false).
    """
    value = div_round_half_up(numerator.cast("long") * 100, denominator.cast("long"), 2, precision)
    empty = F.lit(0 if zero_when_empty else None).cast(DecimalType(precision, 2))
    return F.when(denominator.isNull() | (denominator == 0), empty).otherwise(value)


def unscaled(col: Column, scale: int) -> Column:
    """Integer value of a decimal with ``scale`` places (12.34 at scale 2 gives 1234)."""
    return (col * F.lit(10**scale)).cast(WHOLE)


def exact_mean(col: Column | str, input_scale: int, scale: int = 6, precision: int = 38) -> Column:
    """Aggregate: mean of non-null decimal values with ``input_scale`` places, rounded half up.

    Null when every value is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return div_round_half_up(F.sum(unscaled(c, input_scale)), F.count(c), scale, precision, num_scale=input_scale)


def mean_double(col: Column | str) -> Column:
    """Aggregate: mean of the non-null values as a double, from the exact decimal sum.

    Spark's own ``avg`` on a decimal rounds to a fixed scale first; dividing the
    exact sum once keeps the result within one rounding of the true mean.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n)
