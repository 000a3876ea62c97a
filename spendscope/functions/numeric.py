"""Numeric column functions: safe division, bracket totals and means, unit scaling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midpoints of the five household income brackets (under $25k, $25-50k, $50-75k,
# $75-125k, $125k and up); the open top bracket is assumed to centre on $175,000.
BRACKET_MIDPOINTS = (12500.0, 37500.0, 62500.0, 100000.0, 175000.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def row_total(cols) -> Column:
    """Sum across columns, skipping nulls; 0 when every value is null."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def count_missing(cols) -> Column:
    """Number of null values across columns."""
    return reduce(lambda a, b: a + b, [F.when(_col(c).isNull(), 1).otherwise(0) for c in cols])


def bracket_mean(cols, midpoints=BRACKET_MIDPOINTS) -> Column:
    """Mean of bracketed counts: sum(count * midpoint) / total.

    A missing count makes the mean null, although the total still skips it; a zero
    total gives null.
    """
    weighted = reduce(lambda a, b: a + b,
                      [_col(c).cast("double") * F.lit(float(m)) for c, m in zip(cols, midpoints)])
    return F.try_divide(weighted, row_total(cols).cast("double"))


def round_half_even(c, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as ``rint(v * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def scale_units(c, divisor: float, digits: int | None = None) -> Column:
    """Rescale to thousands or millions as a double, optionally rounded half-even."""
    v = _col(c).cast("double") / F.lit(float(divisor))
    return v if digits is None else round_half_even(v, digits)
