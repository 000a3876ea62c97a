"""Column functions that clean identifiers, names, years, money and counts.

All are native Spark expressions, so they run inside whole-stage code generation.
Java regular expressions only treat ASCII as white space unless the ``(?U)`` flag
is set, so every trim here uses it to strip Unicode white space at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"(?U)^\s+|\s+$"
# Integral numbers such as 2021, 2021.0 or -5; the fraction may only hold zeros.
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
# Plain signed decimals such as -20 or 1250000.50.
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

MONEY_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove Unicode white space at both ends; inner spaces are kept."""
    return F.regexp_replace(_col(c), _TRIM, "")


def normalize_id(c, prefix: str = "T-") -> Column:
    """Canonical district id: trim, then drop white space and zeros after each prefix.

    Case-sensitive and unanchored, so ``T- 87`` and ``T-087`` both give ``T-87``,
    ``T-000`` gives ``T-`` and ``t-07`` is unchanged. Null stays null.
    """
    pattern = "(?U)" + prefix.replace("-", r"\-") + r"\s*0*"
    return F.regexp_replace(trim_unicode(c), pattern, prefix)


def normalize_name(c) -> Column:
    """Join key for an area name: upper case with Unicode white space trimmed."""
    return F.upper(trim_unicode(c))


def parse_integral(c, dtype: str = "int") -> Column:
    """An integral number from text (``2021``, `` 2021``, ``2021.0``), else null."""
    t = trim_unicode(c)
    return F.when(t.rlike(_INTEGRAL),
                  F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(dtype))


def parse_year(c) -> Column:
    """Report or survey year: ``2021``, ``2021.0``, `` 2021`` give 2021; ``FY2021`` is null."""
    return parse_integral(c, "int")


def parse_currency(c) -> Column:
    """Money text to ``DECIMAL(18,2)``.

    Removes every ``$`` and ``,``, trims, then accepts only an optional ``-`` and
    digits with an optional fraction, rounded half-even to cents. ``($5)``,
    ``pending``, ``nan``, ``inf``, ``-`` and empty text give null.
    """
    t = trim_unicode(F.translate(_col(c), "$,", ""))
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(_DECIMAL), F.bround(exact, 2).try_cast(MONEY_TYPE))


def parse_count(c) -> Column:
    """Household count: drop thousands separators only, then an integral number or null.

    ``1,269`` and ``1269.0`` give 1269; ``$5``, ``N/A``, ``-``, ``*`` and empty text give null.
    """
    return parse_integral(F.translate(_col(c), ",", ""), "bigint")


def format_money(c, unit: str = "", digits: int = 0, separator: bool = True) -> Column:
    """Report text such as ``$1,234``, ``$1.2M`` or ``$45k``, rounded half-even.

    ``c`` must already be in the target unit. Without a separator the grouping
    commas are removed; negatives read ``$-1,234``.
    """
    body = F.format_number(_col(c), digits)
    if not separator:
        body = F.regexp_replace(body, ",", "")
    return F.when(_col(c).isNotNull(), F.concat(F.lit("$"), body, F.lit(unit)))
