"""Column expressions: lenient parsing of published text and return arithmetic.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain number that may also carry an exponent, for lenient doubles.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NAV_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around published text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_nav(c: Column | str) -> Column:
    """Published price text as ``decimal(18,4)``; null when it is not a plain number.

    Null, empty and placeholder text such as ``N.A.`` give null, never an error.
    Zero and negative values are kept; callers decide whether they are valid.
    """
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(NAV_TYPE))


def lenient_double(c: Column | str) -> Column:
    """Text trimmed and read as a double; anything else (``NA``, ``1,234``) is null."""
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def years_before(c: Column | str, years: int) -> Column:
    """The same calendar date ``years`` earlier; 29 February gives 28 February."""
    return F.add_months(_col(c), -12 * int(years))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def growth_rate(latest: Column | str, past: Column | str, years: float | Column = 1.0) -> Column:
    """Compound annual growth ``(latest / past) ^ (1 / years) - 1``.

    With ``years == 1`` this is the simple return. The exponent is a double,
    never a decimal, so it is not truncated.
    """
    r = ratio(latest, past)
    if isinstance(years, Column):
        exponent = F.lit(1.0) / years.cast("double")
    else:
        if float(years) == 1.0:
            return r - F.lit(1.0)
        exponent = F.lit(1.0 / float(years))
    return F.pow(r, exponent) - F.lit(1.0)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)

