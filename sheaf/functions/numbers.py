"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number with a point, surrounded by optional Unicode white
# space: optional sign, digits, optional fraction and exponent.  Spark's own
# cast also accepts forms such as '1d' and 'NaN', which reports never mean as
# numbers, so the text is validated by one anchored pattern first.
_DECIMAL_POINT = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# A French-locale number: optional minus, digits, optional comma and digits.
_DECIMAL_COMMA = r"(?U)^\s*(-?[0-9]+(?:,[0-9]+)?)\s*$"


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.regexp_extract(c, _DECIMAL_POINT, 1)
    return F.when(m != "", m.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """French-locale text (``12,5``) to double; other text (``ND``, empty) gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.regexp_extract(c, _DECIMAL_COMMA, 1)
    return F.when(m != "", F.translate(m, ",", ".").try_cast("double"))


def parse_decimal_comma_long(c: Column | str) -> Column:
    """French-locale text to a whole number; a value with a non-zero fraction gives NULL."""
    d = parse_decimal_comma(c)
    return F.when(d == F.floor(d), d.cast("long"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scale by 10^digits, round to the nearest integer with ties to even, unscale.

    This matches rounding a float array in NumPy; Spark's ``round`` rounds ties
    away from zero and ``bround`` works on the exact decimal, which differ.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
