"""Small helpers for native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words.
SPACES = " \t\n\x0b\f\r"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else unchanged."""
    return F.translate(text, UPPER_ASCII, UPPER_ASCII.lower())


def split_words(text: Column) -> Column:
    """The words of a text, an empty array if it has none."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[ \t\n\x0B\f\r]+")))
