"""Text expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, the no-break space included
# (Java's UNICODE_CHARACTER_CLASS makes \s match every White_Space character).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def qcol(name: str) -> Column:
    """A column by its exact name, even when it holds dots or spaces (``Class.``)."""
    return F.col("`" + name.replace("`", "``") + "`")


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def like_regex(pattern: str) -> str:
    """Translate a ``%``/``_`` wildcard pattern into an anchored Java regex.

    ``%`` is any run of characters, ``_`` one character and every other
    character matches itself (there is no escape character, unlike SQL LIKE).
    """
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return r"(?s)\A" + "".join(parts) + r"\z"


def matches_wildcard(c: Column | str, pattern: str, null_as_false: bool = True) -> Column:
    """True when the whole text matches a ``%``/``_`` wildcard pattern; NULL never matches.

    An exact text or a plain prefix (``L01%``) becomes an equality or a
    ``startswith`` test, which Parquet scans can apply themselves.  As a
    filter, pass ``null_as_false=False``: a NULL result drops the row anyway
    and the bare predicate stays pushable.
    """
    c = F.col(c) if isinstance(c, str) else c
    body = pattern.rstrip("%")
    if "_" not in pattern and "%" not in pattern:
        test = c == F.lit(pattern)
    elif "_" not in body and "%" not in body and body:
        test = c.startswith(body)
    else:
        test = c.rlike(like_regex(pattern))
    return F.coalesce(test, F.lit(False)) if null_as_false else test


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more Unicode decimal digits (``\\p{Nd}``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"^\p{Nd}+\z"), F.lit(False))
