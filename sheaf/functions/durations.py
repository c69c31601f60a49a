"""Finish-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration written as three groups of digits: hours, minutes, seconds.
HMS_PATTERN = r"^\d+:\d+:\d+$"


def hms_to_minutes(c: Column | str) -> Column:
    """``h:m:s`` to ``60 * h + m`` whole minutes (seconds dropped); anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, ":")
    return F.when(c.rlike(HMS_PATTERN),
                  F.try_element_at(parts, F.lit(1)).try_cast("long") * F.lit(60)
                  + F.try_element_at(parts, F.lit(2)).try_cast("long"))


def threshold_label(c: Column | str, limit: float, below: str, otherwise: str) -> Column:
    """``below`` when the value is under ``limit``, else ``otherwise``; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < limit, F.lit(below)).when(c.isNotNull(), F.lit(otherwise))
