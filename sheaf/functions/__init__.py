"""Column expressions built from Spark's native functions (no Python per row)."""

from sheaf.functions.durations import hms_to_minutes, threshold_label
from sheaf.functions.numbers import (
    parse_decimal_comma,
    parse_decimal_comma_long,
    parse_number,
    round_half_even,
)
from sheaf.functions.text import all_digits, like_regex, matches_wildcard, qcol, ustrip

__all__ = [
    "all_digits",
    "hms_to_minutes",
    "like_regex",
    "matches_wildcard",
    "parse_decimal_comma",
    "parse_decimal_comma_long",
    "parse_number",
    "qcol",
    "round_half_even",
    "threshold_label",
    "ustrip",
]
