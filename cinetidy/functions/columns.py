"""Row-wise column expressions used by the cleaning pipelines.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written into list columns that were missing.
NOT_STATED = "not stated"

# Characters removed from the character text before it is split: brackets, double quote
# and apostrophe.
CHARACTER_NOISE = "[]\"'"

# An optional sign followed by ASCII decimal digits, and nothing else.
_INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: str | Column, pattern: str = ",") -> Column:
    """Trim outer spaces (U+0020 only) from the whole value, then split on a regex.

    Items are not trimmed, empty items and repeats stay, null stays null and an empty
    string gives ``[""]``.
    """
    return F.split(F.trim(_col(c)), pattern, -1)


def list_items(c: str | Column) -> Column:
    """Items of a comma-joined list value, as ``split_list`` finds them."""
    return split_list(c, ",")


def strip_chars(c: str | Column, chars: str = CHARACTER_NOISE) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def lenient_flag(c: str | Column) -> Column:
    """Integer to boolean: 0 is false, any other number true, null stays null."""
    return _col(c).cast("boolean")


def strict_flag(c: str | Column) -> Column:
    """Integer to boolean: 1 is true, 0 is false, anything else is null."""
    x = _col(c)
    return F.when(x == 1, F.lit(True)).when(x == 0, F.lit(False))


def is_int32_text(c: str | Column) -> Column:
    """True when the text is an optional sign and decimal digits within 32-bit range."""
    x = _col(c)
    return F.coalesce(x.rlike(_INT_TEXT) & x.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: str | Column) -> Column:
    """The text as INT when ``is_int32_text`` holds, else null (no trimming, no rounding)."""
    x = _col(c)
    return F.when(is_int32_text(x), x.try_cast("int"))
