"""Column-level building blocks: expressions over one row, no shuffles."""

from cinetidy.functions.columns import (
    is_int32_text,
    lenient_flag,
    list_items,
    parse_int32,
    split_list,
    strict_flag,
    strip_chars,
)
from cinetidy.functions.names import snake_case, snake_case_all

__all__ = [
    "is_int32_text",
    "lenient_flag",
    "list_items",
    "parse_int32",
    "split_list",
    "strict_flag",
    "strip_chars",
    "snake_case",
    "snake_case_all",
]
