"""Column expressions shared by the operators."""

from carelens.functions.text import (
    blank,
    null_or_empty,
    ci_key,
    keep_unless,
    proper_case,
    contains_any,
    strip_chars,
)
from carelens.functions.dates import strict_date, day_number
from carelens.functions.ranking import top_k, dense_global_rank

__all__ = [
    "blank",
    "null_or_empty",
    "ci_key",
    "keep_unless",
    "proper_case",
    "contains_any",
    "strip_chars",
    "strict_date",
    "day_number",
    "top_k",
    "dense_global_rank",
]
