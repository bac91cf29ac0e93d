"""Text predicates and transforms.

NULL and empty text lead to different outcomes in the roster rules, so every
operator uses these helpers instead of writing the tests inline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank(col: str | Column) -> Column:
    """True for NULL, empty text or text of only space characters.

    Only the space character counts; a tab is content.
    """
    c = _c(col)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def null_or_empty(col: str | Column) -> Column:
    """True for NULL or empty text; a value of only spaces is not empty."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def ci_key(col: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_c(col)))


def keep_unless(predicate: Column) -> Column:
    """Filter condition for ``DELETE ... WHERE predicate`` semantics.

    A row whose predicate is NULL is kept, as a SQL delete would keep it.
    """
    return ~F.coalesce(predicate, F.lit(False))


def proper_case(col: str | Column) -> Column:
    """First character upper case, the rest lower case; NULL stays NULL.

    Unlike ``initcap`` only the first character of the whole value is raised.
    """
    c = _c(col)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def contains_any(col: str | Column, terms: list[str], ignore_case: bool = False) -> Column:
    """True when the text contains any of ``terms``; NULL for NULL text."""
    c = _c(col)
    if ignore_case:
        c = F.lower(c)
        terms = [t.lower() for t in terms]
    return reduce(lambda a, b: a | b, [c.contains(F.lit(t)) for t in terms])


def strip_chars(col: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_c(col), chars, "")
