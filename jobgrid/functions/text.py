"""Text normalisation with Python-compatible Unicode semantics, as JVM expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/str.split() see it: the Unicode White_Space property
# (Java's (?U)\s) plus the information separators U+001C..U+001F.
_WS = r"\s\x1c-\x1f"
_STRIP = rf"(?U)^[{_WS}]+|[{_WS}]+$"
WORD = rf"(?U)[^{_WS}]+"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode white space (not just ASCII space as `trim` does)."""
    return F.regexp_replace(col(c), _STRIP, "")


def ascii_lower(c) -> Column:
    """Lower only the ASCII letters A-Z (SQL LIKE-style case folding)."""
    return F.translate(col(c), string.ascii_uppercase, string.ascii_lowercase)


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(col(c), F.lit(WORD)), F.lit(0)).cast("int")


def contains_any(c, needles) -> Column:
    """True when the text contains any of the literal substrings."""
    c = col(c)
    out = None
    for n in needles:
        term = c.contains(n)
        out = term if out is None else (out | term)
    return out


def count_contained(c, needles) -> Column:
    """How many of the literal substrings occur in the text, each counted once."""
    c = col(c)
    total = F.lit(0)
    for n in needles:
        total = total + F.when(c.contains(n), 1).otherwise(0)
    return total.cast("int")


def share(n, d) -> Column:
    """100 * n / d as a double, NULL when d is 0 or NULL."""
    n, d = col(n), col(d)
    return F.when(d != 0, F.lit(100.0) * n.cast("double") / d.cast("double"))


def ratio(n, d) -> Column:
    """n / d as a double, NULL when d is 0 or NULL."""
    n, d = col(n), col(d)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
