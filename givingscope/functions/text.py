"""Text keys and ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty or white-space-only text; (?U) makes \s match every Unicode white-space character.
BLANK_PATTERN = r"(?U)^\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col) -> Column:
    """True when the text is empty or only Unicode white space (null stays null)."""
    return _c(col).rlike(BLANK_PATTERN)


def email_key(col) -> Column:
    """Comparable email: trimmed and lower-cased, null when nothing is left."""
    key = F.lower(F.trim(_c(col)))
    return F.when(key != "", key)


def nulls_last(col) -> Column:
    """Sort key that puts nulls after every value when compared inside a struct."""
    c = _c(col)
    return F.struct(c.isNull().alias("missing"), c.alias("value"))


def first_row_by(keys: list, payload: list) -> Column:
    """Smallest ``(keys..., payload...)`` struct, each key ascending with nulls last.

    Used as ``groupBy(k).agg(first_row_by(...))`` to keep one whole row per group. Unlike
    a ``row_number`` window it is a partial aggregate: each task keeps only its current
    smallest row per key before the shuffle, so a key holding a large share of all rows
    does not land in one task.
    """
    fields = [nulls_last(k).alias(f"k{i}") for i, k in enumerate(keys)]
    fields += [_c(p).alias(p if isinstance(p, str) else f"p{i}") for i, p in enumerate(payload)]
    return F.min(F.struct(*fields))
