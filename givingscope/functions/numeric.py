"""Exact money aggregates.

Amounts are doubles. Summing doubles gives a result that depends on the order in which
partial sums meet, which varies between runs of a distributed job; a quartile edge that
equals a donor total could then flip that donor's score between runs. Sums and means of
money are therefore computed in decimal arithmetic (exact for every amount written with
up to ten decimals) and turned back into doubles once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col) -> Column:
    """Sum of the non-null values, exact, as a double (null when there are none)."""
    return F.sum(_c(col).cast(MONEY)).cast("double")


def exact_mean(col) -> Column:
    """Mean of the non-null values, computed exactly, as a double."""
    return F.avg(_c(col).cast(MONEY)).cast("double")


def exact_mean_rounded(col, digits: int = 2) -> Column:
    """Exact mean rounded half away from zero to ``digits`` decimals, as a double."""
    return F.round(F.avg(_c(col).cast(MONEY)), digits).cast("double")
