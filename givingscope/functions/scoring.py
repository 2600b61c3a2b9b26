"""RFM scoring rules as column expressions.

A donor is scored only when they give monthly. Recency (R) compares the days since the
last gift with the donor's own cadence; frequency (F) and monetary (M) are placed in
quartile bins computed over all monthly donors. The three digits form the RFM string,
and the string is mapped to a named segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default parameters: a donor is monthly when the median of their recent gaps is under 35
# days; a monthly donor is churned after 120 days without a gift, and lapsed when the
# silence exceeds 1.5 times their usual interval.
MONTHLY_GAP_DAYS = 35
CHURN_DAYS = 120
LAPSE_FACTOR = 1.5

# Segment of a monthly donor by full RFM string (regular expressions, matched whole).
SEGMENT_RULES = [
    ("2[1-4][1-4]", "lapsed"),
    ("1[1-4][1-4]", "churned"),
    ("3[1-2]4", "big_spenders"),
    ("3[3-4][1-3]", "loyal_donors"),
    ("344", "champions"),
]
OTHER_SEGMENT = "other"
ONE_TIME = "one_time"
RECURRING_NOT_MONTHLY = "rec_not_monthly"

SEGMENTS = [
    "champions",
    "loyal_donors",
    "big_spenders",
    "other",
    "lapsed",
    "churned",
    "rec_not_monthly",
    "one_time",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def r_score(recency, interval, churn_days: int = CHURN_DAYS, lapse_factor: float = LAPSE_FACTOR) -> Column:
    """Recency score: 1 when churned (checked first, so exactly ``churn_days`` is 1),
    3 when the silence is shorter than ``lapse_factor`` intervals, else 2."""
    r, i = _c(recency), _c(interval)
    return (
        F.when(r >= churn_days, F.lit(1))
        .when(r < F.lit(lapse_factor) * i, F.lit(3))
        .otherwise(F.lit(2))
        .cast("int")
    )


def quartile_score(value, q1, q2, q3) -> Column:
    """1..4 by right-closed bins (lowest edge 0 included); null for negative values.

    Equal edges give the lower score, so tied quartiles never raise an error.
    """
    v = _c(value)
    return (
        F.when(v.isNull() | (v < 0), F.lit(None))
        .when(v <= _c(q1), F.lit(1))
        .when(v <= _c(q2), F.lit(2))
        .when(v <= _c(q3), F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def rfm_string(r, f, m) -> Column:
    """The three score digits; a missing score is written ``nan``."""

    def digit(c):
        return F.coalesce(_c(c).cast("string"), F.lit("nan"))

    return F.concat(digit(r), digit(f), digit(m))


def segment_of(rfm, rules=SEGMENT_RULES) -> Column:
    """Named segment of an RFM string; strings matching no rule are ``other``."""
    s = _c(rfm)
    expr = None
    for pattern, label in rules:
        cond = s.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SEGMENT))
