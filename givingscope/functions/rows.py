"""Single-row results used inside per-row expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> Column:
    """The single row of ``df`` (a global aggregate) as a struct-valued scalar subquery.

    The subquery runs once and its value is shipped to every task as a constant, so a
    figure such as a total or a set of quartile edges reaches each row without a join.
    Fields are read as ``one_row(df)["name"]``. ``df`` must have exactly one row.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).scalar()
