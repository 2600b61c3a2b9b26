"""Profiling: column summaries of input and model tables.

Each summary is one aggregate pass over the table with one expression per column,
then turned into one row per column, instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givingscope.functions.rows import one_row
from givingscope.functions.text import is_blank
from givingscope.operators.quantiles import exact_quantiles


def _rows(agg_row: DataFrame, entries: list[tuple[str, dict]]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry (column)."""
    structs = [F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in fields.items()]) for name, fields in entries]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def non_null_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type name, non-null count (empty strings count) and row count."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)])
    entries = [
        (
            c,
            {
                "data_type": F.lit(df.schema[c].dataType.simpleString()),
                "non_null": F.col(f"nn_{i}").cast("long"),
                "rows": F.col("_rows").cast("long"),
            },
        )
        for i, c in enumerate(cols)
    ]
    return _rows(row, entries).select(F.lit(table_name).alias("table_name"), "*")


def null_blank_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: nulls, and blanks (empty or white-space-only text; 0 for non-text)."""
    cols = df.columns
    exprs = []
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        exprs.append(F.count_if(col.isNull()).alias(f"nul_{i}"))
        if isinstance(df.schema[c].dataType, T.StringType):
            exprs.append(F.count_if(is_blank(col)).alias(f"bl_{i}"))
        else:
            exprs.append(F.lit(0).alias(f"bl_{i}"))
    row = df.agg(*exprs)
    entries = [(c, {"nulls": F.col(f"nul_{i}").cast("long"), "blanks": F.col(f"bl_{i}").cast("long")}) for i, c in enumerate(cols)]
    return _rows(row, entries).select(F.lit(table_name).alias("table_name"), "*")


def numeric_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles (linear), max.

    The quartiles of all columns come from one distributed rank search over
    (column, value) pairs, so no task holds every distinct value of a column.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]))
    ).select("col.pos", "col.value")
    by_column = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["pos"])
    quart = one_row(by_column.agg(*[F.max(F.when(F.col("pos") == i, F.col("quantiles"))).alias(f"q_{i}") for i in range(len(columns))]))
    exprs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        exprs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"std_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    row = df.agg(*exprs).select("*", *[quart[f"q_{i}"].alias(f"q_{i}") for i in range(len(columns))])
    entries = [
        (
            c,
            {
                "count": F.col(f"n_{i}").cast("long"),
                "mean": F.col(f"mean_{i}"),
                "std": F.col(f"std_{i}"),
                "min": F.col(f"min_{i}"),
                "p25": F.col(f"q_{i}")[0],
                "p50": F.col(f"q_{i}")[1],
                "p75": F.col(f"q_{i}")[2],
                "max": F.col(f"max_{i}"),
            },
        )
        for i, c in enumerate(columns)
    ]
    return _rows(row, entries)


def categorical_describe(df: DataFrame) -> DataFrame:
    """Per text column: non-null count, distinct values, rows of the most common value.

    All columns are unpivoted to (column, value) pairs and counted in one grouped
    aggregate; a very common value costs one partial count per task.
    """
    spark = df.sparkSession
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("c").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.max("c").cast("long").alias("freq"),
    )
    all_cols = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    return (
        all_cols.join(per_col, "column_name", "left")
        .select(
            "column_name",
            *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ["count", "unique", "freq"]],
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def row_digest(df: DataFrame) -> DataFrame:
    """Each row as a digest of 128 bits, equal for equal rows; nulls are equal to nulls."""
    # A null leaves a hash as it was, so the places of the nulls are hashed too.
    columns = [F.col(f"`{name}`") for name in df.columns]
    nulls = F.array(*[column.isNull() for column in columns])
    return df.select(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"digest_{seed}") for seed in (1, 2)])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows and distinct rows (nulls equal to nulls).

    Distinct rows are told apart by their digests, so what is shuffled doesn't grow with long texts.
    """
    out = None
    for name, df in tables.items():
        distinct_rows = one_row(row_digest(df).distinct().agg(F.count(F.lit(1)).alias("n")))["n"]
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", distinct_rows.alias("distinct_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
