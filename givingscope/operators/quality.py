"""Data tests on model tables. A test returns its failing rows (or one row per
tested column with a pass flag); an empty failure list means the test passes. Tests
report, they do not stop the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REQUIRED_COLUMNS = [
    "family_name",
    "email",
    "monetary",
    "frequency",
    "donation_start_date",
    "last_donation_date",
    "is_recurring",
]


def unique_check(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values that occur on more than one row, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def not_null_check(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per column: null rows (failures) and whether the column passed."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"f_{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"f_{i}").cast("long").alias("failures")) for i, c in enumerate(columns)
    ]
    long = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return long.select("column_name", "failures", (F.col("failures") == 0).alias("passed"))


def schema_check(spark: SparkSession, actual: StructType, expected: StructType) -> DataFrame:
    """One row per declared column: expected type, actual type (null if missing), match."""
    types = {f.name: f.dataType.simpleString() for f in actual.fields}
    rows = [(f.name, f.dataType.simpleString(), types.get(f.name)) for f in expected.fields]
    df = spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")
    return df.select("*", F.coalesce(F.col("expected_type") == F.col("actual_type"), F.lit(False)).alias("matches"))
