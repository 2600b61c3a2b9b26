"""Dense, ordered pseudonymous ids without a single-partition window.

``row_number() over (order by name)`` would move every name into one task. Instead:

1. the distinct names are range-partitioned (Spark samples the key range) and sorted
   inside each partition;
2. each row gets its partition number and its position inside the partition; the
   result is checkpointed to the shared checkpoint folder, so every later use sees the
   same partitioning;
3. per-partition counts (one row per partition, a bounded table) give each partition's
   offset through a running sum, broadcast back to the rows.

Position in the global order = partition offset + position in partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingscope.session import checkpoint_dir

LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def dense_index(values: DataFrame, col: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-null ``col`` values with ``idx``: 0-based rank in ascending order."""
    spark = values.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n_parts, col).sortWithinPartitions(col)
    mid = F.monotonically_increasing_id()
    positioned = ranged.select(
        col,
        F.spark_partition_id().alias("pid"),
        mid.bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)).alias("pos"),
    ).checkpoint(eager=True)
    sizes = positioned.groupBy("pid").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "pid",
        (F.sum("size").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).select("pid", F.coalesce("offset", F.lit(0)).alias("offset"))
    joined = positioned.join(F.broadcast(offsets), "pid")
    return joined.select(col, (F.col("offset") + F.col("pos")).cast("long").alias("idx"))


def donor_ids(base: DataFrame, prefix: str = "D") -> DataFrame:
    """``D0, D1, ...`` by ascending code-point order of the non-null donor names."""
    idx = dense_index(base, "family_name")
    return idx.select(F.concat(F.lit(prefix), F.col("idx").cast("string")).alias("donor_id"), "family_name")
