"""Reading chosen columns of any input, and intermediate tables in shared storage."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.session import new_run_dir


#: Python tasks get texts in batches of about this many bytes, unless the session says otherwise.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """The given columns under new names: ``pick(df, id="doc_id")``.

    Names match exactly, so other columns may have the same name in another case. Of
    several columns of one name the first counts. As what follows may run in Python, the
    session's batches are set to :data:`BATCH_BYTES` if it has no size for them yet.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    places = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return places.select([F.col(f"c{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    What follows no longer depends on executors that computed ``df``. The folder is removed
    when the Python process ends.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, purpose)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    df.write.parquet(folder)
    atexit.register(files.delete, path, True)
    return spark.read.schema(df.schema).parquet(folder)


def side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """One side of a join: sent to all tasks if it has few rows, else joined by shuffle.

    ``df`` has a few numbers a row, and should be saved, as its rows are counted.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
