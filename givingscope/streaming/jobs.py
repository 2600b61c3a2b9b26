"""Streaming jobs: new-file detection with the load gate, monthly gift totals that count
each distinct gift line once, and routing of untypable gift lines to a quarantine.

State: the de-duplication steps keep one row per distinct key in the checkpoint's state
store, of gift lines 32 bytes each. Late lines may belong to any earlier month, so there is no
watermark to drop state. The recommended session settings keep it on disk (RocksDB) with
checkpointed changes instead of in executor memory.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.functions import dates
from givingscope.functions.numeric import MONEY
from givingscope.operators import gifts, identity
from givingscope.sources import landing

FILE_VERSION = "stage string, file_name string, last_modified timestamp"
GIFT_KEY = ["trans_date", "family_name", "recurring", "description", "amount", "currency_type"]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path usable by a file stream: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing that
    partition only: a batch replayed after a restart overwrites its own earlier output."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch_id")
    except Exception as exc:  # nothing written yet: no batch had rows
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# -- new files of the two input folders -----------------------------------------------------


def stream_new_files(
    listing: DataFrame,
    manifest: DataFrame,
    sink_path: str,
    checkpoint: str,
    on_gate_open: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Run the detection over a listing stream until it is drained.

    ``listing`` is a streaming DataFrame of listing rows; ``manifest`` the static record
    of loaded versions. A listing row seen twice is reported once (streaming
    de-duplication on the version). When both folders have files reported since the last
    load, ``on_gate_open`` is called with them to start the next one; after it they count as
    loaded, recorded beside the sink. A stop during a load repeats that load. Returns all
    reported files.
    """
    spark = listing.sparkSession
    loaded = manifest.select("file_name", "last_modified").distinct()
    fresh = (
        listing.join(loaded, ["file_name", "last_modified"], "left_anti")
        .select("stage", "file_name", "last_modified")
        .dropDuplicates(["stage", "file_name", "last_modified"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, sink_path, batch_id)
        if on_gate_open is None:
            return
        done = _read_batches(spark, f"{sink_path}-loaded", FILE_VERSION)
        waiting = _read_batches(spark, sink_path, FILE_VERSION).join(done, ["stage", "file_name", "last_modified"], "left_anti")
        if landing.gate_is_open(landing.load_gate(waiting)):
            on_gate_open(waiting)
            waiting.write.mode("append").parquet(f"{sink_path}-loaded")

    query = (
        fresh.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_batches(spark, sink_path, FILE_VERSION)


# -- monthly totals of distinct gift lines ----------------------------------------------------


def streaming_gift_totals(gift_stream: DataFrame, rules: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Maintain monthly totals while gift exports arrive; returns the final totals.

    Lines with a valid date are normalised (stream-static joins with the reduced rules),
    de-duplicated on the six gift columns across all files seen so far (state in the
    checkpoint, no watermark: a line may arrive any time later) and summed per UTC month.
    The aggregate runs in complete mode; each batch replaces the totals table.
    """
    spark = gift_stream.sparkSession
    valid = gift_stream.where(dates.gift_ts("trans_date").isNotNull())
    named = identity.normalize_transactions(valid.select(*GIFT_KEY), rules)
    # Adding zero makes -0.0 and 0.0 one amount; JSON tells null from the text "null".
    line = F.to_json(F.struct(*[F.col(c) + 0.0 if c == "amount" else F.col(c) for c in GIFT_KEY]))
    distinct_lines = named.select(
        dates.utc_month(dates.gift_ts("trans_date")).alias("month"), "amount", F.unhex(F.sha2(line, 256)).alias("line")
    ).dropDuplicates(["line"])
    totals = (
        distinct_lines.groupBy("month")
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("_total"), F.count(F.lit(1)).alias("gifts"))
        .select("month", F.col("_total").cast("double").alias("total_amount"), "gifts")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_batches(spark, sink_path, "month date, total_amount double, gifts bigint")


# -- quarantine routing -----------------------------------------------------------------------


def stream_gift_quarantine(gift_stream: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Route every arriving gift line: typed gifts to ``typed_path``, lines that cannot
    be typed to ``quarantine_path`` with their reason. A line with a valid date and no
    amount goes to both. Returns the quarantine table."""
    spark = gift_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        with_reason = batch.withColumn("reason", gifts.quarantine_reason())
        bad = with_reason.where(F.col("reason").isNotNull()).select(
            "reason", "trans_date", "family_name", "amount", "file_name"
        )
        good = gifts.typed_gifts(batch)
        _replace_batch(good, typed_path, batch_id)
        _replace_batch(bad, quarantine_path, batch_id)

    query = (
        gift_stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_batches(
        spark, quarantine_path, "reason string, trans_date string, family_name string, amount double, file_name string"
    )
