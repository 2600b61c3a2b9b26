"""Session settings the jobs rely on, and where they write.

The jobs are written for a shared cluster: every table they write goes under the
warehouse folder of the session (``spark.sql.warehouse.dir``), and every lineage cut or
streaming checkpoint goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Neither is a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that make results independent of where the session runs: instants are shown
# and truncated to dates in UTC, arithmetic errors are raised instead of turning into
# nulls, and adaptive execution re-plans joins and shuffle sizes from runtime statistics
# (small join sides become broadcasts, skewed partitions are split).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that no table refers to any more are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # What streams remember is kept on disk instead of in the memory of executors.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "givingscope", **conf) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), str(value))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def hash_joins(spark: SparkSession, most: str = "64MB") -> Iterator[None]:
    """Join shuffled tables without sorting them while no part of the smaller one is over ``most``.

    This holds for what runs inside the block. A session with a limit of its own keeps it.
    """
    if spark.conf.get(_HASH_JOIN_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_HASH_JOIN_SETTING, most)
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_SETTING)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (the session's warehouse folder)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, taken from the session.

    When the session names none (a local test session), a folder under the warehouse is
    set as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where a streaming job over ``source`` keeps its checkpoint and its tables.

    It is the same in every session, so that a job started again goes on where it stopped.
    Spark adds a new part to the checkpoint folder in each session; this leaves it out.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"
    return f"{root.rstrip('/')}/streams/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
