"""Bookkeeping of landed files: which file versions are new, whether to load, and the
record of what was loaded.

A file version is its name plus its modification time. A version is new when the load
manifest has no row for exactly that version; a file replaced since its last load is new
again. The load runs only when both input folders have something new, and the manifest
is extended in the step that makes the raw tables current, so a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.sources.versions import Load

DONORS_STAGE = "donors_stage"
TRANSACTIONS_STAGE = "transactions_stage"


def list_folder(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Listing of the files in a landing folder, in the shape of ``stage_files``.

    Uses the ``binaryFile`` source; only path, length and modification time are selected,
    so file contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path").alias("file_name"),
        F.lit(stage).alias("stage"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.sha2(F.concat_ws("|", "path", F.col("length").cast("string"), F.col("modificationTime").cast("string")), 256)
        .substr(1, 32)
        .alias("etag"),
    )


def new_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listing rows whose exact version (file_name, last_modified) was never loaded.

    A left anti join: repeated manifest rows and manifest rows of vanished files have no
    effect. The manifest side is one row per loaded version, far smaller than the data.
    """
    loaded = manifest.select("file_name", "last_modified")
    return listing.join(loaded, on=["file_name", "last_modified"], how="left_anti").select(
        "stage", "file_name", "size_bytes", "last_modified"
    )


def load_gate(new: DataFrame) -> DataFrame:
    """One row: new donor files, new gift files, and whether the load runs (both > 0)."""
    counts = new.agg(
        F.count_if(F.col("stage") == DONORS_STAGE).alias("new_donor_files"),
        F.count_if(F.col("stage") == TRANSACTIONS_STAGE).alias("new_gift_files"),
    )
    return counts.select(
        F.coalesce("new_donor_files", F.lit(0)).cast("long").alias("new_donor_files"),
        F.coalesce("new_gift_files", F.lit(0)).cast("long").alias("new_gift_files"),
        ((F.col("new_donor_files") > 0) & (F.col("new_gift_files") > 0)).alias("run"),
    )


def gate_is_open(gate: DataFrame) -> bool:
    """Read the one-row gate (a single boolean to the driver)."""
    return bool(gate.select("run").first()["run"])


def write_manifest(load: Load, manifest: DataFrame, loaded: DataFrame, run_at: Column, name: str = "load_manifest") -> DataFrame:
    """Write the manifest with the file versions just ``loaded`` added, as a table of the load.

    It becomes current together with the tables that hold these files. After a stop before
    that the same versions are still new, and a rerun writes the same manifest.
    """
    added = loaded.select("file_name", "last_modified", run_at.alias("loaded_at"))
    return load.write(manifest.select("file_name", "last_modified", "loaded_at").unionByName(added), name)
