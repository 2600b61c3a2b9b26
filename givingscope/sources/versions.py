"""Warehouse tables in versions, so that a load never disturbs a reader.

Each write of a table goes to a folder of its own. A load makes all its tables current in one
step, by a single small file that names their folders. Readers keep the version that they
opened. A load that stops before that step leaves everything as it was.

Nothing here deletes: :func:`replaced_folders` lists what no current table uses any more.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.session import warehouse_dir

LOG = "table_versions"
_LOG_FIELDS = "number long, load string, name string, folders array<string>, fields string"


def _log(spark: SparkSession, root: str) -> DataFrame:
    """All versions ever made current: a row for each load and table."""
    try:
        return spark.read.schema(_LOG_FIELDS).option("recursiveFileLookup", True).parquet(f"{root}/{LOG}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_FIELDS)


def _current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each table. Of two loads at once, both are whole and one is later."""
    version = F.max_by(F.struct("folders", "fields", "load"), F.struct("number", "load"))
    return _log(spark, root).groupBy("name").agg(version.alias("version")).select("name", "version.*")


def _read(spark: SparkSession, folders: list[str], fields: str) -> DataFrame:
    return spark.read.schema(StructType.fromJson(json.loads(fields))).parquet(*folders)


def open_tables(spark: SparkSession, names: list[str], root: str | None = None) -> dict[str, DataFrame]:
    """The current versions of several tables, seen at one moment.

    Tables that the same load writes are of the same load here. A name without a table is an error.
    """
    found = {row.name: row for row in _current(spark, root or warehouse_dir(spark)).where(F.col("name").isin(names)).collect()}
    missing = [name for name in names if name not in found]
    if missing:
        raise KeyError(f"No such table: {', '.join(missing)}")
    return {name: _read(spark, found[name].folders, found[name].fields) for name in names}


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The current version of a table."""
    return open_tables(spark, [name], root)[name]


def replaced_folders(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Folders of versions that are no longer current, for a clean-up once no reader has them open."""
    root = root or warehouse_dir(spark)
    used = _current(spark, root).select(F.explode("folders").alias("folder"))
    return _log(spark, root).select("name", F.explode("folders").alias("folder")).distinct().join(used, "folder", "left_anti")


@dataclass
class Load:
    """New versions of some tables, which :meth:`publish` makes current together."""

    spark: SparkSession
    root: str | None = None
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    written: dict[str, tuple[list[str], str]] = field(default_factory=dict)

    def __post_init__(self):
        self.root = (self.root or warehouse_dir(self.spark)).rstrip("/")

    def folder(self, name: str) -> str:
        """Where the rows go that this load writes for a table."""
        return f"{self.root}/{name}/{self.id}"

    def write(self, rows: DataFrame, name: str, behind: list[str] | None = None) -> DataFrame:
        """Write a table's new version and return it; nobody else sees it yet.

        The version also has the rows in the folders ``behind``, which must have the same columns.
        """
        folder = self.folder(name)
        rows.write.parquet(folder)
        self.written[name] = ([*(behind or []), folder], rows.schema.json())
        return _read(self.spark, *self.written[name])

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """As :meth:`write`, with the rows added to those of the current version, whose files are used again.

        Of two loads that append to one table at once, the later one hides the rows of the other.
        """
        current = _current(self.spark, self.root).where(F.col("name") == name).first()
        return self.write(rows, name, current.folders if current else None)

    def publish(self) -> None:
        """Make all tables written current, or none if this fails."""
        number = (_log(self.spark, self.root).agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, self.id, name, folders, fields) for name, (folders, fields) in self.written.items()]
        # One file, so that it appears as a whole.
        self.spark.createDataFrame(rows, _LOG_FIELDS).coalesce(1).write.parquet(f"{self.root}/{LOG}/{self.id}")


def write_table(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace one table, and return the version written."""
    load = Load(rows.sparkSession, root)
    table = load.write(rows, name)
    load.publish()
    return table
