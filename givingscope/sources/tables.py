"""Input tables: one parquet table per name inside a source folder.

``InputTables(spark, root)`` reads ``{root}/{name}.parquet`` with the declared schema, so
only the columns a job uses are scanned (parquet column pruning) and its filters reach
the scan (predicate pushdown).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from givingscope import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass
class InputTables:
    """The landed input tables of one source folder, read on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.root, name)
        return self._cache[name]

    @property
    def donor_records(self) -> DataFrame:
        return self.get("donor_records")

    @property
    def gift_records(self) -> DataFrame:
        return self.get("gift_records")

    @property
    def name_lookup(self) -> DataFrame:
        return self.get("name_lookup")

    @property
    def location_hints(self) -> DataFrame:
        return self.get("location_hints")

    @property
    def stage_files(self) -> DataFrame:
        return self.get("stage_files")

    @property
    def load_manifest(self) -> DataFrame:
        return self.get("load_manifest")

    @property
    def name_patterns(self) -> DataFrame:
        return self.get("name_patterns")

    @property
    def mail_events(self) -> DataFrame:
        return self.get("mail_events")
