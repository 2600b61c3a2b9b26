"""Writing CSV exports, and reading those that land."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.session import warehouse_dir


def export_location(spark: SparkSession, name: str) -> str:
    """Folder of a named export below the session's warehouse."""
    return f"{warehouse_dir(spark)}/exports/{name}"


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write an export as CSV files with a header line; instants in ISO-8601 UTC."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("escape", '"')
        .csv(path)
    )
    return df


def column_name(heading: Column) -> Column:
    """A heading in lower case, with ``_`` for each run of white space inside it."""
    bare = F.regexp_replace(F.lower(heading), r"(?U)^[\s\x{FEFF}]+|\s+$", "")
    return F.regexp_replace(bare, r"(?U)\s+", "_")


def _quoted(options):
    """Options for double-quote quoting, where a field may hold commas, quotes and line breaks."""
    return options.option("quote", '"').option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")


def export_headings(spark: SparkSession, path: str) -> DataFrame:
    """The ``file`` and column ``names`` of each CSV export below ``path``, from its first line.

    Headings may be quoted, but have no line breaks. Names are those of :func:`column_name`.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    # The ids rise within a file's first block, which a single task reads.
    placed = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = placed.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.ltrim("line", F.lit("\ufeff"))), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    bare = lambda field: F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return first.select("file", F.transform(fields, lambda field: column_name(bare(field))).alias("names"))


def read_exports(spark: SparkSession, path: str, known: StructType, required: list[str], additional: bool = False) -> tuple[DataFrame, DataFrame]:
    """The lines of all CSV exports below ``path``, and what their columns are.

    Columns are found by their headings, whose order, spelling and number may differ from file to file. The
    lines have the columns ``known`` with their types, those that only some files have as text if ``additional`` is
    set, and ``file_name``. A column that a file lacks is null there, as is empty text. Of equal headings of one
    file the first counts. The second table has the ``missing`` and ``additional`` columns of each file.

    A file without the ``required`` columns is an error here. A line with more or fewer fields than the heading
    of its file, or with a malformed number, fails whatever reads the lines.

    Headings are read first. Then each file is parsed once, together with all that have as many columns.
    """
    headings = export_headings(spark, path).toArrow().to_pylist()
    for heading in headings:
        if missing := [name for name in required if name not in heading["names"]]:
            raise ValueError(f"No columns {', '.join(missing)} in {heading['file']}")
    fields = [(field.name, field.dataType) for field in known]
    names = {name for name, _ in fields}
    more = sorted({name for heading in headings for name in heading["names"]} - names - {"", "file_name"})
    wanted = [*fields, *[(name, "string") for name in more if additional]]

    def value(name: str) -> Column:
        return F.nullif(F.get("cells", F.array_position("names", name).cast("int") - 1), F.lit(""))

    parts = []
    for size in sorted({len(heading["names"]) for heading in headings}):
        own = [heading for heading in headings if len(heading["names"]) == size]
        cells = [f"cell_{k}" for k in range(size)]
        reader = _quoted(spark.read.schema(", ".join(f"{cell} string" for cell in cells))).option("header", True)
        lines = reader.csv([_literal(heading["file"]) for heading in own])
        placed = lines.select(F.col("_metadata.file_path").alias("file_name"), F.array(*cells).alias("cells"))
        of_file = spark.createDataFrame([(heading["file"], heading["names"]) for heading in own], "file string, names array<string>")
        # One row for each file, so that no line needs to be shuffled.
        rows = placed.join(F.broadcast(of_file), F.col("file_name") == F.col("file"))
        parts.append(rows.select(*[value(name).cast(kind).alias(name) for name, kind in wanted], "file_name"))
    nothing = spark.createDataFrame([], StructType(known.fields)).withColumn("file_name", F.lit(None).cast("string"))
    report = [
        (heading["file"], [name for name, _ in fields if name not in heading["names"]], [name for name in more if name in heading["names"]])
        for heading in headings
    ]
    columns = spark.createDataFrame(report, "file_name string, missing array<string>, additional array<string>")
    return (reduce(DataFrame.unionByName, parts) if parts else nothing), columns


def _literal(file: str) -> str:
    """The path of a file given as a URI, with nothing in it taken as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file))


def read_export_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The lines of all CSV exports below ``path`` with the columns of ``schema``, which every file must have,
    and ``file_name``; see :func:`read_exports`."""
    return read_exports(spark, path, schema, schema.names)[0]
