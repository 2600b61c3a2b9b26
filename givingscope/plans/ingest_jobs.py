"""Load jobs: raw reloads, new-file detection, the load gate, the manifest commit,
the full refresh chain and the incremental metrics merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope import schemas
from givingscope.functions.dates import instant
from givingscope.operators import cadence, gifts, identity, metrics, rfm
from givingscope.operators.donor_state import donor_state, metrics_of_state
from givingscope.plans.chain import DonorChain, write_data_tests
from givingscope.schemas import GIFT_COLUMNS, PROFILE_COLUMNS
from givingscope.session import hash_joins, new_run_dir
from givingscope.sources import landing
from givingscope.sources.versions import Load, open_tables
from givingscope.sources.warehouse import read_export_csv, read_exports

RUN_AT = "2026-01-01T00:00:00Z"


def load_raw_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of ``donors_raw`` from every landed donor line (text unchanged)."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.tables.donor_records.select(*PROFILE_COLUMNS), "donors_raw")


def load_raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of ``transactions_raw`` from every landed gift line."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.tables.gift_records.select(*GIFT_COLUMNS), "transactions_raw")


def detect_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed files whose current version was never loaded."""
    t = DonorChain(spark, source_dir).tables
    return landing.new_files(t.stage_files, t.load_manifest)


def load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the load runs: both folders must have new files."""
    return landing.load_gate(detect_new_files(spark, source_dir))


def write_raw_tables(load: Load, donors: DataFrame, gifts: DataFrame, carried: tuple[str, ...] = ()) -> dict:
    """Write ``donors_raw`` and ``transactions_raw`` from all landed lines, with the columns
    ``carried`` besides their own; return them by name."""
    lines = {"donors_raw": donors.select(*PROFILE_COLUMNS, *carried), "transactions_raw": gifts.select(*GIFT_COLUMNS, *carried)}
    return {name: load.write(table, name) for name, table in lines.items()}


def load_new_files(
    spark: SparkSession,
    listing: DataFrame,
    manifest: DataFrame,
    donors: DataFrame,
    gifts: DataFrame,
    root: str | None = None,
    run_at: str = RUN_AT,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Reload the raw tables if both folders have new files, and record those files.

    The tables and the record become current in one step. While one folder has nothing new, no
    table is loaded and the manifest stays as it is. Returns the manifest, written as ``load_manifest``.
    """
    load = Load(spark, root)
    new = landing.new_files(listing, manifest)
    if landing.gate_is_open(landing.load_gate(new)):
        write_raw_tables(load, donors, gifts, carried)
    else:
        new = new.limit(0)
    recorded = landing.write_manifest(load, manifest, new, instant(run_at))
    load.publish()
    return recorded


def commit_load_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables when the gate is open; the manifest afterwards."""
    t = DonorChain(spark, source_dir).tables
    return load_new_files(spark, t.stage_files, t.load_manifest, t.donor_records, t.gift_records)


def load_csv_exports(
    spark: SparkSession, donors_folder: str, gifts_folder: str, manifest: DataFrame, root: str | None = None, run_at: str = RUN_AT
) -> DataFrame:
    """:func:`load_new_files` for folders in which CSV exports land; the tables keep ``file_name``."""
    listing = landing.list_folder(spark, donors_folder, landing.DONORS_STAGE).unionByName(
        landing.list_folder(spark, gifts_folder, landing.TRANSACTIONS_STAGE)
    )
    donors = read_export_csv(spark, donors_folder, schemas.DONORS_RAW)
    gifts = read_export_csv(spark, gifts_folder, schemas.TRANSACTIONS_RAW)
    return load_new_files(spark, listing, manifest, donors, gifts, root, run_at, ("file_name",))


def load_changing_exports(spark: SparkSession, gifts_folder: str, root: str | None = None) -> DataFrame:
    """Reload ``transactions_raw`` from gift exports whose columns changed over the years.

    The table has every column that occurs in any file, and ``file_name``. Which columns each file lacks or has
    besides the usual ones is written as ``export_columns``. A malformed file leaves the old tables.
    """
    lines, columns = read_exports(spark, gifts_folder, schemas.TRANSACTIONS_RAW, ["trans_date", "family_name", "amount"], additional=True)
    load = Load(spark, root)
    table = load.write(lines, "transactions_raw")
    load.write(columns, "export_columns")
    load.publish()
    return table


def write_normalised(load: Load, tables: dict, rules: DataFrame) -> None:
    """Write the normalised tables and the duplicate flags from the raw ones in ``tables``, and
    add them there."""

    def write(df: DataFrame, name: str) -> None:
        tables[name] = load.write(df, name)

    write(identity.normalize_donors(tables["donors_raw"], rules), "donors_norm")
    write(identity.normalize_transactions(tables["transactions_raw"], rules), "transactions_norm")
    write(identity.flag_shared(tables["donors_norm"], ["family_name", "email", "address_line_1"]), "donors_duplicates")


def run_scheduled_load(
    spark: SparkSession,
    listing: DataFrame,
    manifest: DataFrame,
    donors: DataFrame,
    gifts: DataFrame,
    rules: DataFrame,
    root: str | None = None,
    run_at: str = RUN_AT,
) -> dict:
    """One cycle of the load: reload from all files listed, normalise, then record the new files.

    Returns the written tables by name, none while one folder has nothing new. All become current
    together at the end. An exception before that leaves the old tables and the old manifest, so that
    the next cycle loads the same files.
    """
    new = landing.new_files(listing, manifest)
    if not landing.gate_is_open(landing.load_gate(new)):
        return {}

    def listed(lines: DataFrame, stage: str) -> DataFrame:
        return lines.join(listing.where(F.col("stage") == stage).select("file_name"), "file_name", "left_semi")

    load = Load(spark, root)
    tables = write_raw_tables(load, listed(donors, landing.DONORS_STAGE), listed(gifts, landing.TRANSACTIONS_STAGE))
    write_normalised(load, tables, rules)
    tables["load_manifest"] = landing.write_manifest(load, manifest, new, instant(run_at))
    load.publish()
    return tables


def scheduled_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run one cycle of the scheduled load and report the rows of each table it wrote."""
    t = DonorChain(spark, source_dir).tables
    written = run_scheduled_load(spark, t.stage_files, t.load_manifest, t.donor_records, t.gift_records, t.name_lookup)
    counts = [(name, table.count()) for name, table in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


TABLE_ORDER = [
    "donors_raw",
    "transactions_raw",
    "donors_norm",
    "transactions_norm",
    "donors_duplicates",
    "donor_base_metrics",
    "donor_behavioral_features",
    "donor_segmentation_rfm",
]


def run_full_refresh(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = metrics.AS_OF) -> dict:
    """Run the whole chain, each step reading the table the previous step wrote.

    Order: raw loads, normalisation, duplicate flags, base metrics, behavioral features,
    RFM segments. The data tests run on the base metrics after the models and are written
    next to them. All tables become current together; an exception stops the chain at the
    failing step and leaves the old ones. Returns the written tables by name.
    """
    chain = DonorChain(spark, source_dir, as_of=as_of)
    rules = chain.tables.name_lookup

    load = Load(spark, root)
    write = load.write
    out = write_raw_tables(load, chain.tables.donor_records, chain.tables.gift_records)
    write_normalised(load, out, rules)
    typed = gifts.typed_gifts(out["transactions_norm"])
    write(gifts.undated_gifts(chain.tables.gift_records), "transactions_quarantine")
    out["donor_base_metrics"] = write(metrics.donor_base_metrics(typed, out["donors_norm"], as_of), "donor_base_metrics")
    out["donor_behavioral_features"] = write(
        cadence.behavioral_features(out["donor_base_metrics"], typed, chain.monthly_gap_days), "donor_behavioral_features"
    )
    out["donor_segmentation_rfm"] = write(
        rfm.segment_donors(out["donor_behavioral_features"], chain.churn_days, chain.lapse_factor), "donor_segmentation_rfm"
    )
    write_data_tests(load, out["donor_base_metrics"])
    load.publish()
    return out


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full chain and report the row count of every table it wrote."""
    with hash_joins(spark):
        written = run_full_refresh(spark, source_dir)
    counts = [(name, written[name].count()) for name in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- donor metrics kept up to date from new gift files --------------------------------------


def merge_new_gift_files(
    spark: SparkSession,
    gift_lines: DataFrame,
    rules: DataFrame,
    listing: DataFrame,
    manifest: DataFrame,
    root: str | None = None,
    run_at: str = RUN_AT,
    as_of: str = metrics.AS_OF,
) -> DataFrame:
    """Merge newly landed gift files into the table ``donor_metrics`` and return it.

    ``donor_state`` holds what the metrics need of all earlier gifts, and ``donor_state_files`` the
    files that are in it. Only lines of files that are not are read. Their state is appended, and
    donors named in them get new metrics; all others keep their rows. If a file replaces one that was
    merged before, or if there is no state yet, the state is built anew from all listed files.

    The tables and the record of the files in ``donor_metrics_manifest`` become current together, so
    a rerun after a stop starts from the same state.
    """
    load = Load(spark, root)
    files = listing.where(F.col("stage") == landing.TRANSACTIONS_STAGE).select("file_name", "last_modified")
    try:
        held = open_tables(spark, ["donor_state_files", "donor_metrics"], root)
    except KeyError:
        held = None
    fresh = files
    if held:
        merged = held["donor_state_files"]
        fresh = files.join(merged, ["file_name", "last_modified"], "left_anti")
        if not fresh.join(merged, "file_name", "left_semi").isEmpty():
            held, fresh = None, files
    lines = gift_lines.join(fresh.select("file_name"), "file_name", "left_semi")
    found = donor_state(gifts.typed_gifts(identity.normalize_transactions(lines, rules)))
    add = load.append if held else load.write
    state = add(found, "donor_state")
    add(fresh, "donor_state_files")
    if held:
        # Read back what was written, instead of finding the names in the gift lines again.
        names = spark.read.schema(found.schema).parquet(load.folder("donor_state")).select(F.col("family_name").alias("named")).distinct()
        touched = lambda table, how: table.join(names, table["family_name"].eqNullSafe(names["named"]), how)
        changed = metrics_of_state(touched(state, "left_semi"), as_of)
        table = load.write(touched(held["donor_metrics"], "left_anti").unionByName(changed), "donor_metrics")
    else:
        table = load.write(metrics_of_state(state, as_of), "donor_metrics")
    new = landing.new_files(listing, manifest).where(F.col("stage") == landing.TRANSACTIONS_STAGE)
    landing.write_manifest(load, manifest, new, instant(run_at), "donor_metrics_manifest")
    load.publish()
    return table


def upsert_donor_metrics(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Donor metrics after merging the gift files that landed since the last load.

    The metrics before that are those of the gift files whose current version the manifest records.
    The tables go below ``root``, or a new folder, as those of one source don't suit another.
    """
    t = DonorChain(spark, source_dir).tables
    listing, manifest = t.stage_files, t.load_manifest
    loaded = listing.join(manifest.select("file_name", "last_modified"), ["file_name", "last_modified"], "left_semi")
    root = root or new_run_dir(spark, "donor-metrics")
    merge_new_gift_files(spark, t.gift_records, t.name_lookup, loaded, manifest, root)
    return merge_new_gift_files(spark, t.gift_records, t.name_lookup, listing, manifest, root)


# -- reloading while others read ----------------------------------------------------------------


class LoadStopped(Exception):
    """A load that ends before all its tables are written."""


def reload_under_readers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What readers get who opened the raw tables before, between and after reloads.

    The files loaded before are followed by all files listed now, then by a load that stops halfway.
    Every reader reads only after all of that. The tables are kept apart from those of other jobs.
    """
    t = DonorChain(spark, source_dir).tables
    root = new_run_dir(spark, "reloads")
    recorded = t.stage_files.join(t.load_manifest.select("file_name", "last_modified"), ["file_name", "last_modified"], "left_semi")
    names = ["donors_raw", "transactions_raw"]

    def reload(files: DataFrame, stop: bool = False) -> None:
        load = Load(spark, root)
        donors, gifts_ = (lines.join(files.select("file_name"), "file_name", "left_semi") for lines in (t.donor_records, t.gift_records))
        if stop:
            load.write(donors.select(*PROFILE_COLUMNS), "donors_raw")
            raise LoadStopped
        write_raw_tables(load, donors, gifts_)
        load.publish()

    reload(recorded)
    readers = {"early": open_tables(spark, names, root)}
    reload(t.stage_files)
    readers["late"] = open_tables(spark, names, root)
    try:
        reload(t.stage_files.limit(0), stop=True)
    except LoadStopped:
        readers["after_stop"] = open_tables(spark, names, root)
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("family_name").alias("names")).select(
            F.lit(reader).alias("reader"), F.lit(name).alias("table_name"), "row_count", "names"
        )
        for reader, tables in readers.items()
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
