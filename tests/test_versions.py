"""Loads that run at once, stop halfway or replace what others read."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from givingscope import schemas
from givingscope.operators.donor_state import donor_state, metrics_of_state
from givingscope.operators.metrics import donor_metrics
from givingscope.plans import identity_jobs, ingest_jobs
from givingscope.sources.landing import TRANSACTIONS_STAGE
from givingscope.sources.versions import Load, open_tables, read_table, replaced_folders, write_table
from givingscope.sources.warehouse import export_location


def test_loads_started_together(spark, data_root):
    jobs = [ingest_jobs.full_refresh, ingest_jobs.scheduled_load, ingest_jobs.commit_load_manifest, ingest_jobs.load_raw_donors]
    with ThreadPoolExecutor(len(jobs)) as pool:
        refresh, load, manifest, donors = pool.map(lambda job: job(spark, f"{data_root}/sf0.001").collect(), jobs)
    written = {row.table_name: row.row_count for row in refresh}
    assert written["donors_raw"] == len(donors)
    assert {row.table_name: row.row_count for row in load}["load_manifest"] == len(manifest)
    assert read_table(spark, "donors_raw").count() in (len(donors), {row.table_name: row.row_count for row in load}["donors_raw"])


def test_readers_keep_their_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(KeyError):
        read_table(spark, "a", root)
    write_table(spark.range(3), "a", root)
    early = read_table(spark, "a", root)
    load = Load(spark, root)
    load.write(spark.range(5), "a")
    load.write(spark.range(0), "b")
    assert read_table(spark, "a", root).count() == 3
    load.publish()
    late = open_tables(spark, ["a", "b"], root)
    stopped = Load(spark, root)
    stopped.write(spark.range(7), "a")
    with pytest.raises(Exception):
        stopped.write(spark.range(7).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "b")
    assert [early.count(), late["a"].count(), late["b"].count(), read_table(spark, "a", root).count()] == [3, 5, 0, 5]
    assert [row.name for row in replaced_folders(spark, root).collect()] == ["a"]

    more = Load(spark, root)
    assert more.append(spark.range(2), "a").count() == 7
    more.publish()
    assert sorted(row.id for row in read_table(spark, "a", root).collect()) == [0, 0, 1, 1, 2, 3, 4]


@pytest.fixture
def landed(spark):
    """Three gift files; the third replaces the first. All lines are made up for the test."""
    at = lambda file, day: (file, TRANSACTIONS_STAGE, 1, dt.datetime(2025, 1, day), "x")
    amounts = [("f1", "Ida", 5.0), ("f1", "Ida", 5.0), ("f1", None, 2.0), ("f1", "Bo", None), ("f2", "Ida", 0.1), ("f2", "Cy", -3.25)]
    lines = [("2024-01-05T10:00:00-07:00", name, "Yes", None, amount, "ACH", file) for file, name, amount in amounts]
    return spark.createDataFrame(lines, schemas.GIFT_RECORDS), [at("f1", 1), at("f2", 2), at("f1", 3)]


def test_only_new_files_are_merged(spark, tmp_path, landed):
    lines, files = landed
    listing = lambda *chosen: spark.createDataFrame([files[i] for i in chosen], schemas.STAGE_FILES)
    rules, nothing = spark.createDataFrame([], schemas.NAME_LOOKUP), spark.createDataFrame([], schemas.LOAD_MANIFEST)
    merge = lambda gifts, *chosen: sorted(ingest_jobs.merge_new_gift_files(spark, gifts, rules, listing(*chosen), nothing, str(tmp_path)).collect(), key=str)
    whole = lambda gifts: sorted(ingest_jobs.metrics.donor_metrics(ingest_jobs.gifts.typed_gifts(gifts)).collect(), key=str)
    assert merge(lines, 0) == whole(lines.where("file_name = 'f1'"))
    # The lines of the first file are not read again: here they are gone.
    assert merge(lines.where("file_name = 'f2'"), 0, 1) == whole(lines)
    assert merge(lines.limit(0), 0, 1) == whole(lines)
    replaced = lines.where("file_name = 'f2' or amount = 2")
    assert merge(replaced, 2, 1) == whole(replaced)


def test_state_has_all_that_metrics_need(spark, data_root):
    typed = ingest_jobs.gifts.typed_gifts(spark.read.parquet(f"{data_root}/sf0.01/gift_records.parquet"))
    state = donor_state(typed.where("amount < 50")).unionByName(donor_state(typed.where("amount >= 50 or amount is null")))
    assert donor_metrics(typed).exceptAll(metrics_of_state(state)).isEmpty()


def test_exports_can_be_read_back(spark, data_root):
    donors = identity_jobs.anonymized_donors(spark, f"{data_root}/sf0.001")
    text = spark.read.option("header", True).option("escape", '"').csv(export_location(spark, "anonymized_donors"))
    assert text.columns == donors.columns
    numbers = lambda rows: sorted((row.donor_id, float(row.monetary or 0), row.state or "") for row in rows.collect())
    assert numbers(text) == numbers(donors)
