"""Streaming jobs stopped and started again on the same checkpoint: a restart neither
loses nor repeats lines. Input rows are made up for the test."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from givingscope import schemas
from givingscope.streaming import jobs

FIRST = [
    ("2024-01-05T10:00:00-07:00", "Ann Lee", "Yes", "note", 25.0, "ACH", "f1"),
    ("2024-01-05T10:00:00-07:00", "Ann Lee", "Yes", "note", 25.0, "ACH", "f1"),  # repeated in the file
    ("2024-01-31T23:30:00-07:00", "Bo Ray", "No", None, 10.5, "Check", "f1"),  # February in UTC
    ("N/A", "Bo Ray", "No", None, 5.0, "Check", "f1"),
    (None, None, None, None, None, None, "f1"),
]
SECOND = [
    ("2024-01-05T10:00:00-07:00", "Ann Lee", "Yes", "note", 25.0, "ACH", "f2"),  # re-exported line
    ("2023-12-24T08:00:00+00:00", "Cy Dunn", "No", "late, with comma", 100.0, "Cash", "f2"),  # late line
    ("2024-02-10T09:00:00-05:00", "Ann Lee", "Yes", "note", -25.0, "ACH", "f2"),  # refund
    ("2024-02-30T09:00:00-05:00", "Ann Lee", "Yes", "note", 1.0, "ACH", "f2"),  # no such day
    ("2024-02-11T09:00:00-05:00", "Dee Fox", None, None, None, "ACH", "f2"),  # no amount
]


def _utc_month(text):
    ts = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
    return dt.date(ts.year, ts.month, 1)


def _valid(text):
    if text is None or len(text) != 25 or text[10] != "T":
        return False
    try:
        dt.datetime.fromisoformat(text)
    except ValueError:
        return False
    return True


def _expected_totals(rows):
    distinct = {r[:6] for r in rows if _valid(r[0])}
    out = {}
    for line in distinct:
        month = _utc_month(line[0])
        total, n = out.get(month, (Decimal(0), 0))
        out[month] = (total + (Decimal(str(line[4])) if line[4] is not None else 0), n + 1)
    return {m: (float(t), n) for m, (t, n) in out.items()}


def _land(spark, folder, name, rows, schema=schemas.GIFT_RECORDS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_gift_totals_survive_a_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    rules = spark.createDataFrame([], schemas.NAME_LOOKUP)
    sink, checkpoint = os.path.join(run, "totals"), os.path.join(run, "checkpoint")

    _land(spark, landing, "a", FIRST)
    stream = jobs.read_stream(spark, landing + "/*", schemas.GIFT_RECORDS)
    first = jobs.streaming_gift_totals(stream, rules, sink, checkpoint)
    assert {r["month"]: (r["total_amount"], r["gifts"]) for r in first.collect()} == _expected_totals(FIRST)

    _land(spark, landing, "b", SECOND)
    stream = jobs.read_stream(spark, landing + "/*", schemas.GIFT_RECORDS)
    second = jobs.streaming_gift_totals(stream, rules, sink, checkpoint)
    assert {r["month"]: (r["total_amount"], r["gifts"]) for r in second.collect()} == _expected_totals(FIRST + SECOND)


def test_quarantine_routing_survives_a_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    typed, bad, checkpoint = (os.path.join(run, p) for p in ["typed", "quarantine", "checkpoint"])

    _land(spark, landing, "a", FIRST)
    jobs.stream_gift_quarantine(jobs.read_stream(spark, landing + "/*", schemas.GIFT_RECORDS), typed, bad, checkpoint)
    _land(spark, landing, "b", SECOND)
    # the same query started again over both files picks up only the new one
    quarantine = jobs.stream_gift_quarantine(
        jobs.read_stream(spark, landing + "/*", schemas.GIFT_RECORDS), typed, bad, checkpoint
    )
    reasons = sorted((r["reason"], r["trans_date"]) for r in quarantine.collect())
    assert reasons == sorted(
        [
            ("bad_date", "N/A"),
            ("missing_date", None),
            ("bad_date", "2024-02-30T09:00:00-05:00"),
            ("missing_amount", "2024-02-11T09:00:00-05:00"),
        ]
    )
    typed_rows = spark.read.parquet(typed).collect()
    all_rows = FIRST + SECOND
    assert len(typed_rows) == sum(_valid(r[0]) for r in all_rows)


def _list(spark, source, part, *files):
    moment = dt.datetime(2024, 3, 1)
    rows = [(name, stage, 1, moment, None) for stage, name in files]
    _land(spark, f"{source}/stage_files.parquet", part, rows, schemas.STAGE_FILES)


def test_load_starts_once_for_each_pair_of_new_files(spark, tmp_path):
    spark.createDataFrame([], schemas.LOAD_MANIFEST).write.parquet(f"{tmp_path}/load_manifest.parquet")
    manifest = spark.read.parquet(f"{tmp_path}/load_manifest.parquet")
    loads = []

    def run():
        listing = jobs.read_stream(spark, f"{tmp_path}/stage_files.parquet/*", schemas.STAGE_FILES)
        load = lambda new: loads.append(sorted(r.file_name for r in new.collect()))
        return jobs.stream_new_files(listing, manifest, f"{tmp_path}/sink", f"{tmp_path}/checkpoint", load).count()

    _list(spark, tmp_path, "a", ("donors_stage", "d1"))
    assert (run(), loads) == (1, [])
    _list(spark, tmp_path, "b", ("transactions_stage", "g1"))
    assert (run(), loads) == (2, [["d1", "g1"]])
    _list(spark, tmp_path, "c", ("transactions_stage", "g2"))
    assert (run(), loads) == (3, [["d1", "g1"]])
    _list(spark, tmp_path, "d", ("donors_stage", "d2"))
    assert (run(), loads) == (4, [["d1", "g1"], ["d2", "g2"]])
