"""Segment history, forecast, locations and name matching on made-up rows and against the
jobs that score a single day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from givingscope.functions.dates import instant
from givingscope.operators.history import donor_states
from givingscope.operators.locations import standard_locations
from givingscope.operators.containment import maybe_among, occurrences
from givingscope.operators.name_matching import almost_equal, suggest_rules, unify_names
from givingscope.plans.chain import DonorChain
from givingscope.plans.report_jobs import segment_history


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_equals_scoring_each_day(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    found = {(r.snapshot, r.segment): (r.donors, r.monetary) for r in segment_history(spark, folder).collect()}
    days = sorted({day for day, _ in found})
    assert days[-1] == dt.date(2026, 1, 1)
    for day in (days[0], days[len(days) // 2], days[-1]):
        at = f"{day}T00:00:00Z"
        scored = DonorChain(spark, folder, as_of=at, gift_filter=F.col("gift_ts") < instant(at)).segmentation
        wanted = scored.groupBy("segment").agg(F.count(F.lit(1)).alias("donors"), F.sum("monetary").alias("monetary")).collect()
        assert {s for d, s in found if d == day} == {r.segment for r in wanted}
        for r in wanted:
            assert found[day, r.segment] == (r.donors, pytest.approx(r.monetary))
    donors = [sum(n for (d, _), (n, _) in found.items() if d == day) for day in days]
    assert donors == sorted(donors)


def test_states_keep_the_latest_gifts(spark):
    times = [dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)]
    rows = [(name, at, None if name is None else 2.5) for name in ("Ida", None) for at in times]
    states = donor_states(spark.createDataFrame(rows, "family_name string, gift_ts timestamp, amount double")).collect()
    last = {r.family_name: r for r in states if r.next_month is None}
    assert len(states) == 6
    assert (last["Ida"].monetary, last["Ida"].frequency) == (12.5, 5)
    assert last["Ida"].times == times[:0:-1]
    assert (last[None].monetary, last[None].frequency) == (None, 0)


def test_locations_have_one_spelling(spark):
    rows = [
        ("a", " new york ", None, "501"),
        ("b", "qc", "", " H2X 1Y4 "),
        ("c", "Ohio", "usa", "44101-1234"),
        ("d", "Bavaria", " Germany", "80331-1234"),
        ("e", None, None, ""),
        ("f", "DISTRICT OF COLUMBIA", "United States", "1234-5678"),
    ]
    found = standard_locations(spark.createDataFrame(rows, "family_name string, state string, country string, postal_code string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "NY", "US", "00501"),
        ("b", "QC", "CA", "H2X 1Y4"),
        ("c", "OH", "US", "44101"),
        ("d", None, "Germany", "80331-1234"),
        ("e", None, None, None),
        ("f", "DC", "US", "01234"),
    ]


def test_names_spelled_almost_alike(spark):
    unplaced = spark.createDataFrame(
        [("MOSS,  Ida", 3), ("Ida Mos", 1), ("Ida Mo", 1), ("Idä Moss", 2), (" . ", 9)], "family_name string, gifts long"
    )
    profiles = spark.createDataFrame([("Ida Moss",), ("Moss Ida",), (None,), (",",)], "family_name string")
    found = sorted(tuple(r) for r in suggest_rules(unplaced, profiles).collect())
    names = [("Ida Mos", 1, 1), ("Idä Moss", 1, 2), ("MOSS,  Ida", 0, 3)]
    assert found == [(raw, known, edits, gifts) for raw, edits, gifts in names for known in ("Ida Moss", "Moss Ida")]


def test_keys_of_names_are_not_sent_to_every_task(spark, capsys):
    names = spark.createDataFrame([("ada lind",), ("bo ek",)], "form string")
    pairs = almost_equal(names, names)
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert {(r.form, r.other, r.edits) for r in pairs.collect()} == {("ada lind", "ada lind", 0), ("bo ek", "bo ek", 0)}


def test_hashes_among_keys(spark):
    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    among = maybe_among(keys)
    assert keys.where(among(F.col("key"))).count() == 1000
    assert spark.range(1000, 101_000).where(among(F.xxhash64("id"))).count() < 100
    assert spark.range(10).where(maybe_among(keys.limit(0))(F.xxhash64("id"))).count() == 0


def test_only_likely_parts_meet_in_the_join(spark, capsys):
    texts = spark.createDataFrame([("ada.lind@example.org",), ("bo@example.org",), (None,)], "text string")
    parts = spark.createDataFrame([("lind",), ("bo",), ("eva",), (None,)], "part string")
    found = occurrences(texts, parts)
    assert {tuple(r) for r in found.collect()} == {("ada.lind@example.org", "lind"), ("bo@example.org", "bo")}
    found.explain()
    assert "getbit" in capsys.readouterr().out


def test_people_who_share_a_name_are_told_apart(spark):
    donors = spark.createDataFrame(
        [("Al Fox", "al.fox1@x.test"), ("Al Fox", "office@x.test"), ("A. Fox", "home+al.fox1@y.test"), ("Al Fox (North)", "al.fox1@x.test"), (None, None)],
        "family_name string, email string",
    )
    gifts = spark.createDataFrame([("Al Fox", "ACH"), ("Al Fox", "Cash"), ("A. Fox", None)], "family_name string, currency_type string")
    rules = spark.createDataFrame(
        [("Al Fox", "Al Fox (North)", "al.fox1@z.test", "ACH"), ("Fox North", "Al Fox (North)", None, None), ("Al Fox", "Nobody", "@x.test", None)],
        "raw_name string, canonical_name string, raw_email string, payment_type string",
    )
    found = {(r.family_name, r.canonical_name): (r.donor_lines, r.gift_lines) for r in unify_names(donors, gifts, rules).collect()}
    assert found == {
        ("Al Fox", "Al Fox (North)"): (1, 1),
        ("Al Fox", "Al Fox"): (1, 1),
        ("A. Fox", "Al Fox (North)"): (1, 1),
        ("Al Fox (North)", "Al Fox (North)"): (1, 0),
        (None, None): (1, 0),
    }
