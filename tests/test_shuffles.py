"""How often gift lines are shuffled, and that it doesn't change what is returned."""

import re

import pytest
from pyspark.sql.types import StructType

from givingscope.operators import identity, name_variants
from givingscope.operators.cadence import recent_intervals
from givingscope.operators.gifts import repeated_lines, typed_gifts, undated_gifts
from givingscope.operators.history import donor_states
from givingscope.operators.metrics import donor_base_metrics
from givingscope.operators.name_patterns import apply_patterns
from givingscope.plans.chain import DonorChain
from givingscope.schemas import PROFILE_COLUMNS
from givingscope.session import hash_joins
from givingscope.sources.warehouse import read_exports

LINE = "trans_date string, family_name string, currency_type string"
RULE = "raw_name string, canonical_name string, raw_email string, payment_type string"


@pytest.fixture
def shuffles(spark, capsys):
    """The number of shuffles of a plan that carry a column, with tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count(df, column):
        df.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        return sum(f"{column}#" in found for found in inputs)

    yield count
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_name_rules_shuffle_gift_lines_once(spark, shuffles):
    gifts = spark.createDataFrame([("1", "Jo", "Check"), ("2", "Jo", "Cash"), ("3", "Al", None), ("4", None, "Cash"), ("5", "Bo", "Cash")], LINE)
    rules = spark.createDataFrame([("Jo", "Jo B", None, None), ("Jo", "Jo C", "c@x", "Cash"), ("Jo", "Jo D", "d@x", "Cash"), ("Bo", "Bo B", "b@x", "Cash")], RULE)
    named = identity.normalize_transactions(gifts, rules)
    assert shuffles(named, "trans_date") == 1
    assert {r.trans_date: r.family_name for r in named.collect()} == {"1": "Jo B", "2": "Jo C", "3": "Al", "4": None, "5": "Bo B"}


def test_metrics_shuffle_no_gift_lines(spark, data_root, shuffles):
    chain = DonorChain(spark, f"{data_root}/odd")
    wanted = donor_base_metrics(chain.typed_norm, chain.donors_norm, chain.as_of)
    assert chain.base_metrics.exceptAll(wanted).isEmpty() and wanted.exceptAll(chain.base_metrics).isEmpty()
    assert shuffles(chain.base_metrics, "trans_date") == shuffles(chain.base_metrics, "gift_ts") == 0
    assert shuffles(wanted, "trans_date") > 0


def test_repeated_lines_group_only_likely_lines(spark, capsys):
    columns = "trans_date string, family_name string, recurring string, description string, amount double, currency_type string, file_name string"
    rows = [("1", "Jo", None, None, 0.0, "Cash", "b"), ("1", "Jo", None, None, -0.0, "Cash", "a"), ("1", "Jo", None, None, None, "Cash", "a")]
    found = repeated_lines(spark.createDataFrame(rows, columns))
    assert [(r.copies, r.files, r.first_file, r.last_file) for r in found.collect()] == [(2, 2, "a", "b")]
    found.explain()
    assert "getbit" in capsys.readouterr().out


def test_name_variants_shuffle_gift_lines_once(spark, shuffles):
    gifts = spark.createDataFrame([("1", "Jo", "Check"), ("2", "Jo", "Cash"), ("3", "Jo C", None), ("4", None, "Cash"), ("5", "Al", "Cash")], LINE)
    donors = spark.createDataFrame([("Jo C", "j@x"), ("Jo", "a@x"), (None, "j@x")], "family_name string, email string")
    rules = spark.createDataFrame([("Jo", "Jo C", None, "Cash"), ("Joe", "Jo Z", "j@x", None)], RULE)
    renamed = name_variants.propagate_email_names(donors, gifts, rules)[1]
    assert shuffles(renamed, "trans_date") == 1
    assert {r.trans_date: r.family_name for r in renamed.collect()} == {"1": "Jo", "2": "Jo Z", "3": "Jo Z", "4": None, "5": "Al"}


def test_name_patterns_shuffle_gift_lines_once(spark, shuffles):
    gifts = spark.createDataFrame([("1", "Jo", "Check"), ("2", "Jo", "Cash"), ("3", "Jo C", None), ("4", None, "Cash")], LINE)
    donors = spark.createDataFrame([("Jo C", "j@x", None), ("Al", "a@x", "1 Elm St")], "family_name string, email string, address_line_1 string")
    rules = [(1, "payment", "Jo", "Cash", "Jo C"), (2, "email", None, "j@", "Jo Z")]
    patterns = spark.createDataFrame(rules, "rule_no int, match_on string, old_name string, pattern string, new_name string")
    renamed = apply_patterns(donors, gifts, patterns)[1]
    assert shuffles(renamed, "trans_date") == 1
    assert {r.trans_date: r.canonical_name for r in renamed.collect()} == {"1": "Jo", "2": "Jo Z", "3": "Jo Z", "4": None}


def test_dates_are_parsed_once(spark, capsys):
    rows = [("2024-02-01T01:00:00+02:00", "Jo"), ("2024-02-30T01:00:00+02:00", "Al"), (" ", "Bo"), (None, "Cy")]
    lines = spark.createDataFrame(rows, "trans_date string, family_name string").selectExpr("*", "1D as amount")
    january = typed_gifts(lines).where("month(gift_ts) = 1 and year(gift_ts) between 2020 and 2024")
    january.explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
    assert [r.family_name for r in january.collect()] == ["Jo"]
    assert {r.family_name: r.reason for r in undated_gifts(lines).collect()} == {"Al": "bad_date", "Bo": "missing_date", "Cy": "missing_date"}


def test_gift_lines_are_read_once_for_features(spark, data_root, capsys):
    now = DonorChain(spark, f"{data_root}/odd")
    before = DonorChain(spark, f"{data_root}/odd", gift_filter="gift_ts < '2025-01-01'", same_gifts=now)
    wanted = now.typed_norm.select("family_name", "gift_ts", "amount")
    assert wanted.exceptAll(now.gifts_saved).isEmpty() and now.gifts_saved.exceptAll(wanted).isEmpty()
    assert sorted(before.gifts_saved.inputFiles()) == sorted(now.gifts_saved.inputFiles())
    now.features.explain("formatted")
    assert "gift_records" not in capsys.readouterr().out


def test_monthly_states_join_without_another_shuffle(spark, shuffles):
    rows = [("Jo", "2024-02-01", 5.0), (None, "2024-02-02", 2.0), ("", "2024-02-03", 3.0)]
    typed = spark.createDataFrame(rows, "family_name string, day string, amount double")
    states = donor_states(typed.selectExpr("family_name", "cast(day as timestamp) as gift_ts", "amount"))
    assert shuffles(states, "times") == 1
    assert {r.family_name: r.monetary for r in states.collect()} == {"Jo": 5.0, None: 2.0, "": 3.0}


def test_lines_of_exports_are_not_shuffled(spark, shuffles, tmp_path):
    (tmp_path / "a.csv").write_text("Family Name,amount\nJo,1\n")
    (tmp_path / "b.csv").write_text("AMOUNT,family name\n2,Al\n")
    lines, _ = read_exports(spark, str(tmp_path), StructType.fromDDL("family_name string, amount double"), ["amount"])
    assert shuffles(lines, "cells") == 0
    assert {r.family_name: r.amount for r in lines.collect()} == {"Jo": 1.0, "Al": 2.0}


def test_name_rules_do_not_sort_gift_lines(spark, shuffles, capsys):
    gifts = spark.createDataFrame([("1", "Jo", "Check"), ("2", "Jo", "Cash"), ("3", None, "Cash")], LINE)
    rules = spark.createDataFrame([("Jo", "Jo B", None, None), ("Jo", "Jo C", "c@x", "Cash")], RULE)
    with hash_joins(spark):
        named = identity.normalize_transactions(gifts, rules)
        assert {r.trans_date: r.family_name for r in named.collect()} == {"1": "Jo B", "2": "Jo C", "3": None}
        named.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "ShuffledHashJoin" in final
    assert spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", None) is None


def test_donor_medians_build_no_maps(spark, capsys):
    days = {"Jo": [1, 2, 4, 11, 31], "Al": [5, 5], "Bo": [7], None: [8, 9]}
    rows = [(name, f"2024-01-{day:02}", float(day)) for name, given in days.items() for day in given] + [("Bo", "2024-01-07", None)]
    typed = spark.createDataFrame(rows, "family_name string, day string, amount double").selectExpr("family_name", "cast(day as timestamp) as gift_ts", "amount")
    profiles = spark.createDataFrame([], ", ".join(f"{column} string" for column in PROFILE_COLUMNS))
    metrics, cadence = donor_base_metrics(typed, profiles), recent_intervals(typed)
    metrics.explain()
    cadence.explain()
    plans = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plans
    assert {r.family_name: r.med_amount for r in metrics.collect()} == {"Jo": 4.0, "Al": 5.0, "Bo": 7.0, None: 8.5}
    assert {r.family_name: r.median_recent_interval for r in cadence.collect()} == {"Jo": 7.0, "Al": 0.0, "Bo": 0.0}
