"""Ordered pattern rules against applying them one after another. All names are made up."""

import random
import re
from collections import Counter

import pytest

from givingscope import schemas
from givingscope.operators.name_patterns import apply_patterns, fitting, renamed_lines
from givingscope.plans import identity_jobs
from givingscope.sources.versions import read_table


def fits(email, pattern):
    expression = "".join("." if c == "." else re.escape(c) for c in pattern or "")
    return bool(email is not None and pattern and re.search(expression, email, re.DOTALL))


def one_by_one(donors, gifts, rules):
    """Final names of donor lines (name, email, address) and gift lines (name, payment)."""
    first, then = [line[0] for line in donors], [line[0] for line in gifts]
    for _, match_on, old, pattern, new in sorted(rule for rule in rules if rule[2] is not None):
        if match_on == "email":
            first = [new if name == old and fits(line[1], pattern) else name for name, line in zip(first, donors)]
        if match_on == "payment" and pattern:
            then = [new if name == old and line[1] == pattern else name for name, line in zip(then, gifts)]
    for _, match_on, _, pattern, new in sorted((rule for rule in rules if rule[2] is None), key=lambda rule: rule[0]):
        if match_on == "email":
            taken = {name for name, line in zip(first, donors) if fits(line[1], pattern)}
        else:
            taken = {name for name, line in zip(first, donors) if match_on == "address" and pattern and line[2] == pattern}
        taken.discard(None)
        first, then = ([new if name in taken else name for name in names] for names in (first, then))
    return first, then


def counted(donors, gifts, final):
    pairs = {}
    for k, (lines, names) in enumerate(zip((donors, gifts), final)):
        for pair, count in Counter((line[0], name) for line, name in zip(lines, names)).items():
            pairs.setdefault(pair, [0, 0])[k] = count
    return {pair: tuple(count) for pair, count in pairs.items()}


@pytest.mark.parametrize("seed", range(4))
def test_rules_apply_in_their_order(spark, seed):
    draw = random.Random(seed)
    names, payments = [None, *"ABCDEFGHIJKL"], [None, "", "Cash", "ACH"]
    emails = [None, "", *("".join(draw.choice("ab.x+") for _ in range(6)) for _ in range(12))]
    donors = [(draw.choice(names), draw.choice(emails), draw.choice([None, "1 Elm St", "2 Oak St"])) for _ in range(60)]
    gifts = [(draw.choice([*names, "Z"]), draw.choice(payments)) for _ in range(60)]
    rules = []
    for number in range(30):
        match_on = draw.choice(["email", "email", "payment", "address"])
        part = {"email": draw.choice(["a.", "..", "+", "xb", "ab", "", ".x.", "bb"]), "payment": draw.choice(["Cash", "ACH"]), "address": "1 Elm St"}[match_on]
        rules.append((number, match_on, draw.choice([None, *"ABCDEFGZ"]), part, draw.choice("ABCDEFGHZ")))
    donor_rows = [(None, name, email, address, *[None] * 6) for name, email, address in donors]
    gift_rows = [(None, name, None, None, 1.0, payment, None) for name, payment in gifts]
    frames = [spark.createDataFrame(rows, fields) for rows, fields in ((donor_rows, schemas.DONOR_RECORDS), (gift_rows, schemas.GIFT_RECORDS), (rules, schemas.NAME_PATTERNS))]
    found = {(row.family_name, row.canonical_name): (row.donor_lines, row.gift_lines) for row in renamed_lines(*apply_patterns(*frames)).collect()}
    assert found == counted(donors, gifts, one_by_one(donors, gifts, rules))


def test_a_long_chain_of_rules(spark):
    rules = [(k, "payment", f"n{k}", "Cash", f"n{k + 1}") for k in range(70) if k != 50]
    gifts = spark.createDataFrame([(None, name, None, None, 1.0, "Cash", None) for name in ("n0", "n51", "n70")], schemas.GIFT_RECORDS)
    _, named = apply_patterns(spark.createDataFrame([], schemas.DONOR_RECORDS), gifts, spark.createDataFrame(rules, schemas.NAME_PATTERNS))
    assert {row.family_name: row.canonical_name for row in named.collect()} == {"n0": "n50", "n51": "n70", "n70": "n70"}


def test_patterns_are_plain_text_but_for_dots(spark):
    texts, patterns = ["a(b", "a+b", "aéb", "a\nb", "AB", "", None], ["a.b", "(", "+b", "...", "....", "", None, "b", "\\d"]
    frame = lambda name, values: spark.createDataFrame([(value,) for value in values], f"{name} string")
    found = {tuple(row) for row in fitting(frame("text", texts), frame("pattern", patterns)).collect()}
    assert found == {(text, pattern) for text in texts for pattern in patterns if fits(text, pattern)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sample_tables(spark, data_root, sample):
    rows = {name: spark.read.parquet(f"{data_root}/{sample}/{name}.parquet") for name in ("donor_records", "gift_records", "name_patterns")}
    donors = [tuple(row) for row in rows["donor_records"].select("family_name", "email", "address_line_1").collect()]
    gifts = [tuple(row) for row in rows["gift_records"].select("family_name", "currency_type").collect()]
    rules = [tuple(row) for row in rows["name_patterns"].collect()]
    found = {(row.family_name, row.canonical_name): (row.donor_lines, row.gift_lines) for row in identity_jobs.apply_name_patterns(spark, f"{data_root}/{sample}").collect()}
    assert found == counted(donors, gifts, one_by_one(donors, gifts, rules))
    assert read_table(spark, "transactions_named").count() == len(gifts)
