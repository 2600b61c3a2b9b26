"""Operators on small rows built here, including odd ones (nulls, repeats, ties, cycles),
checked against brute-force Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from givingscope.functions import scoring
from givingscope.operators import cadence, graph, households, ids, profile, stats
from givingscope.operators.quantiles import REACH, bracketed_quantiles, exact_quantiles


def test_r_score_boundaries(spark):
    rows = [(119, 30.0), (120, 100.0), (121, 100.0), (44, 30.0), (45, 30.0), (0, 1.0), (2, 1.0)]
    df = spark.createDataFrame(rows, "recency int, interval double")
    got = [r[0] for r in df.select(scoring.r_score("recency", "interval")).collect()]
    # 120 days is churned even though it is also under 1.5 intervals; 45 = 1.5 x 30 is not under
    assert got == [2, 1, 1, 3, 2, 3, 2]


def test_quartile_score_ties_and_odd_values(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (-1.0,), (6.0,), (None,), (4.9,)], "x double")
    got = [r[0] for r in df.select(scoring.quartile_score("x", F.lit(5.0), F.lit(5.0), F.lit(5.0))).collect()]
    assert got == [1, 1, None, 4, None, 1]


def test_segment_of_patterns(spark):
    strings = ["344", "314", "324", "331", "343", "211", "144", "1nannan", "3nan4", "234", "444"]
    df = spark.createDataFrame([(s,) for s in strings], "rfm string")
    got = [r[0] for r in df.select(scoring.segment_of("rfm")).collect()]
    assert got == [
        "champions",
        "big_spenders",
        "big_spenders",
        "loyal_donors",
        "loyal_donors",
        "lapsed",
        "churned",
        "other",
        "other",
        "lapsed",
        "other",
    ]


def test_dense_index_matches_sorted_positions(spark):
    rnd = random.Random(3)
    names = [f"n{rnd.randint(0, 400):04d}" for _ in range(900)] + [None, None, "Zoë", "zoe", "Émile", " lead"]
    df = spark.createDataFrame([(n,) for n in names], "family_name string").repartition(7)
    got = {r["family_name"]: r["idx"] for r in ids.dense_index(df, "family_name", partitions=5).collect()}
    expected = {n: i for i, n in enumerate(sorted({n for n in names if n is not None}, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"v{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # a long path and a self loop
    edges += [(nodes[i], nodes[i + 1]) for i in range(60, 79)] + [("v005", "v005")]
    node_df = spark.createDataFrame([(n,) for n in nodes] + [(None,)], "node string")
    edge_df = spark.createDataFrame(edges + [(None, "v001")], "u string, v string")
    got = {r["node"]: r["component"] for r in graph.connected_components(node_df, edge_df).collect()}
    assert got == _components(nodes, [e for e in edges if e[0] != e[1]])


def test_resolve_chains_with_cycles_and_fan_out(spark):
    edges = [
        ("A", "B"),
        ("B", "C"),
        ("X", "Y"),
        ("Y", "Z"),
        ("Z", "X"),
        ("T", "X"),
        ("P", "R"),
        ("P", "Q"),
        ("A", "B"),
        (None, "A"),
    ]
    df = spark.createDataFrame(edges, "raw_name string, canonical_name string")
    got = {r["raw_name"]: (r["final_name"], r["hops"]) for r in graph.resolve_chains(df).collect()}
    assert got == {
        "A": ("C", 2),
        "B": ("C", 1),
        "X": ("X", 3),
        "Y": ("X", 3),
        "Z": ("X", 3),
        "T": ("X", 4),
        "P": ("Q", 1),
    }


def test_fill_location_by_keyword(spark):
    """Names, keywords and places are made up for the test."""
    schema = "family_name string, city string, state string, country string"
    names = ["Ana Quill", "Quill Tamber", "quill lower", "Ost", "Nobody", "Émile Tamber", None]
    profiles = spark.createDataFrame([(name, "Old Town", "ZZ", "US") for name in names], schema)
    rules = [(2, "Quill", "Farhaven", "AA", "US"), (3, "Tamber", "Milbrook", "BB", "CA"), (4, "Ost", "Duneside", "CC", "US")]
    many = rules + [(100 + i, f"absent {i}", "Nowhere", "XX", "US") for i in range(20_000)]
    for every in (rules, many, [*rules, (1, "", "Anywhere", "DD", "US")], []):
        table = spark.createDataFrame(every, "rule_no long, keyword string, city string, state string, country string")
        found = {row.family_name: (row.rule_no, row.city) for row in households.fill_location(profiles, table).collect()}
        for name in names:
            hits = [(rule[0], rule[2]) for rule in every if name is not None and rule[1] in name]
            assert found[name] == max(hits, default=(None, "Old Town"))


def _brute_gaps(rows):
    """(name, ts, gap days to the previous gift of the same name); a previous equal ts gives 0."""
    by_name = {}
    for name, ts in rows:
        if name is not None and ts is not None:
            by_name.setdefault(name, []).append(ts)
    out = []
    for name, stamps in by_name.items():
        stamps.sort()
        out += [(name, ts, None if i == 0 else (ts - stamps[i - 1]) // dt.timedelta(days=1)) for i, ts in enumerate(stamps)]
    return sorted(out, key=str)


def test_gaps_match_a_single_window(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for name in ["pool", "a", "b"]:
        for _ in range(60 if name == "pool" else 8):
            rows.append((name, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 90))))
    rows += [("pool", rows[0][1]), ("pool", rows[0][1]), (None, base), ("c", None), ("d", base)]
    df = spark.createDataFrame(rows, "family_name string, gift_ts timestamp")
    assert sorted(map(tuple, cadence.donation_gaps(df).collect()), key=str) == _brute_gaps(rows)


def test_many_gifts_at_one_instant(spark):
    gifts = spark.range(200_000).select(F.lit("pool").alias("family_name"), F.timestamp_seconds(F.lit(10**9)).alias("gift_ts"))
    gaps = cadence.donation_gaps(gifts).groupBy("gap_days").count().collect()
    assert {row["gap_days"]: row["count"] for row in gaps} == {None: 1, 0: 199_999}


def _linear_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def test_exact_quantiles_match_sorting(spark):
    rnd = random.Random(7)
    rows = [("one", 4.0), ("two", 1.0), ("two", 9.0), ("nulls", None), ("hot", None)]
    # one value holding most rows of its group, plus a spread of others, negatives and repeats
    rows += [("hot", 100.0)] * 700 + [("hot", rnd.choice([-3.5, 0.0, 2.25, rnd.uniform(0, 500)])) for _ in range(900)]
    rows += [("wide", float(rnd.randint(-50, 50))) for _ in range(333)]
    rows += [(None, float(rnd.randint(0, 9))) for _ in range(41)]  # a null group key is a group of its own
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: (r["n"], r["quantiles"]) for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (len(vs), [_linear_quantile(vs, p) for p in probs]) for g, vs in groups.items()}
    assert set(got) == set(want)  # a group with only nulls has no row
    for g in want:
        assert got[g][0] == want[g][0]
        assert got[g][1] == [pytest.approx(x, rel=1e-12, abs=1e-12) for x in want[g][1]]

    everything = [v for _, v in rows if v is not None]
    (row,) = exact_quantiles(df, "v", [0.5]).collect()
    assert row["n"] == len(everything)
    assert row["quantiles"][0] == pytest.approx(_linear_quantile(everything, 0.5))
    (empty,) = exact_quantiles(df.where("false"), "v", [0.5]).collect()
    assert empty["n"] == 0 and empty["quantiles"] == [None]


@pytest.mark.parametrize("reach", [REACH, 0.0])  # with no reach, brackets miss and the rank search takes over
def test_bracketed_quantiles_match_sorting(spark, reach):
    rnd = random.Random(11)
    groups = {
        "spread": [rnd.lognormvariate(3, 2) for _ in range(30_000)],
        "ties": [float(rnd.choice([1, 1, 1, 2, 5])) for _ in range(20_001)],
        "two": [1.0, 9.0],
        None: [float(rnd.randint(-9, 9)) for _ in range(40)],
    }
    rows = [(group, value) for group, values in groups.items() for value in values] + [("nulls", None), ("two", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9999, 1.0]
    found = {row.g: (row.n, row.quantiles) for row in bracketed_quantiles(df, "v", probs, "g", reach=reach).collect()}
    assert set(found) == set(groups)
    for group, values in groups.items():
        assert found[group] == (len(values), pytest.approx([_linear_quantile(values, p) for p in probs], rel=1e-12))
    assert bracketed_quantiles(df.where("false"), "v", probs, "g").isEmpty()


def test_histogram_without_values_has_all_bins(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    rows = stats.log_histogram(empty).orderBy("bin").collect()
    assert [tuple(row) for row in rows] == [(bin, None, None, 0, None) for bin in range(20)]


def test_row_digests_tell_rows_apart(spark):
    rows = [(None, "a"), ("a", None), ("a", None), ("", "a"), ("aa", ""), (None, None), ("a", "a")]
    df = spark.createDataFrame([(*row, value) for row in rows for value in (0.0, -0.0, None)], "a string, `b.c` string, d double")
    (found,) = profile.row_counts({"t": df}).collect()
    assert (found.row_count, found.distinct_rows) == (21, df.distinct().count())
