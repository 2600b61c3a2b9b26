"""Benchmark phrases, collocations and conversation trees against plain versions of them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from givingscope.llm.collocations import collocations
from givingscope.llm.conversation_tree import conversation_tree
from givingscope.llm.phrase_index import benchmark_matches, digest_items
from givingscope.llm.slot_table import SlotTable

DOCUMENTS = "doc_id long, text string, lang string, id string, row int"
SYLLABLES = ["the", "on", "Er", "shé", "7", "日本", "ti"]


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random words, one text in four with a part of another; null, empty and long texts too."""
    draw = random.Random(11)
    out = [None, "", " \t.", "x", "The on " * 3000, "the  on", "the\ton, the on. the", "no break the on"]
    while len(out) < 150:
        words = [draw.choice(SYLLABLES) + draw.choice(["", "", "ti", "on"]) for _ in range(draw.choice([2, 12, 40, 120]))]
        if len(out) % 4 == 0:
            other = (draw.choice(out) or "").split()
            words[1:1] = other[: draw.randrange(5, 40)]
        out.append("".join(word + draw.choice([" ", " ", " ", ", ", "\n", "-"]) for word in words))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    languages = ["en", None, "und", "de"]
    # Columns that the operators use too; the last document stands there twice.
    rows = [(i, text, languages[i % 4], "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS).repartition(3)


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_benchmark_phrases(spark, documents, texts):
    items = [(i, texts[i * 3]) for i in range(12)] + [(3, "the on"), (3, "the on"), (20, ""), (21, None), (None, "erti"), (22, "nowhere to be found")]
    items += [(100, " ".join(benchmark_words(texts[40])[3:25]))]
    phrases = defaultdict(set)
    for item, text in items:
        words = benchmark_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[i : i + 10])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        found = digest_items(benchmark_matches(documents, benchmark, block_bytes=block_bytes)).collect()
        assert sorted(row.doc_id for row in found) == sorted([*range(len(texts)), len(texts) - 1])
        for row in found:
            words, hits, named = benchmark_words(texts[row.doc_id]), set(), set()
            for size in {len(phrase) for phrase in phrases}:
                for i in range(len(words) - size + 1):
                    if own := phrases.get(tuple(words[i : i + size])):
                        hits.update(range(i, i + size))
                        named |= own - {None}
            digest = hashlib.sha256(",".join(sorted(map(str, named))).encode()).hexdigest()
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hits), len(named), digest)
            assert row.contaminated == bool(hits) and row.n_near >= row.n_hit


def test_phrases_with_words_in_between(spark):
    phrase = [f"w{i}" for i in range(12)]
    rows = [phrase, phrase[:5] + ["x"] + phrase[5:], phrase[:5] + ["x"] * 3 + phrase[5:], phrase[::-1], phrase[:9], phrase[:4] + ["x", "w3"] + phrase[4:10]]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(phrase))], "item_id string, text string")
    found = {row.doc_id: (row.n_hit, row.items, row.n_near, row.near_items) for row in benchmark_matches(documents, benchmark).collect()}
    nothing = (0, [], 0, [])
    assert found == {0: (12, ["a"], 12, ["a"]), 1: (0, [], 13, ["a"]), 2: nothing, 3: nothing, 4: nothing, 5: (0, [], 12, ["a"])}


@pytest.mark.parametrize("longest, part_bytes", [(3, 1 << 20), (3, 2000), (4, 2000)])
def test_collocations(documents, texts, longest, part_bytes):
    counts, totals = defaultdict(Counter), Counter()
    for i, text in enumerate([*texts, texts[-1]]):
        lang = ["en", "und", "und", "de"][min(i, len(texts) - 1) % 4]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    expected = []
    for lang, own in counts.items():
        often = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= 5}
        around = Counter()
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    around[phrase[i : i + size]] = max(around[phrase[i : i + size]], a)
        rows = []
        for phrase, a in often.items():
            if phrase not in around or 100 * around[phrase] < 50 * a:
                score, cut = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        ranked = enumerate(sorted(rows)[:20], 1)
        expected += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in ranked]
    found = collocations(documents, least=5, longest=longest, most=20, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected


def test_slots():
    digests = np.unique(np.random.default_rng(3).integers(0, 2**64, (5000, 2), dtype=np.uint64), axis=0)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests)[:4000]) == list(range(4000)) and (table.slots(digests)[4000:] == -1).all()
    assert len(SlotTable(digests[:0]).slots(digests[:0])) == 0


@pytest.mark.parametrize("shard_turns", [1 << 19, 20])
def test_conversation_tree(spark, shard_turns):
    # Turns made up for the test.
    draw = random.Random(5)
    turns = [(i, k, draw.choice(["user", "user", None]), draw.choice(["a b", "a b", "", None, "c"])) for i in range(60) for k in range(i % 5)]
    turns += [(100, k, "user", f"turn {k}") for k in range(300)] + [(1, None, "system", "first of all")] * 2 + [(None, 1, "user", "lost")]
    own = defaultdict(list)
    for id, turn, role, text in turns:
        if id is not None:
            own[id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {id: [turn[2:] for turn in sorted(own[id])] for id in [*range(60), 100]}
    members = defaultdict(list)
    for id, said in own.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * words
    expected = []
    for node, ids in members.items():
        ends = hashlib.sha256(",".join(str(id) for id in sorted(ids) if len(own[id]) == len(node)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        expected.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], ends))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    everyone = spark.createDataFrame([(id,) for id in own], "conv_id long")
    assert sorted(map(tuple, conversation_tree(frame, everyone, shard_turns=shard_turns).collect()), key=lambda row: row[:2]) == sorted(expected, key=lambda row: row[:2])


def test_nothing_from_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    benchmark = spark.createDataFrame([(1, "the on")], "item_id long, text string")
    assert benchmark_matches(nothing, benchmark).collect() == collocations(nothing).collect() == conversation_tree(turns).collect() == []
    documents = spark.createDataFrame([(1, "the on")], "doc_id long, text string")
    assert [row.n_hit for row in benchmark_matches(documents, benchmark.limit(0)).collect()] == [0]
