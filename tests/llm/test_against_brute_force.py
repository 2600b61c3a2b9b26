"""Operators against plain versions of what they compute, on small rows."""

import hashlib
import math
import random
import re
import statistics
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from givingscope.llm import packed_ids
from givingscope.llm.language_model import score_texts
from givingscope.llm.mixing import mix_sources
from givingscope.llm.quality_classifier import classify_quality
from givingscope.llm.quality_rules import host_rates, judge_documents
from givingscope.llm.queries import tokenizer_file
from givingscope.llm.repeated_passages import COVER, PERIOD, digest_kept, remove_repeats
from givingscope.llm.sentence_pieces import PieceModel
from givingscope.llm.shingle_join import near_duplicates
from givingscope.llm.token_files import read_token_files, write_token_files
from givingscope.llm.url_templates import judge_urls
from givingscope.llm.vector_links import near_vectors

WORDS = [a + b for a in ("the", "on", "er", "sh", "Wo", "é") for b in ("", "ing", "ed", "s", "ti", "on,")]


@pytest.fixture(scope="module")
def texts():
    """Random texts, with edited copies and shared passages."""
    draw = random.Random(4)
    words = lambda n: [draw.choice(WORDS) for _ in range(n)]
    passage, out = words(70), []
    for i in range(160):
        own = words(draw.choice([1, 3, 40, 90, 300]))
        if i % 5 == 1:
            own = re.findall(r"\S+", out[draw.randrange(len(out))])
            for _ in range(draw.randrange(4)):
                own[draw.randrange(len(own))] = draw.choice(WORDS)
        if i % 7 == 2:
            own[len(own) // 2 : len(own) // 2] = passage
        out.append("".join(word + draw.choice([" ", " ", "\n", "\t "]) for word in own))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, f"s{i % 4}") for i, text in enumerate(texts)], "doc_id long, text string, source string").repartition(3)


def split(text):
    return text.encode().split()


def test_measures(documents, texts):
    for row in judge_documents(documents).collect():
        words = split(texts[row.doc_id])
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in texts[row.doc_id].split("\n") if line.strip(" \t")]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(word.decode()) for word in words)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_bad_host_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)] + [(100 + i, good, f"good{i % 3}") for i in range(90)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {row.doc_id for row in found if row.kept} == set(range(100, 190))


def test_hosts_are_judged_by_what_is_usual(spark):
    good = " ".join(f"w{i}" for i in range(60))
    # Most documents fail at every host, and nearly all at one.
    rows = [(i, good if i % 100 < (5 if i % 5 == 4 else 40) else "short", f"host{i % 5}") for i in range(2000)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    passing = {id for id, text, _ in rows if text == good}
    assert {row.doc_id for row in found if row.kept} == {id for id in passing if id % 5 != 4}


def test_host_rates(spark):
    counts = {"a": (400, 40), "b": (1000, 150), "c": (3, 3), "d": (50, 30), None: (10, 0)}
    rows = [(host, i < failures) for host, (documents, failures) in counts.items() for i in range(documents)]
    rates = [failures / documents for documents, failures in counts.values()]
    mean = statistics.fmean(rates)
    explained = mean * (1 - mean) * statistics.fmean(1 / documents for documents, _ in counts.values())
    weight = max(mean * (1 - mean) / max(statistics.pvariance(rates) - explained, 1e-4) - 1, 1)
    found = {row.host: row.rate for row in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert found == {host: pytest.approx((bad + mean * weight) / (all + weight)) for host, (all, bad) in counts.items()}


def test_mix_meets_targets(documents, texts):
    found = mix_sources(documents).collect()
    assert sorted(found) == sorted(mix_sources(documents.repartition(5)).collect())
    sizes = Counter()
    for row in found:
        assert row.size == len(split(texts[row.doc_id])) and row.taken in (0, row.size, 2 * row.size)
        sizes[row.doc_id % 4] += row.size
    weights, capped = {0: 3, 1: 1, 2: 2, 3: 3}, set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and level * w > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for source, weight in weights.items():
        target = 2 * sizes[source] if source in capped else level * weight
        own = [row for row in found if row.doc_id % 4 == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in own) - target) <= max(row.size for row in own) / 2


def test_scores(documents, texts):
    tokens = [[*split(text.translate(str.maketrans("W", "w"))), b""] for text in texts]
    counts = Counter(t for i, own in enumerate(tokens) if zlib.crc32(str(i).encode()) % 10 for t in own)
    total = sum(counts.values())
    for most in (1 << 20, 10):
        for row in score_texts(documents, most_words=most).collect():
            own = tokens[row.doc_id]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
            assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own))
            assert row.score < 0


def plain_tree(training, depth):
    """The probability of a byte after others by a context tree, worked out node by node."""
    counts, seen = Counter(), Counter()
    for text in training:
        coded = b"\n" * depth + text
        for at in range(depth, len(coded)):
            bits = f"{coded[at]:08b}"
            for length in range(depth + 1):
                context = coded[at - length : at]
                seen[context] += 1
                counts.update((context, bits[:k], bits[k]) for k in range(8))

    def estimator(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def node(context, bits):
        own = [counts[context, bits, bit] for bit in "01"]
        longer = [bytes([byte]) + context for byte in range(256)] if len(context) < depth else []
        longer = [child for child in longer if seen[child] >= 2]
        rest = [count - sum(counts[child, bits, bit] for child in longer) for count, bit in zip(own, "01")]
        whole = estimator(*own)
        split = estimator(*rest) + sum(weighted(child, bits) for child in longer)
        return own, rest, whole, whole if len(context) == depth else np.logaddexp(whole, split) - math.log(2)

    nodes = {}

    def weighted(context, bits):
        if (context, bits) not in nodes:
            nodes[context, bits] = node(context, bits)
        return nodes[context, bits][3]

    def one(before, length, bits):
        context = before[len(before) - length :]
        weighted(context, bits)
        own, rest, whole, mixed = nodes[context, bits]
        estimate = lambda zeros, ones: (ones + 0.5) / (zeros + ones + 1)
        if length == depth:
            return estimate(*own)
        stays = math.exp(whole - math.log(2) - mixed)
        known = seen[before[len(before) - length - 1 :]] >= 2
        return stays * estimate(*own) + (1 - stays) * (one(before, length + 1, bits) if known else estimate(*rest))

    def score(text):
        total, coded = 0, b"\n" * depth + text
        for at in range(depth, len(coded)):
            bits = f"{coded[at]:08b}"
            for k in range(8):
                chance = one(coded[at - depth : at], 0, bits[:k])
                total += math.log10(chance if bits[k] == "1" else 1 - chance)
        return total

    return score


@pytest.mark.parametrize("depth", [3, 7])
def test_scores_equal_a_plain_context_tree(spark, depth):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(WORDS[:9]) for _ in range(draw.randrange(6))) for _ in range(30)]
    coded = [b" ".join(split(text.replace("W", "w"))) + b"\n" for text in texts]
    score = plain_tree([text for i, text in enumerate(coded) if zlib.crc32(str(i).encode()) % 3], depth)
    for row in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folds=3, depth=depth).collect():
        assert row.score == pytest.approx(score(coded[row.doc_id]), rel=1e-6)
        assert row.bits_per_byte == pytest.approx(-row.score / math.log10(2) / len(coded[row.doc_id]))


def test_rare_contexts_are_learnt_from_long_corpora(spark):
    """Ten occurrences teach a phrase, however much other text there is."""
    phrase, other = "qxjzvkwpfg", "some other words " * 1000
    rows = [(i, f"{phrase} {other}" if i < 12 else other) for i in range(150)]
    rows += [(i, phrase) for i in range(150, 200) if not zlib.crc32(str(i).encode()) % 10]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = [{row.doc_id: row.score for row in score_texts(frame, most_runs=most).collect()} for most in (1 << 20, 10)]
    assert found[1] == pytest.approx(found[0])
    assert all(found[0][i] > -6 for i, text in rows if text == phrase)


def test_near_duplicates(documents, texts):
    sets = []
    for text in texts:
        words = split(text.lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))})
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(documents).collect()} == {
        i: (len(own), component[i]) for i, own in enumerate(sets)
    }
    assert len(set(component)) < len(component)


def test_cover_has_all_differences():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(documents, texts):
    first, lost = {}, 0
    words = [split(text) for text in texts]
    for i, own in enumerate(words):
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for row in digest_kept(remove_repeats(documents)).collect():
        own = words[row.doc_id]
        covered = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row.doc_id for j in range(50)}
        kept = b" ".join(word for k, word in enumerate(own) if k not in covered)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(covered), hashlib.sha256(kept).hexdigest())
        lost += len(covered)
    assert lost


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(300, 24))
    rows[::3] = rows[1::3] + draw.normal(size=(100, 24)) * draw.uniform(0.05, 0.6, (100, 1))
    labels = draw.integers(0, 3, 300)
    frame = spark.createDataFrame([(i, row.tolist(), int(label)) for i, (row, label) in enumerate(zip(rows, labels))], "vec_id long, embedding array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    found = np.array([row.n_links for row in sorted(near_vectors(frame).collect())])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.98 * close.sum() > 0


@pytest.mark.parametrize("width", [64, 384, 768])
def test_links_of_uneven_vectors_over_several_lists(spark, width):
    """Copies that differ most where all vectors do, so that they lie in other lists."""
    draw, n = np.random.default_rng(width), 6000
    scale = 1 / np.arange(1, width + 1) ** 0.7
    rows = draw.normal(size=(n, width)) * scale
    rows[::3] = rows[1::3] + draw.normal(size=(n // 3, width)) * scale * draw.uniform(0.05, 0.5, (n // 3, 1))
    frame = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows.astype(np.float32))], "vec_id long, embedding array<float>, label int").repartition(4)
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & ~np.eye(n, dtype=bool)
    found = np.array([row.n_links for row in sorted(near_vectors(frame).collect())])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.98 * close.sum() > 0
    # Every link counts at both ends: vectors with one neighbour agree with it.
    single = np.flatnonzero(close.sum(axis=1) == 1)
    partner = close[single].argmax(axis=1)
    both = np.isin(partner, single)
    assert (found[single[both]] == found[partner[both]]).all()


def test_classifier_on_held_out_documents(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice(WORDS) + ("!!" if i % 4 == 0 else "") for _ in range(60)), int(i % 4 != 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = [row for row in classify_quality(frame, frame).collect() if row.held_out]
    assert sum(row.predicted == (row.doc_id % 4 != 0) for row in found) >= 0.95 * len(found)


def test_token_files(spark, documents, texts, tmp_path):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    write_token_files(documents, f"file://{tmp_path}/ids", definition)
    found = sorted(read_token_files(spark, f"file://{tmp_path}/ids").collect())
    start, library = 0, Tokenizer.from_str(definition)
    for row, text in zip(found, texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_added_tokens_get_their_own_ids(spark, tmp_path):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    texts = ["one <|endoftext|> two", "<|STARTOFTEXT|>", "plain <| text |>", "a<|startoftext|><|endoftext|>b", None, "last"]
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), f"file://{tmp_path}/ids", definition)
    for row in read_token_files(spark, f"file://{tmp_path}/ids").collect():
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
def test_packed_ids(size):
    ids = np.random.default_rng(size).integers(0, 50_000, size, dtype=np.uint32)
    ids[::37] = 2**32 - 1
    packed = packed_ids.encode(ids)
    assert (packed_ids.decode(packed) == ids).all()
    assert (packed_ids.decode(packed, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_pieces_equal_those_of_the_library(texts):
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    more = ["", " ", "  two  spaces ", "\n\t", "日本語 😀", "ab" * 400, "a" * 300, " " * 200]
    ids, sizes = PieceModel(model).encode(pa.array([*texts, *more]))
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [part.tolist() for part in parts] == SentencePieceProcessor(model_proto=model).encode([*texts, *more])


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/5?x#y": ("a.example.net", "/en/5", "example.net/en/", "allow"),
        "https://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/1": ("x.org", "/fr/1", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = sorted(judge_urls(frame).collect())
    assert [(row.host, row.path, row.rule, row.verdict) for row in found] == list(urls.values())


# Pages made up for the tests: one with plain prose, one that repeats itself.
PROSE = f"<title>A</title><p>{' '.join(f'word{i}' for i in range(80))}</p>"
JUNK = f"<title>A</title><p>{'buy now here ' * 30}</p>"


def blocked(spark, rows):
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {row.page_id for row in found if row.verdict == "block"}


def test_junk_text_marks_a_host_of_any_name(spark):
    rows = [(i, f"http://host{i % 2}.org/en/{i}", JUNK) for i in range(40)]
    rows += [(100 + i, f"http://fine.org/en/{i}", PROSE) for i in range(40)]
    assert blocked(spark, rows) == set(range(40))


def test_one_poor_page_does_not_condemn_a_host(spark):
    rows = [(i, f"http://fine.org/en/{i}", PROSE) for i in range(40)] + [(40, "http://small.org/en/1", JUNK)]
    assert blocked(spark, rows) == set()


def test_thin_template_is_judged_like_its_host(spark):
    rows = [(i, f"http://host.org/en/{i}", JUNK) for i in range(40)] + [(40, "http://host.org/es/6632/", None)]
    rows += [(41, "http://www.host.org/es/1/", None), *[(42 + i, f"http://fine.org/es/{i}/", PROSE) for i in range(40)]]
    assert blocked(spark, rows) == set(range(41))


def test_templates_differ_at_any_depth(spark):
    rows = [(i, f"http://host.org/a/b/c/d/e/{'bad' if i % 2 else 'good'}/{i}", JUNK if i % 2 else PROSE) for i in range(80)]
    rows += [(100, "http://host.org/a/b/c/d/e/bad/x", None), (101, "http://host.org/a/b/c/d/e/good/x", None)]
    assert blocked(spark, rows) == {*range(1, 80, 2), 100}


def plain_verdicts(pages, least_pages, least_share, z, most_bad):
    """The template tree of (host, path, bad or None), page by page."""
    templates, parts = [""] * len(pages), [[part for part in path.split("/") if part] for _, path, _ in pages]
    for level in range(max(map(len, parts))):
        groups = {}
        for i, (host, _, _) in enumerate(pages):
            if level < len(parts[i]):
                groups.setdefault((host, templates[i]), {}).setdefault(parts[i][level], []).append(i)
        for branches in groups.values():
            everyone = [i for branch in branches.values() for i in branch]
            if len(everyone) < least_pages:
                continue
            known = [pages[i][2] for i in everyone if pages[i][2] is not None]
            usual = sum(known) / max(1, len(known))
            for part, branch in branches.items():
                own = [pages[i][2] for i in branch if pages[i][2] is not None]
                apart = abs(sum(own) - len(own) * usual) > z * math.sqrt(len(own) * usual * (1 - usual))
                few = len(branch) < least_pages or len(branch) < least_share * len(everyone)
                for i in branch:
                    templates[i] += "/" + ("*" if few else "?" if not own else part if apart else "+")
    known = [bad for _, _, bad in pages if bad is not None]
    verdicts = []
    for i, (host, _, _) in enumerate(pages):
        share = sum(known) / len(known)
        for level in range(len(templates[i].split("/"))):
            above = templates[i].split("/")[: level + 1]
            own = [bad for j, (name, _, bad) in enumerate(pages) if name == host and bad is not None and templates[j].split("/")[: level + 1] == above]
            share = (sum(own) + 2 * share) / (len(own) + 2)
        verdicts.append((templates[i], "block" if share >= most_bad else "allow"))
    return verdicts


def test_template_tree(spark):
    draw = random.Random(3)
    pages = []
    for _ in range(400):
        host, parts = draw.choice(["a.org", "b.org", "c.org"]), [draw.choice("xyz") for _ in range(draw.randrange(1, 6))]
        bad = draw.random() < (0.95 if "x" in parts[:2] else 0.1)
        pages.append((host, "/" + "/".join(parts), draw.choice([bad, bad, None])))
    rows = [(i, f"http://{host}{path}", None if bad is None else JUNK if bad else PROSE) for i, (host, path, bad) in enumerate(pages)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), least_pages=6, z=2.0, most_bad=0.7)
    expected = plain_verdicts(pages, 6, 0.05, 2.0, 0.7)
    assert [(row.template, row.verdict) for row in sorted(found.collect())] == expected
    assert len(set(expected)) > 10
