"""Per-document operators against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import decontaminate, host_quality, mixing
from wearline.llm.mixing import share_out

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards brew odd potions at noon"
#: Made-up rows: null and empty text, repeats, ties, long text, non-ASCII words, odd white space.
ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, "one two three", None),
    (4, "x " * 400, "a"),
    (5, f"intro words. {ITEM.upper()}, and more", "b"),
    (5, f"intro words. {ITEM.upper()}, and more", "b"),
    (6, "é\u00a0ü\tß\x0bñ\nline\n\nline\n  \nline é", "b"),
    (7, " ".join(f"w{i}" for i in range(3000)) + " " + ITEM, "c"),
    (None, "a b c a b c a b # $ %% | < >", None),
    (8, "a a a a\nb b b b\na a a a", "c"),
    (9, " ".join(f"v{i % 70}" for i in range(200)), "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 7, "en") for r in ROWS], "doc_id long, text string, source string, n_words int, measures string")


def expected_measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    inside = {i + j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures(docs):
    got = host_quality.measure(docs).select("text", "measures.*").collect()
    assert len(got) == len(ROWS)
    for r in got:
        want = expected_measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_rejected_host_loses_its_documents_and_others_keep_theirs(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "spam", "bad") for i in range(200)] + [(1000 + i, good, f"h{i % 4}") for i in range(200)]
    rows += [(5000, good, None)]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1000, 1200), 5000]


def test_hosts_of_one_document_are_not_rejected_for_it(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good + " ####################################" * (i % 5 == 0), f"host{i}") for i in range(300)]
    assert host_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 300


def expected_hits(text, items):
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = norm(text), set(), set()
    for item, body in items:
        own = norm(body)
        for i in range(max(1, len(own) - 12) if own else 0):
            window = own[i : i + 13]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 5])
def test_contamination(spark, docs, block_words):
    items = [(10, ITEM), (9, "seven wizards"), (9, "seven wizards"), (3, None), (4, "!?"), (12, "é ü"), (2, "a b c a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark, block_words=block_words)
    for r in found.select("text", "contamination.*").collect():
        n, hit, ids = expected_hits(r.text, items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, ids)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        for s in r.spans:
            assert len(decontaminate.normalised_words(r.text[s.start : s.stop].encode())) == s.last - s.first + 1
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 5 not in {r.doc_id for r in kept.collect()}


def test_contamination_without_items(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontaminate.find_contamination(docs, none).select("contamination.n_hit").collect()} == {0}


def test_share_out_stops_at_the_limit():
    targets = share_out([("a", 100), ("b", 1), (None, 1000), ("c", 0)])
    assert targets["b"] == 3 and targets["c"] == 0
    assert targets["a"] == 300 and targets[None] == pytest.approx(1101 - 303)


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 150)
    rows = [(i, "w " * (i * 37 % 91), "hot" if i % 3 else f"s{i % 5}") for i in range(2400)]
    rows += [(None, "x y", None), (7, None, "hot"), (1, "w " * 37, "s1"), (1, "w " * 37, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixing.mix(docs.repartition(n)).select("key", "copies", "n_rows", "size", "source", "target").collect())) for n in (3, 7))
    assert [r[:2] for r in first] == [r[:2] for r in again]
    assert sum(r[2] for r in first) == len(rows) and all(0 <= r[1] <= 3 for r in first)
    for source in {r[4] for r in first}:
        own = [r for r in first if r[4] == source]
        assert abs(sum(r[1] * r[2] * r[3] for r in own) - own[0][5]) <= 3
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r[1] * r[2] for r in first)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_quality.keep_good_documents(none).count() == 0
    assert mixing.take_mix(none).count() == 0
