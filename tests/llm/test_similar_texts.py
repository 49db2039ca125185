"""Components of similar texts against all-pairs comparison on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import similar_texts
from wearline.llm.similar_texts import SignatureTree, group_similar_texts, part_keys, shingle_set


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def similar(x, y):
    return bool(x) and bool(y) and 100 * len(x & y) >= 90 * len(x | y)


def edited(rng, base, edits):
    own = list(base)
    for _ in range(edits):
        own[rng.randrange(len(own))] = f"x{rng.randrange(9999)}"
    return own


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: families of edited copies of all sizes, null, blank, short, repeated and upper-case texts."""
    rng = random.Random(3)
    rows = {0: None, 1: "", 2: " \n", 3: "a b", 4: "A  b", 5: "a b c", 6: "b a"}
    for size in (9, 12, 20, 31, 45, 60, 90, 150, 300, 900, 4000):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for copy in range(14):
            own = edited(rng, base, rng.randrange(0, 2 + size // 50))[: size - rng.randrange(0, 1 + size // 30)]
            rows[len(rows)] = " ".join(own if copy % 3 else [w.upper() for w in own])
    return rows


def expected(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    return smallest_reachable(sets, [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])])


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "row", i) for i, t in texts.items()], "doc_id long, text string, row string, component_id int")
    return group_similar_texts(docs).select("row.doc_id", "n_shingles", "component_id").collect()


def test_components_match_all_pairs(spark, texts):
    got = found(spark, texts)
    assert {r.doc_id: r.component_id for r in got} == expected(texts)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in texts.items()}


def test_crowded_cluster_in_blocks(spark, monkeypatch):
    """Made-up copies of one text, some of which resemble only few others, in blocks of 40 texts."""
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(similar_texts, "COMMON_TEXTS", 4)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(edited(rng, base, rng.choice((1, 2, 3, 4, 5, 6)))) for i in range(400)}
    want = expected(texts)
    assert 5 < len(set(want.values())) < 300
    assert {r.doc_id: r.component_id for r in found(spark, texts)} == want


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(4)
    for size in [*range(9, 60), 75, 100, 133, 400, 1777, 9000]:
        for _ in range(6):
            x = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            gone = int(rng.integers(0, 1 + size // 10))
            added = int(rng.integers(0, 1 + size // 10))
            y = np.unique(np.concatenate([rng.permutation(x)[gone:], rng.integers(0, 2**63, added, dtype=np.uint64) * np.uint64(2)]))
            both = len(np.intersect1d(x, y))
            if 100 * both >= 90 * (len(x) + len(y) - both) and gone + added:
                assert set(part_keys(x)) & set(part_keys(y)), (size, gone, added)


def test_tree_loses_no_similar_pair(texts):
    sets = [shingle_set(t.encode()) for t in texts.values() if t and t.strip()]
    words = [shingles(t) for t in texts.values() if t and t.strip()]
    pairs = {(int(i), int(j)) for a, b in SignatureTree(sets).pairs() for i, j in zip(a, b)}
    want = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if similar(words[i], words[j])}
    assert want <= pairs and len(pairs) < len(sets) * (len(sets) - 1) / 8


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_similar_texts(empty).count() == 0
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (8, None), (None, None)]
    got = group_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})" for i, n, c in [(7, 2, 7), (7, 2, 7), (None, 2, 7), (8, 0, 8), (None, 0, None)]
    )
