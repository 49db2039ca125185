"""Near-duplicate components against all-pairs comparison on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import near_duplicates
from wearline.llm.components import connected_components
from wearline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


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
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: families of edited copies, null, blank, short, repeated and upper-case texts."""
    rng = random.Random(3)
    rows = {0: None, 1: "", 2: " \n", 3: "a b", 4: "A  b", 5: "a b c"}
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((8, 60, 300)))]
        for copy in range(rng.choice((1, 5, 25))):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9999)}"
            rows[len(rows)] = " ".join(own if copy % 3 else [w.upper() for w in own])
    return rows


def test_components_match_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, "row", i) for i, t in texts.items()], "doc_id long, text string, keep string, row_id int")
    got = group_near_duplicates(docs).select("row.doc_id", "n_shingles", "component_id", "keep").collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.keep == (r.doc_id == r.component_id) for r in got)


def test_many_copies_that_resemble_only_their_original(spark):
    """Made-up copies, each with eight words changed in places of its own."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for copy in range(800):
        own = list(base)
        for at in range(10 + rng.randrange(20), 290, 35):
            own[at + rng.randrange(10) if at < 280 else at] = f"x{rng.randrange(10**9)}"
        rows.append((copy, " ".join(own)))
    rows.insert(400, (5000, " ".join(base)))
    original = shingles(rows[400][1])
    near = [i for i, t in rows if 100 * len(original & shingles(t)) >= 75 * len(original | shingles(t))]
    assert len(near) > 750
    got = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "component_id").collect()}
    assert {got[i] for i in near} == {min(near)}


def test_pairs_at_the_threshold_qualify_in_some_order():
    likely = near_duplicates.SIMILARITY**near_duplicates.FAR_SHARED
    assert (1 - likely) ** near_duplicates.TREES < 0.0001


def test_one_of_repeated_rows_stays(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (8, None), (8, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, [*spark.createDataFrame([rows[0], rows[3], rows[4]], "doc_id long, text string").collect()]))
    assert drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 400)] + [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(150)]
    got = connected_components(spark.createDataFrame([*links, (7, 7)], "a long, b long")).collect()
    nodes = {n for pair in links if pair[0] != pair[1] for n in pair}
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, [p for p in links if p[0] != p[1]]) and len(got) == len(nodes)
