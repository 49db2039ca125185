"""Held-out accuracy of the toxicity chain and planted repeated passages; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import passages, toxicity


def test_chain_on_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 7)))
    rows, labels = [(0, None), (1, "")], [(0, 0, 0), (1, 0, None)]
    for i in range(2, 1600):
        insult, threat = rng.random() < 0.3, rng.random() < 0.2
        own = [word() for _ in range(rng.choice((5, 50, 300)))]
        own += ["zonk" + word()] * insult + ["Vrax!"] * threat
        rng.shuffle(own)
        rows.append((i, " ".join(own)))
        labels.append((i, int(insult), int(insult and threat)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame(labels, "doc_id long, insult int, threat int")
    names = ["insult", "threat"]
    chain = toxicity.train(docs, truth.where("doc_id < 1000"), names)
    got = toxicity.score(docs, chain, names).join(truth, "doc_id").where("doc_id >= 1000").collect()
    for name in names:
        assert np.mean([(r.toxicity[name] >= 0.5) == bool(r[name]) for r in got]) > 0.97
    assert toxicity.score(docs, chain, names).count() == len(rows)


def test_without_labels_nothing_is_rated(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    chain = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert [r.toxicity for r in toxicity.score(docs, chain, ["toxic"]).collect()] == [None, None]


def test_planted_passages(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, short = fresh(80), fresh(30)
    changed = list(passage)
    changed[40] = "other"
    del changed[60]
    texts = {
        0: None, 1: "", 2: "a b", 3: fresh(200), 4: fresh(50) + passage + fresh(70), 5: fresh(9) + changed + fresh(20),
        6: short + fresh(100), 7: fresh(100) + short, 8: [w.upper() for w in passage], 9: fresh(60), 10: fresh(60),
    }
    texts[10] = texts[9]
    rows = [(i, t if isinstance(t, str) or t is None else " ".join(t), i) for i, t in texts.items()]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, row int").coalesce(1)).collect()
    spans = {(r.doc_id, r.other_id): (r.first_word, r.end_word, r.other_first, r.other_end) for r in got}
    assert spans == {(5, 4): (9, 88, 50, 130), (8, 4): (0, 80, 50, 130), (10, 9): (0, 60, 0, 60)}
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def found_passages(spark, texts):
    """Spans of the passages in made-up texts, given as lists of words in document order."""
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    return {(r.doc_id, r.first_word, r.end_word, r.other_id, r.other_first, r.other_end) for r in got}


def test_passages_at_different_distances(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    one, two = fresh(200), fresh(200)
    got = found_passages(spark, [one + two, one + fresh(150) + two])
    assert got == {(1, 0, 200, 0, 0, 200), (1, 350, 550, 0, 200, 400)}


def test_passage_whose_parts_are_known_from_other_documents(spark):
    rng = random.Random(10)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    licence = fresh(120)
    parts = [licence[i : i + 40] for i in range(0, 81, 20)]
    got = found_passages(spark, [*(fresh(40) + part + fresh(40) for part in parts), fresh(20) + licence, licence + fresh(20)])
    assert got == {(6, 0, 120, 5, 20, 140)}


@pytest.mark.parametrize("every", (6, 9, 12))
def test_passage_with_evenly_spread_changes(spark, every):
    rng = random.Random(every)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for _ in range(20):
        passage = fresh(60)
        changed = [fresh(1)[0] if i % every == every // 2 and i < 55 else w for i, w in enumerate(passage)]
        texts += [fresh(30) + passage + fresh(30), fresh(10) + changed + fresh(50)]
    assert found_passages(spark, texts) == {(i, 10, 70, i - 1, 30, 90) for i in range(1, 40, 2)}


def test_common_words_match_the_table():
    rng = random.Random(12)
    for _ in range(50):
        x, y = ([rng.randrange(6) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        table = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, a in enumerate(x):
            for j, b in enumerate(y):
                table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
        assert passages.common_words(np.array(x), np.array(y)) == table[-1][-1]


def test_best_chain_matches_brute_force():
    rng = random.Random(8)
    for _ in range(40):
        points = sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(9)})
        a, b = (np.array(x) for x in zip(*points))
        value = {}
        for i, (x, y) in enumerate(points):
            value[i] = passages.K + max([0.0, *(value[j] - passages.GAP_COST * (x - p + y - q) for j, (p, q) in enumerate(points[:i]) if p < x and q < y)])
        first = passages.chains(a, b)[0]
        gaps = (a[first[-1]] - a[first[0]]) + (b[first[-1]] - b[first[0]])
        assert passages.K * len(first) - passages.GAP_COST * gaps == pytest.approx(max(value.values()))
