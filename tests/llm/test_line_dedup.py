"""Line deduplication against all-pairs comparison on made-up lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("wearline.llm")

from wearline.llm import line_dedup
from wearline.llm.line_dedup import drop_repeated_lines


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def expected(rows):
    """Remaining text per document, None where it goes."""
    lines = [(doc, pos, line) for doc, text in rows if text for pos, line in enumerate(text.split("\n")) if line.strip()]
    parent = list(range(len(lines)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [shingles(line) for _, _, line in lines]
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    first = {}
    for i, (doc, pos, _) in enumerate(lines):
        first[root(i)] = min(first.get(root(i), (doc, pos)), (doc, pos))
    gone = {(doc, pos) for i, (doc, pos, _) in enumerate(lines) if first[root(i)] != (doc, pos)}
    out = {}
    for doc, text in rows:
        rest = [line for pos, line in enumerate((text or "").split("\n")) if (doc, pos) not in gone]
        touched = any(d == doc for d, _ in gone)
        out[doc] = text if not touched else "\n".join(rest) if any(x.strip() for x in rest) else None
    return {d: t for d, t in out.items() if t is not None or dict(rows)[d] is None}


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    kinds = ["".join(rng.choice("abcdefgé ") for _ in range(rng.choice((4, 40, 70, 200)))) for _ in range(25)]
    rows = [(0, None), (1, ""), (2, " \n\n"), (3, "}\n}\n}"), (4, "}")]
    for doc in range(5, 60):
        own = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(kinds))
            if rng.random() < 0.5 and len(line) >= 40:
                line[rng.randrange(len(line))] = "#"
            own.append("".join(line))
        own.append(f"only here {rng.random()} {rng.random()}")
        rows.append((doc, "\n".join(own[rng.randrange(2) :])))
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, pos int, lines string")
    got = drop_repeated_lines(table).select("row.*").collect()
    assert {r.doc_id: r.text for r in got} == expected(rows)
    assert got[0].pos == 1 and got[0].lines == "x"


def test_crowded_group_around_one_line(spark):
    """Edited copies that resemble the line they come from, but not each other."""
    rng = random.Random(2)
    rows = []
    for group in range(3):
        base = "".join(rng.choice("abcdefghijklmnop ") for _ in range(400))
        copies = [base]
        for _ in range(80):
            line = list(base)
            for part in range(8):
                line[part * 50 + rng.randrange(5, 45)] = "#"
            copies.append("".join(line))
        rng.shuffle(copies)
        rows += [(len(rows) + i, line) for i, line in enumerate(copies)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.*").collect()
    assert {r.doc_id: r.text for r in got} == expected(rows)
    assert len(got) == 3


def test_short_lines_with_one_changed_character(spark):
    rng = random.Random(4)
    rows = []
    for length in range(40, 81, 2):
        line = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(length))
        rows += [(len(rows), line), (len(rows) + 1, line[: length // 2] + "#" + line[length // 2 + 1 :])]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.*").collect()
    assert {r.doc_id: r.text for r in got} == dict(rows[::2])


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "some line of text\nother words here")] * 2 + [(2, "some line of text\nnew in the second")]
    got = sorted(tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, schema)).select("row.*").collect())
    assert got == [rows[0], rows[0], (2, "new in the second")]
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_texts_are_signed_where_they_lie(spark, monkeypatch):
    plans, write = {}, line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().toString()) and write(df, name))
    docs = spark.createDataFrame([(1, "some line of text"), (2, "some line of text")], "doc_id long, text string")
    assert drop_repeated_lines(docs).count() == 1
    shuffled, _, texts = plans["line-signatures"].partition("== Physical Plan ==")[2].partition("MapInArrow")
    assert "Exchange" in shuffled and texts and "Exchange" not in texts


def test_signatures_estimate_the_similarity():
    rng = random.Random(5)
    line = "".join(rng.choice("abcdefgh é😀") for _ in range(2000))
    other = line[:1700] + "".join(rng.choice("ijklmnop") for _ in range(300))
    (a, b, c, d, e), sketches = line_dedup.signatures([line, other, "ab", "abc", "ab"])
    share = len(shingles(line) & shingles(other)) / len(shingles(line) | shingles(other))
    assert abs((int(sketches[0]) ^ int(sketches[1])).bit_count() / 64 - (1 - share) / 2) < 0.15
    assert (a == b).any() and not (c == d).any() and (c == e).all()


def test_buckets_over_several_batches():
    rng = np.random.default_rng(3)
    rows = sorted(zip(rng.integers(0, 12, 150).tolist(), rng.integers(0, 4, 150).tolist(), rng.integers(0, 2**20, 150).tolist(), range(150)))
    expected = sorted(
        (min(a[3], b[3]), max(a[3], b[3])) for i, a in enumerate(rows) for b in rows[:i]
        if a[0] == b[0] and a[1] != b[1] and (a[2] ^ b[2]).bit_count() <= line_dedup.MOST_DIFFERENT
    )
    for size in (1, 7, 40, 150):
        batches = [pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows[i : i + size])], ["band", "part", "sketch", "id"]) for i in range(0, 150, size)]
        got = [pair for batch in line_dedup._compare_buckets(iter(batches)) for pair in zip(batch["a"].to_pylist(), batch["b"].to_pylist())]
        assert sorted(got) == expected
