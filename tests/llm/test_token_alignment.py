"""Token groups and links against whole texts encoded one by one, on made-up and odd texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

pytest.importorskip("wearline.llm")

from wearline.llm import token_alignment
from wearline.llm.token_alignment import Rows, align_tokens, default_files, product, rate_links, token_links

ODD = [
    None, "", " ", "  x ", "a  b\n\nc", "tab\tand \n new lines \n", " ▁not a space▁", "é<s></s><unk> <|endoftext|>", "a\x00b", "　wide  space",
    "ﬁ <0x41>", "a\r\nb", "𝒳 😀😀 emoji", "ends with \n", "\n", "don't we'll I'M", "x" * 30_000, "数据 对齐 文本。", "a b", "a b",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    syllables = ["tion", "der", "qué", "éa", "un", "str", "ing", ".", "42", "'s", "\n", "-"]
    made_up = [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    return dict(enumerate(ODD + made_up))


@pytest.fixture(scope="module")
def expected(texts):
    """Tokens, groups and links by the tokenizers' own libraries on whole texts."""
    byte_level, pieces = default_files()
    a = Tokenizer.from_file(byte_level)
    a.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    b = sentencepiece.SentencePieceProcessor(model_file=pieces)
    found = {}
    for n, text in texts.items():
        if not text:
            found[n] = (0, 0, "", [])
            continue
        one, two = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        sides = [
            [(i, bytes(letters[c] for c in t)) for i, t in zip(one.ids, one.tokens)],
            [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, b.id_to_piece(i)) for i in two)],
        ]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            found[n] = (0, 0, "", [])
            continue
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), (i for i, _ in side))) for side in sides]
        cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
        for start, stop in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for e, i in side.items() if start < e <= stop) for side in ends))
        found[n] = (len(one.ids), len(two), ";".join(groups), [(ends[0][c], ends[1][c]) for c in cuts])
    return found


def test_groups_and_links_equal_whole_texts(spark, texts, expected, monkeypatch):
    monkeypatch.setattr(token_alignment, "TOGETHER", 20_000)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 500)
    monkeypatch.setattr(token_alignment, "LEARNED", 60)
    monkeypatch.setattr(token_alignment, "COUNTED", 700)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, n_a long").repartition(3)
    aligned = align_tokens(docs, *default_files()).cache()
    got = {r.row.doc_id: (r.n_a, r.n_b, r.groups, list(zip(r.link_a, r.link_b))) for r in aligned.collect()}
    assert got.keys() == expected.keys()
    for n in expected:
        assert got[n] == expected[n], texts[n][:80]
    assert expected[6] == (0, 0, "", []) and expected[7][0] > 0

    counts = Counter(link for _, _, _, links in expected.values() for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {
        i: (len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
        for i, (_, _, _, links) in expected.items()
    }
    assert {r.row.doc_id: (r.n_links, r.n_best, r.count_sum) for r in rate_links(aligned).collect()} == want


def test_links_of_every_kind():
    # Tokens "ab|c|de|f" and "a|bc|def" of the bytes "abcdef".
    a, b = np.array([2, 3, 5, 6]), np.array([1, 3, 6])
    pairs = lambda kind: sorted(zip(*(x.tolist() for x in token_links(a, b, kind))))
    assert pairs("overlap") == [(0, 0), (0, 1), (1, 1), (2, 2), (3, 2)]
    assert pairs("end") == [(1, 1), (3, 2)]
    assert pairs("group") == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (3, 2)]


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(1)
    x, y = rng.random((30, 40)) < 0.1, rng.random((25, 40)) < 0.1
    rows = lambda m: Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1])
    dense = np.zeros((30, 25), int)
    i, j, values = product(rows(x), rows(y).transposed(40))
    dense[i, j] = values
    assert (dense == x.astype(int) @ y.T.astype(int)).all()


def test_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *default_files())
    assert rate_links(aligned).count() == 0
