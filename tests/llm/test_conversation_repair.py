"""Repairs of conversations against trying every sequence of edits, on rows made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

pytest.importorskip("wearline.llm")

from wearline.llm.conversation_repair import END, edits, node_before, repair_conversations

ROLE = {"u": "user", "a": "assistant"}


def every_repair(turns):
    """``(cost, audit, lines)`` of all repairs with at most two turns inserted in one place; turns are (role, text, fault)."""
    gaps = [list(itertools.product("ua", repeat=n)) for n in range(3)]
    options = []
    for role, text, fault in turns:
        own = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            own += [(extra, "K", (role, text)), *((3 + extra, "R", (ROLE[r], text)) for r in "ua")]
        options.append(own)
    for inserted in itertools.product(itertools.chain(*gaps), repeat=len(turns) + 1):
        for chosen in itertools.product(*options):
            cost = 3 * sum(map(len, inserted)) + sum(c for c, _, _ in chosen)
            audit, lines = "", []
            for i, gap in enumerate(inserted):
                audit += "I" * len(gap)
                lines += [(ROLE[r], "") for r in gap]
                if i < len(chosen):
                    audit += chosen[i][1]
                    lines += [chosen[i][2]] if chosen[i][2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in lines)):
                yield cost, audit, lines


def expected(turns):
    """Measures and best repair of one conversation, given as (turn, role, text) in order."""
    seen, rated = set(), []
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rated.append((role, text, fault))
    cost, audit, lines = min(every_repair(rated), key=lambda r: r[:2])
    numbers = {t for t, _, _ in turns if t is not None}
    count = lambda name: sum(f == name for _, _, f in rated)
    starts = [role[:1] for role, _, _ in rated]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"),
        "illegal": sum((x, y) not in {("s", "u"), ("u", "a"), ("a", "u")} for x, y in zip(starts, starts[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest(),
    }


def test_repairs_equal_the_best_of_all(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No! ", "because", "", " \n", "Why?\t"]
    conversations = {None: [(None, "user", "Hi."), (4, "assistant", "Hello.")], 0: [(1, "tool", "x.")]}
    for i in range(1, 60):
        n = rng.choice((1, 2, 2, 3))
        turns = sorted(rng.sample(range(1, 8), n))
        conversations[i] = [(t, rng.choice(("system", "user", "user", "assistant", "assistant", "other")), rng.choice(texts)) for t in turns]
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, role, text in turns]
    rng.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)).collect()
    got = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in got}
    for conv, turns in conversations.items():
        assert got.pop(conv) == expected(turns), turns
    assert not got


def test_long_conversation_and_repeated_rows(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(20_001)]
    rows += [(2, 5, "user", "Once."), (2, 5, "user", "Once."), (2, 6, "assistant", "Well " * 100_000 + ".")]
    rows += [(3, None, None, None), (3, None, "user", None)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].cost, got[1].audit) == (3, "K" * 20_001 + "I")
    assert (got[2].duplicate, got[2].cost, got[2].audit, got[2].gaps) == (1, 4, "KDK", 0)
    assert (got[3].blank, got[3].gaps, got[3].audit, got[3].repaired_sha256) == (2, 0, "DD", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_nodes_depend_on_their_ending_only():
    nodes = [END]
    for letter in "auA-us"[::-1]:
        nodes.append(node_before(letter, nodes[-1]))
    assert edits("us", nodes) and edits("auA-us", nodes).count("D") >= 1
