"""Cheapest repairs of damaged conversations, so that their turns alternate again.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Turns can be kept (K, free), given the role
user or assistant (R), deleted (D) or inserted without text (I).  Blank and
repeated turns must be deleted; a truncated turn that stays costs extra.

What a conversation needs depends only on the roles and faults of its turns,
one letter each.  Conversations with equal letters are repaired once, and
equal endings of different ones too: the automaton's nodes are the distinct
endings, and each node keeps, per state of the turn grammar, the cost to go
and the first edit of the best repair.  Read from the end and sorted, texts
with a common ending follow each other, so a task holds only the nodes of one
text at a time.

Turns are ordered by number, null first, then by role and text hash.  They
pass through a task in that order and are never gathered; of a conversation a task holds one letter per turn.  A
null role or text counts as empty.  Conversations with a null id are one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.text import written

#: Cost of each edit, and of a truncated turn that stays.
COST = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3

#: Roles by initial, and the state of the grammar that each leads to: 0 nothing yet, 1 system, 2 user, 3 assistant.
ROLES = {"u": "user", "a": "assistant"}
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)

#: The initial that an inserted or renamed turn has in each state.
MISSING = {0: "u", 1: "u", 2: "a", 3: "u"}

VISIBLE = r"[^\x20\x09-\x0D]"

Node = list[tuple[int, str]]


def _with_inserts(node: list[tuple[float, str]]) -> Node:
    """Let every state of a node also reach its end by way of inserted turns."""
    for _ in range(3):
        node = [min(best, (COST["I"] + node[NEXT[state][MISSING[state]]][0], "I")) for state, best in enumerate(node)]
    return node


#: The empty ending.
END = _with_inserts([(0, "") if state in COMPLETE else (float("inf"), "") for state in NEXT])


def node_before(letter: str, after: Node) -> Node:
    """The node whose ending is ``letter`` and the ending of ``after``.

    A letter is the initial of a turn's role, upper-case if the turn is
    truncated, or ``-`` if it must go.  Of equally cheap repairs the one whose
    edits come first in the alphabet wins; they differ in their first edit.
    """
    node = []
    for state, follow in NEXT.items():
        options = [(COST["D"] + after[state][0], "D")]
        if letter != "-":
            extra = TRUNCATED if letter.isupper() else 0
            if letter.lower() in follow:
                options.append((COST["K"] + extra + after[follow[letter.lower()]][0], "K"))
            options.append((COST["R"] + extra + after[follow[MISSING[state]]][0], "R"))
        node.append(min(options))
    return _with_inserts(node)


def edits(letters: str, nodes: list[Node]) -> str:
    """The edits of the best repair; ``nodes[i]`` belongs to the last ``i`` letters."""
    state, at, found = 0, 0, []
    while edit := nodes[len(letters) - at][state][1]:
        found.append(edit)
        if edit in "IR":
            state = NEXT[state][MISSING[state]]
        elif edit == "K":
            state = NEXT[state][letters[at].lower()]
        at += edit != "I"
    return "".join(found)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``letters, cost, audit`` of letters sorted by their reverse; nodes of a common ending stay."""
    nodes, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for turned in batch["turned"].to_pylist():
            common = next((i for i, (x, y) in enumerate(zip(turned, last)) if x != y), min(len(turned), len(last)))
            del nodes[common + 1 :]
            for letter in turned[common:]:
                nodes.append(node_before(letter, nodes[-1]))
            last = turned
            costs.append(nodes[-1][0][0])
            audits.append(edits(turned[::-1], nodes))
        yield pa.record_batch([batch["letters"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["letters", "cost", "audit"])


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _faults(turns: DataFrame) -> DataFrame:
    """``conv, turn, initial, fault`` and sort keys of every turn; a turn has its first fault only."""
    narrow = turns.select(
        "conv", "turn", "role", "h1", "h2", (~F.col("text").rlike(VISIBLE)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    ).repartition("conv")
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "h1", "h2").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("cut"), "truncated")
    return narrow.select("conv", "turn", "role", "h1", "h2", _initial(F.col("role")).alias("initial"), fault.alias("fault"))


MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters and measures of every conversation, from turns in order."""
    names = ["conv", "letters", *MEASURES]
    schema = pa.schema([("conv", pa.int64()), ("letters", pa.string()), *((m, pa.int64()) for m in MEASURES)])

    def row(conv, letters, first, last, distinct, counts, illegal):
        gaps = last - first + 1 - distinct if distinct else 0
        return conv, letters.decode(), gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal

    def table(rows):
        return pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], names)

    state, conv = None, None
    for batch in batches:
        rows = []
        for key, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "initial", "fault"))):
            if state is None or key != conv:
                if state:
                    rows.append(row(conv, *state))
                conv, before = key, None
                state = [bytearray(), None, None, 0, {"blank": 0, "duplicate": 0, "truncated": 0}, 0]
            letter = initial if initial in ("s", "u", "a") else "o"
            if turn is not None:
                state[1] = turn if state[1] is None else state[1]
                state[3] += turn != state[2]
                state[2] = turn
            if fault:
                state[4][fault] += 1
            state[5] += before is not None and before + letter not in ("su", "ua", "au")
            before = letter
            state[0] += (letter if not fault else letter.upper() if fault == "truncated" else "-").encode()
        if rows:
            yield table(rows)
    if state:
        yield table([row(conv, *state)])


class _Repaired:
    """Digest of one conversation's repaired lines, written turn by turn as its audit says."""

    def __init__(self, audit: str):
        self.edits, self.state, self.digest, self.mark = iter(audit), 0, hashlib.sha256(), ""

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.mark}{role}:{text}".encode())
        self.state, self.mark = NEXT[self.state][role[:1]], "\n"

    def add(self, role: str | None = None, text: str = "") -> None:
        """Write the turns inserted here and then the given one; without a role, only the former."""
        while (edit := next(self.edits, "")) == "I":
            self._write(ROLES[MISSING[self.state]], "")
        if role is not None and edit != "D":
            self._write(ROLES[MISSING[self.state]] if edit == "R" else role, text)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every repaired conversation; its audit comes before its turns."""

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv", "digest"])

    conv = repaired = None
    for batch in batches:
        done = []
        for key, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is None:
                repaired.add(role, text)
                continue
            if repaired:
                repaired.add()
                done.append((conv, repaired.digest.hexdigest()))
            conv, repaired = key, _Repaired(audit)
        yield table(done)
    if repaired:
        repaired.add()
        yield table([(conv, repaired.digest.hexdigest())])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, ``cost`` and
    ``audit`` (the edits in order) of the repair, and ``repaired_sha256``, the
    digest of its ``role:text`` lines.
    """
    filled = turns.select(
        F.col(conv_id).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(7), "text")})
    order = ["conv", "turn", "role", "h1", "h2"]

    fields = ", ".join(f"{m} long" for m in MEASURES)
    measured = written(
        _faults(filled).sortWithinPartitions(*order).select("conv", "turn", "initial", "fault").mapInArrow(_measure, f"conv long, letters string, {fields}"),
        "conversation-letters",
    )
    distinct = measured.select("letters").distinct().withColumn("turned", F.reverse("letters"))
    repairs = distinct.repartitionByRange("turned").sortWithinPartitions("turned").mapInArrow(_repair, "letters string, cost long, audit string")
    repaired = written(measured.join(repairs, "letters").drop("letters"), "conversation-repairs")

    # The audit of a conversation precedes its turns in the same task.
    heads = repaired.select("conv", F.lit(0).alias("kind"), "audit")
    lines = heads.unionByName(filled.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    lines = lines.repartition("conv").sortWithinPartitions("conv", "kind", *order[1:])
    digests = lines.select("conv", "audit", "role", "text").mapInArrow(_digests, "conv long, digest string")
    return repaired.join(digests.withColumnRenamed("conv", "of"), F.col("conv").eqNullSafe(F.col("of"))).select(
        F.col("conv").alias(conv_id), *MEASURES, "cost", "audit", F.col("digest").alias("repaired_sha256")
    )
