"""Texts whose sets of 3-word shingles nearly agree, joined by signature trees.

Equal sets are one class from the start.  Two sets of at most ``u`` shingles
that reach the similarity differ in few of them, so when the hash space is cut
into more parts than that, some parts hold the same shingles in both.  Classes
with an equal part are gathered into one cluster; no link leaves its cluster.

Every cluster is searched by a signature tree.  Its nodes hold the OR-combined
bitmaps of the shingles below them and the range of their sizes; pairs of
nodes are followed from the root and left where the largest possible overlap
is too small.  Pairs of texts that remain are compared by their full sets.
Pairs that are connected already are skipped.  A large cluster is
cut into blocks, each with a tree of its own: a few texts common to all blocks
connect most of it, and what then still stands apart meets every block.

Null text and text without words have an empty set and no links.  Fewer than
three words make one shingle.  Repeated rows are copies like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from wearline.llm.components import connected_components
from wearline.llm.passages import word_hashes
from wearline.llm.text import written

SHINGLE = 3

#: Least size of the intersection in per cent of the union.
SIMILARITY = 90

#: Texts and shingles in a block, texts that all blocks of a cluster share, and children of a node.
BLOCK_TEXTS, BLOCK_SHINGLES, COMMON_TEXTS, FAN_OUT = 2_000, 2_000_000, 32, 8

#: Bytes of bitmaps looked at together.
MEMORY = 1 << 25

_FACTORS = np.random.default_rng(13).integers(0, 2**63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z."""
    words = word_hashes(text)
    length = min(SHINGLE, len(words))
    n = len(words) - length + 1 if length else 0
    mixed = np.zeros(n, np.uint64)
    for i in range(length):
        mixed += words[i : i + n] * _FACTORS[i]
    return np.unique(_mixed(mixed))


def largest_difference(size: int) -> int:
    """Most shingles that are in only one of two similar sets of at most ``size`` shingles."""
    return 2 * size * (100 - SIMILARITY) // (100 + SIMILARITY)


def _levels(size: int) -> list[int]:
    """Upper size bounds of the one or two ranges in which a set of ``size`` looks for partners."""
    bound = 9
    while bound < size:
        bound = bound * 4 // 3 + 1
    following = bound * 4 // 3 + 1
    return [bound, following] if 100 * size >= SIMILARITY * (bound + 1) else [bound]


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a set; any two similar sets that differ have one in common.

    There are ``spare`` parts more than needed, so as many of the thinnest
    ones, which unrelated texts share most often, can be left out.
    """
    keys = []
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles * _FACTORS[SHINGLE]))])
    for bound in _levels(len(shingles)) if len(shingles) else []:
        differing = largest_difference(bound)
        if not differing:
            continue
        spare = 1 + differing // 8
        n = differing + 1 + spare
        starts = np.arange(1, n, dtype=np.uint64) * np.uint64(2**64 // n)
        edges = np.concatenate([[0], np.searchsorted(shingles, starts), [len(shingles)]])
        sizes = np.diff(edges)
        thick = np.flatnonzero(sizes >= np.partition(sizes, spare)[spare])
        content = total[edges[thick + 1]] - total[edges[thick]]
        keys.append(_mixed(content + _mixed(thick.astype(np.uint64) * np.uint64(2**32) + np.uint64(bound))))
    return np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)


@F.pandas_udf(T.StructType().add("n", T.LongType()).add("id", T.LongType()).add("keys", T.ArrayType(T.LongType())))
def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        sets = [shingle_set(text) for text in batch]
        ids = [xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets]
        yield pd.DataFrame({"n": [len(s) for s in sets], "id": ids, "keys": [part_keys(s) for s in sets]})


class SignatureTree:
    """Nodes over a list of sets, level by level; level 0 holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        # Wide bitmaps hide few shingles behind each other.
        width = 1 << max(6, min(int(32 * sizes.max() - 1).bit_length(), int(MEMORY * 8 // len(sets)).bit_length() - 1))
        bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, shingles in zip(bits, sets):
            flags = np.zeros(width, bool)
            flags[shingles >> np.uint64(65 - width.bit_length())] = True
            row[:] = np.packbits(flags).view(np.uint64)
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(bits) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at),
            ))
            bits = self.levels[-1][0]

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below the nodes ``a`` and ``b`` may be similar, by sizes and the largest overlap."""
        bits, low, high, hidden = self.levels[level]
        fits = (100 * high[a] >= SIMILARITY * low[b]) & (100 * high[b] >= SIMILARITY * low[a])
        at = np.flatnonzero(fits)
        common = np.bitwise_count(bits[a[at]] & bits[b[at]]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a[at]], hidden[b[at]])
        fits[at] = (100 + SIMILARITY) * common >= SIMILARITY * (low[a[at]] + low[b[at]])
        return fits

    def pairs(self, apart=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets (``a`` < ``b``) that may be similar; ``apart(a, b)`` tells which pairs are still of interest."""
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            step = max(1, MEMORY // (8 * self.levels[level][0].shape[1]))
            if len(a) > step:
                waiting += [(level, a[i : i + step], b[i : i + step]) for i in range(0, len(a), step)][::-1]
                continue
            if level == 0:
                keep = (a < b) if apart is None else (a < b) & apart(a, b)
                a, b = a[keep], b[keep]
            keep = self.possible(level, a, b)
            a, b = a[keep], b[keep]
            if level == 0:
                yield a, b
            elif len(a):
                child = np.arange(FAN_OUT)
                left = np.repeat(a * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(child, FAN_OUT), len(a))
                right = np.repeat(b * FAN_OUT, FAN_OUT**2) + np.tile(child, len(b) * FAN_OUT)
                keep = (left <= right) & (right < len(self.levels[level - 1][0]))
                waiting.append((level - 1, left[keep], right[keep]))


def connecting_links(sets: list[np.ndarray], part: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that connect all linked sets; those with an equal ``part`` are connected already."""
    part, found = np.unique(part, return_inverse=True)[1], []
    for left, right in SignatureTree(sets).pairs(lambda a, b: part[a] != part[b]):
        for a, b in zip(left.tolist(), right.tolist()):
            if part[a] == part[b]:
                continue
            x, y = sets[a], sets[b]
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            if 100 * both >= SIMILARITY * (len(x) + len(y) - both):
                found.append((a, b))
                part[part == part[b]] = part[a]
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the blocks of sorted rows; small blocks share a tree."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        ids, sets = [r[2] for r in rows], [shingle_set(r[4]) for r in rows]
        found = connecting_links(sets, np.array([r[3] for r in rows]))
        return pa.record_batch([pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

    held, size, block = [], 0, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("cluster", "block", "id", "part", "text", "n"))):
            if row[:2] != block and (len(held) >= BLOCK_TEXTS // 4 or size >= BLOCK_SHINGLES // 4):
                yield links(held)
                held, size = [], 0
            block = row[:2]
            held.append(row)
            size += row[5]
    if held:
        yield links(held)


def _links(members: DataFrame) -> DataFrame:
    """Connecting links within each block of ``cluster, block, id, part, text, n``."""
    in_order = members.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "n", "id")
    return in_order.select("cluster", "block", "id", "part", "text", "n").mapInArrow(_search, "a long, b long")


def _clusters(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the classes that share a part with another one."""
    parts = classes.select("id", F.explode("keys").alias("key"))
    shared = parts.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("key", "a")
    return connected_components(parts.join(shared, "key").select("a", F.col("id").alias("b")))


def _components(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every linked class."""
    members = classes.drop("keys").join(_clusters(classes).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("cluster").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("texts"))
    members = members.join(sizes, "cluster").join(rows.select("row_id", "text"), "row_id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = written(members.withColumn("own", own), "similar-members")

    # A text is common to all blocks of its cluster by its hash.
    common = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("texts") / COMMON_TEXTS))) == 0
    everywhere = F.when(common & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    links = written(_links(members.withColumn("part", F.col("id")).withColumn("block", F.explode(everywhere))), "similar-links")
    first = connected_components(links)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return first

    placed = large.join(first.select(F.col("node").alias("id"), F.col("component").alias("part")), "id", "left")
    placed = written(placed.withColumn("part", F.coalesce("part", "id")), "similar-placed")
    counted = placed.groupBy("cluster", "part").count().groupBy("cluster").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), (F.sum("count") - F.max("count")).alias("strays")
    )
    placed = placed.join(counted.where("strays > 0"), "cluster").withColumn("turns", F.ceil(F.col("strays") / BLOCK_TEXTS).cast("int"))
    turn = lambda turn, block: (turn * F.col("blocks") + block).cast("int")
    all_turns = F.sequence(F.lit(0), F.col("turns") - 1)
    stays = placed.withColumn("block", F.explode(F.transform(all_turns, lambda t: turn(t, F.col("own")))))
    own_turn = F.pmod(F.xxhash64("id", F.lit(2)), F.col("turns"))
    visits = placed.where("part != main").withColumn(
        "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: turn(own_turn, b)))
    )
    return connected_components(links.union(_links(stays.union(visits))))


def group_similar_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included.
    """
    rows = written(
        docs.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id"), _sketch(F.col(text).cast("binary")).alias("sketch")
        ),
        "similar-sketches",
    )
    classes = written(
        rows.where("sketch.n > 0").groupBy("sketch.id").agg(
            F.min("row_id").alias("row_id"), F.first("sketch.n").alias("n"), F.first("sketch.keys").alias("keys")
        ),
        "similar-classes",
    )
    components = _components(rows.select("row_id", F.col("row")[text].cast("binary").alias("text")), classes)

    placed = rows.select("row_id", F.col("row")[doc_id].alias("doc_id"), "sketch.n", "sketch.id").where("n > 0")
    placed = placed.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "row_id", "doc_id", F.coalesce("component", "id").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(smallest, "component").select("row_id", "component_id")
    return rows.select("row_id", "row", F.col("sketch.n").alias("n_shingles")).join(found, "row_id", "left").select(
        "row", "n_shingles", F.coalesce("component_id", F.col("row")[doc_id]).alias("component_id")
    )
