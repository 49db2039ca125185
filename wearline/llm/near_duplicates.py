"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct 5-word shingles.  Equal sets are one class
from the start.  The signature of a class is read in several orders (trees);
in each, the classes are sorted, and the neighbours of a class are those with
the longest common prefix.  So the depth adapts to the region: a single shared
value suffices where few documents lie, while crowded regions are split by the
values that follow.  Neighbours become links when their full sets agree, and
linked classes form components.

Null text and text without words have an empty set and no links.  Fewer than
five words make one shingle.  Repeated rows are copies like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wearline.llm.components import connected_components
from wearline.llm.text import LOWER_BYTES, written

SHINGLE = 5
SIMILARITY = 0.75

#: Orders of the signature and values in each; 0.25 ** TREES bounds the chance to miss a pair at the threshold.
TREES, DEPTH = 12, 8

#: Neighbours on each side of a document in every order: of any component, and in the search between components.
REACH, FAR_REACH = 1, 24

#: First values that neighbours share in the search between components; (1 - 0.75 ** FAR_SHARED) ** TREES bounds the chance
#: that no order qualifies a pair at the threshold.
FAR_SHARED = 2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOPES = (_RANDOM.integers(0, 2**31, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint32)
_OFFSETS = _RANDOM.integers(0, 2**32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z."""
    words = text.translate(LOWER_BYTES).split() if text else []
    if len(words) < SHINGLE:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for i, factor in enumerate(_FACTORS):
        mixed += hashed[i : i + len(mixed)] * factor
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of the set under each hash function, big-endian so that bytes sort like numbers."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SLOPES), 2**32 - 1, np.uint32)
    for i in range(0, len(small), 2048):
        np.minimum(least, (small[i : i + 2048, None] * _SLOPES + _OFFSETS).min(axis=0), out=least)
    return least.astype(">u4").tobytes()


@F.pandas_udf(T.StructType().add("n", T.LongType()).add("id", T.BinaryType()).add("signature", T.BinaryType()))
def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            found = shingle_set(text)
            rows.append((len(found), xxh3_128_digest(found.tobytes()), signature(found) if len(found) else b""))
        yield pd.DataFrame(rows, columns=["n", "id", "signature"])


@F.pandas_udf(T.BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether the full sets of two texts reach the similarity."""
    same, last, kept = [], None, None
    for a, b in zip(left, right):
        if b != last:
            last, kept = b, shingle_set(b)
        own = shingle_set(a)
        both = len(np.intersect1d(own, kept, assume_unique=True))
        same.append(both >= SIMILARITY * (len(own) + len(kept) - both))
    return pd.Series(same, dtype=bool)


def _neighbours(reach: int, shared: int):
    """Pairs of rows at most ``reach`` apart that share ``shared`` first values and lie in different
    components, and the rows at both ends of the partition."""
    ends_of = ["id", "part", "tree", "key"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("part", pa.int64()), ("tree", pa.int32()), ("key", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = tail = None
        seen = 0
        for batch in batches:
            seen += batch.num_rows
            table = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or head.num_rows < reach:
                head = table.slice(0, reach)
            ids, part, tree = (table[c].to_numpy() for c in ("id", "part", "tree"))
            first = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint32).reshape(len(ids), DEPTH)
            known = 0 if tail is None else tail.num_rows
            for step in range(1, reach + 1):
                at = np.arange(max(0, known - step), len(ids) - step)
                at = at[(tree[at] == tree[at + step]) & (part[at] != part[at + step])]
                at = at[(first[at, :shared] == first[at + step, :shared]).all(axis=1)]
                a, b = np.minimum(ids[at], ids[at + step]), np.maximum(ids[at], ids[at + step])
                none = [pa.nulls(len(at), f.type) for f in list(schema)[2:]]
                yield pa.record_batch([a, b, *none], schema=schema)
            tail = table.slice(max(0, table.num_rows - reach))
        if tail is not None:  # in a short partition both ends hold some rows; they are named once
            for end in (head, tail.slice(max(0, head.num_rows + tail.num_rows - seen))):
                own = [end[c] for c in ends_of]
                yield pa.record_batch([own[0], pa.nulls(end.num_rows, pa.int64()), *own[1:]], schema=schema)

    return find


def _candidates(classes: DataFrame, reach: int, shared: int) -> DataFrame:
    """Distinct pairs of classes (``a`` < ``b``) that are neighbours in one of the orders."""
    trees = classes.select("id", "part", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("key"), "id", "part"
    )
    order, schema = ["tree", "key", "id"], "a long, b long, part long, tree int, key binary"
    in_order = trees.repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(in_order.mapInArrow(_neighbours(reach, shared), schema), "near-neighbours")
    # The few rows at the ends of the partitions are neighbours across them.
    ends = found.where("b is null").select("tree", "key", F.col("a").alias("id"), "part")
    across = ends.repartition(1).sortWithinPartitions(*order).mapInArrow(_neighbours(reach, shared), schema)
    return found.union(across).where("b is not null").select("a", "b").distinct()


def _centres(classes: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of the classes of every crowded region with its most central one.

    Copies edited in different places resemble their original more than each
    other, and the neighbours of a copy rarely include the original when there
    are many.  The original has the signature values that most of them share,
    so the class whose values are the most common ones stands for it.
    """
    trees = classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * FAR_SHARED})").alias("key"), "id"
    )
    crowds = trees.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * FAR_REACH).drop("n")
    crowded = written(trees.join(crowds, ["tree", "key"]), "near-crowds")
    values = classes.join(crowded.select("id").distinct(), "id").select(
        "id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES * DEPTH - 1))).alias("at")
    ).select("id", "at", F.expr("substring(signature, at * 4 + 1, 4)").alias("value"))
    common = values.groupBy("at", "value").agg(F.log(F.count(F.lit(1))).alias("weight"))
    weights = values.join(common, ["at", "value"]).groupBy("id").agg(F.sum("weight").alias("weight"))
    centres = crowded.join(weights, "id").groupBy("tree", "key").agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    pairs = crowded.join(centres, ["tree", "key"]).where("id != centre")
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _links(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of rows whose full sets are similar."""
    side = lambda name: rows.select(F.col("row_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_similar("text_a", "text_b")).select("a", "b")


def _components(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every linked class.

    The first round compares close neighbours, and the classes of crowded
    regions with central ones.  In a crowded region the neighbours may all belong to one component while a document at its rim resembles only few
    of them, so the second round looks further, but only between components.
    """
    near = _candidates(classes.withColumn("part", F.col("id")), REACH, 1).union(_centres(classes)).distinct()
    first = connected_components(_links(rows, near))
    placed = classes.join(first, F.col("id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "id"))
    far = _candidates(placed.select("id", "part", "signature"), FAR_REACH, FAR_SHARED)
    return connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links(rows, far)))


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``n_shingles``, ``component_id`` and ``keep``.

    ``component_id`` is the smallest id of the component; ``keep`` marks one
    row of it, the one with that id, or the first of several such rows.
    """
    rows = written(
        docs.select(
            F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
            F.monotonically_increasing_id().alias("row_id"), _sketch(F.col(text).cast("binary")).alias("sketch"),
        ),
        "near-sketches",
    )
    sets = rows.where("sketch.n > 0").groupBy("sketch.id").agg(
        F.min("row_id").alias("class"), F.first("sketch.signature").alias("signature")
    )
    sets = written(sets.select(F.col("id").alias("set_id"), F.col("class").alias("id"), "signature"), "near-sets")
    texts = rows.select("row_id", F.col("row")[text].cast("binary").alias("text"))
    components = _components(texts, sets.select("id", "signature"))

    member = sets.select("set_id", "id").join(components, F.col("id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "id").alias("component")
    )
    slim = rows.select("row_id", "doc_id", "sketch.n", F.col("sketch.id").alias("set_id"))
    placed = written(slim.where("n > 0").join(member, "set_id").select("row_id", "doc_id", "component"), "near-members")
    best = placed.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("keeper")
    )
    verdict = placed.join(best, "component").select("row_id", "component_id", (F.col("row_id") == F.col("keeper")).alias("keep"))
    return rows.join(verdict, "row_id", "left").select(
        "row", F.col("sketch.n").alias("n_shingles"),
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("keep", F.lit(True)).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, and those without words, with their columns unchanged."""
    return group_near_duplicates(docs).where("keep").select("row.*")
