"""Remove lines that nearly repeat across a corpus, keeping one of each kind.

Lines are compared by their character shingles: MinHash signatures, banding
with high recall, a check of the exact Jaccard similarity, and distributed
union-find.  Of each component the first line stays, by document id and
position.  Signatures are made where the texts lie, so that only they are
shuffled; texts move where two lines are compared.

Lines without a visible character are left alone.  A line shorter than a
shingle is one shingle.  Equal rows are one document and share their fate.  A
document whose lines all go has no text left and goes too; one with null or
blank text stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.components import connected_components
from wearline.llm.text import row_key, written

#: Characters in a shingle, few enough that lines of 40 characters link across a changed one, and the share of common shingles from which lines count as equal.
SHINGLE = 5
SIMILARITY = 0.75

#: Bands of ROWS signature values; a pair at the threshold is missed with probability (1 - 0.75 ** ROWS) ** BANDS = 0.0011.
BANDS, ROWS = 18, 4
VALUES = BANDS * ROWS

#: Bits of the sketch in which lines may differ to be compared; a pair at the threshold differs in more with probability below 0.0002.
SKETCH, MOST_DIFFERENT = 64, 18

#: Buckets with more lines than this are thinned out first, over some of the bands.
CROWD, CROWD_BANDS = 16, 6

#: Bytes of lines signed together, and rows up to which a table goes to the texts instead of the texts to it.
TOGETHER, SENT = 200_000, 1_000_000

_FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.random.default_rng(6).integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingle(line: str, at: Column) -> Column:
    """One shingle of the UTF-16 column ``line``, whose characters have a fixed width."""
    return F.substring(F.col(line), at * 2 + 1, F.lit(2 * SHINGLE))


def _starts(line: str) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.lit(0), F.octet_length(F.col(line)).cast("int") / 2 - SHINGLE).cast("int"))


def _doc(text: str, doc_id: str) -> Column:
    """The :func:`row_key` of a document in 16 bytes."""
    return F.unhex(row_key(doc_id, text))


def _near(small: DataFrame) -> DataFrame:
    """A written table, to be sent to every executor in a join if it has few rows."""
    return F.broadcast(small) if small.count() <= SENT else small


def _lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc``, ``doc_id``, ``pos``, ``line`` and its 128-bit key (``k1``, ``k2``) of all lines with a visible character."""
    lines = docs.select(_doc(text, doc_id).alias("doc"), F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumns(
        {"k1": F.xxhash64("line"), "k2": F.xxhash64(F.lit(7), "line")}
    )


def _mixed(values: np.ndarray) -> np.ndarray:
    """The upper half of 64-bit values after every bit has reached it."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((values ^ (values >> np.uint64(27))) >> np.uint64(32)).astype(np.uint32)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines (none empty or with a line break), and where those of each line start."""
    codes = np.frombuffer("\n".join(lines).encode("utf-16-le"), np.uint16)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    wide = np.zeros(len(codes) + SHINGLE, np.uint64)
    wide[: len(codes)] = codes
    wide[: len(codes)] += np.uint64(1)
    sums = np.zeros(len(codes), np.uint64)
    for k, factor in enumerate(_FACTORS):
        sums += wide[k : k + len(codes)] * factor
    short = np.flatnonzero(sizes < SHINGLE)
    at = starts[short, None] + np.arange(SHINGLE)
    sums[starts[short]] = (np.where(at < ends[short, None], wide[at], np.uint64(0)) * _FACTORS).sum(axis=1, dtype=np.uint64)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    first = np.cumsum(counts) - counts
    return _mixed(sums[np.repeat(starts - first, counts) + np.arange(int(counts.sum()))]), first


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes (a row per line) and sketches (a bit of each of 64 signature values) of lines.

    Every odd factor puts the hashes into an order of its own.  The least value
    of a set is equally likely to come from each of its members, so equal values
    estimate the similarity.
    """
    hashes, first = shingle_hashes(lines)
    least, ordered = np.empty((VALUES, len(lines)), np.uint32), np.empty_like(hashes)
    for row, factor in zip(least, _ORDERS):
        np.multiply(hashes, factor, out=ordered)
        np.minimum.reduceat(ordered, first, out=row)
    parts = least.reshape(BANDS, ROWS, -1).astype(np.uint64) * _FACTORS[:ROWS, None]
    bits = (least[:SKETCH] >> np.uint32(8) & np.uint32(1)).astype(np.uint64) << np.arange(SKETCH, dtype=np.uint64)[:, None]
    return _mixed(parts.sum(axis=1, dtype=np.uint64)).T.view(np.int32), np.bitwise_or.reduce(bits, axis=0).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["line"]).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, stop in zip(edges, edges[1:]):
            rows = batch.slice(start, stop - start)
            bands, sketch = signatures(rows["line"].to_pylist())
            starts = pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32())
            bands = pa.ListArray.from_arrays(starts, pa.array(np.ascontiguousarray(bands).ravel()))
            yield pa.record_batch([rows["k1"], rows["k2"], bands, pa.array(sketch)], ["k1", "k2", "bands", "sketch"])


def _signatures(lines: DataFrame) -> DataFrame:
    """``id``, key, ``bands``, ``sketch`` and number of ``copies`` of every distinct line."""
    signed = lines.select("k1", "k2", "line").mapInArrow(_sign, "k1 long, k2 long, bands array<int>, sketch long")
    distinct = signed.groupBy("k1", "k2").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
    return written(distinct.select(F.monotonically_increasing_id().alias("id"), "*"), "line-signatures")


def _banded(signed: DataFrame, *columns: str | Column, bands: int = BANDS) -> DataFrame:
    """The columns and ``band``, the number and hash of each of the first bands."""
    rows = signed.select(*columns, F.posexplode(F.slice("bands", 1, bands)).alias("number", "hash"))
    return rows.withColumn("band", F.shiftleft(F.col("number").cast("long"), 32) + F.col("hash")).drop("number", "hash")


def _alike(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_DIFFERENT


def _with_ends(signed: DataFrame) -> DataFrame:
    """The lines of crowded buckets, each paired with the smallest and the largest line of its bucket if their sketches are alike."""
    banded = _banded(signed, "id", bands=CROWD_BANDS)
    crowded = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    crowded = _near(written(crowded.where(F.col("n") > CROWD).select("band", "low", "high"), "line-crowds"))
    ends = banded.join(crowded, "band").select("id", F.explode(F.array("low", "high")).alias("end")).where("id != end")
    pairs = ends.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()
    side = lambda n: signed.select(F.col("id").alias(n), F.col("sketch").alias(f"sketch_{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_alike("sketch_a", "sketch_b")).select("a", "b")


def pairs_across(band: np.ndarray, part: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal ``band``, different ``part`` and sketches alike, of rows sorted by band and part.

    The partners of a row begin behind the last row of its part, so rows of one part never meet.
    """
    if not len(band):
        return
    new_band = band[1:] != band[:-1]
    band_ends, part_ends = (np.append(np.flatnonzero(new) + 1, len(band)) for new in (new_band, new_band | (part[1:] != part[:-1])))
    stop, other = (np.repeat(ends, np.diff(ends, prepend=0)) for ends in (band_ends, part_ends))
    row = np.flatnonzero(other < stop)
    stop, other = stop[row], other[row]
    while len(row):
        alike = np.bitwise_count((sketch[row] ^ sketch[other]).view(np.uint64)) <= MOST_DIFFERENT
        yield row[alike], other[alike]
        other = other + 1
        left = other < stop
        row, stop, other = row[left], stop[left], other[left]


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids within the buckets of sorted rows; a bucket may reach over several batches."""
    names = ("band", "part", "sketch", "id")

    def pairs(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids = columns[3]
        for a, b in pairs_across(*columns[:3]):
            if len(a):
                yield pa.record_batch([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [batch[n].to_numpy() for n in names]
        if not batch.num_rows:
            continue
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if held and (last or held[-1][0][-1] != columns[0][-1]):
            yield from pairs([np.concatenate(c) for c in zip(*held, [c[:last] for c in columns])])
            held = []
        elif last:
            yield from pairs([c[:last] for c in columns])
        held.append([c[last:] for c in columns])
    if held:
        yield from pairs([np.concatenate(c) for c in zip(*held)])


def _between(signed: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs of lines that share a bucket, lie in different components and have sketches alike."""
    placed = signed.join(_near(components), F.col("id") == F.col("node"), "left")
    # Most lines have no component yet; leaving it null keeps the shuffled rows small.
    buckets = _banded(placed, "id", "sketch", "component").repartition("band")
    buckets = buckets.select("band", F.coalesce("component", "id").alias("part"), "sketch", "id").sortWithinPartitions("band", "part")
    return buckets.mapInArrow(_compare_buckets, "a long, b long").distinct()


def _shingle_set(line: str) -> Column:
    """64-bit hashes of the distinct shingles of the UTF-16 column ``line``."""
    return F.array_distinct(F.transform(_starts(line), lambda at: F.xxhash64(_shingle(line, at))))


def _similar(pairs: DataFrame, lines: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    near = written(pairs, "line-pairs")
    side = lambda rows, n: rows.select(*(F.col(c).alias(n if c == "id" else f"{c}_{n}") for c in rows.columns))
    wanted = near.select(F.col("a").alias("id")).union(near.select(F.col("b").alias("id"))).distinct()
    keys = _near(written(signed.select("id", "k1", "k2").join(wanted, "id"), "line-keys"))
    texts = lines.select("k1", "k2", "line").join(keys, ["k1", "k2"]).dropDuplicates(["id"]).select("id", "line")
    texts = written(texts, "line-texts")
    joined = near.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    wide = joined.select("a", "b", *(F.encode(c, "UTF-16BE").alias(c) for c in ("line_a", "line_b")))
    sets = wide.select("a", "b", _shingle_set("line_a").alias("x"), _shingle_set("line_b").alias("y"))
    sizes = sets.select("a", "b", F.size(F.array_intersect("x", "y")).alias("both"), (F.size("x") + F.size("y")).alias("total"))
    similar = F.col("both") >= SIMILARITY * (F.col("total") - F.col("both"))
    # A filter would move below the projections and cut the shingles anew for each use; exploding stays above.
    return sizes.select("a", "b", F.explode(F.when(similar, F.array(F.lit(1))))).select("a", "b")


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc`` (a key of id and text) and ``dropped`` (positions of its lines that go)."""
    lines = _lines(docs, text, doc_id)
    signed = _signatures(lines)
    # The first comparison joins most lines of crowded buckets; the second one is complete between what is left apart.
    components = written(connected_components(_similar(_with_ends(signed), lines, signed)), "line-components")
    links = _similar(_between(signed, components), lines, signed)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    # Lines that are alone of their kind stay in any case.
    kinds = signed.join(components, F.col("id") == F.col("node"), "left").where("component is not null or copies > 1")
    kinds = _near(written(kinds.select("k1", "k2", F.coalesce("component", "id").alias("kind")), "line-kinds"))
    placed = written(lines.select("k1", "k2", "doc", "doc_id", "pos").join(kinds, ["k1", "k2"]).drop("k1", "k2"), "line-places")
    first = placed.groupBy("kind").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc", "pos")).alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("kind", F.col("first.doc").alias("first_doc"), F.col("first.pos").alias("first_pos"))
    dropped = placed.join(first, "kind").where("doc != first_doc or pos != first_pos")
    return dropped.groupBy("doc").agg(F.collect_set("pos").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``row`` (the columns of ``docs`` with the remaining text), ``n_lines`` and ``n_dropped``; emptied documents go."""
    gone = _near(written(repeated_lines(docs, text, doc_id), "line-drops"))
    rows = docs.select(F.struct("*").alias("row"), _doc(text, doc_id).alias("doc")).join(gone, "doc", "left")
    lines = F.split(F.col("row")[text], "\n")
    rest = F.filter("lines", lambda line, i: ~F.array_contains("dropped", i))
    rows = rows.withColumn("lines", lines).withColumn("rest", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(rest))
    left = F.col("dropped").isNull() | F.exists("rest", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    joined = F.when(F.col("dropped").isNull(), F.col("row")[text]).otherwise(F.array_join("rest", "\n"))
    return rows.where(left).select(
        F.col("row").withField(f"`{text}`", joined).alias("row"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
