"""Mix sources to target weights with balanced sampling by the cube method.

A source whose target is r times its size gives floor(r) copies of every
document and one more of some, each with probability r - floor(r).  Which ones
is decided by the cube method: probabilities move along directions that keep
both the number of documents and the number of words taken, until nearly all
are 0 or 1.  This runs in blocks of a source; what a block leaves undecided
meets in the blocks of the next pass.  The few documents left at the end are
settled by the choice that comes nearest to the target.

Null text has size 0, a null source is a source of its own and comes last.
Repeated rows are one document of their joint size and share its fate.  The
draw depends on the rows alone, so reruns agree.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import row_key, written

MAX_REPEATS = 3

#: Documents in one block, and documents a block leaves to the next pass or to the final choice.
BLOCK_ROWS = 5_000
UNDECIDED = 14


def share_out(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (1, 2, 3), limit: int = MAX_REPEATS) -> dict:
    """Target per source: all words shared by weight, none above ``limit`` times its size.

    The sources take ``weights`` in turn, by code point with null last; what a
    full source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(order)}
    size, target = dict(order), {}
    left = float(sum(size.values()))
    while len(target) < len(size):
        rest = [s for s in size if s not in target]
        unit = left / sum(weight[s] for s in rest)
        full = [s for s in rest if unit * weight[s] > limit * size[s]]
        for s in full or rest:
            target[s] = float(limit * size[s]) if full else unit * weight[s]
            left -= target[s]
    return target


def cube_flight(size: np.ndarray, chance: np.ndarray, draws: np.ndarray, leave: int) -> np.ndarray:
    """Move ``chance`` until at most ``leave`` values (2 at least) lie strictly between 0 and 1.

    Three documents at a time move along the one direction that changes neither
    their number nor their words.  Documents of about 1, 2, 4, 8, ... words come
    last, so that those left over can make up almost any number of words.
    """
    chance = chance.copy()
    by_size = [i for i in np.argsort(size, kind="stable") if 0 < chance[i] < 1]
    late = np.unique(np.searchsorted(size[by_size], 2.0 ** np.arange(leave)).clip(max=max(0, len(by_size) - 1)))
    queue = [*np.delete(by_size, late)[::-1], *np.take(by_size, late)[::-1]] if by_size else []
    active, rest = queue[:3], queue[3:][::-1]
    step = 0
    while len(active) == 3 and len(active) + len(rest) > leave:
        a, b, c = active
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / m if m > 0 else -chance[i] / m for i, m in zip(active, move) if m)
        down = min(chance[i] / m if m > 0 else (chance[i] - 1) / m for i, m in zip(active, move) if m)
        by = up if draws[step] * (up + down) < down else -down
        step += 1
        for i, m in zip(active, move):
            chance[i] = min(1.0, max(0.0, chance[i] + by * m))
            if min(chance[i], 1 - chance[i]) < 1e-9:
                chance[i] = round(chance[i])
        active = [i for i in active if 0 < chance[i] < 1]
        while rest and len(active) < 3:
            active.append(rest.pop())
    return chance


def land(size: np.ndarray, chance: np.ndarray, wanted: float) -> np.ndarray:
    """Settle the open values so that the words taken come nearest to ``wanted``."""
    open_rows = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(open_rows):
        return chance
    choices = np.array(list(product((0.0, 1.0), repeat=len(open_rows))))
    taken = float(size[chance == 1].sum()) + choices @ size[open_rows]
    count = np.abs(choices.sum(axis=1) - chance[open_rows].sum())
    chance = chance.copy()
    chance[open_rows] = choices[np.lexsort((count, np.abs(taken - wanted)))[0]]
    return chance


def _settle(last: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable").reset_index(drop=True)
        size = rows["size"].to_numpy(float)
        draws = np.random.default_rng(int(rows["key"][0][:15], 16)).random(len(rows) + 1)
        chance = cube_flight(size, rows["chance"].to_numpy(float), draws, UNDECIDED)
        if last:
            chance = land(size, chance, float(rows["wanted"][0]))
        return rows.assign(chance=chance)

    return settle


def mix(docs: DataFrame, text: str = "text", source: str = "source", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Copies to take of each document: one row per distinct row of ``docs``.

    Returns ``key`` (:func:`row_key` of keys, source and text), the ``keys``,
    ``source``, ``n_rows`` (equal rows), ``size`` (words in one), ``source_size``,
    ``target`` and ``copies``.  The table of sources passes through the driver.
    """
    spark = docs.sparkSession
    units = written(
        docs.select(
            row_key(*keys, source, text).alias("key"), *keys, F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n"),
        )
        .groupBy("key", *keys, "source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.first("n").alias("size")),
        "mix-units",
    )
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("size"), F.count(F.lit(1)).alias("n")).collect()
    targets = share_out([(s["source"], s["size"]) for s in sources])
    plan = []
    for s in sources:
        ratio = targets[s["source"]] / s["size"] if s["size"] else 0.0
        whole = min(int(ratio), MAX_REPEATS)
        wanted = targets[s["source"]] - whole * s["size"]
        plan.append((s["source"], s["size"], targets[s["source"]], whole, min(1.0, max(0.0, ratio - whole)), wanted, s["n"]))
    table = spark.createDataFrame(
        plan, "own string, source_size long, target double, whole int, start double, wanted double, n_units long"
    )
    joined = lambda df: df.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("own"))).drop("own")

    undecided = joined(units).select("key", "source", (F.col("size") * F.col("n_rows")).alias("size"), F.col("start").alias("chance"), "wanted", "n_units")
    largest, settled = max((s["n"] for s in sources), default=0), []
    while True:
        last = largest <= BLOCK_ROWS
        n_blocks = F.ceil(F.col("n_units") / BLOCK_ROWS)
        block = F.lit(0) if last else F.pmod(F.xxhash64("key", F.lit(len(settled))), n_blocks)
        step = written(
            undecided.withColumn("block", block.cast("long")).groupBy("source", "block").applyInPandas(
                _settle(last), "key string, source string, size long, chance double, wanted double, n_units long, block long"
            ),
            "mix-step",
        )
        done = F.col("chance").isin(0.0, 1.0)
        settled.append(step.where(done).select("key", F.col("chance").cast("int").alias("extra")))
        if last:
            break
        taken = step.where(done).groupBy(F.col("source").alias("own")).agg(F.sum(F.col("size") * F.col("chance")).alias("taken"))
        left = step.where(~done).groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("n_left"))
        undecided = (
            step.where(~done)
            .join(taken, F.col("source").eqNullSafe(F.col("own")), "left")
            .join(left, F.col("source").eqNullSafe(F.col("of")))
            .select("key", "source", "size", "chance", (F.col("wanted") - F.coalesce("taken", F.lit(0.0))).alias("wanted"), F.col("n_left").alias("n_units"))
        )
        largest = left.agg(F.max("n_left")).first()[0] or 0
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    return joined(units).join(extra, "key").select(
        "key", *keys, "source", "n_rows", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged."""
    copies = mix(docs).where("copies > 0").select("key", "copies")
    row = docs.select(F.struct("*").alias("row"), row_key("doc_id", "source", "text").alias("key"))
    return row.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
