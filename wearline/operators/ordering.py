"""Row positions inside each unit, and chunks that keep long units parallel.

Every per-unit feature is a ROWS frame ending at the current row: it counts
rows, not cycle numbers.  A plain ``Window.partitionBy(unit)`` would put the
whole history of a unit into one task, and one long-running unit can hold a
large share of all rows.  Instead a chunk holds a range of a unit's cycles, and
a copy of the rows just before it as a halo, flagged ``_halo``.  A window over
(unit, chunk) then sees every row its frames need; halo rows are dropped
afterwards.

Where the halo of a chunk begins, and how many rows lie before it, is counted
from the keys alone.  So whole rows are shuffled once: to their chunks, where
one row per (unit, cycle) is kept (the latest arrival) and numbered.  Only
units of several chunks have halos, so the table that tells where they begin
has fewer rows than there are chunks, and every task can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.config import CYCLE, UNIT
from wearline.operators.cleaning import latest_first, valid_key, with_nan_as_null

POS = "_pos"
CHUNK = "_chunk"
HALO = "_halo"
UNIT_ROWS = "_unit_rows"
UNIT_LAST = "_unit_last"


def _measured_chunks(df: DataFrame, lookback: int, unit: str, order: str) -> DataFrame:
    """Per chunk: the cycles of its halo, the rows of the unit before it, and the unit's rows and last cycle."""
    seen = df.groupBy(unit, CHUNK).agg(F.collect_set(order).alias("_seen"))
    newest = F.slice(F.sort_array("_seen", asc=False), 1, lookback)
    sizes = seen.select(unit, CHUNK, F.size("_seen").cast("long").alias("_n"), F.array_max("_seen").alias("_last"), newest.alias("_newest"))
    per_unit = Window.partitionBy(unit)
    earlier = per_unit.orderBy(CHUNK)
    # Every chunk has a row at least, so as many chunks as the halo has rows are enough.
    before = F.flatten(F.collect_list("_newest").over(earlier.rowsBetween(-max(1, lookback), -1)))
    return sizes.select(
        unit, CHUNK, F.slice(F.sort_array(before, asc=False), 1, lookback).alias("_before"),
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(per_unit).alias(UNIT_ROWS), F.max("_last").over(per_unit).alias(UNIT_LAST),
    )


def positions_in_chunks(
    df: DataFrame,
    lookback: int,
    cycles: int,
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str | None = None,
    clean: bool = True,
) -> DataFrame:
    """One row per (unit, order) with its 1-based position in the unit, and the halo rows of every chunk.

    With ``clean`` the rows are first restricted to valid keys and NaN is read
    as null.  When several rows share a key, the one with the latest
    ``arrival`` is kept (any one when ``arrival`` is None or tied).  A chunk
    covers ``cycles`` numbers of ``order``; ``lookback`` rows before it are its halo.
    Adds ``_pos``, ``_unit_rows`` (rows of the unit), ``_unit_last``
    (highest ``order`` of the unit), ``_chunk`` and ``_halo``.
    """
    cols = df.columns
    if clean:
        df = with_nan_as_null(df.filter(valid_key(unit, order)))
    chunk_of = lambda cycle: F.floor(cycle / F.lit(cycles)).cast("long")
    df = df.withColumn(CHUNK, chunk_of(F.col(order)))
    chunks = _measured_chunks(df.select(unit, order, CHUNK), lookback, unit, order)

    halos = chunks.where(F.size("_before") > 0).select(
        unit, F.struct(F.col(CHUNK).alias("c"), F.array_min("_before").alias("start")).alias("_to"),
        F.explode(F.array_distinct(F.transform("_before", chunk_of))).alias(CHUNK),
    ).groupBy(unit, CHUNK).agg(F.collect_list("_to").alias("_to"))
    place = lambda chunk, halo: F.struct(chunk.alias("c"), F.lit(halo).alias("h"))
    own = F.array(place(F.col(CHUNK), False))
    copies = F.transform(F.filter("_to", lambda to: F.col(order) >= to["start"]), lambda to: place(to["c"], True))
    placed = df.join(F.broadcast(halos), [unit, CHUNK], "left").select(
        *cols, F.explode(F.when(F.col("_to").isNull(), own).otherwise(F.concat(own, copies))).alias("_t")
    ).select(*cols, F.col("_t.c").alias(CHUNK), F.col("_t.h").alias(HALO))

    tiebreak = latest_first(cols, unit, order, arrival) if arrival else []
    w = Window.partitionBy(unit, CHUNK).orderBy(F.col(order), *tiebreak)
    # keep the first row of each cycle, then number the kept rows; both
    # windows share one partitioning and sort order, so Spark sorts once
    ranked = (
        placed.withColumn("_prev", F.lag(order).over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(order)))
        .drop("_prev")
        .withColumn("_local", F.row_number().over(w))
    )
    pos = F.col("_offset") - F.size("_before") + F.col("_local")
    return ranked.join(chunks, [unit, CHUNK]).select(*cols, pos.cast("long").alias(POS), UNIT_ROWS, UNIT_LAST, CHUNK, HALO)


def chunk_window(unit: str = UNIT) -> Window:
    """The ordered per-unit window over chunked rows (see ``positions_in_chunks``)."""
    return Window.partitionBy(unit, CHUNK).orderBy(POS)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(CHUNK, HALO)
