"""Exact running sums over a sorted key without a single-task window.

Distribution statistics (KS, Wasserstein, ROC AUC) and the seeded unit split
need cumulative counts in value order inside a few groups (a sensor column,
a model version, or the whole fleet).  A window partitioned by the group
alone would send every distinct value of a group to one task.  Here:

1. ``percentile_approx`` gives each group ``buckets − 1`` cut points (one
   small row per group, broadcast);
2. each row gets its bucket; per-(group, bucket) totals and their running
   offsets form a table of groups × buckets rows (broadcast);
3. a window over (group, bucket) ordered by value adds the local running sum
   to the bucket's offset.

The cut points only balance the work: the sums are exact whatever they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    buckets: int = 64,
    with_next: bool = False,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the group up to and including this one.

    Rows are ordered by ``order_col`` then ``tiebreak``.  With ``with_next``
    also add ``next_<order_col>``: the next larger ``order_col`` value of the
    group (null for the last), assuming ``order_col`` is unique per group.
    ``group_cols`` must name few groups (their cut points are broadcast).
    """
    groups = list(group_cols)
    if not groups:
        df = df.withColumn("_g", F.lit(0))
        groups = ["_g"]
    key = F.col(order_col)
    pct = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(key, pct, 10000).alias("_cuts"))
    staged = df.join(F.broadcast(cuts), groups, "left")
    staged = staged.withColumn(
        "_bkt", F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= key)), F.lit(0))
    ).drop("_cuts")
    gb = groups + ["_bkt"]
    totals = staged.groupBy(*gb).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], F.min(key).alias("_bmin")
    )
    wb = Window.partitionBy(*groups).orderBy("_bkt")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gb,
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        F.lead("_bmin").over(wb).alias("_next_bmin"),
    )
    joined = staged.join(F.broadcast(offsets), gb)
    wl = Window.partitionBy(*gb).orderBy(key, *[F.col(t) for t in tiebreak])
    upto = wl.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(upto) for c in sum_cols})
    if with_next:
        out = out.withColumn(f"next_{order_col}", F.coalesce(F.lead(key).over(wl), F.col("_next_bmin")))
    return out.drop("_bkt", "_next_bmin", "_g", *[f"_o_{c}" for c in sum_cols])


def running_sums_in_groups(df: DataFrame, group_cols: Sequence[str], cut_by: Sequence[str], order_col: str, sum_cols: Sequence[str], buckets: int = 64) -> DataFrame:
    """Add ``cum_<c>`` and ``total_<c>`` in any number of groups, of which some may be very large.

    The cut points are those of the few coarse groups ``cut_by``, which must be
    among ``group_cols``; only they are broadcast.  No task needs a whole group:
    it takes one bucket of it.  ``order_col`` must be unique per group.  ``df``
    is read three times, so pass a written table.
    """
    key, group, cut = F.col(order_col), list(group_cols), list(cut_by)
    cuts = df.groupBy(*cut).agg(F.percentile_approx(key, [i / buckets for i in range(1, buckets)], 10000).alias("_cuts"))
    bucket = F.size(F.filter("_cuts", lambda c: c <= key))
    staged = df.join(F.broadcast(cuts), cut).withColumn("_bkt", bucket).drop("_cuts")
    totals = staged.groupBy(*group, "_bkt").agg(*(F.sum(c).alias(f"_t_{c}") for c in sum_cols))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bkt", *(F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols),
        *(F.sum(f"_t_{c}").over(whole).alias(f"total_{c}") for c in sum_cols),
    )
    upto = Window.partitionBy(*group, "_bkt").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    summed = staged.join(offsets, [*group, "_bkt"]).withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(upto) for c in sum_cols})
    return summed.drop("_bkt", *(f"_o_{c}" for c in sum_cols))
