"""Seeded splits and samples that Spark can reproduce without a driver-side shuffle.

* ``split_by_unit``: whole units go to one side.  Units are ranked by the md5
  of ``'<seed>:<unit>'`` and the first ``max(1, floor(n · share))`` go to
  test.  The rank is an exact running count computed in parallel buckets,
  never one task over all units.
* ``split_rows``: a row goes to test when the seeded hash of its key falls
  below the share; no sort, the share is approximate.
* ``sample_rows``: the ``n`` rows with the smallest seeded hash of their key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.config import UNIT
from wearline.functions.expressions import seeded_hash_key, seeded_unit_fraction
from wearline.operators.prefix import running_sums


def test_unit_count(n_units: int, share: float) -> int:
    return max(1, int(Fraction(n_units) * Fraction(str(share))))


def _ranked_units(units: DataFrame, seed: int, unit: str) -> DataFrame:
    """``unit`` and ``rank`` (from 1) in the seeded order of the units."""
    keyed = units.withColumns(
        {"_key": F.conv(F.substring(seeded_hash_key(seed, unit), 1, 15), 16, 10).cast("long"), "_one": F.lit(1)}
    )
    return running_sums(keyed, [], "_key", ["_one"], tiebreak=[unit]).select(unit, F.col("cum__one").alias("rank"))


def unit_folds(df: DataFrame, folds: int = 5, seed: int = 42, unit: str = UNIT) -> tuple[DataFrame, int]:
    """One row per distinct unit with its ``fold`` (from 1), and the number of folds.

    Units are dealt in their seeded order, so the folds' sizes differ by at
    most one.  With fewer units than ``folds`` each is a fold.
    """
    units = df.select(unit).distinct()
    n = units.count()
    if n < 2:
        raise ValueError(f"folds by unit need at least two units, found {n}")
    folds = min(folds, n)
    return _ranked_units(units, seed, unit).select(unit, ((F.col("rank") - 1) % folds + 1).cast("int").alias("fold")), folds


def unit_sides(df: DataFrame, share: float = 0.2, seed: int = 42, unit: str = UNIT) -> DataFrame:
    """One row per distinct unit with ``side`` 'train' or 'test'."""
    units = df.select(unit).distinct()
    n = units.count()
    if n < 2:
        raise ValueError(f"a unit split needs at least two units, found {n}")
    n_test = test_unit_count(n, share)
    return _ranked_units(units, seed, unit).select(unit, F.when(F.col("rank") <= n_test, "test").otherwise("train").alias("side"))


def split_by_unit(df: DataFrame, share: float = 0.2, seed: int = 42, unit: str = UNIT) -> DataFrame:
    """``df`` with a ``side`` column; every row of a unit gets the unit's side."""
    return df.join(unit_sides(df, share, seed, unit), unit)


def split_rows(df: DataFrame, key: str, share: float = 0.3, seed: int = 100) -> DataFrame:
    """``df`` with ``side``: 'test' when the seeded hash fraction of ``key`` is below ``share``."""
    return df.withColumn("side", F.when(seeded_unit_fraction(seed, key) < F.lit(share), "test").otherwise("train"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest seeded hash of ``key``."""
    return df.orderBy(seeded_hash_key(seed, key), F.col(key)).limit(n)
