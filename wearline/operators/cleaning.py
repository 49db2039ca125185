"""Clean telemetry: valid keys, NaN as null, one row per (unit, cycle).

A reading may arrive several times: as an exact copy, or re-sent later with
other values.  The row with the latest arrival time wins.  Rows with a
negative unit or a cycle below 1 are invalid.

The deduplication groups by the full key (unit, cycle), so a unit that holds
a large share of the rows still spreads over many tasks, and the ``max_by``
aggregate is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wearline.config import ARRIVAL, CYCLE, UNIT
from wearline.functions.expressions import nan_to_null


def floating_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in exclude]


def with_nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating) columns, in one projection."""
    cols = list(columns) if columns is not None else floating_columns(df)
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(c) for c in cols})


def valid_key(unit: str = UNIT, order: str = CYCLE) -> F.Column:
    return (F.col(unit) >= 0) & (F.col(order) >= 1)


def clean_telemetry(
    raw: DataFrame,
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str = ARRIVAL,
) -> DataFrame:
    """Valid rows, NaN as null, the latest-arriving row of every (unit, order) key.

    Columns and their order are those of ``raw``.
    """
    others = [c for c in raw.columns if c not in (unit, order)]
    valid = with_nan_as_null(raw.filter(valid_key(unit, order)))
    if arrival not in raw.columns:
        return valid.dropDuplicates([unit, order]).select(*raw.columns)
    ranked_fields = [arrival] + [c for c in others if c != arrival]
    latest = valid.groupBy(unit, order).agg(F.max(F.struct(*[F.col(c) for c in ranked_fields])).alias("_row"))
    return latest.select(unit, order, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*raw.columns)


def latest_first(columns: Sequence[str], unit: str = UNIT, order: str = CYCLE, arrival: str = ARRIVAL) -> list[F.Column]:
    """Sort order that puts the kept row of a key first: latest arrival, then greatest values.

    Ties in arrival with different values are broken the same way in every
    job, so a key always keeps the same row.
    """
    rest = [c for c in columns if c not in (unit, order, arrival)]
    return [F.col(arrival).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def split_clean_and_quarantine(
    raw: DataFrame,
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str = ARRIVAL,
) -> tuple[DataFrame, DataFrame]:
    """Clean telemetry and a quarantine of every other input row with its reason.

    Reasons: ``invalid_key`` (unit < 0 or cycle < 1), ``repeat`` (an exact copy
    of the kept row) and ``superseded`` (same key, other values, older or
    tied arrival).  Every input row lands in exactly one output.

    The kept row of a key is chosen by one window over (unit, cycle), which
    Spark plans as a single shuffle on the full key.
    """
    from pyspark.sql import Window

    data_cols = [c for c in raw.columns]
    prepared = with_nan_as_null(raw)
    w = Window.partitionBy(unit, order).orderBy(*latest_first(data_cols, unit, order, arrival))
    keyed = prepared.filter(valid_key(unit, order))
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_kept", F.first(F.struct(*[F.col(c) for c in data_cols])).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    same_as_kept = F.col("_kept").eqNullSafe(F.struct(*[F.col(c) for c in data_cols]))
    clean = ranked.filter(F.col("_rn") == 1).select(*data_cols)
    dropped = ranked.filter(F.col("_rn") > 1).select(
        *data_cols,
        F.when(F.coalesce(same_as_kept, F.lit(False)), F.lit("repeat")).otherwise(F.lit("superseded")).alias("reason"),
    )
    invalid = prepared.filter(~F.coalesce(valid_key(unit, order), F.lit(False))).withColumn("reason", F.lit("invalid_key"))
    return clean, dropped.unionByName(invalid)
