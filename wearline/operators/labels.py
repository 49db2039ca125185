"""Remaining-useful-life and fails-within-horizon labels.

RUL of a reading = the unit's last cycle − its cycle, capped; ``will_fail``
is 1 when the capped RUL is within the horizon (so a horizon at or above the
cap marks every row).  For held-out trajectories cut before failure, the
official remaining life at the last observed cycle is added to that
difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.config import CYCLE, UNIT, LabelConfig


def rul_columns(last_cycle: Column, cycle: Column, cfg: LabelConfig, extra: Column | None = None) -> dict[str, Column]:
    raw = (last_cycle - cycle).cast("double")
    if extra is not None:
        raw = raw + extra.cast("double")
    rul = F.least(raw, F.lit(float(cfg.rul_cap))) if cfg.rul_cap is not None else raw
    return {"RUL": rul, "will_fail": (rul <= F.lit(cfg.failure_horizon)).cast("int")}


def add_rul_labels(
    df: DataFrame,
    cfg: LabelConfig = LabelConfig(),
    unit: str = UNIT,
    order: str = CYCLE,
    last_cycle: str | None = None,
) -> DataFrame:
    """Add ``RUL`` and ``will_fail``; ``last_cycle`` names a column holding the unit's max cycle.

    Without it the unit maximum is taken with a window over the unit.
    """
    last = F.col(last_cycle) if last_cycle else F.max(order).over(Window.partitionBy(unit))
    return df.withColumns(rul_columns(last, F.col(order), cfg))


def attach_official_rul(
    trajectories: DataFrame,
    official: DataFrame,
    cfg: LabelConfig = LabelConfig(),
    unit: str = UNIT,
    order: str = CYCLE,
    last_cycle: str = "last_cycle",
) -> DataFrame:
    """Per-row remaining life of truncated trajectories from each unit's official end value.

    ``trajectories`` must carry ``last_cycle`` (the unit's max observed
    cycle).  Units without an official value are left out.  Adds ``RUL_raw``
    (uncapped), ``RUL`` (capped) and ``will_fail``.  The official table has
    one small row per unit; the planner broadcasts it when its size allows.
    """
    joined = trajectories.join(official.select(unit, F.col("rul").alias("_official")), unit)
    raw = (F.col("_official") + F.col(last_cycle) - F.col(order)).cast("double")
    capped = F.least(raw, F.lit(float(cfg.rul_cap))) if cfg.rul_cap is not None else raw
    return joined.withColumns(
        {"RUL_raw": raw, "RUL": capped, "will_fail": (capped <= F.lit(cfg.failure_horizon)).cast("int")}
    ).drop("_official")
