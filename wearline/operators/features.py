"""Ordered per-unit features: rolling mean/std, lags, degradation slopes, sequences.

Semantics (per unit, rows ordered by cycle, frames count rows):

* ``{s}_roll_mean_{n}``: mean of the non-null values among the current and
  up to n−1 preceding rows; null when all are null.
* ``{s}_roll_std_{n}``: their sample standard deviation, 0 under two values.
* ``{s}_lag_{k}``: the value k rows earlier; the current value when there is
  no such row or it is null.
* ``{s}_slope_{n}``: least-squares slope of the values against the row
  position over the current and up to n−1 preceding rows; 0 when the frame
  has fewer than two rows or holds any null.  Gaps in cycle numbers do not
  change it.

Rows are shuffled and sorted once by (unit, chunk), with a halo of earlier
rows (see ``wearline.operators.ordering``), and all features of a row come from
one pass over the frames of its sensors (see ``wearline.functions.frames``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.config import ARRIVAL, CYCLE, UNIT, FeatureConfig, SequenceConfig
from wearline.functions.frames import frame_features
from wearline.operators import ordering as o


def feature_columns(cfg: FeatureConfig, include=("rolling", "lag", "slope")) -> list[str]:
    """Names of the wide feature columns, in the order rolling, lags, slopes."""
    cols: list[str] = []
    if "rolling" in include:
        cols += [f"{s}_{k}_{n}" for s in cfg.sensors for n in cfg.rolling_windows for k in ("roll_mean", "roll_std")]
    if "lag" in include:
        cols += [f"{s}_lag_{k}" for s in cfg.sensors for k in cfg.lag_steps]
    if "slope" in include:
        cols += [f"{s}_slope_{cfg.slope_window}" for s in cfg.sensors]
    return cols


def _with_feature_columns(in_order: DataFrame, cfg: FeatureConfig, unit: str, include) -> DataFrame:
    """Add the wide feature columns to chunked rows (see ``positioned``); halo rows go.

    The rows of a chunk lie in one partition and in order.  Of the rows already
    seen a task keeps only those that the next frames can reach.
    """
    names, sensors = feature_columns(cfg, include), list(cfg.sensors)
    schema = T.StructType([*in_order.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, chunk, start = np.zeros((0, len(sensors))), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip(batch[unit].to_pylist(), batch[o.CHUNK].to_pylist()))
            pos = batch[o.POS].to_numpy()
            starts = np.array([-1 if key == last else p for key, last, p in zip(keys, [chunk, *keys], pos.tolist())])
            starts[0] = start if starts[0] < 0 else starts[0]
            starts = starts[np.maximum.accumulate(np.where(starts >= 0, np.arange(len(starts)), 0))]
            chunk, start = keys[-1], int(starts[-1])
            own = np.stack([batch[s].cast(pa.float64()).to_numpy(zero_copy_only=False) for s in sensors], axis=1)
            values = np.concatenate([seen, own])
            age = np.concatenate([np.zeros(len(seen), np.int64), pos - starts])
            found = frame_features(values, age, len(seen), cfg, include)
            seen = values[-cfg.lookback :]
            kept = ~batch[o.HALO].to_numpy(zero_copy_only=False)
            columns = [pa.array(column, from_pandas=True) for column in found[kept].T.copy()]
            yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(kept)).columns, *columns], schema.names)

    return in_order.mapInArrow(compute, schema)


def positioned(
    raw: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str | None = ARRIVAL,
    lookback: int | None = None,
    clean: bool = True,
) -> DataFrame:
    """Clean rows with positions and chunks, ready for frames within a chunk."""
    arrival = arrival if arrival in raw.columns else None
    return o.positions_in_chunks(raw, cfg.lookback if lookback is None else lookback, cfg.chunk_cycles, unit, order, arrival, clean)


def add_features(
    raw: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str | None = ARRIVAL,
    include=("rolling", "lag", "slope"),
    clean: bool = True,
) -> DataFrame:
    """Clean telemetry plus the selected feature families, one row per (unit, cycle).

    Keeps ``_pos``, ``_unit_rows`` and ``_unit_last`` for label and
    latest-row steps; ``drop_helpers`` removes them.
    """
    staged = positioned(raw, cfg, unit, order, arrival, clean=clean)
    # The rows lie in their chunks already, so Spark leaves this shuffle out.
    in_order = staged.repartition(unit, o.CHUNK).sortWithinPartitions(unit, o.CHUNK, o.POS)
    return o.drop_halo(_with_feature_columns(in_order, cfg, unit, include))


def write_histories(raw: DataFrame, path: str, cfg: FeatureConfig = FeatureConfig()) -> None:
    """Write the clean rows in order, a chunk of a unit per row, so that features can be built again without a shuffle.

    They take a small part of the room of the features themselves.
    """
    staged = positioned(raw, cfg)
    rows = F.collect_list(F.struct(o.POS, *(c for c in staged.columns if c not in (UNIT, o.CHUNK, o.POS))))
    # Small row groups: a reader decodes thousands of chunks at a time, but never more than a group.
    staged.groupBy(UNIT, o.CHUNK).agg(F.array_sort(rows).alias("rows")).write.option("parquet.block.size", 8 << 20).mode("overwrite").parquet(path)


def features_of_histories(histories: DataFrame, cfg: FeatureConfig = FeatureConfig(), include=("rolling", "lag", "slope")) -> DataFrame:
    """As :func:`add_features`, from the table of :func:`write_histories`; columns added to that table stay."""
    others = [c for c in histories.columns if c != "rows"]
    return o.drop_halo(_with_feature_columns(histories.select(*others, F.inline("rows")), cfg, UNIT, include))


def latest_features(raw: DataFrame, cfg: FeatureConfig = FeatureConfig(), include=("rolling", "lag", "slope")) -> DataFrame:
    """The highest-cycle row of every unit with the features it has in the full history.

    Frames reach back a fixed number of rows, so only the last rows of a unit are kept before they are built.
    """
    staged = positioned(raw, cfg).where(~F.col(o.HALO)).drop(o.CHUNK, o.HALO)
    recent = drop_helpers(staged.where(F.col(o.POS) >= F.col(o.UNIT_ROWS) - cfg.lookback))
    return drop_helpers(add_features(recent, cfg, include=include, clean=False).where(F.col(o.POS) == F.col(o.UNIT_ROWS)))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(o.POS, o.UNIT_ROWS, o.UNIT_LAST)


def add_sequences(
    raw: DataFrame,
    cfg: SequenceConfig = SequenceConfig(),
    features: FeatureConfig = FeatureConfig(),
    unit: str = UNIT,
    order: str = CYCLE,
    arrival: str | None = ARRIVAL,
    out: str = "seq",
) -> DataFrame:
    """Per row, the last ``cfg.length`` feature vectors of its unit, front-padded with the unit's first.

    A row's frame is shorter than the length only within the first rows of
    its unit, which always sit in the unit's first chunk, so the frame's
    first element is then the unit's first vector.
    """
    staged = positioned(raw, features, unit, order, arrival, lookback=cfg.length - 1)
    vec = F.array(*[F.col(c).cast("double") for c in cfg.columns])
    frame = o.chunk_window(unit).rowsBetween(-(cfg.length - 1), 0)
    hist = F.collect_list(vec).over(frame)
    padded = F.concat(F.array_repeat(F.element_at(hist, 1), F.lit(cfg.length) - F.size(hist)), hist)
    return o.drop_halo(staged.withColumn(out, padded))
