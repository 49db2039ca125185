"""Scoring with a model that the library doesn't know.

Such a model is any function from a pandas frame of feature rows, with named
columns, to a frame with ``failure_probability`` and
``remaining_useful_life`` for the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUTS = ("failure_probability", "remaining_useful_life")

Model = Callable[[pd.DataFrame], pd.DataFrame]


@dataclass(frozen=True)
class OneFeatureModel:
    """A logistic curve over one feature; the remaining life falls as the probability grows."""

    feature: str = "sensor_4_roll_mean_20"
    weight: float = 0.3
    offset: float = -418.4
    longest_life: float = 130.0

    def __call__(self, rows: pd.DataFrame) -> pd.DataFrame:
        probability = 1 / (1 + np.exp(-(self.weight * rows[self.feature].astype(float) + self.offset)))
        return pd.DataFrame({"failure_probability": probability, "remaining_useful_life": self.longest_life * (1 - probability)})


def score_with(features: DataFrame, model: Model, keys: list[str], threshold: float = 0.5, backend: str = "own") -> DataFrame:
    """``keys``, both outputs of ``model``, ``will_fail`` and ``model_backend`` for every row of ``features``.

    The model gets batches of rows with all columns and may keep nothing
    between them.  Missing outputs are null, and so is then ``will_fail``.  A
    model that returns other rows than it was given is an error.
    """
    outputs = [T.StructField(c, T.DoubleType()) for c in OUTPUTS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = model(rows)
            if len(found) != len(rows) or not set(OUTPUTS) <= set(found.columns):
                raise ValueError(f"a model must return {' and '.join(OUTPUTS)} for each of its {len(rows)} rows")
            yield rows[keys].assign(**{c: found[c].to_numpy(float) for c in OUTPUTS})

    scored = features.mapInPandas(run, T.StructType([*(features.schema[k] for k in keys), *outputs]))
    scored = scored.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in OUTPUTS})
    return scored.select(
        *keys, OUTPUTS[0], (F.col(OUTPUTS[0]) >= threshold).alias("will_fail"), OUTPUTS[1], F.lit(backend).alias("model_backend")
    )
