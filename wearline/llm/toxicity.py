"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other; each model also sees the
probabilities of the categories before it.  For training, these come from
models fitted on the other folds, so that a model learns from probabilities as
good as those it will meet later.

Features are words and 5-character pieces of words.  Each fit chooses the most
telling ones from its own rows.  Null and blank texts have no features and get
the base rates; labels that are null are left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

#: Labelled documents used for training at most, features of one model, folds, and possible features.
TRAINING_DOCUMENTS = 8_000
FEATURES = 256
FOLDS = 3
BUCKETS = 2**20


@lru_cache(maxsize=200_000)
def word_features(word: str) -> tuple[int, ...]:
    """Buckets of the word and of its 5-character pieces, with marks at both ends."""
    marked = f"<{word}>"
    pieces = {marked, *(marked[i : i + 5] for i in range(len(marked) - 4))}
    return tuple(xxh3_64_intdigest(p.encode("utf-8", "replace")) % BUCKETS for p in pieces)


def words(text: str | None) -> set[str]:
    """Distinct lower-case words without surrounding punctuation."""
    return {w for w in (x.strip(".,;:!?\"'()[]") for x in set((text or "").lower().split())) if w}


@dataclass
class Linear:
    """A logistic model on chosen buckets, the log of the number of distinct words, and earlier logits."""

    buckets: np.ndarray
    weights: np.ndarray

    def logit(self, present: np.ndarray, size: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        extra = np.column_stack([np.ones(len(size)), np.log1p(size) / 8, earlier / 4])
        return np.clip(present @ self.weights[: len(self.buckets)] + extra @ self.weights[len(self.buckets) :], -15, 15)


def _present(rows: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """0/1 matrix of the sorted ``buckets`` in each row."""
    found = np.zeros((len(rows), len(buckets)))
    for i, row in enumerate(rows):
        at = np.searchsorted(buckets, row).clip(max=len(buckets) - 1)
        found[i, at[buckets[at] == row]] = 1.0
    return found


def fit_linear(rows: list[np.ndarray], size: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> Linear:
    """Choose the buckets whose frequency differs most between the classes, then fit with a ridge by Newton steps."""
    count = lambda chosen: np.bincount(np.concatenate([r for r, c in zip(rows, chosen) if c] or [np.zeros(0, int)]), minlength=BUCKETS)
    n_yes, n_no = max(1, int(y.sum())), max(1, int((1 - y).sum()))
    yes, no = count(y == 1) / n_yes, count(y == 0) / n_no
    spread = np.sqrt((yes * (1 - yes) + 1 / n_yes) / n_yes + (no * (1 - no) + 1 / n_no) / n_no)
    buckets = np.sort(np.argsort(-np.abs(yes - no) / spread, kind="stable")[:FEATURES])
    x = np.column_stack([_present(rows, buckets), np.ones(len(size)), np.log1p(size) / 8, earlier / 4])
    weights = np.zeros(x.shape[1])
    for _ in range(10):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -15, 15)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - weights)
    return Linear(buckets, weights)


def fit_chain(rows: list[np.ndarray], size: np.ndarray, labels: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``, in order."""
    chain, earlier = [], np.zeros((len(rows), 0))
    fold = np.arange(len(rows)) % FOLDS
    for category in range(labels.shape[1]):
        y = labels[:, category]
        chain.append(fit_linear(rows, size, earlier, y))
        held_out = np.zeros(len(rows))
        for k in range(FOLDS if category + 1 < labels.shape[1] else 0):
            pick = lambda side: [r for r, s in zip(rows, side) if s]
            model = fit_linear(pick(fold != k), size[fold != k], earlier[fold != k], y[fold != k])
            held_out[fold == k] = model.logit(_present(pick(fold == k), model.buckets), size[fold == k], earlier[fold == k])
        earlier = np.column_stack([earlier, held_out])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str], text: str = "text", doc_id: str = "doc_id") -> list[Linear]:
    """Fit the chain on at most TRAINING_DOCUMENTS labelled documents, chosen by a hash of their id; without any it is empty."""
    known = labels.select(doc_id, *(F.col(c).cast("double") for c in categories)).dropna().dropDuplicates([doc_id])
    chosen = known.withColumn("h", F.xxhash64(doc_id)).orderBy("h", doc_id).limit(TRAINING_DOCUMENTS)

    @F.pandas_udf("struct<size: int, buckets: array<int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        found = [words(t) for t in texts]
        return pd.DataFrame({"size": [len(w) for w in found], "buckets": [sorted({b for x in w for b in word_features(x)}) for w in found]})

    rows = docs.select(doc_id, F.col(text).alias("_text")).join(F.broadcast(chosen), doc_id)
    got = rows.select("h", doc_id, *categories, read("_text").alias("f")).select("h", doc_id, *categories, "f.*").toArrow()
    if not got.num_rows:
        return []
    got = got.sort_by([("h", "ascending"), (doc_id, "ascending")])
    buckets = [row.values.to_numpy() for chunk in got["buckets"].chunks for row in chunk]
    return fit_chain(buckets, got["size"].to_numpy().astype(float), np.column_stack([got[c].to_numpy() for c in categories]))


def score(docs: DataFrame, chain: list[Linear], categories: list[str], text: str = "text", out: str = "toxicity") -> DataFrame:
    """Append the struct column ``out`` with the probability of each category, null under an empty chain."""
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in categories])
    if not chain:
        return docs.withColumn(out, F.lit(None).cast(schema))

    @F.pandas_udf(schema)
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = [{int(b): i for i, b in enumerate(m.buckets)} for m in chain]
        telling = set().union(*places)

        @lru_cache(maxsize=500_000)
        def known(word: str) -> tuple[int, ...]:
            """The word's buckets that any model uses; nearly always none."""
            return tuple(b for b in word_features.__wrapped__(word) if b in telling)

        for texts in batches:
            found = [words(t) for t in texts]
            size = np.array([len(w) for w in found], float)
            buckets = [np.array(sorted({b for w in ws for b in known(w)}), np.int64) for ws in found]
            earlier = np.zeros((len(found), 0))
            for model in chain:
                earlier = np.column_stack([earlier, model.logit(_present(buckets, model.buckets), size, earlier)])
            yield pd.DataFrame(1 / (1 + np.exp(-earlier)), columns=categories)

    return docs.withColumn(out, rate(F.col(text)))
