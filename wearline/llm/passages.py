"""Passages that repeat across documents, exactly or with small changes.

Documents share seeds: k-word sequences, of which each window keeps the one
with the smallest hash, so any common run of K + WINDOW - 1 words holds a
common seed.  Every occurrence of a seed is matched with its first one.  Short
seeds of common lines may all come first in different documents; longer seeds
therefore lead to the first document that has more of the passage.  The
matches of two documents are chained in order, with costs for gaps, by a
Fenwick tree, and the chains are aligned word by word.  A chain that spans
several passages far apart is cut between them.

Copies of a text are passages as long as the text.  Null and blank texts have no passages.  The number of matches grows with the
number of seeds, never with the square of a seed's occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wearline.llm.text import LOWER_BYTES, written

#: Words in a seed, seeds per window of which one is kept, and the shortest passage in words.
K, WINDOW, SHORTEST = 5, 4, 50

#: Words in a seed, and positions per window of which one is kept, for all lengths of seeds.
SEEDS = {K: WINDOW, 20: 16, SHORTEST: 8}

#: Cost of a word skipped between two matches, and the least share of equal words in an aligned passage.
GAP_COST = 0.25
IDENTITY = 0.75

#: Equal words that outweigh an unequal one at IDENTITY, and the loss at which a passage stops growing.
WEIGHT = IDENTITY / (1 - IDENTITY)
DROP = 4 * WEIGHT

_FACTORS = np.random.default_rng(11).integers(0, 2**63, SHORTEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of UTF-8 text; A-Z count as a-z."""
    words = text.translate(LOWER_BYTES).split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds of a text."""
    hashes, positions = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for length, window in SEEDS.items():
        n = len(words) - length + 1
        if n < 1:
            continue
        mixed = np.zeros(n, np.uint64)
        for i, factor in enumerate(_FACTORS[:length]):
            mixed += words[i : i + n] * factor
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(30)
        windows = np.lib.stride_tricks.sliding_window_view(mixed, min(window, n))
        at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        hashes.append(mixed[at].view(np.int64))
        positions.append(at.astype(np.int32))
    return np.concatenate(hashes), np.concatenate(positions)


def chains(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Best chains of the matches (a[i], b[i]), as index arrays; each match is in at most one.

    The score of a chain is K per match less GAP_COST per word skipped in
    either text.  A match continues the best chain that ends before it in both,
    which a Fenwick tree over the positions in ``b`` finds.
    """
    order = np.lexsort((b, a))
    place = np.unique(b, return_inverse=True)[1] + 1
    size = int(place.max()) + 1
    best_value, best_index = [-1e18] * size, [-1] * size
    score, before = {}, {}
    start = 0
    while start < len(order):  # matches at one position of a cannot follow each other
        stop = start
        while stop < len(order) and a[order[stop]] == a[order[start]]:
            i = order[stop]
            value, previous, j = -1e18, -1, int(place[i]) - 1
            while j > 0:
                if best_value[j] > value:
                    value, previous = best_value[j], best_index[j]
                j -= j & -j
            carried = value - GAP_COST * float(a[i] + b[i])
            score[i], before[i] = (K + carried, previous) if carried > 0 else (float(K), -1)
            stop += 1
        for i in order[start:stop]:
            value, j = score[i] + GAP_COST * float(a[i] + b[i]), int(place[i])
            while j < size:
                if value > best_value[j]:
                    best_value[j], best_index[j] = value, i
                j += j & -j
        start = stop
    used, found = set(), []
    for i in sorted(score, key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def _run(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the common start."""
    n = min(len(x), len(y))
    if not n or x[0] != y[0]:
        return 0
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def common_words(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the longest common subsequence; the bits of an integer are a row of its table."""
    ahead = _run(x, y)
    x, y = x[ahead:], y[ahead:]
    places: dict[int, int] = {}
    for i, word in enumerate(x.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(x)) - 1
    for word in y.tolist():
        if same := row & places.get(word, 0):
            row = (row + same | row - same) & full
    return ahead + len(x) - row.bit_count()


def align(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal and unequal words that each match of a chain adds to the one before it."""
    step_x, step_y = np.diff(a), np.diff(b)
    equal = np.minimum(K, np.minimum(step_x, step_y))
    for n in np.flatnonzero(np.minimum(step_x, step_y) > K):
        equal[n] += common_words(x[a[n] + K : a[n + 1]], y[b[n] + K : b[n + 1]])
    return equal, np.maximum(step_x, step_y) - equal


def extend(u: np.ndarray, v: np.ndarray) -> tuple[int, int, int]:
    """Words by which a passage grows in both texts, and the equal ones among them.

    It grows across changed, missing and added words as long as enough equal
    ones follow to keep it at IDENTITY.  Per number of unequal words, ``front``
    holds the furthest point of every shift between the texts.
    """
    run = _run(u, v)
    best, grown, unequal = float(run), (run, run, run), 0
    front = {0: (run, run)}
    while front:
        unequal += 1
        reached: dict[int, tuple[int, int]] = {}
        for shift, (i, same) in front.items():
            for to, at in ((shift, i + 1), (shift + 1, i + 1), (shift - 1, i)):
                if at <= len(u) and at - to <= len(v):
                    reached[to] = max(reached.get(to, (-1, 0)), (at, same))
        front = {}
        for shift, (i, same) in reached.items():
            run = _run(u[i:], v[i - shift :])
            i, same = i + run, same + run
            score = same - WEIGHT * unequal
            if score >= best:
                best, grown = score, (i, i - shift, same)
            if score >= best - DROP:
                front[shift] = (i, same)
    return grown


def _passages(x: bytes, y: bytes, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Aligned passages of two texts, none inside another.

    A chain with too few equal words is cut where most unequal ones lie, and
    its parts are judged by themselves.
    """
    left, right, found = word_hashes(x), word_hashes(y), []
    for chain in chains(a, b):
        i, j = a[chain], b[chain]
        equal, unequal = align(left, right, i, j)
        parts = [(0, len(i) - 1)]
        while parts:
            first, last = parts.pop()
            start, stop, to, end = int(i[first]), int(i[last]) + K, int(j[first]), int(j[last]) + K
            if any(p[0] <= start and stop <= p[1] and p[2] <= to and end <= p[3] for p in found):
                continue
            left_x, left_y, before = extend(left[:start][::-1], right[:to][::-1])
            right_x, right_y, after = extend(left[stop:], right[end:])
            start, stop, to, end = start - left_x, stop + right_x, to - left_y, end + right_y
            share = (K + int(equal[first:last].sum()) + before + after) / max(stop - start, end - to)
            if share < IDENTITY and first < last:
                cut = first + int(unequal[first:last].argmax())
                parts += [(cut + 1, last), (first, cut)]
            elif share >= IDENTITY and min(stop - start, end - to) >= SHORTEST:
                found.append((start, stop, to, end, share))
    return found


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per repeated passage: ``doc_id, first_word, end_word, other_id, other_first, other_end, identity``.

    The other document is the one that has the passage first.
    """
    rows = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
        ).where("text is not null"),
        "passage-texts",
    )

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(word_hashes(t)) for t in batch["text"]]
            yield pd.DataFrame({
                "seed": np.concatenate([s for s, _ in found] or [np.zeros(0, np.int64)]),
                "row": np.repeat(batch["row"].to_numpy(np.int64), [len(s) for s, _ in found]),
                "pos": np.concatenate([p for _, p in found] or [np.zeros(0, np.int32)]),
            })

    # One shuffle by seed serves both the first occurrences and the join with them.
    seeded = rows.select("row", "text").mapInPandas(find_seeds, "seed long, row long, pos int").repartition("seed")
    shared = seeded.groupBy("seed").agg(
        F.min("row").alias("other"), F.min_by("pos", "row").alias("other_pos"), F.max("row").alias("last")
    ).where("other != last").drop("last")
    matches = seeded.join(shared, "seed").where("row != other")
    pairs = matches.groupBy("row", "other").agg(F.collect_list(F.struct("pos", "other_pos")).alias("matches"))
    side = lambda row, name: rows.select(F.col("row").alias(row), F.col("text").alias(name))
    joined = pairs.join(side("row", "x"), "row").join(side("other", "y"), "other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["row", "other", "first_word", "end_word", "other_first", "other_end", "identity"]
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                a, b = (np.array(x, np.int64) for x in zip(*{(m["pos"], m["other_pos"]) for m in r.matches}))
                found += [(r.row, r.other, *p) for p in _passages(r.x, r.y, a, b)]
            yield pd.DataFrame(found, columns=names)

    schema = "row long, other long, first_word int, end_word int, other_first int, other_end int, identity double"
    passages = joined.select("row", "other", "matches", "x", "y").mapInPandas(compare, schema)
    ids = rows.select("row", "doc_id")
    others = ids.select(F.col("row").alias("other"), F.col("doc_id").alias("other_id"))
    return passages.join(ids, "row").join(others, "other").select(
        "doc_id", "first_word", "end_word", "other_id", "other_first", "other_end", "identity"
    )
