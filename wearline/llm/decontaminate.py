"""Find test questions and answers inside documents.

The word windows of all test items go into one Aho-Corasick automaton over
word numbers.  Each document is normalised and scanned once; hits carry their
item and their place in the original text.

Null text has no words.  A null item id reads as empty text; repeated items
count once.  Without items or windows nothing is hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import WORD_BYTES

WINDOW = 13

#: Words of test items in one automaton (about 100 MB); larger sets are scanned in several blocks.
BLOCK_WORDS = 1_000_000

HITS = "struct<n_words: bigint, spans: array<struct<first: int, last: int, item: string, start: int, stop: int>>>"


def normalised_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: A-Z lower-cased, cut at every ASCII character that is no letter or digit."""
    return text.translate(WORD_BYTES).split() if text else []


class Automaton:
    """Finds the word windows of test items in word lists."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalised_words(text)]
            for i in range(max(1, len(found) - window + 1) if found else 0):
                owners.setdefault(tuple(found[i : i + window]), set()).add(item)
        self.search = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, items_of in owners.items():
            self.search.add_word(pattern, (len(pattern), sorted(items_of)))
        if owners:
            self.search.make_automaton()
        self.empty = not owners

    def spans(self, found: list[bytes]) -> list[tuple[int, int, str]]:
        """First and last word of each run of overlapping windows of one item, in order of their ends."""
        if self.empty or not found:
            return []
        number, open_spans, done = self.numbers.get, {}, []
        for last, (length, items) in self.search.iter(tuple([number(w, 0) for w in found])):
            first = last - length + 1
            for item in items:
                span = open_spans.get(item)
                if span and first <= span[1] + 1:
                    open_spans[item] = (min(first, span[0]), last)
                else:
                    if span:
                        done.append((*span, item))
                    open_spans[item] = (first, last)
        return done + [(*span, item) for item, span in open_spans.items()]


def _with_offsets(text: bytes, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int, int]]:
    """Add the character range of each span in the original text."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    chars = lambda byte: len(text[:byte].decode("utf-8", "replace"))
    return [(a, b, item, chars(places[a][0]), chars(places[b][1])) for a, b, item in spans]


def _scanner(items, window: int):
    """A column function that scans text with the automaton of the broadcast ``items``, built once per task."""

    @F.pandas_udf(HITS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(items.value, window)
        for batch in texts:
            rows = []
            for text in batch:
                found = normalised_words(text)
                spans = automaton.spans(found)
                rows.append((len(found), _with_offsets(text, spans) if spans else []))
            yield pd.DataFrame(rows, columns=["n_words", "spans"])

    return scan


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size, one block at a time on the driver."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary")).distinct()
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text or b"")))
        size += len(normalised_words(block[-1][1]))
        if size >= block_words:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda a, s: F.struct(
        F.greatest(a["last"], s["last"]).alias("last"),
        (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["last"], s["first"] - 1))).alias("n"),
    )
    return F.aggregate(F.sort_array(spans), start, step, lambda a: a["n"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Append the struct column ``contamination`` (replacing one of that name) to ``docs``.

    Its fields: ``n_words``, ``n_hit`` (words inside windows), ``items``
    (sorted ids), ``spans`` (word and character ranges per item) and
    ``contaminated`` (at least a twentieth of the words is hit).
    """
    context, scans = docs.sparkSession.sparkContext, []
    for block in _blocks(benchmark, block_words):
        scans.append(f"_dc_{len(scans)}")
        docs = docs.withColumn(scans[-1], _scanner(context.broadcast(block), window)(F.col(text).cast("binary")))
    docs = docs.withColumn("_dc_spans", F.concat(*(F.col(s)["spans"] for s in scans)))
    docs = docs.withColumn("_dc_hit", covered_words(F.col("_dc_spans")))
    n_words = F.col(scans[0])["n_words"]
    found = F.struct(
        n_words.alias("n_words"),
        F.col("_dc_hit").alias("n_hit"),
        F.sort_array(F.array_distinct(F.transform("_dc_spans", lambda s: s["item"]))).alias("items"),
        F.col("_dc_spans").alias("spans"),
        ((F.col("_dc_hit") > 0) & (20 * F.col("_dc_hit") >= n_words)).alias("contaminated"),
    )
    return docs.withColumn("contamination", found).drop(*scans, "_dc_spans", "_dc_hit")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return find_contamination(row, benchmark).where("not contamination.contaminated").select("row.*")
