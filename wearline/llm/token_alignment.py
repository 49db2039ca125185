"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text at every single space between visible characters,
so a text is a row of words, and each distinct word is encoded and aligned
once per task.  Tokens are rows of incidence matrices in compressed sparse row
form: over the bytes they cover, or over the groups they lie in.  A group ends
where tokens of both sides end.  The product of one side's matrix with the
other's transposed, row by row, holds the pairs of tokens that share a byte or
a group, and how many they share.

Texts are encoded with a space in front.  Text that is null or empty, or that
either tokenizer does not give back byte for byte, has no tokens.  Special
tokens are never made; their names inside a text are plain text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words whose alignment a task remembers, bytes of text that it aligns together, new words that it learns together,
#: and links that it counts together.
REMEMBERED, TOGETHER, LEARNED, COUNTED = 120_000, 500_000, 8_192, 500_000

#: How a byte-level vocabulary cuts text before merging, and where both tokenizers cut in any case.
BYTE_LEVEL_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s | \s|^ | $")


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of a text with a space in front; ``entries`` are the bytes of every id."""

    encode: Callable[[str], np.ndarray]
    entries: list[bytes]

    def exact(self, text: str) -> np.ndarray | None:
        """The ids of a text, if they give back its bytes."""
        ids = self.encode(text)
        return ids if b"".join(map(self.entries.__getitem__, ids.tolist())) == f" {text}".encode() else None


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokenizer(content: bytes) -> Tokenizer:
    """From a JSON file with a byte-level BPE vocabulary whose ids are in the order of the merges."""
    given = json.loads(content)
    special = {t["content"] for t in given["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in given["model"]["vocab"].items() if t not in special}
    merged = [ranks[b"".join(bytes(map(letters.__getitem__, part)) for part in (m.split(" ") if isinstance(m, str) else m))] for m in given["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary are not in the order of its merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_CUT, mergeable_ranks=ranks, special_tokens={})
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        entries[i] = entry
    return Tokenizer(lambda text: np.array(encoding.encode_ordinary(" " + text), np.int64), entries)


def piece_tokenizer(content: bytes) -> Tokenizer:
    """From a SentencePiece model, which adds the space itself and joins no word with a following space."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(re.search("[^▁]▁", p) for p in pieces):
        raise ValueError("the model has pieces that reach from one word into the next")
    entries = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Tokenizer(lambda text: np.array(model.encode(text), np.int64), entries)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: bytes, pieces: bytes) -> tuple[Tokenizer, Tokenizer]:
    return byte_level_tokenizer(byte_level), piece_tokenizer(pieces)


class Rows(NamedTuple):
    """A sparse matrix of ones: row ``i`` has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, n_columns: int) -> Rows:
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))])
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of ``left`` times ``right``.

    Row ``i`` is the sum of the rows of ``right`` that row ``i`` of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    columns = right.columns[spans(right.starts[left.columns], sizes)]
    width = int(right.columns.max()) + 1 if len(right.columns) else 1
    entries, values = np.unique(rows * width + columns, return_counts=True)
    return entries // width, entries % width, values


def token_links(ends_a: np.ndarray, ends_b: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Linked tokens of two sides, given where each token ends in the same bytes.

    ``overlap`` links tokens that share a byte, ``end`` those of them that end
    together, and ``group`` all tokens of a group.
    """
    if kind == "group":
        cuts = np.intersect1d(ends_a, ends_b)
        a, b = (Rows(np.arange(len(e) + 1), np.searchsorted(cuts, e)) for e in (ends_a, ends_b))
        return product(a, b.transposed(len(cuts)))[:2]
    a, b = (Rows(np.concatenate([[0], e]), np.arange(e[-1] if len(e) else 0)) for e in (ends_a, ends_b))
    i, j, _ = product(a, b.transposed(len(b.columns)))
    if kind == "end":
        together = ends_a[i] == ends_b[j]
        i, j = i[together], j[together]
    return i, j


class _Words:
    """Alignments of the words seen so far: tokens, groups and links of each."""

    def __init__(self, a: Tokenizer, b: Tokenizer, kind: str):
        self.a, self.b, self.kind = a, b, kind
        self.sizes = [np.array([len(e) for e in t.entries]) for t in (a, b)]
        # Every id as text with the mark that follows it: within its side of a group, behind that side, behind a word.
        self.marked = [[f"{i}{mark}" for i in range(len(t.entries)) for mark in marks] for t, marks in ((a, ",| "), (b, ",; "))]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)  # tokens of a and b, groups, links, fits
        self.links = np.zeros((0, 2), np.int32)

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray | None, np.ndarray | None]]:
        """Runs of words with their tokens; words that a tokenizer does not give back stand alone, without tokens."""
        text = " ".join(words)
        if len(words) == 1 or not _ODD_SPACE.search(text):
            a = self.a.exact(text)
            b = None if a is None else self.b.exact(text)
            if b is not None or len(words) == 1:
                yield words, a if b is not None else None, b
                return
        half = len(words) // 2
        yield from self.encode(words[:half])
        yield from self.encode(words[half:])

    def learn(self) -> None:
        """Align the words that have a number but no groups yet, some at a time."""
        words = list(self.numbers)[len(self.groups) :]
        found = [self._learn(words[start : start + LEARNED]) for start in range(0, len(words), LEARNED)]
        if found:
            counts, links = zip(*found)
            self.counts, self.links = np.concatenate([self.counts, *counts]), np.concatenate([self.links, *links])

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts and links of words, whose groups are remembered."""
        fits, ids = [], ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        for start in range(0, len(words), 1024):
            for run, *found in self.encode(words[start : start + 1024]):
                fits += [found[1] is not None] * len(run)
                if found[1] is not None:
                    ids[0].append(found[0])
                    ids[1].append(found[1])
        ids = [np.concatenate(i) for i in ids]
        fits = np.array(fits)
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        word_ends = np.cumsum([(len(word.encode()) + 1) * fit for word, fit in zip(words, fits.tolist())])
        # A word without tokens ends where the one before it does, which comes first.
        word_of = [np.searchsorted(word_ends, e) for e in ends]
        cuts = np.intersect1d(*ends, assume_unique=True)
        i, j = token_links(*ends, self.kind)
        per_word = [*word_of, np.searchsorted(word_ends, cuts), word_of[0][i]]
        counts = np.stack([*(np.bincount(w, minlength=len(words)) for w in per_word), fits], axis=1)
        links = np.stack([ids[0][i], ids[1][j]], axis=1).astype(np.int32)

        last = [np.isin(e, cuts) for e in ends]
        marks = [ids[0] * 3 + last[0], ids[1] * 3 + last[1] + np.isin(ends[1], word_ends)]
        texts = [t for marked, m in zip(self.marked, marks) for t in map(marked.__getitem__, m.tolist())]
        side = [2 * np.searchsorted(cuts, e) + n for n, e in enumerate(ends)]
        named = "".join(map(texts.__getitem__, np.argsort(np.concatenate(side), kind="stable").tolist())).split(" ")
        names = iter(named)
        self.groups += [next(names) if fit else "" for fit in fits.tolist()]
        return counts, links

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts and groups of every text, and the links of all and where those of each text end."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        numbers, words, sizes = self.numbers, [], []
        for text in texts:
            own = [] if not text else _BETWEEN_WORDS.split(text) if _ODD_SPACE.search(text) else text.split(" ")
            words += [numbers.setdefault(word, len(numbers)) for word in own]
            sizes.append(len(own))
        self.learn()
        words, text_of = np.array(words, np.int64), np.repeat(np.arange(len(texts)), sizes)
        unfit = np.bincount(text_of, self.counts[words, 4] == 0, len(texts)) > 0
        kept = ~unfit[text_of]
        ends = np.cumsum(sizes).tolist()
        names = list(map(self.groups.__getitem__, words.tolist()))
        groups = ["" if out else ";".join(names[x:y]) for x, y, out in zip([0, *ends], ends, unfit.tolist())]
        words, text_of = words[kept], text_of[kept]
        counts = np.stack([np.bincount(text_of, self.counts[words, c], len(texts)) for c in range(4)], axis=1).astype(np.int64)
        first = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        links = self.links[spans(first[words], self.counts[words, 3])]
        return counts, groups, links, np.cumsum(counts[:, 3])


def _slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose sizes add up to about ``limit``."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False)) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        yield batch.slice(start, stop - start)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", links: str = "end") -> DataFrame:
    """Tokens of two tokenizers side by side: ``row`` (the columns of ``docs`` but the text), counts, groups and links.

    ``byte_level`` and ``pieces`` are the files of the tokenizers.  ``groups``
    names the ids of each group as ``a,a|b``, joined by ``;``.  ``link_a`` and
    ``link_b`` hold the ids at both ends of every link of the wanted kind (see
    :func:`token_links`).
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(*_tokenizers(*files), links)
        for batch in batches:
            for rows in _slices(batch, pc.binary_length(batch["text"]), TOGETHER):
                counts, groups, linked, ends = words.align(rows["text"].to_pylist())
                starts = pa.array(np.concatenate([[0], ends]), pa.int32())
                sides = [pa.ListArray.from_arrays(starts, pa.array(side)) for side in linked.T.copy()]
                yield pa.record_batch(
                    [rows["row"], *(pa.array(c) for c in counts[:, :3].T.copy()), pa.array(groups, pa.string()), *sides], names
                )

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    given = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    counted = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
    sides = [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("link_a", "link_b")]
    schema = T.StructType([given.schema["row"], *counted, T.StructField("groups", T.StringType()), *sides])
    names = schema.names
    return given.mapInArrow(find, schema)


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, both ids of all their links as one number, and where the links of each row end."""
    for batch in batches:
        for rows in _slices(batch, batch["link_a"].value_lengths(), COUNTED):
            a, b = (rows[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("link_a", "link_b"))
            yield rows, a << 32 | b, np.cumsum(rows["link_a"].value_lengths().to_numpy(zero_copy_only=False))


def count_linked(aligned: DataFrame) -> DataFrame:
    """``a, b, n``: how many links of all rows hold each pair of ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, found, _ in _flat(batches):
            new, n = np.unique(found, return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)], ["a", "b", "n"])

    return aligned.select("link_a", "link_b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace the links of every row by ``n_links``, ``n_best`` and ``count_sum``.

    A link's count is that of its pair of ids over all rows; it is among the
    best if no other pair with its ``b`` has a higher one.  Of two tokens that
    end together the shorter is an ending of the longer, so both vocabularies
    bound the number of pairs, and their counts fit into every task.
    """
    counted = count_linked(aligned).toPandas()
    pairs = (counted["a"].to_numpy(np.int64) << 32) | counted["b"].to_numpy(np.int64)
    order = np.argsort(pairs)
    best = counted["n"] == counted.groupby("b")["n"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast((pairs[order], counted["n"].to_numpy(np.int64)[order], best.to_numpy()[order]))
    kept = [c for c in aligned.columns if c not in ("link_a", "link_b")]
    added = ["n_links", "n_best", "count_sum"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for rows, found, ends in _flat(batches):
            at = np.searchsorted(pairs, found)
            totals = [np.concatenate([[0], np.cumsum(v)])[np.concatenate([[0], ends])] for v in (best[at].astype(np.int64), counts[at])]
            sums = [np.diff(ends, prepend=0), *map(np.diff, totals)]
            yield pa.record_batch([*(rows[c] for c in kept), *(pa.array(s.astype(np.int64)) for s in sums)], [*kept, *added])

    schema = T.StructType([aligned.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in added])
    return aligned.mapInArrow(rate, schema)


def default_files() -> tuple[str, str]:
    """The byte-level and the piece tokenizer in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
