"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks of text.  A linear classifier, trained on pages
whose markup names its parts, rates how much a block looks like content; parts
named by the markup weigh more than its rating, but less than the rating and
the surroundings together.  These costs are capacities to
two terminals.  Blocks next to each other, or under the same parent, are tied
by edges.  The cheapest cut then separates content from boilerplate.

Null or empty pages have no text.  Unclosed and stray tags, broken character
references and pages cut off anywhere are read as far as they go.
"""

from __future__ import annotations

from collections import deque
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as prose.
HIDDEN = set("head script style noscript template svg math iframe object canvas audio video select option button textarea form dialog".split())

#: Elements that name a part of the page.
BOILERPLATE = set("nav header footer aside menu".split())
CONTENT = set("article main".split())

#: Whole names in class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header footer sidebar aside widget related recommended share social cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe signup login search comment comments comment-list comment-section comments-area comments-section reply replies disqus complementary contentinfo copyright "
    "ad-banner ad-container cookie-banner cookie-notice main-menu main-nav nav-menu page-footer page-header related-articles "
    "related-posts share-buttons side-bar site-footer site-header site-nav social-links".split()
)

#: Elements that continue the block around them; all others start a new block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Capacities: of the classifier's rating at most, of a part named by the markup, of an unnamed one on a page that names
#: its content, between neighbouring blocks, and between blocks of one parent.
RATED, NAMED, UNNAMED, NEXT, SIBLING = 4.0, 5.0, 1.0, 0.6, 0.6

#: Pages the classifier is trained on at most, and the characters that each of them stays below.
TRAINING_PAGES, TRAINING_LENGTH = 1_000, 100_000


class _Blocks(HTMLParser):
    """Collects ``blocks``: [text, characters in links, part, parent], part being 1 content, -1 boilerplate, 0 unnamed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", 0, False, 0)]  # tag, part, hidden, number
        self.blocks, self.parts, self.linked, self.count = [], [], 0, 0

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next(x for x in reversed(self.stack) if x[0] not in INLINE and x[0] != "p")
            self.blocks.append([text, self.linked, self.stack[-1][1], holder[3]])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            if self.stack[-1][0] != "" and any(x[0] == "p" for x in self.stack):
                self._close("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, part, hidden, _ = self.stack[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        if part >= 0:
            if tag in BOILERPLATE or tag not in ("html", "body") and BOILERPLATE_NAMES.intersection(names):
                part = -1
            elif tag in CONTENT:
                part = 1
        self.count += 1
        self.stack.append((tag, part, hidden or tag in HIDDEN and tag != "head" or tag == "head", self.count))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self._close(tag)

    def handle_data(self, data):
        if not self.stack[-1][2]:
            self.parts.append(data)
            if any(x[0] == "a" for x in self.stack[-4:]):
                self.linked += len(data.strip())


def read_blocks(html: str | None) -> list[list]:
    """Blocks of visible text in page order."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def features(blocks: list[list]) -> np.ndarray:
    """Per block: a constant, length, share of link text, sentence marks, and the lengths next to it."""
    size = np.log1p([len(b[0]) for b in blocks])
    linked = np.array([min(1.0, b[1] / len(b[0])) for b in blocks])
    marks = np.array([min(3, sum(b[0].count(c) for c in ".!?")) for b in blocks])
    around = np.concatenate(([0.0], size, [0.0]))
    return np.stack([np.ones(len(blocks)), size / 5, linked, marks / 3, around[:-2] / 5, around[2:] / 5], axis=1)


def train(pages: list[str]) -> np.ndarray:
    """Weights of a logistic regression that tells named content from named boilerplate without the names."""
    read = [b for b in map(read_blocks, pages) if b]
    x = np.concatenate([features(b) for b in read]) if read else np.zeros((0, 6))
    part = np.array([b[2] for blocks in read for b in blocks])
    x, y = x[part != 0], (part[part != 0] > 0).astype(float)
    weights = np.zeros(6)
    for _ in range(12):  # Newton steps with a ridge of 1
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(6), x.T @ (y - p) - weights)
    return weights


def content_side(gain: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Nodes on the source side of a minimum cut.

    ``gain`` is the capacity from the source (positive) or to the sink
    (negative) of each node, ``ties`` the capacity between two nodes.
    """
    spare = list(gain)
    room: list[dict[int, float]] = [{} for _ in gain]
    for (a, b), capacity in ties.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        before = {i: -1 for i, g in enumerate(spare) if g > 1e-9}
        queue, end = deque(before), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in before:
                    before[b] = a
                    if spare[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in before for i in range(len(gain))]
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(spare[path[-1]], -spare[end], *(room[a][b] for b, a in zip(path, path[1:])))
        spare[path[-1]] -= flow
        spare[end] += flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by line breaks."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    named = any(b[2] > 0 for b in blocks)
    gain = np.clip(features(blocks) @ weights, -RATED, RATED)
    # Where the page names its content, unnamed blocks rather lie outside of it.
    gain += np.array([NAMED * b[2] if b[2] else -UNNAMED * named for b in blocks])
    ties, last = {}, {}
    # An advert or aside between paragraphs is no part of them: blocks named content and boilerplate are not tied.
    tied = lambda a, b: blocks[a][2] * blocks[b][2] >= 0
    for i, block in enumerate(blocks):
        if i and tied(i - 1, i):
            ties[i - 1, i] = NEXT
        if block[3] in last and tied(last[block[3]], i):
            pair = (last[block[3]], i)
            ties[pair] = ties.get(pair, 0.0) + SIBLING
        last[block[3]] = i
    return "\n".join(b[0] for b, inside in zip(blocks, content_side(gain.tolist(), ties)) if inside)


def fit(pages: DataFrame, html: str = "html") -> np.ndarray:
    """Train on at most TRAINING_PAGES pages of under TRAINING_LENGTH characters, chosen by a hash of their text."""
    sample = pages.select(F.xxhash64(html).alias("h"), F.col(html).alias("html")).where(F.length("html") < TRAINING_LENGTH)
    return train([r.html for r in sample.orderBy("h", "html").limit(TRAINING_PAGES).toLocalIterator()])


def extractor(weights: np.ndarray):
    """A column function from HTML to main text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html, weights))

    return extract


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Append the column ``text`` (replacing one of that name) to ``pages``."""
    found: Column = extractor(fit(pages, html))(F.col(html))
    return pages.withColumn(text, found)
