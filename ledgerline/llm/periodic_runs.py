"""Stretches of words that repeat with a period, found with suffix trees.

Two suffix trees, of the words and of the words reversed, tell in constant time how far two
places agree to the right and to the left: the depth of the lowest common ancestor of their
leaves, read from a tour of the tree. Every periodic stretch holds a Lyndon word of one
period's length, in one of the two alphabetical orders, and such a word ends where the next
smaller (or larger) suffix starts. These candidates are extended both ways.

Three words in a row that stand in a stretch of four periods occur at least three times in
the text, so trees are built only where such triples follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixTree:
    """The suffix tree of a list of whole numbers from 1 on, built in one pass (Ukkonen)."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size = len(text)
        width = max(text) + 1
        starts, ends, links, edges = [0], [0], [0], {}
        node, length, left = 0, 0, 0
        for i, symbol in enumerate(text):
            left += 1
            unlinked = 0
            while left:
                key = node * width + (text[i - length] if length else symbol)
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(self.size)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    start = starts[child]
                    if length >= ends[child] - start:
                        length -= ends[child] - start
                        node = child
                        continue
                    if text[start + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    split = len(starts)
                    starts += [start, i]
                    ends += [start + length, self.size]
                    links += [0, 0]
                    edges[key] = split
                    starts[child] = start + length
                    edges[split * width + symbol] = split + 1
                    edges[split * width + text[start + length]] = child
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                left -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
        self._tour(np.array(starts), np.array(ends), edges, width)

    def _tour(self, starts: np.ndarray, ends: np.ndarray, edges: dict[int, int], width: int) -> None:
        """Leaves in alphabetical order, and the depth of the lowest node between each two."""
        keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[order][::-1].tolist()
        firsts = (len(keys) - np.searchsorted(keys[order] // width, np.arange(len(starts) + 1))).tolist()
        lengths = (ends - starts).tolist()
        leaves, between, lowest = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            if lowest is None:
                lowest = above
            held = children[firsts[node + 1] : firsts[node]]
            if held:
                stack += [(child, depth, depth + lengths[child]) for child in held]
            else:
                leaves.append(self.size - depth)
                between.append(lowest)
                lowest = None
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[leaves] = np.arange(self.size)
        self.lowest = [np.array(between, dtype=np.int32)]
        while (step := 1 << len(self.lowest)) <= self.size:
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[: self.size - step + 1], last[step // 2 : self.size - step // 2 + 1]))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from each place in ``a`` and its different partner in ``b`` on."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return found


def _next_lower(rank: list[int]) -> list[int]:
    """For each place the next one with a lower rank, or the end."""
    following = [len(rank)] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while j < len(rank) and rank[j] > own:
            j = following[j]
        following[i] = j
    return following


def runs_of(symbols: list[int], least: int, repeats: int) -> np.ndarray:
    """Rows of start, length and period of the runs in a list of whole numbers from 1 on."""
    n = len(symbols)
    tree = SuffixTree(symbols)
    rank = tree.rank[:n]
    starts = np.tile(np.arange(n), 2)
    nexts = np.array(_next_lower(rank.tolist()) + _next_lower((-rank).tolist()))
    starts, nexts = starts[nexts < n], nexts[nexts < n]
    # The first root in a run is followed by all its periods but two in whole.
    ahead = tree.agree(starts, nexts)
    again = ahead >= (repeats - 2) * (nexts - starts)
    starts, nexts, ahead = starts[again], nexts[again], ahead[again]
    if not len(starts):
        return np.zeros((0, 3), dtype=np.int64)
    behind = SuffixTree(symbols[::-1]).agree(n - starts, n - nexts)
    period = nexts - starts
    found = np.column_stack((starts - behind, nexts + ahead - starts + behind, period))
    return np.unique(found[found[:, 1] >= np.maximum(least, repeats * period)], axis=0)


def _numbered(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, number, held = np.unique(pairs, return_inverse=True, return_counts=True)
    return number, held


def periodic_runs(words: list[str], least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows of start, length and (smallest) period of the maximal periodic runs, by start.

    A run has at least ``least`` words and ``repeats`` periods, two or more.
    """
    known: dict[str, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    none = np.zeros((0, 3), dtype=np.int64)
    if len(codes) < max(least, 3):
        return none
    enough = min(repeats, least - 1) - 1
    pairs, held = _numbered(codes[:-1] * len(known) + codes[1:])
    if held.max() < enough:
        return none
    triples, held = _numbered(pairs[:-1] * len(known) + codes[2:])
    often = np.flatnonzero(held[triples] >= enough)
    inside = np.zeros(len(codes) + 2, dtype=bool)
    for k in range(3):
        inside[often + k + 1] = True
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    found = [none]
    for start, end in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
        _, symbols = np.unique(codes[start:end], return_inverse=True)
        found.append(runs_of((symbols + 1).tolist(), least, repeats) + [start, 0, 0])
    return np.concatenate(found)


def collapse_periodic_runs(
    docs: DataFrame, least: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The periodic runs of each row's words, and its words with one period of each run left.

    A run is a stretch of at least ``least`` words and ``repeats`` times its smallest period
    that no neighbouring word extends. Returns the id (a whole number), ``runs`` (array of
    ``start``, ``length``, ``period``, by start, then period) and ``text``: the words that
    no run contains after its first period, joined by one space. Null and empty texts have
    no words. Repeated rows give repeated results, an empty table gives an empty one, and
    other columns are ignored. A text is held by one task, which needs about a kilobyte for
    each word that stands in a repeated stretch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, left = [], []
            for text in batch["text"]:
                words = _WORD.findall(text or "")
                runs = periodic_runs(words, least, repeats)
                if len(runs):
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [word for word, over in zip(words, np.cumsum(change).tolist()) if not over]
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                left.append(" ".join(words))
            yield pd.DataFrame({id_col: batch["id"], "runs": found, "text": left})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return texts.mapInPandas(run, f"`{id_col}` long, runs {runs}, text string")
