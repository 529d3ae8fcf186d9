"""Which windows of a corpus occur more than once, without a row for every window.

A window is ``window`` consecutive symbols of one text. Each window contains an anchor (see
``anchors``), and the windows that share an anchor lie side by side; what they cover
together is the anchor's extent. Three comparisons decide all windows:

1. An anchor whose half-window string occurs once proves that its windows occur once.
2. Extents that are equal as a whole have equal windows. Copied text is settled here, with
   one row for a run of windows.
3. Only where an anchor's string occurs in different extents, which is at the edges of a
   repeated passage, are single windows compared, from one place for each distinct extent.

Every step is a grouped count and a join on its key, so a passage that a third of all
texts share is counted before it is shuffled, and a join may split it over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.anchors import RollingHash, window_anchors
from ledgerline.llm.work import saved

Codes = Callable[[str], np.ndarray]


def _extents(codes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First and last window start of each anchor, the hash of its string and of its extent."""
    half = window // 2
    rolling = RollingHash(codes)
    hashes = rolling.fixed(half)
    anchor = window_anchors(hashes, window - half + 1)
    if not len(anchor):
        return (np.zeros(0, dtype=np.int64),) * 4
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    at = anchor[first]
    extent = rolling.slices(first, last + window) + (at - first).astype(np.uint64)
    return first, last, hashes[at].view(np.int64), extent.view(np.int64)


def _anchors(texts: DataFrame, codes: Codes, window: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_extents(codes(text or ""), window) for text in batch["text"]]
            first, last, key, extent = (np.concatenate([p[k] for p in parts]) if parts else [] for k in range(4))
            held = [len(p[0]) for p in parts]
            place = {name: np.repeat(batch[name].to_numpy(), held) for name in names}
            yield pd.DataFrame({**place, "first": first, "last": last, "key": key, "extent": extent})

    names = [name for name in texts.columns if name != "text"]
    return texts.mapInPandas(run, f"{' long, '.join(names)} long, first int, last int, key long, extent long")


def _window_hashes(wanted: DataFrame, codes: Codes, window: int) -> DataFrame:
    """The hash of every window that starts in one of a text's ``runs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, hashes = [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                at = np.concatenate([np.arange(r["first"], r["last"] + 1, dtype=np.int32) for r in runs])
                starts.append(at)
                hashes.append(RollingHash(codes(text)).slices(at, at + window).view(np.int64))
            if starts:
                place = {name: np.repeat(batch[name].to_numpy(), list(map(len, starts))) for name in names}
                yield pd.DataFrame({**place, "at": np.concatenate(starts), "hash": np.concatenate(hashes)})

    names = [name for name in wanted.columns if name not in ("text", "runs")]
    return wanted.mapInPandas(run, f"{' long, '.join(names)} long, at int, hash long")


def repeated_windows(texts: DataFrame, codes: Codes, window: int, keep_first: bool) -> DataFrame:
    """Per ``id``, the ``runs`` (``first`` to ``last``) of starts of repeated windows.

    ``texts`` has ``text`` and ``id``, a number of its own for each row. With ``keep_first``
    it also has ``rank``, and a window counts only if it also starts earlier: in a text of
    lower rank, then of smaller id, or before it in the same text. Otherwise every place of a
    window that occurs twice counts. Texts without any are left out.
    """
    own = ["rank", "id"] if keep_first else ["id"]
    anchors = saved(_anchors(texts, codes, window), "anchors")
    place = F.struct(*own, "first")
    keys = saved(
        anchors.groupBy("key")
        .agg(F.count("*").alias("held"), F.min("extent").alias("low"), F.max("extent").alias("high"))
        .where("held > 1")
        .select("key", (F.col("low") != F.col("high")).alias("mixed")),
        "repeated-anchors",
    )
    met = saved(anchors.join(keys, "key"), "met-anchors")
    unsettled = met if keep_first else met.where("mixed")
    extents = saved(unsettled.groupBy("key", "extent").agg(F.count("*").alias("held"), F.min(place).alias("origin")), "extents")
    placed = saved(unsettled.join(extents, ["key", "extent"]).withColumn("is_origin", place == F.col("origin")), "placed-extents")
    copies = placed.where("NOT is_origin") if keep_first else placed.where("held > 1").unionByName(met.where("NOT mixed"), allowMissingColumns=True)

    edges = placed.where("mixed AND is_origin").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = saved(_window_hashes(texts.join(edges, "id").select(*own, "text", "runs"), codes, window), "edge-windows")
    start = F.struct(*own, "at")
    counted = [F.count("*").alias("held"), *([F.min(start).alias("origin")] if keep_first else [])]
    again = saved(windows.groupBy("hash").agg(*counted).where("held > 1").drop("held"), "repeated-windows")
    single = windows.join(again, "hash")
    if keep_first:
        single = single.where(start != F.col("origin"))
    found = copies.select("id", "first", "last").unionByName(single.select("id", F.col("at").alias("first"), F.col("at").alias("last")))
    return saved(found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "repeats")


def covered(n: int, runs, window: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window that starts in one of the runs."""
    change = np.zeros(n + 1, dtype=np.int64)
    if runs is not None and len(runs):
        first = np.array([r["first"] for r in runs])
        last = np.array([r["last"] for r in runs])
        np.add.at(change, first, 1)
        np.add.at(change, last + window, -1)
    return np.cumsum(change[:n]) > 0
