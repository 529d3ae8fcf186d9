"""Near-duplicate search with SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; texts that share most of their word shingles differ in few
of them. Distinct fingerprints are filed in buckets by some of their bits: the bits are
cut into blocks, and two fingerprints within ``radius`` bits agree in all but ``radius``
blocks, so they meet in a bucket for one choice of blocks. Each bucket is held as a
BK-tree, whose children are keyed by their distance from the parent, and a search
follows only the edges within the radius.

The trees of all buckets grow with the corpus, so they are not broadcast: searches are
shuffled to the tree they concern. A bucket above ``shard_size`` is split into several
trees, and its searches visit each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.work import saved

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles; 0 for a text without words.

    A bit is set when more than half of the shingles' hashes have it.
    """
    joined = b" ".join(_WORD.findall((text or "").encode().lower()))
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1)).tolist()
    ends = np.concatenate((gaps, [len(joined)])).tolist()
    if len(starts) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and the fingerprint of each row's whole text as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": found.view(np.int64)})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, "id long, fingerprint long")


class BKTree:
    """Integers under Hamming distance; each child hangs at its distance from the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        if d:
            node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        found, stack = [], [self.root] if self.root else []
        while stack:
            held, children = stack.pop()
            d = (held ^ value).bit_count()
            if d <= radius:
                found.append(held)
            stack += [child for edge, child in children.items() if d - radius <= edge <= d + radius]
        return found


def _tree_links(radius: int):
    """Links found in each bucket's tree, fewest that connect what belongs together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, tree, parent = None, BKTree(), {}

        def top(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        for batch in batches:
            links = []
            values = batch["fingerprint"].to_numpy().view(np.uint64).tolist()
            for *key, guest, value in zip(batch["choice"], batch["bits"], batch["shard"], batch["guest"], values):
                if key != bucket:
                    bucket, tree, parent = key, BKTree(), {}
                for other in tree.within(value, radius):
                    a, b = top(value), top(other)
                    if a != b:
                        parent[a] = b
                        links.append((value, other))
                if not guest:
                    tree.add(value)
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _block_choices(count: int, radius: int, bucket_goal: int) -> list[int]:
    """Bit masks of which two values within ``radius`` bits share at least one.

    More blocks give longer masks and smaller buckets; the fewest that keep the average
    bucket of evenly spread values within ``bucket_goal`` are taken.
    """
    blocks = radius + 1
    while count >> (64 * (blocks - radius) // blocks) > bucket_goal and blocks < radius + 5:
        blocks += 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - radius)]


def near_links(values: DataFrame, radius: int = 3, bucket_goal: int = 256, shard_size: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Values linked through others may lack a direct row; their connected components are
    those of all pairs within the radius.
    """
    masks = _block_choices(values.count(), radius, bucket_goal)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    filed = values.select("fingerprint", F.inline(choices))
    buckets = filed.groupBy("choice", "bits").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"), F.count("*").alias("held"))
    placed = filed.join(buckets.where("held > 1").drop("held"), ["choice", "bits"]).withColumn(
        "home", F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int")
    )
    visits = placed.select(
        "choice", "bits", "fingerprint", "home", F.explode(F.sequence(F.col("home"), F.col("shards") - 1)).alias("shard")
    ).select("choice", "bits", "shard", (F.col("home") != F.col("shard")).alias("guest"), "fingerprint")
    keys = ["choice", "bits", "shard"]
    return visits.repartition(*keys).sortWithinPartitions(*keys, "guest", "fingerprint").mapInPandas(_tree_links(radius), "a long, b long")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Each row's fingerprint and the group of near duplicates that it belongs to.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that can be reached over links of at most ``radius`` differing bits. A text without
    words, empty or null, has fingerprint zero and is linked like any other. Repeated
    rows give repeated results; an empty table gives an empty one; other columns are
    ignored.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    values = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("held")), "distinct-fingerprints")
    roots = connected_components(saved(near_links(values.select("fingerprint"), radius), "links"))
    grouped = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").where("held > 1 OR root IS NOT NULL")
    named = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = saved(named.select("fingerprint", "root").join(smallest, "root").drop("root"), "components")
    return rows.join(labels, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
