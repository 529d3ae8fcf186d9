"""Removal of word passages that occurred before.

A passage of ``window`` words can only repeat where the strings of half the length inside it
do. One such string of each passage, chosen by content, is compared first, and only where
it repeats are whole passages compared (see ``repeats``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.repeats import covered, repeated_windows

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_codes(text: str) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in _WORD.findall(text.encode())]), dtype=np.uint64)


def remove_repeated_words(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words that lie in a passage found earlier.

    A word goes when ``window`` consecutive words around it also start earlier: in a
    document with a smaller id, or before them in the same one. Passages are judged on the
    input. Returns the id, ``n_words``, ``n_removed`` and ``text``, the words left, joined
    by one space. Null and empty texts have no words. Rows that share an id are documents of
    their own, the one that ``docs`` gives first being the earlier; ``docs`` must give its
    rows in the same order each time, as a table read from files does. An empty table gives
    an empty result; other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("id"), F.col(id_col).alias("rank"), F.col(text_col).alias("text"))
    repeats = repeated_windows(texts, word_codes, window, keep_first=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, removed, left = [], [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                words = _WORD.findall((text or "").encode())
                gone = covered(len(words), runs, window)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                left.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
            yield pd.DataFrame({id_col: batch["rank"], "n_words": counts, "n_removed": removed, "text": left})

    return texts.join(repeats, "id", "left").mapInPandas(run, f"`{id_col}` long, n_words long, n_removed long, text string")
