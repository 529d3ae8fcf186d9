"""Removal of long byte strings that occur more than once.

Suffixes are compared at sampled positions first. The sample is chosen by content so that
two equal strings of the given length always hold a sampled position at the same distance
from their start, as a difference cover ensures for positions. Sampled suffixes are grouped
by what follows and surrounds them, and the suffixes between two samples inherit the
outcome; only those at the edge of a repeated passage are compared on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.anchors import byte_codes
from ledgerline.llm.repeats import covered, repeated_windows

_CODES = byte_codes()


def text_codes(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode(), dtype=np.uint8)]


def remove_repeated_bytes(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's UTF-8 bytes without the strings that occur twice in the corpus.

    A byte goes when a string of ``window`` bytes over it also starts anywhere else, in the
    same document included; the first occurrence goes too. Strings are judged on the input
    and never cross documents. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal runs removed) and ``bytes``, what is left. A null text counts as empty. Rows
    that share an id are documents of their own; ``docs`` must give its rows in the same
    order each time, as a table read from files does. An empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("id"), F.col(id_col).alias("name"), F.col(text_col).alias("text"))
    repeats = repeated_windows(texts.drop("name"), text_codes, window, keep_first=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["name"], batch["text"], batch["runs"]):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                gone = covered(len(data), runs, window)
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                rows.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=[id_col, "n_bytes", "n_removed", "n_spans", "bytes"])

    return texts.join(repeats, "id", "left").mapInPandas(
        run, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, bytes binary"
    )
