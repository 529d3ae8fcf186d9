"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: every slot holds a mask with one bit per language, and the
masks of an n-gram's slots, combined with AND, name all languages that contain it. A
text's letter n-grams are looked up and counted per language; each count is corrected
for the share of lookups that hit that language's bits by chance, and the language with
the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved

UNKNOWN = "und"
_LEAST_SLOT_BITS = 20
_PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point itself where it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint64)


def letter_grams(text: str) -> np.ndarray:
    """Codes of the three-letter sequences of a text in lower case; a word's edge counts as one."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    c = _letters()[points]
    grams = c[:-2] << np.uint64(42) | c[1:-1] << np.uint64(21) | c[2:]
    return grams[c[1:-1] != 0]


@dataclass
class LanguageFilter:
    """``slots`` hold the language masks, one row of 64-bit words a slot; bit ``k`` stands for ``languages[k]``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, masks: np.ndarray) -> LanguageFilter:
        """A filter of n-grams with their masks, with at least four slots for each n-gram."""
        slot_bits = max(_LEAST_SLOT_BITS, (4 * len(grams)).bit_length())
        made = cls(languages, np.zeros((1 << slot_bits, masks.shape[1]), dtype=np.uint64))
        for probe in made._probes(grams):
            np.bitwise_or.at(made.slots, probe, masks)
        return made

    def _probes(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - (len(self.slots).bit_length() - 1))
        return [(grams * np.uint64(p)) >> shift for p in _PROBES]

    def chance(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that the filter takes for its own."""
        filled = [np.mean(self.slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(self.languages))]
        return np.array(filled) ** len(_PROBES)

    def shares(self, text: str, chance: np.ndarray) -> np.ndarray | None:
        """Per language, the corrected share of the text's n-grams; None without a letter."""
        grams = letter_grams(text)
        if not len(grams):
            return None
        first, *rest = self._probes(grams)
        masks = self.slots[first]
        for probe in rest:
            masks &= self.slots[probe]
        hits = np.array([np.count_nonzero(masks[:, k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.languages))])
        return np.clip((hits / len(grams) - chance) / (1 - chance), 0, 1)


def train_filter(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    sample_per_language: int = 2000,
) -> LanguageFilter:
    """A filter learned from rows that have a text and a language.

    About ``sample_per_language`` rows of each language are read, chosen by a hash of their
    id. An n-gram belongs to the languages in which its frequency is at least half of its
    highest. The filter holds all languages and all n-grams of these rows.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), dtype=np.uint64))
    parts = 1_000_000
    known = F.create_map(*[F.lit(v) for k, r in enumerate(sizes) for v in (r["lang"], k)])
    wanted = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], int(parts * min(1.0, sample_per_language / r["count"])))])
    chosen = F.pmod(F.xxhash64("id"), F.lit(parts)) < wanted[F.col("lang")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, texts in batch.groupby("k")["text"]:
                grams, counts = np.unique(np.concatenate([letter_grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"k": k, "gram": grams.astype(np.int64), "n": counts})

    sample = labelled.where(chosen).select(known[F.col("lang")].alias("k"), "text").mapInPandas(count, "k int, gram long, n long")
    counted = saved(sample.groupBy("k", "gram").agg(F.sum("n").alias("n")), "letter-grams")
    frequency = F.col("n") / F.col("total")
    by_gram = (
        counted.join(counted.groupBy("k").agg(F.sum("n").alias("total")), "k")
        .groupBy("gram")
        .agg(F.max(frequency).alias("most"), F.collect_list(F.struct("k", frequency.alias("frequency"))).alias("held"))
    )

    def mask(word: int) -> Column:
        own = F.filter("held", lambda h: (h["frequency"] >= 0.5 * F.col("most")) & (F.floor(h["k"] / 64) == word))
        return F.aggregate(own, F.lit(0).cast("long"), lambda m, h: m.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), h["k"] % 64)))

    words = -(-len(languages) // 64)
    rows = by_gram.select("gram", *[mask(w).alias(f"mask{w}") for w in range(words)]).toPandas().to_numpy(dtype=np.int64).view(np.uint64)
    return LanguageFilter.build(languages, rows[:, 0], rows[:, 1:])


def identify_language(docs: DataFrame, languages: LanguageFilter, *keep: Column | str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for every row's whole text.

    ``score`` is the corrected share of the text's n-grams that the language contains. A
    text that is null or has no letter, or any text when nothing was learned, gets ``und``
    and 0. Ties go to the language with more training rows. Only the text is looked at.
    """
    chance = languages.chance() if languages.languages else np.zeros(0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [], []
            for text in batch.pop("__text"):
                shares = languages.shares(text, chance) if text and languages.languages else None
                best = None if shares is None else int(shares.argmax())
                names.append(UNKNOWN if best is None else languages.languages[best])
                scores.append(0.0 if best is None else float(shares[best]))
            yield batch.assign(lang_pred=names, score=scores)

    rows = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = rows.drop("__text").withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return rows.mapInPandas(run, schema)
