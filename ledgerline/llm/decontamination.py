"""Benchmark items inside documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units after a number, and capitalised words, at
the start of a sentence too, become typed placeholders, everything else is lower-cased words. Windows
of template words are joined by hash, and an item counts as contained when a document has
most of its windows. Where the match covers placeholders, the values behind them must map
consistently: one value of the item always stands for one value in the document.

All of it is DataFrame functions. A join with few benchmark windows is a broadcast join
by Spark's own size threshold; beyond it both sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved

#: Units that count as such when they follow a number.
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "mph", "km/h", "miles", "feet", "inches", "hours", "minutes", "days", "years", "dollars", "euros", "percent")

_UNIT = rf"(?:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])"
_NUMBER = r"\p{N}+(?:[.,:]\p{N}+)*"
_NAME = r"(?<![\p{L}\p{M}])\p{Lu}\p{Ll}+(?![\p{L}\p{M}])"
#: A word, or a number, unit or name behind its mark.
_TOKEN = rf"[\p{{L}}\p{{M}}]+|⟨(?:{_NUMBER}|{_UNIT}|{_NAME})"


def _tokens(text: Column) -> Column:
    """The text's words in order; numbers, units and names begin with ``⟨``. Null has none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), rf"{_NUMBER}|(?<=\p{{N}} ?){_UNIT}|{_NAME}", "⟨$0")
    return F.regexp_extract_all(marked, F.lit(_TOKEN), F.lit(0))


def _is_slot(token: Column) -> Column:
    return token.startswith("⟨")


def template_words(text: Column) -> Column:
    """The words of a text with numbers, units and names replaced; null has none."""
    marked = lambda t: F.when(t.rlike(r"^⟨\p{N}"), "⟨number⟩").when(t.rlike(r"^⟨\p{Lu}"), "⟨name⟩").otherwise("⟨unit⟩")
    word = lambda t: F.when(_is_slot(t), marked(t)).otherwise(F.lower(t))
    return F.transform(_tokens(text), word)


def _with(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated only once."""
    return F.transform(F.array(value), body)[0]


def template_windows(text: Column, words: int) -> Column:
    """The hash of each run of ``words`` template words, in order; of all of them if there are fewer."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - words)
        runs = F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(words)]))
        return F.when(F.size(hashes) >= words, runs).when(F.size(hashes) > 0, F.array(F.xxhash64(F.size(hashes), hashes)))

    return _with(F.transform(template_words(text), lambda w: F.xxhash64(w)), windows)


def _slots(texts: DataFrame) -> DataFrame:
    """One row per placeholder of ``id``'s text: ``at`` (word position) and ``value``."""
    return texts.select("id", F.posexplode(_tokens(F.col("text"))).alias("at", "value")).where(_is_slot(F.col("value")))


def _slot_consistency(docs: DataFrame, items: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Per pair with common placeholders: the share of the item's values that map to one value.

    Equal windows may also meet at other places than the copy's. Each placeholder is judged
    where most placeholders meet, and most equal values among those, so a verbatim copy
    is always compared with itself.
    """

    def placed(texts: DataFrame, wanted: str) -> DataFrame:
        chosen = texts.join(pairs.select(F.col(wanted).alias("id")).distinct(), "id", "left_semi")
        return chosen.select("id", F.posexplode(template_windows(F.col("text"), words)).alias("at", "window"))

    in_doc = placed(docs, "doc").select(F.col("id").alias("doc"), F.col("at").alias("doc_at"), "window")
    in_item = placed(items, "item").select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window")
    covered = (
        in_doc.join(in_item, "window")
        .join(pairs, ["doc", "item"], "left_semi")
        .select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift"), F.explode(F.sequence("item_at", F.col("item_at") + words - 1)).alias("at"))
        .distinct()
        .withColumn("doc_at", F.col("at") + F.col("shift"))
    )
    item_slots = _slots(items).select(F.col("id").alias("item"), "at", F.col("value").alias("item_value"))
    doc_slots = _slots(docs.join(pairs.select(F.col("doc").alias("id")).distinct(), "id", "left_semi")).select(
        F.col("id").alias("doc"), F.col("at").alias("doc_at"), F.col("value").alias("doc_value")
    )
    met = saved(covered.join(item_slots, ["item", "at"]).join(doc_slots, ["doc", "doc_at"]), "met-placeholders")
    equal = F.count_if(F.col("item_value") == F.col("doc_value"))
    fits = met.groupBy("doc", "item", "shift").agg(F.struct(F.count("*").alias("slots"), equal.alias("equal"), F.col("shift")).alias("fit"))
    return (
        met.join(fits, ["doc", "item", "shift"])
        .groupBy("doc", "item", "at", "item_value")
        .agg(F.max_by("doc_value", "fit").alias("doc_value"))
        .groupBy("doc", "item", "item_value")
        .agg((F.min("doc_value") == F.max("doc_value")).cast("double").alias("same"))
        .groupBy("doc", "item")
        .agg(F.avg("same").alias("slot_consistency"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the two ids, ``matched_windows`` and ``item_windows`` (distinct template windows
    of ``words`` words), their ratio ``containment``, at least ``similarity``, and
    ``slot_consistency``, at least ``similarity`` too and 1 where no placeholder is covered.
    An item with fewer than ``words`` words is compared whole, with documents that hold
    nothing else: anywhere else such a phrase proves nothing. Null and empty texts contain
    nothing. Rows that share an id count as one text; repeated items are
    reported once. Empty tables give an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    wanted = saved(items.select(F.col("id").alias("item"), F.explode(template_windows(F.col("text"), words)).alias("window")).distinct(), "benchmark-windows")
    sizes = wanted.groupBy("item").agg(F.count("*").alias("item_windows"))
    found = (
        texts.select(F.col("id").alias("doc"), F.explode(template_windows(F.col("text"), words)).alias("window"))
        .join(wanted, "window")
        .distinct()
        .groupBy("doc", "item")
        .agg(F.count("*").alias("matched_windows"))
    )
    ratio = F.col("matched_windows") / F.col("item_windows")
    pairs = saved(found.join(sizes, "item").withColumn("containment", ratio).where(F.col("containment") >= similarity), "leak-candidates")
    consistency = _slot_consistency(texts, items, pairs.select("doc", "item"), words)
    return (
        pairs.join(consistency, ["doc", "item"], "left")
        .withColumn("slot_consistency", F.coalesce("slot_consistency", F.lit(1.0)))
        .where(F.col("slot_consistency") >= similarity)
        .select(
            F.col("doc").alias(id_col), F.col("item").alias(item_col), "matched_windows", "item_windows", "containment", "slot_consistency"
        )
    )
