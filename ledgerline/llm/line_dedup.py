"""Removal of repeated passages of lines.

A passage is a few consecutive lines. Passages start at every line, so a copied part of a
text is found wherever it begins and ends, and all its lines go. Lines are compared by a
128-bit digest; the lines behind one digest are compared byte by byte first. Should two
different lines ever share a digest, all digests are taken again with another seed.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved


def _digest(line: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), line).alias("a"), F.xxhash64(F.lit(seed + 1), line).alias("b"))


def _exact_seed(texts: DataFrame) -> int:
    """A seed with which different lines of ``texts`` have different digests."""
    seed = 0
    while True:
        by_digest = texts.select(F.explode("lines").alias("line")).groupBy(_digest(F.col("line"), seed).alias("digest"))
        clashes = by_digest.agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("digest")
        if saved(clashes, "line-clashes").isEmpty():
            return seed
        seed += 2


def line_passages(lines: Column, min_lines: int, seed: int) -> Column:
    """``at`` and ``passage``, the digests of ``min_lines`` lines from there, for each start; blank passages are left out."""

    def passages(marked: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(marked) - min_lines)
        each = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice(marked, i + 1, min_lines).alias("lines")))
        said = F.filter(each, lambda p: F.exists(p["lines"], lambda m: m["said"]))
        return F.when(F.size(marked) >= min_lines, F.transform(said, lambda p: F.struct(p["at"].alias("at"), p["lines"]["digest"].alias("passage"))))

    marked = F.transform(lines, lambda line: F.struct(_digest(line, seed).alias("digest"), line.rlike(r"\S").alias("said")))
    return F.transform(F.array(marked), passages)[0]


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the lines that lie in a passage found earlier.

    A line goes when ``min_lines`` consecutive lines around it also start earlier: in a
    document with a smaller id, or before them in the same one. Passages are judged on the
    input, so the first place of every line stays. Returns the id, ``n_lines``,
    ``n_removed`` (lines) and ``text``, what is left. Blank lines count as lines, but
    passages of nothing else stay. A null text counts as empty, one line. Rows that share
    an id are documents of their own, the one that ``docs`` gives first being the earlier;
    ``docs`` must give its rows in the same order each time, as a table read from files does.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.split(F.coalesce(text_col, F.lit("")), "\n").alias("lines"))
    placed = texts.select("id", "row", F.inline(line_passages(F.col("lines"), min_lines, _exact_seed(texts))))
    place = F.struct("id", "row", "at")
    firsts = saved(
        placed.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("held")).where("held > 1").drop("held"),
        "repeated-passages",
    )
    later = placed.join(firsts, "passage").where(place != F.col("first"))
    removed = saved(later.groupBy("row").agg(F.collect_set("at").alias("starts")), "removed-passages")
    gone = F.flatten(F.transform(F.coalesce("starts", F.array().cast("array<int>")), lambda s: F.sequence(s, s + min_lines - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return (
        texts.join(removed, "row", "left")
        .withColumn("left", left)
        .select(
            F.col("id").alias(id_col),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("left")).cast("long").alias("n_removed"),
            F.array_join(F.transform("left", lambda k: F.get("lines", k)), "\n").alias("text"),
        )
    )
