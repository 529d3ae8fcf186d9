"""Groups of spelling variants, found with permuterm rotations.

Every word is marked with a terminator and turned to each of its rotations. The last letter
of a rotation is the edited one: what stands before it is the word without that letter, and
tells where the letter stood. Rotations with the same beginning are sorted next to each
other. Among them are the words that differ in that letter alone, and the whole rotation of
the word that lacks it. Such a group holds at most one word for each letter of the alphabet,
so it is small however frequent its words are.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import saved

LETTERS = r"A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "$"


def count_words(docs: DataFrame, least_letters: int = 7, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often each maximal run of letters occurs; only A to Z are put in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.count("*").alias("n"))


def _rotations(word: Column) -> Column:
    """Beginnings of a word's rotations: without the last letter (``edited``), and whole.

    ``first`` marks an edited letter that differs from the one before it: of several equal
    letters in a row, dropping any gives the same word, which shall count once.
    """

    def letter(i: Column) -> Column:
        return F.substring(word, i, F.lit(1))

    def around(i: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, i + skipped, F.length(word)), F.lit(_END), F.substring(word, F.lit(1), i - 1))

    edited = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.struct(around(i, 1).alias("rest"), F.lit(True).alias("edited"), ((i == 1) | (letter(i) != letter(i - 1))).alias("first")),
    )
    whole = F.transform(
        F.sequence(F.lit(1), F.length(word) + 1),
        lambda i: F.struct(around(i, 0).alias("rest"), F.lit(False).alias("edited"), F.lit(False).alias("first")),
    )
    return F.concat(edited, whole)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near one: how many there are (``n_near``) and the most frequent (``best``).

    Near words differ by one letter inserted, deleted or replaced. ``best`` holds ``less``
    (the count, negative) and ``word``; of equally frequent words it is the first in
    code-point order. ``words`` has distinct ``word`` values and ``n``.
    """
    turned = words.select("word", (-F.col("n")).alias("less"), F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("rest")
    scan = group.orderBy(F.desc("edited"), "less", "word")
    own = F.struct("less", "word")
    edited = F.when(F.col("edited"), own)
    # Of the words that lack another letter here, the best one is the first or, for the first, the second.
    replaced = F.when(F.row_number().over(scan) == 1, F.lead(edited).over(scan)).otherwise(F.first(own).over(scan))
    shorter = F.when(F.col("first"), F.min(F.when(~F.col("edited"), own)).over(group))
    met = turned.select(
        "word",
        F.when(F.col("edited"), F.sum(F.col("edited").cast("long")).over(group) - 1 + shorter.isNotNull().cast("long"))
        .otherwise(F.sum(F.col("first").cast("long")).over(group))
        .alias("met"),
        F.when(F.col("edited"), F.least(replaced, shorter)).otherwise(F.min(F.when(F.col("first"), own)).over(group)).alias("best"),
    )
    return met.where("met > 0").groupBy("word").agg(F.sum("met").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(
    docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, text_col: str = "text"
) -> DataFrame:
    """Every frequent enough word of the corpus with the word that it is a variant of.

    Words are maximal runs of Latin letters with at least ``least_letters`` letters and
    ``least_count`` occurrences. The ``form`` of a word is its most frequent near word, if
    that occurs at least ``times`` as often; ``root`` is what following forms leads to, the
    word itself without a form. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. Null and empty texts have no words; repeated rows count each time; an empty
    table gives an empty result. Only the text column is read.
    """
    words = saved(count_words(docs, least_letters, text_col).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.less")
    known = F.when(form_n >= times * F.col("n"), F.col("best.word"))
    formed = saved(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), known.alias("form"), F.when(known.isNotNull(), form_n).alias("form_n")),
        "word-forms",
    )
    # Each pass doubles the way that a root is ahead; every step on it is ``times`` as frequent.
    steps = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select("word", "root")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
