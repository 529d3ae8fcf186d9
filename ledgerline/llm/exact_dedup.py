"""Exact deduplication by naming blocks.

A text, stripped of white space, is cut into blocks of a fixed number of bytes. Equal
blocks get one integer name. Then adjacent names are paired and the pairs are named in
turn, until one name stands for the whole text: two texts are equal exactly when they
have the same number of blocks and the same last name. Long texts take one more round
for each doubling of their length; only their names move, never their bytes again.

Blocks meet by a 128-bit digest, and the blocks behind one digest are compared byte by
byte. Should two different blocks ever share a digest, all digests are taken again with
another seed, so names are free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, seed: int, *extra: Column) -> DataFrame:
    """One row per block: ``row`` (of the document), ``n`` blocks, ``i``, two digests, ``block``."""
    size = F.lit(block_bytes)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        normalised(F.col(text_col)).alias("norm"),
    ).select("row", "id", F.col("norm").cast("binary").alias("bytes"), *extra)
    n = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / size)).cast("int")
    return (
        texts.withColumn("n", n)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
        .withColumn("block", F.substring("bytes", F.col("i") * size + 1, size))
        .drop("bytes")
        .withColumn("d1", F.xxhash64("block", F.lit(seed)))
        .withColumn("d2", F.xxhash64(F.lit(seed + 1), "block"))
    )


def _named_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """Every block's integer name, with the row's facts on its first block."""
    seed = 0
    while True:
        blocks = _blocks(docs, id_col, text_col, block_bytes, seed)
        distinct = (
            blocks.groupBy("d1", "d2")
            .agg(F.min("block").alias("low"), F.max("block").alias("high"))
            .select("d1", "d2", (F.col("low") != F.col("high")).alias("clash"), F.monotonically_increasing_id().alias("name"))
        )
        names = saved(distinct, "block-names")
        if names.where("clash").isEmpty():
            break
        seed += 2
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = _blocks(
        docs, id_col, text_col, block_bytes, seed, F.char_length(text).alias("chars"), F.sha2("bytes", 256).alias("sha256")
    )
    first = F.col("i") == 0
    return saved(
        facts.select("row", "id", "n", "i", "d1", "d2", F.when(first, F.col("chars")).alias("chars"), F.when(first, F.col("sha256")).alias("sha256"))
        .join(names.drop("clash"), ["d1", "d2"])
        .drop("d1", "d2"),
        "blocks",
    )


def _pair_names(level: DataFrame) -> DataFrame:
    """Half as many names per text: each adjacent pair gets the name of all pairs like it."""
    pairs = saved(
        level.groupBy("row", "n", F.floor(F.col("i") / 2).cast("int").alias("i")).agg(
            F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        ),
        "pairs",
    )
    names = saved(pairs.select("left", "right").distinct().withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return pairs.join(names, ["left", "right"]).select("row", "n", "i", "name")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """One row per input row: ``row``, ``id``, ``chars``, ``sha256``, and its identity (``n``, ``name``).

    Rows have equal identities exactly when their texts are equal apart from white space.
    """
    blocks = _named_blocks(docs, id_col, text_col, block_bytes)
    level = blocks.select("row", "n", "i", "name")
    longest = blocks.agg(F.max("n")).first()[0] or 1
    whole, width = level.where("n = 1"), 1
    while width < longest:
        level = saved(_pair_names(level.where(F.col("n") > width)), "names")
        width *= 2
        whole = whole.unionByName(level.where(F.col("n") <= width))
    return blocks.where("i = 0").drop("i", "n", "name").join(whole.drop("i"), "row")


def _copies(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per input row: ``row``, ``id``, ``keep_id``, ``group_size``, ``kept``, ``sha256``."""
    rows = saved(text_identities(docs, id_col, text_col, block_bytes), "identities")
    best = F.struct(F.col("chars"), -F.col("id"), F.col("id"), -F.col("row"), F.col("row"))
    groups = saved(
        rows.groupBy("n", "name").agg(F.max(best).alias("best"), F.count("*").alias("group_size")).where("group_size > 1"), "copies"
    )
    alone = F.col("group_size").isNull()
    return rows.join(groups, ["n", "name"], "left").select(
        "row",
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        "sha256",
    )


def distinct_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one that :func:`exact_dedup` keeps.

    Rows are left out by their place in ``docs``, so rows that share an id are told apart and
    texts need not be compared again. ``docs`` must therefore give its rows in the same order
    each time, as a table read from files does.
    """
    dropped = saved(_copies(docs, id_col, text_col, block_bytes).where("NOT kept").select(F.col("row").alias("_place")), "dropped-copies")
    return docs.withColumn("_place", F.monotonically_increasing_id()).join(dropped, "_place", "left_anti").select(*docs.columns)


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """Groups of rows whose texts are equal apart from white space, and the row each group keeps.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The row with the most characters
    in its original text stays, then the one with the smallest id. A null text counts as
    empty, so empty, blank and null texts form one group. Repeated rows with one id are
    copies too: one of them has ``kept`` true. An empty table gives an empty result;
    other columns are ignored.
    """
    return _copies(docs, id_col, text_col, block_bytes).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )
