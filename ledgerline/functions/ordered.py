"""Joins and order-dependent aggregates that stay parallel when one group is huge.

A window ``partitionBy(key).orderBy(...)`` puts a whole key in one task; with a key
holding a third of the rows that task becomes the job. The helpers here range-partition
on ``(key, order)`` instead, compute running sums inside each range partition, and add
per-partition offsets computed from a table with at most one row per (partition, key).
No task sees more than one range partition's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_PART = "_range_part"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; key columns are taken from the left
    (or from the right for rows only it has, in outer joins)."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"_rk_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    key_cols = [F.coalesce(left[c], renamed[f"_rk_{c}"]).alias(c) if how in ("full", "outer", "right") else left[c] for c in keys]
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)


def busy_keys(df: DataFrame, key: str, piece_rows: int) -> DataFrame:
    """The keys with more than ``piece_rows`` rows and the ``pieces`` to split each into.

    At most one row for each ``piece_rows`` rows of ``df``, so it may be broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > piece_rows).select(key, F.ceil(F.col("_rows") / piece_rows).alias("_pieces"))


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: str, busy: DataFrame) -> DataFrame:
    """Left join on ``key`` in which the rows of each busy key go to several tasks.

    ``busy`` comes from :func:`busy_keys`. Rows of ``left`` are dealt to the pieces of their key
    by the column ``spread_by``; the matching rows of ``right`` are repeated for each piece.
    """
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = F.xxhash64(spread_by)
    dealt_left = left.join(F.broadcast(busy), key, "left").withColumn(
        "_piece", F.when(F.col(key).isNull(), dealt).otherwise(F.pmod(dealt, pieces))
    )
    repeated = right.join(F.broadcast(busy), key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt_left.drop("_pieces").join(repeated.drop("_pieces"), [key, "_piece"], "left").drop("_piece")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each name in ``sums``, the inclusive running sum of its expression
    within each ``keys`` group in ``order``.

    ``order`` must be a total order within a group, for a deterministic result.
    """
    parts = num_partitions or _partitions(df)
    # Range bounds come from a sample, so every evaluation of the exchange may cut
    # differently; the ranged rows are checkpointed once so that the local sums and
    # the per-partition totals below see the same partition of every row.
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(parts, *[F.col(c) for c in keys], *[F.col(c) for c in order])
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = (
        Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", *[F.sum(e).over(local_w).alias(f"_local_{n}") for n, e in sums.items()])
    totals = ranged.groupBy(_PART, *keys).agg(*[F.sum(e).alias(f"_total_{n}") for n, e in sums.items()])
    before_w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *keys, *[F.coalesce(F.sum(f"_total_{n}").over(before_w), F.lit(0)).alias(f"_offset_{n}") for n in sums]
    )
    joined = null_safe_join(local, offsets, [_PART, *keys])
    return joined.select(
        *df.columns, *[(F.col(f"_local_{n}") + F.col(f"_offset_{n}")).alias(n) for n in sums]
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    name: str = "median",
    times: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Exact median of ``value`` per ``keys`` group (NULL and NaN skipped).

    The middle value, or the mean of the two middle values for an even count, as
    double. Values are first counted per (group, value), so repeats cost nothing, then
    per range of values about a hundredth of a per cent wide. The range counts tell where
    the middle lies, and only the values of that range (or of two neighbours) are sorted,
    so no task holds a whole group. Groups without any value are absent from the result.
    With ``times``, a row counts as often as that column says. ``count`` names a column for
    the number of values of each group.
    """
    v = F.col(value) if isinstance(value, str) else value
    step = F.floor(F.log1p(F.abs("_v")) * 8192)
    counted = (
        df.select(*keys, v.cast("double").alias("_v"), (F.col(times) if times else F.lit(1)).alias("_t"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.sum("_t").alias("_c"))
        .withColumn("_range", F.when(F.col("_v") < 0, -step).otherwise(step))
    )
    group = Window.partitionBy(*keys)
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    ranges = (
        counted.groupBy(*keys, "_range")
        .agg(F.sum("_c").alias("_in"))
        .select(*keys, "_range", "_in", F.sum("_in").over(group).alias("_n"), F.sum("_in").over(group.orderBy("_range")).alias("_end"))
        .where((F.col("_end") >= lower) & (F.col("_end") - F.col("_in") < upper))
        .select(*keys, "_range", "_n", (F.col("_end") - F.col("_in")).alias("_below"))
    )
    upto = F.col("_below") + F.sum("_c").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    middle = (
        null_safe_join(counted, ranges, [*keys, "_range"])
        .withColumn("_upto", upto)
        .where((F.col("_upto") >= lower) & (F.col("_upto") - F.col("_c") < upper))
    )
    counted_values = [F.max("_n").alias(count)] if count else []
    return middle.groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2).alias(name), *counted_values)
