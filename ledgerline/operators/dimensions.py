"""Dimension tables of the star schemas: the calendar and keyed members.

Members get surrogate keys that depend only on their natural key (a 64-bit hash), so
a rerun, or a run over more data, keeps every existing key without a lookup of the
previous dimension and without a global numbering pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key of the member that stands for a missing natural key.
UNKNOWN_KEY = -1


def calendar_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """One row per day from the earliest to the latest ``date_col``, both included.

    The range comes from a one-row min/max aggregate and is expanded with
    ``sequence``; day attributes are built-in date functions. ``day_of_week`` is 1 for
    Monday to 7 for Sunday and ``iso_week`` the ISO-8601 week number.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.trunc("day", "month").alias("month_start"),
        F.weekofyear("day").alias("iso_week"),
        (F.weekday("day") + 1).alias("day_of_week"),
    )


def member_key(natural_key: str | Column) -> Column:
    """Stable bigint key of a member: a 64-bit hash of its text; NULL gets UNKNOWN_KEY."""
    k = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    return F.when(k.isNull(), F.lit(UNKNOWN_KEY).cast("bigint")).otherwise(F.xxhash64(k))


def keyed_dimension(fact: DataFrame, natural_key: str, key_name: str, count_name: str = "rows") -> DataFrame:
    """One member per distinct value of ``natural_key`` (NULL included) with its key
    and the number of fact rows that reference it."""
    return fact.groupBy(natural_key).agg(F.count(F.lit(1)).alias(count_name)).select(
        member_key(natural_key).alias(key_name), natural_key, count_name
    )


def replace_with_key(fact: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """The fact with ``natural_key`` replaced by the member's surrogate key, in place."""
    return fact.select(*[member_key(c).alias(key_name) if c == natural_key else F.col(c) for c in fact.columns])


def described_dimension(fact: DataFrame, natural_key: str, key_name: str, members: DataFrame | None = None) -> DataFrame:
    """One row per member: its key, its natural key and the attributes ``members`` gives it.

    Members come from the fact, from ``members`` and, for a missing natural key, as one
    unknown member. A natural key that ``members`` lacks has NULL attributes.
    """
    unknown = fact.sparkSession.range(1).select(F.lit(None).cast(fact.schema[natural_key].dataType).alias(natural_key))
    ids = fact.select(natural_key).unionByName(unknown)
    if members is None:
        return ids.distinct().select(member_key(natural_key).alias(key_name), natural_key)
    attributes = [c for c in members.columns if c != natural_key]
    known = members.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(F.min(F.struct(*attributes)).alias("_a"))
    return (
        ids.unionByName(known.select(natural_key))
        .distinct()
        .join(known, natural_key, "left")
        .select(member_key(natural_key).alias(key_name), natural_key, *[F.col("_a")[c].alias(c) for c in attributes])
    )


def orphaned_keys(fact: DataFrame, dimension: DataFrame, key_name: str) -> DataFrame:
    """Distinct values of ``key_name`` in the fact that do not have exactly one row in the dimension."""
    single = dimension.groupBy(key_name).agg(F.count(F.lit(1)).alias("rows")).where("rows = 1")
    return fact.select(key_name).distinct().join(single, key_name, "left_anti")
