"""Reading a fact table from a SQL database in parallel key ranges over JDBC.

The key range is asked from the database first (one ``min``/``max`` row), then Spark
splits it into ``num_partitions`` strides read by separate tasks. Rows outside the
bounds still land in the first or last partition, so nothing is lost or repeated
whatever the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import apply_schema


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The rows of ``table`` read in ``num_partitions`` ranges of the numeric ``key``.

    ``schema`` (DDL) casts the columns to declared types after the read.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=key,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=max(1, num_partitions),
            properties=props,
        )
    return apply_schema(df, schema) if schema else df
