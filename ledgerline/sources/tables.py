"""Reading the input tables of a folder of Parquet files under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def apply_schema(df: DataFrame, ddl: str | StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Casting is ``cast`` (not ``try_cast``): a value that does not fit is an error
    rather than a silent NULL.
    """
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, typed by its declared schema when it has one.

    Only the columns a plan uses are read: the select of declared columns is pruned
    by Catalyst down to the Parquet scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    ddl = schemas.TABLES.get(name)
    return apply_schema(df, ddl) if ddl else df
