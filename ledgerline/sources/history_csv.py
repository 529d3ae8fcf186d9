"""The saved vacancy list as CSV: semicolon-separated UTF-8 with a byte-order mark.

The export dialect is the one spreadsheet tools open directly: a header row of
Russian column titles, ``;`` between fields, fields holding ``;``, quotes or line
breaks quoted with doubled inner quotes, NULL as an empty field, and a byte-order
mark before the first header. Spark writes one part file per task, each a complete
CSV with its own header, into a new folder; the previous export stays readable until
the new one has committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.sources.snapshots import write_snapshot

BOM = "﻿"
CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _history_type(name: str):
    return StructType.fromDDL(schemas.VACANCY_HISTORY)[name].dataType


def write_history_csv(history: DataFrame, base: str, tag: int | str | None = None) -> str:
    """Write the list into a new export folder below ``base`` and return its path.

    Headers are the Russian titles in list order, the first prefixed with a
    byte-order mark. Errors propagate: a failed write leaves the previous export as
    the latest complete one.
    """
    headers = schemas.HISTORY_CSV_HEADERS
    renamed = history.select(
        *[
            F.col(col).cast("string").alias((BOM if i == 0 else "") + title)
            for i, (col, title) in enumerate(headers)
        ]
    )
    options = dict(CSV_OPTIONS, emptyValue='""')
    return write_snapshot(renamed, base, tag=tag, fmt="csv", options=options)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export in the same dialect back into the typed list.

    Columns map to the list by position; the byte-order mark is dropped with the
    header line; quoted fields may span lines; ids stay text; salaries accept text
    such as ``250000.0``; an empty field is NULL. A missing path gives an empty
    table, any other read error is raised.
    """
    cols = [c for c, _ in schemas.HISTORY_CSV_HEADERS]
    text_schema = StructType([StructField(c, StringType()) for c in cols])
    typed_schema = StructType([StructField(c, _history_type(c)) for c in cols])
    try:
        raw = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
        raw.schema  # resolve the path now
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], typed_schema)
        raise
    return raw.select(
        *[
            F.nullif(F.col(c), F.lit("")).cast(_history_type(c)).alias(c)
            for c in cols
        ]
    )
