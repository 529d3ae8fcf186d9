"""Write-once snapshot folders: a table is replaced by writing a new folder.

Overwriting a Parquet folder that the same plan reads would leave it empty when the
job fails half-way. Instead every write goes to a fresh folder below a base path, and
a reader takes the newest folder that holds a ``_SUCCESS`` marker, which Spark writes
only after all tasks committed. Folder names sort in write order.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession


log = logging.getLogger(__name__)


def snapshot_name(tag: int | str | None = None) -> str:
    """Sortable folder name: a zero-padded tag (such as a batch id) or the clock."""
    if tag is None:
        tag = time.time_ns()
    return f"snapshot={int(tag):020d}"


def write_snapshot(
    df: DataFrame,
    base: str,
    tag: int | str | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` into a new snapshot folder below ``base`` and return its path.

    A rerun with the same ``tag`` (a retried streaming batch) overwrites only its own
    folder, never the one being read.
    """
    path = f"{base.rstrip('/')}/{snapshot_name(tag)}"
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(base: str, spark: SparkSession | None = None) -> list[str]:
    """Names of the entries directly below ``base`` on any Hadoop file system."""
    session = spark or SparkSession.getActiveSession()
    fs, p = _fs(session, base)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def path_exists(path: str, spark: SparkSession | None = None) -> bool:
    session = spark or SparkSession.getActiveSession()
    fs, p = _fs(session, path)
    return bool(fs.exists(p))


def latest_snapshot(base: str, before: str | None = None) -> str | None:
    """The newest complete snapshot, or the newest whose folder name sorts before ``before``."""
    root = base.rstrip("/")
    for name in reversed(list_children(base)):
        if name.startswith("snapshot=") and (before is None or name < before) and path_exists(f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    path = latest_snapshot(base)
    return spark.read.format(fmt).load(path) if path else None
