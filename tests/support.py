"""Shared test helpers: table folders, DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "shoppers receipt_lines vacancy_pages vacancy_history skill_aliases staff deals "
    "sales_plans partners locations chat_events chat_responses"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def table_folders() -> list[str]:
    """The small scale and, where it exists, the copy with NULLs, repeated rows and repeated keys."""
    return ["sf0.01", *(["odd"] if os.path.isdir(tables_dir("odd")) else [])]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.12e}") for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_differ(left: list, right: list, rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when both row lists hold the same rows (as a multiset unless ``ordered``)."""
    a = [tuple(_canon(x) for x in r) for r in left]
    b = [tuple(_canon(x) for x in r) for r in right]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return f"row {i} differs:\n  {x}\n  {y}"
    return None


def compare_with_sql(df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """Compare a Spark DataFrame with a reference SQL run on DuckDB over ``folder``."""
    names, expected = duckdb_rows(sql, folder)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    return rows_differ([tuple(r) for r in df.collect()], expected, rel=rel, ordered=ordered)
