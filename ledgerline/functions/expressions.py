"""Reusable Column expressions: guarded ratios, rounding, labels and bands.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- ratios


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Spreadsheet-style ``DIVIDE(n, d, 0)``: 0 for a zero or NULL denominator.

    A NULL numerator over a valid denominator stays NULL, so this is not the same as
    ``coalesce(n / d, 0)``. The result is a double fraction, not a percentage.
    """
    n, d = col(numerator), col(denominator)
    return (
        F.when(d.isNull() | (d == 0), F.lit(0.0))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def share(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded fraction ``n / d`` as double; NULL for a zero or NULL denominator."""
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 1, places: int = 2) -> Column:
    """``round(n * scale / d, places)`` computed in decimals, half away from zero.

    Both sides are cast to ``decimal(24,2)`` (sums up to 10^22), which makes Spark keep
    14 fractional digits in the quotient, so the final rounding starts from the exact
    value rather than from a double. NULL for a zero or NULL denominator. Returns a
    double.
    """
    n = col(numerator).cast("decimal(24,2)")
    if scale != 1:
        n = (n * F.lit(scale)).cast("decimal(24,2)")
    d = col(denominator).cast("decimal(24,2)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), places).cast("double")


def rounded_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """Percentage 0-100 rounded to two places from the exact ratio."""
    return rounded_ratio(numerator, denominator, scale=100)


# ---------------------------------------------------------------- dates


def month_label(date: str | Column) -> Column:
    """First day of the month as text, ``yyyy-MM-01``."""
    return F.date_format(col(date), "yyyy-MM-01")


def month_start(date: str | Column) -> Column:
    """First day of the month as a date."""
    return F.trunc(col(date), "month")


def quarter_label(date: str | Column) -> Column:
    """Calendar quarter such as ``2015-Q2``."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def in_period(date: str | Column, start: str, end: str) -> Column:
    """Half-open ``start <= date < end``; a NULL date is outside.

    Written as plain comparisons with date literals so that Parquet can skip row
    groups by their min/max statistics.
    """
    d = col(date)
    return (d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date"))


_LOCAL_DATETIME = (
    r"^\s*(\d{4}-\d{2}-\d{2})"  # date
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"  # optional time
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"  # optional offset, dropped
)


def local_timestamp(text: str | Column) -> Column:
    """Parse ISO-like date-time text as local time, dropping any UTC offset.

    ``2026-03-01T12:34:56+0500`` becomes 2026-03-01 12:34:56 (the offset is ignored,
    not applied); a bare date is midnight; anything else, including impossible dates,
    is NULL.
    """
    t = col(text)
    day = F.regexp_extract(t, _LOCAL_DATETIME, 1)
    clock = F.regexp_extract(t, _LOCAL_DATETIME, 2)
    clock = F.when(clock == "", F.lit("00:00:00")).when(F.length(clock) == 5, F.concat(clock, F.lit(":00"))).otherwise(clock)
    return F.when(day != "", F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))


# ---------------------------------------------------------------- labels and bands


def trimmed_or(text: str | Column, default: str) -> Column:
    """Trim spaces; empty or NULL becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(col(text)), F.lit("")), F.lit(default))


def blank_to_null(text: str | Column) -> Column:
    """Trim leading and trailing white space; empty text becomes NULL."""
    trimmed = F.regexp_replace(col(text), r"^[\s ]+|[\s ]+$", "")
    return F.nullif(trimmed, F.lit(""))


def decade_band(age: str | Column, missing: str = "NA") -> Column:
    """Ten-year band such as ``20-29`` or ``100-109``; NULL age gives ``missing``."""
    a = col(age)
    low = (F.floor(a / 10) * 10).cast("bigint")
    return F.when(a.isNull(), F.lit(missing)).otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))


def band_lower_bound(band: str | Column) -> Column:
    """Numeric lower bound of a ``low-high`` band; NULL for ``NA`` (sorts last)."""
    return F.substring_index(col(band), "-", 1).try_cast("bigint")


def edge_bands(value: str | Column, edges: Sequence[tuple[float | None, str]], missing: str = "NA") -> Column:
    """Label by ascending upper edges: ``[(26, '<=25'), (36, '26-35'), (None, '56+')]``.

    Each pair is (exclusive upper bound, label); ``None`` closes the last band.
    NULL values get ``missing``.
    """
    v = col(value)
    expr = F.when(v.isNull(), F.lit(missing))
    for upper, label in edges:
        expr = expr.when(F.lit(True) if upper is None else v < F.lit(upper), F.lit(label))
    return expr


def first_match(text: str | Column, rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Label of the first rule whose pattern is a substring of ``text``."""
    t = col(text)
    expr = None
    for pattern, label in rules:
        cond = t.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalized_text(text: str | Column) -> Column:
    """Lower-case, trim and collapse runs of white space into one space."""
    return F.trim(F.regexp_replace(F.lower(col(text)), r"(?U)\s+", " "))


def lookup(key: str | Column, mapping: Mapping[str, float], default: float) -> Column:
    """Exact-text lookup of a small fixed mapping, as a CASE expression."""
    k = col(key)
    expr = None
    for name, value in mapping.items():
        cond = k == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_json(text: str | Column) -> Column:
    """Whether a text is one complete JSON value with nothing but white space around it.

    Spark's JSON readers stop after the first value. Here the text is the first element of a
    list that ends in a marker: the marker comes second only if the text is exactly one value.
    """
    t = F.col(text) if isinstance(text, str) else text
    marker = "end of text"
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), t, F.lit(f',"{marker}"]')), "$[1]") == marker, F.lit(False))
