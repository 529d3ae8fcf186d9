"""Retail receipt reports: checks, months, genders and age bands over till lines.

Inputs are the typed ``receipt_lines`` (one row per product on a receipt) and the
``shoppers`` card master. Every report starts by slicing the reporting period and then
collapses lines to one row per (card, check, month) before anything else, so the
largest table is reduced map-side once and every later join and aggregate works on
checks, not lines. The checks of a card that holds a large share of all lines (a shared
service card) are split over several tasks where they meet the card master.

Three different notions of "operations" are kept apart on purpose:

* per card and month: distinct check ids of the card in the month, summed over
  months, so a check spanning midnight at a month end counts twice
  (:func:`continuous_client_report`);
* per month or group: distinct check ids across cards, so two cards sharing an id
  count once (:func:`monthly_report`, :func:`gender_share_report`,
  :func:`age_band_report`);
* per quarter and band: (card, check) groups, a NULL check id included
  (:func:`quarterly_age_report`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.functions.expressions import (
    band_lower_bound,
    decade_band,
    in_period,
    month_label,
    quarter_label,
    rounded_pct,
    rounded_ratio,
    trimmed_or,
)
from ledgerline.functions.ordered import busy_keys, spread_join

#: Lines of one card that one task may join to the card master; busier cards are split.
CARD_LINES = 1_000_000
REPORT_START = "2015-06-01"
REPORT_END = "2016-06-01"


def months_in_period(start: str, end: str) -> int:
    """Number of calendar months touched by the half-open period ``[start, end)``."""
    y0, m0 = int(start[:4]), int(start[5:7])
    y1, m1, d1 = int(end[:4]), int(end[5:7]), int(end[8:10])
    last_y, last_m = (y1, m1) if d1 > 1 else ((y1 - 1, 12) if m1 == 1 else (y1, m1 - 1))
    return (last_y - y0) * 12 + (last_m - m0) + 1


def period_slice(lines: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Lines with ``start <= date_new < end`` plus ``month_start`` as ``yyyy-MM-01`` text.

    The filter is plain date comparisons, so it reaches the Parquet scan as pushed
    filters and skips row groups and date partitions outside the period.
    """
    return lines.where(in_period("date_new", start, end)).withColumn("month_start", month_label("date_new"))


def check_month_parts(tx: DataFrame) -> DataFrame:
    """One row per (card, check, month) of sliced lines: amount and earliest date.

    ``amount`` is NULL when every payment of the part is NULL. NULL card and check
    ids are kept as values.
    """
    return tx.groupBy("id_client", "id_check", "month_start").agg(
        F.sum("sum_payment").alias("amount"),
        F.min("date_new").alias("first_date"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def check_totals(parts: DataFrame) -> DataFrame:
    """Checks: lines or parts grouped by (card, check id); amount, earliest date and its month."""
    return (
        parts.groupBy("id_client", "id_check")
        .agg(F.sum("amount").alias("amount"), F.min("first_date").alias("first_date"))
        .withColumn("month_start", month_label("first_date"))
    )


# ---------------------------------------------------------------- continuous cards


def continuous_client_report(lines: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Cards active in every calendar month of the period.

    ``ops_cnt_period`` sums each month's distinct non-NULL check ids;
    ``avg_check_period`` is the mean over the card's checks (NULL check id is one
    check); ``avg_month_purchase`` is period spend over the number of months. Lines
    without a card are ignored. Sorted by card.
    """
    n_months = months_in_period(start, end)
    parts = check_month_parts(period_slice(lines, start, end).where(F.col("id_client").isNotNull()))
    months = parts.groupBy("id_client", "month_start").agg(
        F.count("id_check").alias("ops_m"), F.sum("amount").alias("revenue_m")
    )
    cards = (
        months.groupBy("id_client")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.sum("ops_m").alias("ops_cnt_period"),
            F.sum("revenue_m").alias("revenue"),
        )
        .where(F.col("n_months") == n_months)
    )
    checks = (
        parts.groupBy("id_client", "id_check")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("id_client")
        .agg(F.sum("amount").alias("check_sum"), F.count("amount").alias("check_n"))
    )
    return (
        cards.join(checks, "id_client")
        .select(
            F.col("id_client").alias("client_id"),
            rounded_ratio("check_sum", "check_n").alias("avg_check_period"),
            rounded_ratio("revenue", F.lit(n_months)).alias("avg_month_purchase"),
            F.col("ops_cnt_period").cast("bigint").alias("ops_cnt_period"),
        )
        .orderBy("client_id")
    )


# ---------------------------------------------------------------- months


def monthly_report(lines: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Per month: average check, distinct checks, distinct cards, shares of the year.

    Revenue follows each line's month while the average follows each check's first
    month; a month in which no check starts is absent.
    Operation shares divide by the period's distinct check ids and may total over
    100. Sorted by month.
    """
    check = Window.partitionBy("id_client", "id_check")
    starts = F.col("month_start") == F.min("month_start").over(check)
    parts = (
        check_month_parts(period_slice(lines, start, end))
        .withColumns({"starts": starts, "check_amount": F.sum("amount").over(check)})
        .withColumn("check_amount", F.when(F.col("starts"), F.col("check_amount")))
    )
    totals = parts.rollup("month_start").agg(
        F.count_distinct("id_check").alias("ops_in_month"),
        F.count_distinct("id_client").alias("clients_in_month"),
        F.sum("amount").alias("revenue"),
        F.sum("check_amount").alias("check_sum"),
        F.count("check_amount").alias("check_n"),
        F.max("starts").alias("starts"),
    )
    # The rollup's row for all months, beside at most one row per month.
    of_year = lambda c: F.max(F.when(F.col("month_start").isNull(), F.col(c))).over(Window.partitionBy())
    return (
        totals.withColumns({"ops_year": of_year("ops_in_month"), "revenue_year": of_year("revenue")})
        .where(F.col("month_start").isNotNull() & F.col("starts"))
        .select(
            F.col("month_start").alias("month"),
            rounded_ratio("check_sum", "check_n").alias("avg_check_in_month"),
            "ops_in_month",
            "clients_in_month",
            rounded_pct("ops_in_month", "ops_year").alias("ops_share_of_year_pct"),
            rounded_pct("revenue", "revenue_year").alias("revenue_share_of_year_pct"),
        )
        .orderBy("month")
    )


# ---------------------------------------------------------------- gender


def normalize_gender(shoppers: DataFrame) -> DataFrame:
    """``id_client`` and gender trimmed of spaces, empty or NULL as ``NA``."""
    return shoppers.select("id_client", trimmed_or("gender", "NA").alias("gender"))


def gender_share_report(
    lines: DataFrame, shoppers: DataFrame, start: str = REPORT_START, end: str = REPORT_END, card_lines: int = CARD_LINES
) -> DataFrame:
    """Distinct checks and revenue per month and gender, with shares within the month.

    Gender is normalized on the card master before the join, so lines of unknown or
    missing cards form a NULL group apart from ``NA``. Shares are percentages rounded
    to two places. Sorted by month, then gender with NULL first.
    """
    tx = period_slice(lines, start, end)
    parts = tx.groupBy("month_start", "id_client", "id_check").agg(F.sum("sum_payment").alias("amount"))
    grouped = (
        spread_join(parts, normalize_gender(shoppers), "id_client", "id_check", busy_keys(tx, "id_client", card_lines))
        .groupBy("month_start", "gender")
        .agg(F.count_distinct("id_check").alias("ops"), F.sum("amount").alias("revenue"))
    )
    month = Window.partitionBy("month_start")
    return grouped.select(
        "month_start",
        "gender",
        "ops",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        rounded_pct("ops", F.sum("ops").over(month)).alias("ops_share_in_month_pct"),
        rounded_pct("revenue", F.sum("revenue").over(month)).alias("revenue_share_in_month_pct"),
    ).orderBy(F.col("month_start"), F.col("gender").asc_nulls_first())


# ---------------------------------------------------------------- age bands


def assign_age_band(shoppers: DataFrame, missing: str = "NA") -> DataFrame:
    """``id_client`` and its ten-year band, ``0-9`` ... ``100-109``; NULL age is ``NA``."""
    return shoppers.select("id_client", decade_band("age", missing).alias("age_band"))


def _band_order(band: str | Column) -> list[Column]:
    return [band_lower_bound(band).asc_nulls_last()]


def age_band_report(
    lines: DataFrame, shoppers: DataFrame, start: str = REPORT_START, end: str = REPORT_END, card_lines: int = CARD_LINES
) -> DataFrame:
    """Distinct checks and revenue of the period per age band of the card holder.

    Bands come from a left join, and lines of unknown or missing cards fall into
    ``NA`` with NULL ages. Sorted by the band's numeric lower bound, ``NA`` last.
    """
    tx = period_slice(lines, start, end)
    parts = tx.groupBy("id_client", "id_check").agg(F.sum("sum_payment").alias("amount"))
    return (
        spread_join(parts, assign_age_band(shoppers), "id_client", "id_check", busy_keys(tx, "id_client", card_lines))
        .withColumn("age_band", F.coalesce("age_band", F.lit("NA")))
        .groupBy("age_band")
        .agg(
            F.count_distinct("id_check").alias("ops_cnt_period"),
            F.sum("amount").cast("decimal(28,2)").alias("sum_period"),
        )
        .orderBy(*_band_order("age_band"))
    )


def checks_by_age_quarter(checks: DataFrame, shoppers: DataFrame, busy: DataFrame) -> DataFrame:
    """Tag each check with its card's age band and the quarter of its earliest line."""
    return (
        spread_join(checks, assign_age_band(shoppers), "id_client", "id_check", busy)
        .withColumn("age_band", F.coalesce("age_band", F.lit("NA")))
        .withColumn("yq", quarter_label("first_date"))
    )


def quarterly_age_report(
    lines: DataFrame, shoppers: DataFrame, start: str = REPORT_START, end: str = REPORT_END, card_lines: int = CARD_LINES
) -> DataFrame:
    """Per calendar quarter and age band: checks, revenue, average check and shares.

    A check is a (card, check id) group, NULL ids included, dated by its earliest
    line; a June-to-May period touches five quarters. Sorted by quarter, then band.
    """
    tx = period_slice(lines, start, end)
    checks = tx.groupBy("id_client", "id_check").agg(F.sum("sum_payment").alias("amount"), F.min("date_new").alias("first_date"))
    grouped = (
        checks_by_age_quarter(checks, shoppers, busy_keys(tx, "id_client", card_lines))
        .groupBy("yq", "age_band")
        .agg(
            F.count(F.lit(1)).alias("ops"),
            F.sum("amount").alias("revenue"),
            F.count("amount").alias("check_n"),
        )
    )
    quarter = Window.partitionBy("yq")
    return grouped.select(
        "yq",
        "age_band",
        "ops",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        rounded_ratio("revenue", "check_n").alias("avg_check"),
        rounded_pct("ops", F.sum("ops").over(quarter)).alias("ops_share_pct_quarter"),
        rounded_pct("revenue", F.sum("revenue").over(quarter)).alias("revenue_share_pct_quarter"),
    ).orderBy(F.col("yq"), *_band_order("age_band"))


# ---------------------------------------------------------------- approximate figures


def approx_month_clients(
    lines: DataFrame, start: str = REPORT_START, end: str = REPORT_END, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimates of distinct cards and checks per month.

    ``rsd`` is the target relative standard deviation; at 0.01 an estimate lies
    within 5 % of the exact count with overwhelming probability. Sketches merge
    map-side, so no task ever holds a month's ids.
    """
    tx = lines.where(in_period("date_new", start, end))
    return tx.groupBy(F.trunc("date_new", "month").alias("month_start")).agg(
        F.approx_count_distinct("id_client", rsd).alias("approx_clients"),
        F.approx_count_distinct("id_check", rsd).alias("approx_checks"),
    )


def check_amount_quantiles(
    lines: DataFrame, start: str = REPORT_START, end: str = REPORT_END, accuracy: int = 1000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of check amounts per month.

    Checks are (card, check id) groups dated by their earliest line. The quantile
    sketch has rank error at most ``1 / accuracy`` of the month's checks, and returns
    amounts that occur in the data.
    """
    dated = lines.where(in_period("date_new", start, end)).withColumnsRenamed({"sum_payment": "amount", "date_new": "first_date"})
    checks = check_totals(dated).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        checks.drop("month_start").groupBy(F.trunc("first_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n_checks"), q.alias("q"))
        .select(
            "month_start",
            "n_checks",
            F.col("q")[0].cast("decimal(28,2)").alias("p50"),
            F.col("q")[1].cast("decimal(28,2)").alias("p90"),
            F.col("q")[2].cast("decimal(28,2)").alias("p99"),
        )
    )


# ---------------------------------------------------------------- retention


def client_retention(lines: DataFrame) -> DataFrame:
    """How many cards of each first-purchase month return in later months, and their spending.

    Lines are folded to one row per card and month first, so the window that finds a
    card's first month sees at most one row per calendar month.
    """
    months = (
        lines.where(F.col("date_new").isNotNull() & F.col("id_client").isNotNull())
        .groupBy("id_client", F.trunc("date_new", "month").alias("month"))
        .agg(F.sum("sum_payment").alias("revenue"))
    )
    cohorts = (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("id_client")))
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("clients"), F.sum("revenue").alias("revenue"))
    )
    # Every card is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort",
        "months_since",
        "clients",
        "cohort_size",
        (F.col("clients") / F.col("cohort_size")).alias("retention"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- loading


#: Copies of a line that are written out from one counted row at a time.
_COPIES_AT_ONCE = 10_000


def _count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows of each batch with their number, NULLs counting as equal."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([([], "count_all")])
        yield from counted.select([*batch.schema.names, "count_all"]).rename_columns([*batch.schema.names, "copies"]).to_batches()


def typed_receipt_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every line with ``copies``, how many lines equal it, and its ``load_month``.

    Equal lines (NULLs equal too) are counted once and written out again as often as they
    occur. They are counted within small batches first, so a line repeated millions of times
    costs few rows in the shuffle and no task holds all the lines it reads. ``tasks`` is the
    number of tasks that then count them, by default the session's. Counts are split into
    steps, which keeps the rows made from one counted row few.
    """
    schema = StructType([*lines.schema.fields, StructField("copies", LongType())])
    parts = lines.mapInArrow(_count_equal, schema)
    if tasks:
        parts = parts.repartition(tasks, *lines.columns)
    counted = parts.groupBy(*lines.columns).agg(F.sum("copies").alias("copies"))
    steps = F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(_COPIES_AT_ONCE).cast("bigint"))
    return (
        counted.select("*", F.explode(steps).alias("done"))
        .select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("copies") - F.col("done"), F.lit(_COPIES_AT_ONCE)))))
        .select(*counted.columns, F.trunc("date_new", "month").alias("load_month"))
    )


GENDER_DOMAIN = ("M", "F")


def validate_shoppers(shoppers: DataFrame, key: str = "id_client", domain: tuple[str, ...] = GENDER_DOMAIN) -> DataFrame:
    """Add ``key_rows`` (rows sharing the key), ``gender_ok`` and ``valid``.

    Gender must be NULL or exactly one of ``domain``; case and spaces matter.
    """
    counts = shoppers.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows")).withColumnRenamed(key, "_k")
    joined = shoppers.join(counts, shoppers[key].eqNullSafe(counts["_k"]), "left").drop("_k")
    gender_ok = F.col("gender").isNull() | F.col("gender").isin(*domain)
    return joined.withColumn("gender_ok", gender_ok).withColumn(
        "valid", (F.col("key_rows") == 1) & F.col("gender_ok")
    )
