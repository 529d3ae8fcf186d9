"""Retail jobs over a folder of tables: the five reports, loaders and estimates.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables (registered as
views under their names); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import retail
from ledgerline.session import work_dir
from ledgerline.sources.snapshots import write_snapshot
from ledgerline.sources.tables import read_table

log = logging.getLogger(__name__)

#: Lines that one task counts at most, on average, when they are loaded.
LINES_PER_TASK = 2_000_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def _shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def continuous_client_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.continuous_client_report(_lines(spark, tables_dir))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.monthly_report(_lines(spark, tables_dir))


def gender_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.gender_share_report(_lines(spark, tables_dir), _shoppers(spark, tables_dir))


def age_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.age_band_report(_lines(spark, tables_dir), _shoppers(spark, tables_dir))


def quarterly_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.quarterly_age_report(_lines(spark, tables_dir), _shoppers(spark, tables_dir))


def approx_month_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.approx_month_clients(_lines(spark, tables_dir))


def check_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.check_amount_quantiles(_lines(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.client_retention(_lines(spark, tables_dir))


# ---------------------------------------------------------------- loaders


def write_receipt_lines(lines: DataFrame, target: str) -> tuple[str, dict]:
    """Write typed lines with ``copies`` partitioned by ``load_month``.

    Returns the snapshot path and the load report: rows, rows that have a repeat,
    and surplus copies (rows minus distinct rows), aggregated from the written table.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))
    typed = retail.typed_receipt_lines(lines, tasks)
    path = write_snapshot(typed.hint("rebalance", "load_month"), target, partition_by=["load_month"])
    written = lines.sparkSession.read.schema(typed.schema).parquet(path)
    report = written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).alias("repeated_rows"),
        F.sum(1.0 - 1.0 / F.col("copies")).alias("surplus_copies"),
    ).first().asDict()
    report["surplus_copies"] = int(round(report["surplus_copies"] or 0))
    log.info("receipt_lines loaded into %s: %s", path, report)
    return path, report


def load_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load till lines into a typed table partitioned by month and read it back."""
    lines = _lines(spark, tables_dir)
    path, _ = write_receipt_lines(lines, work_dir(spark, "receipt_lines"))
    return spark.read.schema(retail.typed_receipt_lines(lines).schema).parquet(path).select(
        "date_new", "id_check", "id_client", "count_products", "sum_payment", "copies", "load_month"
    )


def write_shoppers(shoppers: DataFrame, target: str) -> tuple[str, int]:
    """Write the validated card master; returns the path and the count of invalid rows."""
    path = write_snapshot(retail.validate_shoppers(shoppers), target)
    invalid = shoppers.sparkSession.read.parquet(path).where(~F.col("valid")).count()
    log.info("shoppers loaded into %s: %d rows break the key or the gender domain", path, invalid)
    return path, invalid


def load_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, _ = write_shoppers(_shoppers(spark, tables_dir), work_dir(spark, "shoppers"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL


def _round2(n: str, d: str) -> str:
    """SQL for round-half-away-from-zero of ``n / d`` hundredths, both integers."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"WHEN ({n}) >= 0 THEN ((2 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 "
        f"ELSE -((2 * (-({n})) + ({d})) // (2 * ({d}))) / 100.0 END)"
    )


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


_PERIOD = "date_new >= DATE '2015-06-01' AND date_new < DATE '2016-06-01'"

# A check that spans two months counts in both, so a card's operations are the months
# its checks touch.
CONTINUOUS_CLIENT_REPORT_SQL = f"""
SELECT id_client AS client_id,
       {_round2(_cents('SUM(paid)'), 'COUNT(paid)')} AS avg_check_period,
       {_round2(_cents('SUM(paid)'), '12')} AS avg_month_purchase,
       CAST(COALESCE(SUM(touched) FILTER (id_check IS NOT NULL), 0) AS BIGINT) AS ops_cnt_period
FROM (
  SELECT id_client, id_check, SUM(sum_payment) AS paid, COUNT(DISTINCT date_trunc('month', date_new)) AS touched
  FROM receipt_lines WHERE {_PERIOD} GROUP BY id_client, id_check
)
WHERE id_client IN (
  SELECT id_client FROM receipt_lines WHERE {_PERIOD}
  GROUP BY id_client HAVING COUNT(DISTINCT date_trunc('month', date_new)) = 12
)
GROUP BY id_client
ORDER BY client_id
"""

# The total line of the grouping sets, whose month is NULL, gives the shares' denominators.
MONTHLY_REPORT_SQL = f"""
WITH sums AS (
  SELECT date_trunc('month', date_new) AS start, COUNT(DISTINCT id_check) AS receipts,
         COUNT(DISTINCT id_client) AS cards, SUM(sum_payment) AS paid
  FROM receipt_lines WHERE {_PERIOD}
  GROUP BY GROUPING SETS ((date_trunc('month', date_new)), ())
)
SELECT strftime(part.start, '%Y-%m-01') AS month,
       (SELECT {_round2(_cents('SUM(amount)'), 'COUNT(amount)')}
        FROM (SELECT MIN(date_new) AS opened, SUM(sum_payment) AS amount FROM receipt_lines
              WHERE {_PERIOD} GROUP BY id_client, id_check)
        WHERE date_trunc('month', opened) = part.start) AS avg_check_in_month,
       part.receipts AS ops_in_month,
       part.cards AS clients_in_month,
       {_round2('10000 * CAST(part.receipts AS HUGEINT)', 'whole.receipts')} AS ops_share_of_year_pct,
       {_round2('10000 * ' + _cents('part.paid'), _cents('whole.paid'))} AS revenue_share_of_year_pct
FROM sums part JOIN sums whole ON part.start IS NOT NULL AND whole.start IS NULL
ORDER BY month
"""

_BAND_SQL = (
    "CASE WHEN s.age IS NULL THEN 'NA' ELSE "
    "CAST(CAST(FLOOR(s.age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || "
    "CAST(CAST(FLOOR(s.age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END"
)

AGE_BAND_REPORT_SQL = f"""
WITH b AS (SELECT s.id_client, {_BAND_SQL} AS band FROM shoppers s)
SELECT COALESCE(b.band, 'NA') AS age_band, CAST(COUNT(DISTINCT t.id_check) AS BIGINT) AS ops_cnt_period,
       CAST(SUM(t.sum_payment) AS DECIMAL(28,2)) AS sum_period
FROM receipt_lines t LEFT JOIN b ON t.id_client = b.id_client
WHERE {_PERIOD.replace('date_new', 't.date_new')}
GROUP BY 1
ORDER BY TRY_CAST(split_part(age_band, '-', 1) AS BIGINT) NULLS LAST
"""

LOAD_RECEIPT_LINES_SQL = """
SELECT r.date_new, r.id_check, r.id_client, CAST(r.count_products AS DECIMAL(18,3)) AS count_products,
       CAST(r.sum_payment AS DECIMAL(18,2)) AS sum_payment,
       CAST(COUNT(*) OVER (PARTITION BY r.date_new, r.id_check, r.id_client, r.count_products, r.sum_payment) AS BIGINT) AS copies,
       CAST(date_trunc('month', r.date_new) AS DATE) AS load_month
FROM receipt_lines r
"""

LOAD_SHOPPERS_SQL = """
SELECT *, CAST(COUNT(*) OVER (PARTITION BY id_client) AS BIGINT) AS key_rows,
       (gender IS NULL OR gender IN ('M', 'F')) AS gender_ok,
       (COUNT(*) OVER (PARTITION BY id_client) = 1 AND (gender IS NULL OR gender IN ('M', 'F'))) AS valid
FROM shoppers
"""

CLIENT_RETENTION_SQL = """
WITH l AS (SELECT id_client, CAST(date_trunc('month', date_new) AS DATE) AS month, sum_payment
           FROM receipt_lines WHERE date_new IS NOT NULL AND id_client IS NOT NULL),
f AS (SELECT id_client, MIN(month) AS cohort FROM l GROUP BY 1),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, COUNT(DISTINCT id_client) AS clients,
       cohort_size, CAST(COUNT(DISTINCT id_client) AS DOUBLE) / cohort_size AS retention,
       CAST(SUM(sum_payment) AS DECIMAL(28,2)) AS revenue
FROM l JOIN f USING (id_client) JOIN z USING (cohort) GROUP BY cohort, month, cohort_size
"""
