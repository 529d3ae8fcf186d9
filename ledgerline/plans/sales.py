"""Sales-against-plan jobs over a folder of tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import dimensions, sales
from ledgerline.session import work_dir
from ledgerline.sources.snapshots import write_snapshot
from ledgerline.sources.tables import read_table


def _deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deals")


def _plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_plans")


def sales_and_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_and_plan(_deals(spark, tables_dir), _plans(spark, tables_dir))


def plan_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.plan_attainment(_deals(spark, tables_dir), _plans(spark, tables_dir))


def plan_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.plan_variance(_deals(spark, tables_dir), _plans(spark, tables_dir))


def manager_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.manager_ranking(_deals(spark, tables_dir), _plans(spark, tables_dir))


def leaders_and_laggards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.leaders_and_laggards(_deals(spark, tables_dir), _plans(spark, tables_dir))


def monthly_sales_vs_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_sales_vs_plan(_deals(spark, tables_dir), _plans(spark, tables_dir))


def sales_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_seasonality(_deals(spark, tables_dir))


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_city(_deals(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def key_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.key_regions(_deals(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def sales_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_partner(_deals(spark, tables_dir), read_table(spark, tables_dir, "partners"))


def sales_by_business_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_business_line(_deals(spark, tables_dir), read_table(spark, tables_dir, "partners"))


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the deal calendar, write it as the date dimension and read it back."""
    cal = dimensions.calendar_dimension(_deals(spark, tables_dir), "sale_date")
    path = write_snapshot(cal, work_dir(spark, "calendar"))
    return spark.read.parquet(path)


def clean_partner_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the partner export, write it as the partner dimension and read it back."""
    cleaned = sales.clean_extract(read_table(spark, tables_dir, "partners"), ["name", "business_line"])
    path = write_snapshot(cleaned, work_dir(spark, "partners"))
    return spark.read.parquet(path)


def sales_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales fact and its four dimensions, check every key and return the fact."""
    base = work_dir(spark, "sales_star")
    fact = spark.read.parquet(write_snapshot(sales.sales_fact(_deals(spark, tables_dir), _plans(spark, tables_dir)), f"{base}/fact"))
    write_snapshot(dimensions.calendar_dimension(fact, "day"), f"{base}/date")
    described = {"manager": None, "location": read_table(spark, tables_dir, "locations"), "partner": read_table(spark, tables_dir, "partners")}
    for member, attributes in described.items():
        key = f"{member}_key"
        dimension = dimensions.described_dimension(fact, f"{member}_id", key, attributes)
        written = spark.read.parquet(write_snapshot(dimension, f"{base}/{member}"))
        if not dimensions.orphaned_keys(fact, written, key).isEmpty():
            raise ValueError(f"sales fact has a {key} without exactly one row in its dimension")
    return fact


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_forecast(_deals(spark, tables_dir), _plans(spark, tables_dir))


def sales_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_growth_drivers(_deals(spark, tables_dir), read_table(spark, tables_dir, "partners"), read_table(spark, tables_dir, "locations"))


# ---------------------------------------------------------------- reference SQL

_S = "CAST(SUM(amount) AS DECIMAL(28,2))"
_P = "CAST(SUM(plan_amount) AS DECIMAL(28,2))"
_KPI = "CASE WHEN p IS NULL OR p = 0 THEN 0.0 ELSE CAST(s AS DOUBLE) / CAST(p AS DOUBLE) END"

_PAIRS = f"""
s AS (SELECT manager_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, {_S} AS s FROM deals GROUP BY 1, 2),
p AS (SELECT manager_id, plan_month AS month, {_P} AS p FROM sales_plans GROUP BY 1, 2),
sp AS (SELECT COALESCE(s.manager_id, p.manager_id) AS manager_id, COALESCE(s.month, p.month) AS month, s.s, p.p
       FROM s FULL OUTER JOIN p ON s.manager_id IS NOT DISTINCT FROM p.manager_id AND s.month = p.month)
"""

SALES_AND_PLAN_SQL = f"WITH {_PAIRS} SELECT manager_id, month, s AS sales, p AS plan FROM sp"

PLAN_VARIANCE_SQL = f"""
WITH {_PAIRS}, v AS (SELECT manager_id, month, COALESCE(s, 0) - COALESCE(p, 0) AS variance, p FROM sp)
SELECT manager_id, month, CAST(variance AS DECIMAL(28,2)) AS variance,
       CASE WHEN p IS NULL OR p = 0 THEN 0.0 ELSE CAST(variance AS DOUBLE) / CAST(p AS DOUBLE) END AS variance_pct
FROM v
"""

_ATTAIN = f"""
s AS (SELECT manager_id, {_S} AS s FROM deals WHERE year(sale_date) = 2025 AND manager_id IS NOT NULL GROUP BY 1),
p AS (SELECT manager_id, {_P} AS p FROM sales_plans WHERE year(plan_month) = 2025 AND manager_id IS NOT NULL GROUP BY 1),
a AS (SELECT COALESCE(s.manager_id, p.manager_id) AS manager_id, s.s, p.p FROM s FULL OUTER JOIN p USING (manager_id)),
k AS (SELECT manager_id, s AS sales, p AS plan, {_KPI} AS kpi FROM a)
"""

PLAN_ATTAINMENT_SQL = f"WITH {_ATTAIN} SELECT * FROM k"

MANAGER_RANKING_SQL = f"""
WITH {_ATTAIN}
SELECT *, CAST(RANK() OVER (ORDER BY kpi DESC NULLS LAST) AS INTEGER) AS rank FROM k
"""

LEADERS_AND_LAGGARDS_SQL = f"""
WITH {_ATTAIN}, kk AS (SELECT * FROM k WHERE kpi IS NOT NULL),
t AS (SELECT 'top' AS side, CAST(ROW_NUMBER() OVER (ORDER BY kpi DESC, manager_id) AS INTEGER) AS position, manager_id, kpi FROM kk),
b AS (SELECT 'bottom' AS side, CAST(ROW_NUMBER() OVER (ORDER BY kpi, manager_id) AS INTEGER) AS position, manager_id, kpi FROM kk)
SELECT * FROM t WHERE position <= 3 UNION ALL SELECT * FROM b WHERE position <= 3
"""

MONTHLY_SALES_VS_PLAN_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(amount) AS s FROM deals GROUP BY 1),
p AS (SELECT plan_month AS month, SUM(plan_amount) AS p FROM sales_plans GROUP BY 1),
b AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM (SELECT month FROM s UNION ALL SELECT month FROM p)),
m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b WHERE lo IS NOT NULL),
j AS (SELECT m.month, CAST(COALESCE(s.s, 0) AS DECIMAL(28,2)) AS sales, CAST(COALESCE(p.p, 0) AS DECIMAL(28,2)) AS plan
      FROM m LEFT JOIN s USING (month) LEFT JOIN p USING (month))
SELECT month, sales, plan,
       CASE WHEN plan = 0 THEN 0.0 ELSE CAST(sales AS DOUBLE) / CAST(plan AS DOUBLE) END AS kpi,
       CAST(sales - plan AS DECIMAL(28,2)) AS variance
FROM j
"""

SALES_SEASONALITY_SQL = """
WITH t AS (SELECT year(sale_date) AS y, month(sale_date) AS m, SUM(amount) AS total FROM deals GROUP BY 1, 2),
o AS (SELECT AVG(CAST(total AS DOUBLE)) AS overall FROM t),
pm AS (SELECT m, AVG(CAST(total AS DOUBLE)) AS avg_total FROM t GROUP BY m)
SELECT CAST(m AS INTEGER) AS month_of_year, avg_total,
       CASE WHEN overall <> 0 THEN avg_total / overall END AS season_index
FROM pm CROSS JOIN o
"""

_TOTAL = "(SELECT SUM(amount) AS total FROM deals)"

SALES_BY_CITY_SQL = f"""
WITH g AS (SELECT l.city, SUM(d.amount) AS sales FROM deals d LEFT JOIN locations l USING (location_id) GROUP BY 1)
SELECT city, CAST(sales AS DECIMAL(28,2)) AS sales,
       CASE WHEN total <> 0 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM g CROSS JOIN {_TOTAL} t
"""

KEY_REGIONS_SQL = f"""
WITH g AS (SELECT l.region, SUM(d.amount) AS sales FROM deals d LEFT JOIN locations l USING (location_id) GROUP BY 1),
r AS (
  SELECT CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, region, CAST(sales AS DECIMAL(28,2)) AS sales,
         CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) AS share,
         CAST(SUM(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
  FROM g CROSS JOIN {_TOTAL} t
  WINDOW w AS (ORDER BY sales DESC, region ASC NULLS LAST)
)
SELECT * FROM r WHERE rank <= (SELECT COALESCE(MIN(rank), (SELECT MAX(rank) FROM r)) FROM r WHERE cum_share >= 0.8)
"""

SALES_BY_PARTNER_SQL = f"""
WITH g AS (SELECT partner_id, SUM(amount) AS sales FROM deals GROUP BY 1)
SELECT g.partner_id, p.name, CAST(g.sales AS DECIMAL(28,2)) AS sales,
       CASE WHEN total <> 0 THEN CAST(g.sales AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM g LEFT JOIN partners p USING (partner_id) CROSS JOIN {_TOTAL} t
"""

SALES_BY_BUSINESS_LINE_SQL = f"""
WITH g AS (
  SELECT NULLIF(TRIM(p.business_line, ' '), '') AS business_line, COUNT(DISTINCT d.partner_id) AS partners,
         SUM(d.amount) AS sales
  FROM deals d LEFT JOIN partners p USING (partner_id) GROUP BY 1
)
SELECT business_line, CAST(partners AS BIGINT) AS partners, CAST(sales AS DECIMAL(28,2)) AS sales,
       CASE WHEN total <> 0 THEN CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM g CROSS JOIN {_TOTAL} t
"""

CALENDAR_DIMENSION_SQL = """
WITH b AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM deals),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(isodow(day) AS INTEGER) AS day_of_week
FROM d
"""

CLEAN_PARTNER_EXTRACT_SQL = r"""
SELECT partner_id,
       NULLIF(regexp_replace(name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS name,
       NULLIF(regexp_replace(business_line, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS business_line
FROM partners
"""

SALES_FORECAST_SQL = """
WITH m AS (SELECT manager_id, SUM(CASE WHEN sale_date >= DATE '2024-10-01' THEN amount END) AS s
           FROM deals WHERE sale_date < DATE '2025-10-01' AND manager_id IS NOT NULL GROUP BY 1),
y AS (SELECT CAST(date_trunc('month', sale_date) + INTERVAL 1 YEAR AS DATE) AS month, SUM(amount) AS sold
      FROM deals WHERE sale_date >= DATE '2024-10-01' AND sale_date < DATE '2025-10-01' GROUP BY 1),
a AS (SELECT * FROM (VALUES (DATE '2025-10-01'), (DATE '2025-11-01'), (DATE '2025-12-01')) v(month)),
w AS (SELECT a.month, COALESCE(CAST(sold AS DOUBLE) / NULLIF(CAST((SELECT SUM(sold) FROM y) AS DOUBLE), 0), 1.0 / 12) AS season
      FROM a LEFT JOIN y USING (month)),
p AS (SELECT manager_id, plan_month AS month, CAST(SUM(plan_amount) AS DECIMAL(28,2)) AS plan FROM sales_plans GROUP BY 1, 2),
f AS (SELECT manager_id, month, CAST(COALESCE(s, 0) AS DOUBLE) * season AS forecast FROM m CROSS JOIN w)
SELECT manager_id, month, forecast, plan,
       CASE WHEN plan IS NULL OR plan = 0 THEN 0.0 ELSE forecast / CAST(plan AS DOUBLE) END AS expected_kpi
FROM f LEFT JOIN p USING (manager_id, month)
"""

SALES_GROWTH_DRIVERS_SQL = """
WITH d AS (SELECT year(sale_date) AS y, amount, CAST(manager_id AS VARCHAR) AS manager, CAST(deals.partner_id AS VARCHAR) AS partner,
                  NULLIF(trim(business_line), '') AS business_line, region
           FROM deals LEFT JOIN partners USING (partner_id) LEFT JOIN locations ON locations.location_id = deals.location_id
           WHERE amount IS NOT NULL AND year(sale_date) IN (2024, 2025)),
m AS (SELECT 'manager' AS dimension, manager AS member, y, amount FROM d UNION ALL SELECT 'partner', partner, y, amount FROM d
      UNION ALL SELECT 'business_line', business_line, y, amount FROM d UNION ALL SELECT 'region', region, y, amount FROM d),
t AS (SELECT dimension, member, COUNT(*) FILTER (y = 2024) AS deals_2024, COUNT(*) FILTER (y = 2025) AS deals_2025,
             COALESCE(SUM(amount) FILTER (y = 2024), 0) AS sales_2024, COALESCE(SUM(amount) FILTER (y = 2025), 0) AS sales_2025
      FROM m GROUP BY ALL)
SELECT *, sales_2025 - sales_2024 AS growth,
       COALESCE(CAST(sales_2025 - sales_2024 AS DOUBLE) / NULLIF((SELECT CAST(SUM(amount) AS DOUBLE) FROM d WHERE y = 2024), 0), 0.0) AS contribution,
       CASE WHEN deals_2024 = 0 THEN CAST(sales_2025 - sales_2024 AS DOUBLE)
            ELSE (deals_2025 - deals_2024) * CAST(sales_2024 AS DOUBLE) / deals_2024 END AS number_effect
FROM t
"""
