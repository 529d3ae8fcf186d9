"""Workforce jobs over a folder of tables, with reference SQL for each measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import workforce
from ledgerline.operators.models import attrition_risk
from ledgerline.sources.tables import read_table


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def workforce_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.workforce_kpis(_staff(spark, tables_dir))


def turnover_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_age(_staff(spark, tables_dir))


def turnover_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_education(_staff(spark, tables_dir))


def turnover_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_income(_staff(spark, tables_dir))


def turnover_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_tenure(_staff(spark, tables_dir))


def turnover_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_gender(_staff(spark, tables_dir))


def top_turnover_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.top_turnover_roles(_staff(spark, tables_dir))


def satisfaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.satisfaction_profile(_staff(spark, tables_dir))


def turnover_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_by_month(_staff(spark, tables_dir))


def turnover_risk_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.turnover_risk_groups(_staff(spark, tables_dir))


def workforce_measure_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.workforce_measure_cube(_staff(spark, tables_dir))


def staff_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.staff_survival(_staff(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

# Distinct ids with NULL as one value, and the guarded rate.
_HEAD = "COUNT(DISTINCT COALESCE(CAST(emp_id AS VARCHAR), '<null>'))"
_LEFT = "COUNT(DISTINCT CASE WHEN termination_date IS NOT NULL THEN COALESCE(CAST(emp_id AS VARCHAR), '<null>') END)"
_RATE = "CASE WHEN h = 0 OR l = 0 THEN 0.0 ELSE CAST(l AS DOUBLE) / h END"
_AGE = (
    "CASE WHEN age IS NULL THEN 'NA' WHEN age < 26 THEN '<=25' WHEN age < 36 THEN '26-35' "
    "WHEN age < 46 THEN '36-45' WHEN age < 56 THEN '46-55' ELSE '56+' END"
)
_INCOME = (
    "CASE WHEN monthly_income IS NULL THEN 'NA' WHEN monthly_income < 200000 THEN '<200k' "
    "WHEN monthly_income < 400000 THEN '200k-400k' WHEN monthly_income < 600000 THEN '400k-600k' ELSE '600k+' END"
)


def _by(key_sql: str, name: str) -> str:
    return (
        f"WITH g AS (SELECT {key_sql} AS {name}, {_HEAD} AS h, {_LEFT} AS l FROM staff GROUP BY 1) "
        f"SELECT {name}, CAST(h AS BIGINT) AS headcount, CAST(l AS BIGINT) AS leavers, {_RATE} AS turnover_rate FROM g"
    )


WORKFORCE_KPIS_SQL = f"""
WITH g AS (SELECT {_HEAD} AS h, {_LEFT} AS l, AVG(age) AS a, AVG(CAST(monthly_income AS DOUBLE)) AS i,
                  AVG(years_at_company) AS t FROM staff)
SELECT CAST(h AS BIGINT) AS headcount, CAST(l AS BIGINT) AS leavers, {_RATE} AS turnover_rate,
       CAST(a AS DOUBLE) AS avg_age, CAST(i AS DOUBLE) AS avg_income, CAST(t AS DOUBLE) AS avg_tenure FROM g
"""
TURNOVER_BY_AGE_SQL = _by(_AGE, "age_group")
TURNOVER_BY_EDUCATION_SQL = _by("education", "education")
TURNOVER_BY_INCOME_SQL = _by(_INCOME, "income_band")
TURNOVER_BY_TENURE_SQL = _by("years_at_company", "years_at_company")
TURNOVER_BY_GENDER_SQL = _by("gender", "gender")

TOP_TURNOVER_ROLES_SQL = f"""
WITH g AS (SELECT job_role, {_HEAD} AS h, {_LEFT} AS l FROM staff WHERE job_role IS NOT NULL GROUP BY 1),
r AS (SELECT job_role, CAST(h AS BIGINT) AS headcount, CAST(l AS BIGINT) AS leavers, {_RATE} AS turnover_rate FROM g)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY turnover_rate DESC, leavers DESC, job_role) AS INTEGER) AS rank, *
FROM r ORDER BY rank LIMIT 5
"""

SATISFACTION_PROFILE_SQL = f"""
WITH g AS (SELECT satisfaction, {_HEAD} AS h, {_LEFT} AS l FROM staff GROUP BY 1),
t AS (SELECT {_HEAD} AS total FROM staff)
SELECT satisfaction, CAST(h AS BIGINT) AS headcount, CAST(l AS BIGINT) AS leavers, {_RATE} AS turnover_rate,
       CAST(h AS DOUBLE) / total AS headcount_share
FROM g CROSS JOIN t
"""

TURNOVER_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month, CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
           FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT COALESCE(CAST(emp_id AS VARCHAR), '<null>') AS k, hire_date, termination_date FROM staff WHERE hire_date IS NOT NULL),
g AS (
  SELECT m.month,
         COUNT(DISTINCT CASE WHEN s.hire_date <= m.month_end AND (s.termination_date IS NULL OR s.termination_date >= m.month) THEN s.k END) AS e,
         COUNT(DISTINCT CASE WHEN s.termination_date >= m.month AND s.termination_date <= m.month_end THEN s.k END) AS l
  FROM m CROSS JOIN s GROUP BY m.month
)
SELECT month, CAST(e AS BIGINT) AS employed, CAST(l AS BIGINT) AS leavers,
       CASE WHEN e = 0 OR l = 0 THEN 0.0 ELSE CAST(l AS DOUBLE) / e END AS turnover_rate
FROM g
"""

TURNOVER_RISK_GROUPS_SQL = f"""
WITH f AS (
  SELECT 'job_role' AS dimension, job_role AS value, emp_id, termination_date FROM staff
  UNION ALL SELECT 'education', education, emp_id, termination_date FROM staff
  UNION ALL SELECT 'gender', gender, emp_id, termination_date FROM staff
  UNION ALL SELECT 'satisfaction', CAST(satisfaction AS VARCHAR), emp_id, termination_date FROM staff
  UNION ALL SELECT 'age_group', {_AGE}, emp_id, termination_date FROM staff
), g AS (SELECT dimension, value, {_HEAD} AS h, {_LEFT} AS l FROM f GROUP BY 1, 2),
s AS (SELECT dimension, value, h, l, {_RATE} AS rate FROM g),
c AS (SELECT {_HEAD} AS h, {_LEFT} AS l FROM staff),
cr AS (SELECT {_RATE} AS company_rate FROM c)
SELECT dimension, value, CAST(h AS BIGINT) AS headcount, CAST(l AS BIGINT) AS leavers, rate AS turnover_rate,
       rate / company_rate AS ratio
FROM s CROSS JOIN cr WHERE h >= 30 AND rate > company_rate
"""


def attrition_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaving probability of held-out employees from a model fitted on the others."""
    return attrition_risk(_staff(spark, tables_dir))

_CUBE_MEASURES = """{head} AS h, COUNT(DISTINCT CASE WHEN gone THEN COALESCE(CAST(emp_id AS VARCHAR), '<null>') END) AS l,
       AVG(age) AS a, AVG(CAST(monthly_income AS DOUBLE)) AS i, AVG(tenure) AS t""".format(head=_HEAD)
_CUBE_NAMES = ", ".join(
    f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in ("job_role", "age_group", "years_at_company", "education")
)

WORKFORCE_MEASURE_CUBE_SQL = f"""
WITH s AS (SELECT *, {_AGE} AS age_group, years_at_company AS tenure FROM staff),
n AS (SELECT *, termination_date IS NOT NULL AS gone FROM s),
y AS (SELECT s.*, CAST(y.year AS INTEGER) AS year, termination_date IS NOT NULL AND year(termination_date) = y.year AS gone
      FROM s, (VALUES (2023), (2024), (2025)) y(year)
      WHERE hire_date <= make_date(y.year, 12, 31) AND (termination_date IS NULL OR termination_date >= make_date(y.year, 1, 1))),
c AS (
  SELECT concat_ws(',', {_CUBE_NAMES}) AS filters, job_role, age_group, years_at_company, education, CAST(NULL AS INTEGER) AS year,
         {_CUBE_MEASURES} FROM n GROUP BY CUBE (job_role, age_group, years_at_company, education)
  UNION ALL
  SELECT concat_ws(',', {_CUBE_NAMES}, 'year'), job_role, age_group, years_at_company, education, year,
         {_CUBE_MEASURES} FROM y GROUP BY year, CUBE (job_role, age_group, years_at_company, education)
)
SELECT filters, job_role, age_group, years_at_company, education, year, h AS headcount, l AS leavers, {_RATE} AS turnover_rate,
       a AS avg_age, i AS avg_income, t AS avg_tenure
FROM c WHERE h > 0
"""

# Every employed day is a row of its own here.
STAFF_SURVIVAL_SQL = """
WITH e AS (SELECT DISTINCT emp_id, hire_date, termination_date FROM staff
           WHERE emp_id IS NOT NULL AND hire_date IS NOT NULL AND (termination_date IS NULL OR termination_date >= hire_date)),
w AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT CAST((day - hire_date) // 365 + 1 AS INTEGER) AS service_year, COUNT(*) AS exposure_days,
             COUNT(*) FILTER (day = termination_date) AS leavers
      FROM e JOIN w ON day >= hire_date AND (termination_date IS NULL OR day <= termination_date) GROUP BY 1),
r AS (SELECT *, leavers / (exposure_days / 365) AS leave_rate FROM s)
SELECT *, exp(-SUM(leave_rate) OVER (ORDER BY service_year)) AS survival FROM r
"""
