"""Job-market jobs over the saved vacancy list, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import dimensions, market
from ledgerline.session import work_dir
from ledgerline.sources.snapshots import write_snapshot
from ledgerline.operators.models import salary_estimates
from ledgerline.sources.tables import read_table


def _vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancy_history")


def _aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "skill_aliases")


def normalize_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.normalize_salary(_vacancies(spark, tables_dir))


def vacancy_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.vacancy_kpis(_vacancies(spark, tables_dir))


def salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_by_city(_vacancies(spark, tables_dir))


def salary_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_by_role(_vacancies(spark, tables_dir))


def salary_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_by_experience(_vacancies(spark, tables_dir))


def vacancy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.vacancy_trend(_vacancies(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_histogram(_vacancies(spark, tables_dir))


def vacancy_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.vacancy_geography(_vacancies(spark, tables_dir))


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.role_distribution(_vacancies(spark, tables_dir))


def experience_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.experience_distribution(_vacancies(spark, tables_dir))


def extract_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.extract_skills(_vacancies(spark, tables_dir), _aliases(spark, tables_dir))


def skill_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.skill_frequency(_vacancies(spark, tables_dir), _aliases(spark, tables_dir))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_by_skill(_vacancies(spark, tables_dir), _aliases(spark, tables_dir))


def approx_median_salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_median_salary_by_city(_vacancies(spark, tables_dir))


def filtered_vacancy_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.filtered_vacancy_kpis(_vacancies(spark, tables_dir))


def company_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the company dimension and the vacancy fact keyed by it; return the dimension."""
    vacancies = _vacancies(spark, tables_dir)
    base = work_dir(spark, "vacancy_star")
    dim_path = write_snapshot(market.company_dimension(vacancies), f"{base}/company")
    write_snapshot(dimensions.replace_with_key(vacancies, "company", "company_key"), f"{base}/vacancy_fact")
    return spark.read.parquet(dim_path)


def vacancy_measure_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.vacancy_measure_cube(_vacancies(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_SAL = (
    "CAST(COALESCE((salary_from + salary_to) / 2, salary_from, salary_to) * "
    "CASE currency WHEN 'RUR' THEN 6 WHEN 'USD' THEN 500 ELSE 1 END AS DOUBLE)"
)
_ROLE = """CASE
  WHEN strpos(t, 'data analyst') > 0 OR strpos(t, 'аналитик данных') > 0 THEN 'Data analyst'
  WHEN strpos(t, 'bi') > 0 THEN 'BI analyst'
  WHEN strpos(t, 'system analyst') > 0 OR strpos(t, 'системный') > 0 THEN 'System analyst'
  WHEN strpos(t, 'бизнес') > 0 THEN 'Business analyst'
  WHEN strpos(t, 'продукт') > 0 THEN 'Product analyst'
  WHEN strpos(t, 'финанс') > 0 THEN 'Financial analyst'
  ELSE 'other' END"""
_NORM_TITLE = r"trim(regexp_replace(lower(title), '\s+', ' ', 'g'))"

NORMALIZE_SALARY_SQL = f"SELECT id, currency, {_SAL} AS salary_kzt FROM vacancy_history"

VACANCY_KPIS_SQL = f"""
WITH v AS (SELECT id, company, {_SAL} AS s FROM vacancy_history)
SELECT CAST(COUNT(DISTINCT id) AS BIGINT) AS vacancies, CAST(COUNT(DISTINCT company) AS BIGINT) AS companies,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(COUNT(s) AS DOUBLE) / COUNT(*) END AS disclosure_rate,
       AVG(s) AS avg_salary, CAST(MEDIAN(s) AS DOUBLE) AS median_salary
FROM v
"""


def _stats(key_sql: str, name: str, source: str = "vacancy_history") -> str:
    return (
        f"WITH v AS (SELECT {key_sql} AS {name}, {_SAL} AS s FROM {source}) "
        f"SELECT {name}, CAST(COUNT(*) AS BIGINT) AS vacancies, CAST(COUNT(s) AS BIGINT) AS with_salary, "
        f"AVG(s) AS avg_salary, CAST(MEDIAN(s) AS DOUBLE) AS median_salary FROM v GROUP BY 1"
    )


SALARY_BY_CITY_SQL = _stats("city", "city")
SALARY_BY_EXPERIENCE_SQL = _stats("experience", "experience")
SALARY_BY_ROLE_SQL = _stats(_ROLE, "role", f"(SELECT *, {_NORM_TITLE} AS t FROM vacancy_history)")


def _share(key_sql: str, name: str, source: str = "vacancy_history") -> str:
    return (
        f"WITH g AS (SELECT {key_sql} AS {name}, COUNT(*) AS n FROM {source} GROUP BY 1) "
        f"SELECT {name}, CAST(n AS BIGINT) AS vacancies, CAST(n AS DOUBLE) / SUM(n) OVER () AS share FROM g"
    )


VACANCY_GEOGRAPHY_SQL = _share("city", "city")
EXPERIENCE_DISTRIBUTION_SQL = _share("experience", "experience")
ROLE_DISTRIBUTION_SQL = _share(_ROLE, "role", f"(SELECT *, {_NORM_TITLE} AS t FROM vacancy_history)")

SALARY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_SAL} AS s FROM vacancy_history), b AS (SELECT CAST(FLOOR(s / 100000) * 100000 AS BIGINT) AS bin_start FROM v WHERE s IS NOT NULL)
SELECT bin_start, bin_start + 100000 AS bin_end, CAST(COUNT(*) AS BIGINT) AS vacancies FROM b GROUP BY 1
"""

VACANCY_TREND_SQL = r"""
WITH p AS (
  SELECT TRY_CAST(regexp_extract(published_at, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$', 1) AS DATE) AS day
  FROM vacancy_history
), g AS (SELECT day, COUNT(*) AS n FROM p WHERE day IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM g HAVING MIN(day) IS NOT NULL),
f AS (SELECT d.day, CAST(COALESCE(g.n, 0) AS BIGINT) AS vacancies FROM d LEFT JOIN g USING (day))
SELECT day, vacancies, vacancies - LAG(vacancies) OVER (ORDER BY day) AS change FROM f
"""

_PAIRS = r"""
pairs AS (
  SELECT DISTINCT v.id, a.skill
  FROM vacancy_history v JOIN skill_aliases a
    ON v.requirement IS NOT NULL AND trim(a.alias) <> ''
   AND CASE WHEN strpos(lower(v.requirement), lower(trim(a.alias))) > 0
            THEN regexp_matches(v.requirement,
                   '(?i)(^|[^\p{L}\p{N}])\Q' || trim(a.alias) || '\E($|[^\p{L}\p{N}])')
            ELSE false END
)
"""

EXTRACT_SKILLS_SQL = f"WITH {_PAIRS} SELECT id, skill FROM pairs"

SKILL_FREQUENCY_SQL = f"""
WITH {_PAIRS}, g AS (SELECT skill, COUNT(DISTINCT id) AS n FROM pairs GROUP BY 1),
t AS (SELECT COUNT(*) AS total FROM vacancy_history)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, CAST(n AS BIGINT) AS vacancies,
       CAST(n AS DOUBLE) / total * 100 AS share_pct
FROM g CROSS JOIN t ORDER BY rank LIMIT 10
"""

SALARY_BY_SKILL_SQL = f"""
WITH {_PAIRS}, pay AS (SELECT id, {_SAL} AS s FROM vacancy_history WHERE {_SAL} IS NOT NULL),
o AS (SELECT CAST(MEDIAN(s) AS DOUBLE) AS overall FROM pay),
g AS (SELECT skill, COUNT(*) AS n, CAST(MEDIAN(s) AS DOUBLE) AS m FROM pairs JOIN pay USING (id) GROUP BY 1)
SELECT skill, CAST(n AS BIGINT) AS with_salary, m AS median_salary, m - overall AS gap,
       CASE WHEN overall <> 0 THEN (m - overall) / overall END AS gap_pct
FROM g CROSS JOIN o
"""

FILTERED_VACANCY_KPIS_SQL = """
WITH v AS (SELECT city, CAST(COALESCE((salary_from + salary_to) / 2, salary_from, salary_to) AS DOUBLE) AS s
           FROM vacancy_history WHERE experience IN ('От 1 года до 3 лет', 'От 3 до 6 лет') AND currency = 'KZT')
SELECT city, CAST(COUNT(*) AS BIGINT) AS vacancies, CAST(MEDIAN(s) AS DOUBLE) AS median_salary FROM v GROUP BY 1
"""

VACANCY_MEASURE_CUBE_SQL = f"""
WITH v AS (SELECT city, experience, {_ROLE} AS role, company, company AS employer, {_SAL} AS s
           FROM (SELECT *, {_NORM_TITLE} AS t FROM vacancy_history))
SELECT concat_ws(',', CASE WHEN GROUPING(city) = 0 THEN 'city' END, CASE WHEN GROUPING(experience) = 0 THEN 'experience' END,
                 CASE WHEN GROUPING(role) = 0 THEN 'role' END, CASE WHEN GROUPING(company) = 0 THEN 'company' END) AS filters,
       city, experience, role, company, COUNT(*) AS vacancies, COUNT(DISTINCT employer) AS companies, COUNT(s) AS with_salary,
       CAST(COUNT(s) AS DOUBLE) / COUNT(*) AS disclosure_rate, AVG(s) AS avg_salary, CAST(MEDIAN(s) AS DOUBLE) AS median_salary
FROM v GROUP BY CUBE (city, experience, role, company) HAVING COUNT(*) > 0
"""


def salary_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shown and estimated salary in tenge for every vacancy of the saved list."""
    return salary_estimates(_vacancies(spark, tables_dir), _aliases(spark, tables_dir))
