"""Vacancy ETL jobs over a folder of tables, with reference SQL.

``refresh_vacancies`` is the incremental load: the saved list plus every landed fetch,
written as a new list snapshot next to a per-fetch batch report. The CSV jobs write
and read the list in its spreadsheet dialect.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ordered import exact_median, null_safe_join
from ledgerline.operators import market, vacancies
from ledgerline.session import checkpoint_root, work_dir
from ledgerline.sources.history_csv import write_history_csv
from ledgerline.sources.snapshots import write_snapshot
from ledgerline.sources.tables import read_table

log = logging.getLogger(__name__)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancy_history")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancy_pages")


def explode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancies.explode_pages(_pages(spark, tables_dir))


def fetch_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancies.fetch_batch_sizes(_pages(spark, tables_dir))


def run_refresh(history: DataFrame, pages: DataFrame, target: str, tag: int | str | None = None) -> tuple[str, dict]:
    """Refresh the list from every fetch in ``pages`` into a new snapshot below ``target``.

    Alongside the list it writes the per-fetch batch report (``batch_sizes``), and it
    returns the list path and the totals: batch rows before deduplication and items
    dropped for lacking an id. Neither the list nor the report passes through the
    driver.
    """
    refreshed = vacancies.refresh_vacancies(history, pages)
    base = target.rstrip("/")
    report_path = write_snapshot(vacancies.fetch_batch_sizes(pages), f"{base}/batch_sizes", tag=tag)
    totals = (
        pages.sparkSession.read.parquet(report_path)
        .agg(F.coalesce(F.sum("batch_rows"), F.lit(0)).alias("batch_rows"), F.coalesce(F.sum("no_id"), F.lit(0)).alias("no_id"))
        .first()
        .asDict()
    )
    log.info("vacancy refresh: %d batch rows before deduplication, %d items without id", totals["batch_rows"], totals["no_id"])
    path = write_snapshot(refreshed, f"{base}/list", tag=tag)
    return path, totals


def refresh_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the saved list from all landed fetches and read the new snapshot."""
    path, _ = run_refresh(_history(spark, tables_dir), _pages(spark, tables_dir), work_dir(spark, "vacancies"))
    return spark.read.parquet(path)


def refreshed_market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vacancies, companies and median salary per city of the refreshed list."""
    active = refresh_vacancies(spark, tables_dir).where(F.col("status") == vacancies.ACTIVE)
    keyed = active.select("city", "company", market.salary_kzt().alias("salary"))
    counts = keyed.groupBy("city").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count_distinct("company").alias("companies"),
        F.count("salary").alias("with_salary"),
    )
    medians = exact_median(keyed, ["city"], "salary", "median_salary")
    return null_safe_join(counts, medians, ["city"], "left")


def export_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the saved list as CSV; return the exported rows.

    Exports share a base folder, and the newest complete one replaces those before it.
    """
    history = _history(spark, tables_dir)
    path = write_history_csv(history, f"{checkpoint_root(spark)}/ledgerline/vacancy_export")
    log.info("vacancy list exported to %s", path)
    return history


def vacancy_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the version table of all fetched vacancies and read it back."""
    path = write_snapshot(vacancies.vacancy_versions(_pages(spark, tables_dir)), work_dir(spark, "vacancy_versions"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL

_ITEM_TYPE = (
    '{"items": [{"id": "VARCHAR", "name": "VARCHAR", "area": {"name": "VARCHAR"}, "employer": {"name": "VARCHAR"}, '
    '"salary": {"from": "DECIMAL(18,2)", "to": "DECIMAL(18,2)", "currency": "VARCHAR"}, '
    '"snippet": {"requirement": "VARCHAR"}, "experience": {"name": "VARCHAR"}, '
    '"published_at": "VARCHAR", "alternate_url": "VARCHAR"}]}'
)

_ITEMS = f"""
pg AS (SELECT DISTINCT ON (fetch_id, keyword_pos, page) * FROM vacancy_pages),
ok AS (SELECT fetch_id, keyword_pos, page, json_transform(body, '{_ITEM_TYPE}') AS j FROM pg WHERE json_valid(body)),
it AS (
  SELECT fetch_id, keyword_pos, page, CAST(i - 1 AS INTEGER) AS item_pos, j.items[i] AS item
  FROM ok, LATERAL (SELECT unnest(range(1, len(j.items) + 1)) AS i)
),
flat AS (
  SELECT fetch_id, keyword_pos, page, item_pos, item.id AS id, item.name AS name, item.area.name AS city,
         item.employer.name AS company, item.salary."from" AS salary_from, item.salary."to" AS salary_to,
         item.salary.currency AS currency, item.experience.name AS experience, item.published_at AS published_at,
         item.alternate_url AS url, item.snippet.requirement AS requirement
  FROM it
)
"""

EXPLODE_PAGES_SQL = f"WITH {_ITEMS} SELECT * FROM flat"

_STOP = "(strpos(lower(COALESCE(name, '')), 'маркетолог') > 0 OR strpos(lower(COALESCE(name, '')), 'бухгалтер') > 0 OR strpos(lower(COALESCE(name, '')), 'водитель') > 0)"

FETCH_BATCH_SIZES_SQL = f"""
WITH {_ITEMS},
t AS (SELECT fetch_id, MAX(fetched_at) AS fetched_at FROM vacancy_pages GROUP BY 1),
p AS (SELECT fetch_id, COUNT(*) AS pages, SUM(CASE WHEN json_valid(body) THEN 0 ELSE 1 END) AS bad FROM pg GROUP BY 1),
i AS (
  SELECT fetch_id, COUNT(*) AS items, SUM(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS no_id,
         SUM(CASE WHEN id IS NOT NULL AND {_STOP} THEN 1 ELSE 0 END) AS stopped,
         COUNT(DISTINCT CASE WHEN id IS NOT NULL AND NOT {_STOP} THEN id END) AS d
  FROM flat GROUP BY 1
)
SELECT t.fetch_id, t.fetched_at, CAST(p.pages AS BIGINT) AS pages, CAST(p.bad AS BIGINT) AS bad_pages,
       CAST(COALESCE(i.items, 0) AS BIGINT) AS items, CAST(COALESCE(i.no_id, 0) AS BIGINT) AS no_id,
       CAST(COALESCE(i.stopped, 0) AS BIGINT) AS stopped,
       CAST(COALESCE(i.items - i.no_id - i.stopped, 0) AS BIGINT) AS batch_rows,
       CAST(COALESCE(i.d, 0) AS BIGINT) AS distinct_ids
FROM t JOIN p USING (fetch_id) LEFT JOIN i USING (fetch_id)
"""

_PUBLISHED = r"""TRY_CAST(
  regexp_extract(published_at, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$', 1)
  || ' ' ||
  CASE WHEN regexp_extract(published_at, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$', 2) = '' THEN '00:00:00'
       ELSE regexp_extract(published_at, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$', 2) END
  AS TIMESTAMP)"""

# Stated fetch by fetch: a row is archived when some fetch after the one that last
# wrote it (any fetch, for a row only in the saved list) does not contain it and
# comes more than 30 days after its publication.
_REFRESH = f"""
{_ITEMS},
ft AS (SELECT fetch_id, MAX(fetched_at) AS ft FROM vacancy_pages GROUP BY 1),
fo AS (SELECT fetch_id, ft, ROW_NUMBER() OVER (ORDER BY ft, fetch_id) AS k FROM ft),
b AS (
  SELECT f.id, COALESCE(f.name, '') AS title, f.city, f.company, f.salary_from, f.salary_to, f.currency, f.experience,
         f.published_at, f.url, 'Активна' AS status, f.requirement, fo.k, f.keyword_pos, f.page, f.item_pos
  FROM flat f JOIN fo USING (fetch_id)
  WHERE f.id IS NOT NULL AND NOT {_STOP.replace('name', 'f.name')}
),
u AS (
  SELECT id, title, city, company, salary_from, salary_to, currency, experience, published_at, url, status, requirement,
         0 AS k, 0 AS keyword_pos, 0 AS page, 0 AS item_pos FROM vacancy_history
  UNION ALL SELECT * FROM b
),
w AS (SELECT * FROM u QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY k DESC, keyword_pos DESC, page DESC, item_pos DESC) = 1),
a AS (
  SELECT w.*, EXISTS (
    SELECT 1 FROM fo WHERE fo.k > w.k AND {_PUBLISHED} < fo.ft - INTERVAL 30 DAY
  ) AS archive, (SELECT COUNT(*) FROM fo) AS n_fetches
  FROM w
),
refreshed AS (
  SELECT id, title, city, company, salary_from, salary_to, currency, experience, published_at, url,
         CASE WHEN n_fetches = 0 THEN status WHEN archive THEN 'В архиве' ELSE COALESCE(status, 'Активна') END AS status,
         requirement
  FROM a
)
"""

REFRESH_VACANCIES_SQL = f"WITH {_REFRESH} SELECT * FROM refreshed"

REFRESHED_MARKET_KPIS_SQL = f"""
WITH {_REFRESH},
v AS (SELECT city, company, CAST(COALESCE((salary_from + salary_to) / 2, salary_from, salary_to) *
             CASE currency WHEN 'RUR' THEN 6 WHEN 'USD' THEN 500 ELSE 1 END AS DOUBLE) AS s
      FROM refreshed WHERE status = 'Активна')
SELECT city, CAST(COUNT(*) AS BIGINT) AS vacancies, CAST(COUNT(DISTINCT company) AS BIGINT) AS companies,
       CAST(COUNT(s) AS BIGINT) AS with_salary, CAST(MEDIAN(s) AS DOUBLE) AS median_salary
FROM v GROUP BY 1
"""

EXPORT_HISTORY_CSV_SQL = "SELECT * FROM vacancy_history"

VACANCY_VERSIONS_SQL = f"""
WITH {_REFRESH},
s AS (SELECT b.*, ft.ft FROM b JOIN fo USING (k) JOIN ft USING (fetch_id)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY b.id, k ORDER BY keyword_pos DESC, page DESC, item_pos DESC) = 1),
c AS (SELECT *, CASE WHEN LAG(k) OVER w IS NOT NULL AND title IS NOT DISTINCT FROM LAG(title) OVER w
                      AND salary_from IS NOT DISTINCT FROM LAG(salary_from) OVER w
                      AND salary_to IS NOT DISTINCT FROM LAG(salary_to) OVER w
                      AND currency IS NOT DISTINCT FROM LAG(currency) OVER w THEN 0 ELSE 1 END AS new
      FROM s WINDOW w AS (PARTITION BY id ORDER BY k)),
v AS (SELECT *, SUM(new) OVER (PARTITION BY id ORDER BY k) AS version FROM c)
SELECT id, CAST(version AS INTEGER) AS version, ANY_VALUE(title) AS title, ANY_VALUE(salary_from) AS salary_from,
       ANY_VALUE(salary_to) AS salary_to, ANY_VALUE(currency) AS currency, MIN(ft) AS valid_from,
       LEAD(MIN(ft)) OVER (PARTITION BY id ORDER BY version) AS valid_to, CAST(COUNT(*) AS BIGINT) AS sightings
FROM v GROUP BY id, version
"""
