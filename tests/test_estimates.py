"""Estimates stay within their stated errors, and dimension members add up."""

import math

import pytest
from support import duckdb_rows, tables_dir

from ledgerline.plans import market, retail

FOLDER = tables_dir("sf0.01")
PERIOD = "date_new >= DATE '2015-06-01' AND date_new < DATE '2016-06-01'"


def rank_error(values, quantile, got):
    """How many places ``got`` lies from the quantile's place among the sorted values."""
    target = math.ceil(quantile * len(values)) - 1
    return min(abs(k - target) for k, v in enumerate(values) if v == got)


def grouped(sql):
    groups = {}
    for key, value in duckdb_rows(sql, FOLDER)[1]:
        groups.setdefault(key, []).append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_distinct_cards_and_checks_per_month(spark):
    got = {r["month_start"]: r for r in retail.approx_month_clients(spark, FOLDER).collect()}
    _, exact = duckdb_rows(
        "SELECT CAST(date_trunc('month', date_new) AS DATE), COUNT(DISTINCT id_client), COUNT(DISTINCT id_check) "
        f"FROM receipt_lines WHERE {PERIOD} GROUP BY 1",
        FOLDER,
    )
    assert len(got) == len(exact)
    for month, clients, checks in exact:
        assert got[month]["approx_clients"] == pytest.approx(clients, rel=0.05)
        assert got[month]["approx_checks"] == pytest.approx(checks, rel=0.05)


def test_check_amount_quantiles(spark):
    amounts = grouped(
        "SELECT CAST(date_trunc('month', MIN(date_new)) AS DATE), SUM(sum_payment) FROM receipt_lines "
        f"WHERE {PERIOD} GROUP BY id_client, id_check HAVING SUM(sum_payment) IS NOT NULL"
    )
    rows = retail.check_amount_quantiles(spark, FOLDER).collect()
    assert {r["month_start"]: r["n_checks"] for r in rows} == {m: len(v) for m, v in amounts.items()}
    for r in rows:
        values = amounts[r["month_start"]]
        for quantile, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert rank_error(values, quantile, r[name]) <= max(1, 0.01 * len(values))


def test_median_salary_by_city(spark):
    pay = grouped(f"SELECT v.city, n.salary_kzt FROM vacancy_history v JOIN ({market.NORMALIZE_SALARY_SQL}) n USING (id) WHERE n.salary_kzt IS NOT NULL")
    rows = market.approx_median_salary_by_city(spark, FOLDER).collect()
    assert {r["city"]: r["with_salary"] for r in rows} == {city: len(v) for city, v in pay.items()}
    assert all(rank_error(pay[r["city"]], 0.5, r["approx_median"]) <= max(1, 0.01 * len(pay[r["city"]])) for r in rows)


def test_companies_are_distinct_members_with_stable_keys(spark):
    first, again = (market.company_dimension(spark, FOLDER).collect() for _ in range(2))
    _, exact = duckdb_rows("SELECT company, COUNT(*) FROM vacancy_history GROUP BY 1", FOLDER)
    assert {r["company"]: r["vacancies"] for r in first} == dict(exact)
    assert len({r["company_key"] for r in first}) == len(first) == len(exact)
    assert {r["company"]: r["company_key"] for r in first} == {r["company"]: r["company_key"] for r in again}
