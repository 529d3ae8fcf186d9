"""The sales star's keys, paging through a vacancy search, and counted repeats of till lines."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from support import duckdb_rows, rows_differ, table_folders, tables_dir

from ledgerline.operators.dimensions import described_dimension, orphaned_keys
from ledgerline.operators.retail import typed_receipt_lines
from ledgerline.plans.retail import write_receipt_lines
from ledgerline.plans.sales import sales_forecast, sales_star
from ledgerline.sources.vacancy_search import Answer, read_vacancy_search, search_pages


@pytest.mark.parametrize("folder", table_folders())
def test_sales_star_holds_every_row_under_stable_keys(spark, folder):
    fact = sales_star(spark, tables_dir(folder))
    _, expected = duckdb_rows(
        "SELECT 'deal', deal_id, sale_date, manager_id, location_id, partner_id, amount, NULL FROM deals UNION ALL "
        "SELECT 'plan', NULL, plan_month, manager_id, NULL, NULL, NULL, plan_amount FROM sales_plans",
        tables_dir(folder),
    )
    rows = fact.select("source", "deal_id", "day", "manager_id", "location_id", "partner_id", "sales", "plan").collect()
    assert rows_differ([tuple(r) for r in rows], expected) is None
    for member in ("manager", "location", "partner"):
        pairs = fact.select(f"{member}_id", f"{member}_key").distinct().collect()
        assert None not in {r[1] for r in pairs}
        assert len({r[0] for r in pairs}) == len({r[1] for r in pairs}) == len(pairs)


def test_dimension_has_unknown_undescribed_and_unused_members(spark):
    fact = spark.createDataFrame([(1,), (2,), (1,)], "shop_id int")
    shops = spark.createDataFrame([(1, "a"), (3, "c")], "shop_id int, name string")
    dimension = described_dimension(fact, "shop_id", "shop_key", shops)
    assert {(r["shop_id"], r["name"]) for r in dimension.collect()} == {(None, None), (1, "a"), (2, None), (3, "c")}
    keyed = dimension.select("shop_key")
    assert orphaned_keys(keyed, dimension, "shop_key").isEmpty()
    assert orphaned_keys(keyed, dimension.where("shop_id = 1"), "shop_key").count() == 3


def test_forecast_beats_the_long_run_mean(spark):
    """Over a year of sales with a season, the forecast errs much less than a flat one."""
    folder = tables_dir("sf0.1")
    forecast = {(r["manager_id"], r["month"]): r["forecast"] for r in sales_forecast(spark, folder).collect()}
    _, sold = duckdb_rows(
        "SELECT manager_id, CAST(date_trunc('month', sale_date) AS DATE), CAST(SUM(amount) AS DOUBLE) FROM deals "
        "WHERE sale_date >= DATE '2025-10-01' GROUP BY 1, 2",
        folder,
    )
    _, means = duckdb_rows("SELECT manager_id, CAST(SUM(amount) AS DOUBLE) / 21 FROM deals WHERE sale_date < DATE '2025-10-01' GROUP BY 1", folder)
    actual, mean = {(m, d): s or 0 for m, d, s in sold}, {m: s or 0 for m, s in means}
    error = sum(abs(f - actual.get(key, 0)) for key, f in forecast.items())
    assert error <= 0.5 * sum(abs(mean[m] - actual.get((m, d), 0)) for m, d in forecast)


# Made-up answers of a search service: a page that recovers, one that never does, and the end.
def _service(pages):
    asked = Counter()

    def ask(page):
        asked[page] += 1
        answers = pages[page]
        found = answers[min(asked[page], len(answers)) - 1]
        if isinstance(found, Exception):
            raise found
        status, body = found
        return Answer(status, body if isinstance(body, str) else json.dumps(body), dt.datetime(2026, 5, 1, 12, page))

    return ask, asked


def _page(*ids, **facts):
    return 200, {"items": [{"id": i} for i in ids], **facts}


def _found(pages, **limits):
    ask, asked = _service(pages)
    return [page for page, _ in search_pages(ask, pause=0, **limits)], asked


def test_search_retries_skips_and_stops():
    flaky = [TimeoutError("slow"), (200, '{"items": ['), _page("b", pages=4)]
    found, asked = _found([[_page("a", pages=4)], flaky, [(500, "{}")], [_page("d", pages=4)], [_page("never")]])
    assert found == [0, 1, 3]
    assert asked == {0: 1, 1: 3, 2: 3, 3: 1}


def test_search_ends_without_items_pages_or_at_the_limit():
    assert _found([[_page("a", pages=9)], [_page(pages=9)], [_page("c", pages=9)]])[0] == [0]
    assert _found([[_page("a")], [_page("b")]])[0] == [0]
    assert _found([[_page("a", pages=9)]] * 5, max_pages=2)[0] == [0, 1]
    assert _found([[(200, "[]")], [_page("b", pages=2)]])[0] == [1]


def test_searches_run_apart_and_land_one_row_per_page(spark):
    searches = spark.createDataFrame([(1, k, 1 + k) for k in range(4)], "fetch_id long, keyword_pos int, size int")

    def connect(search):
        body = json.dumps({"items": [{"id": "x"}], "pages": search["size"]})
        return lambda page: Answer(200, body, dt.datetime(2026, 5, 1))

    rows = read_vacancy_search(searches, connect).collect()
    assert sorted((r["keyword_pos"], r["page"]) for r in rows) == [(k, p) for k in range(4) for p in range(1 + k)]
    assert {r["fetched_at"] for r in rows} == {dt.datetime(2026, 5, 1)}


def test_repeated_lines_are_counted_and_all_written(spark, tmp_path):
    schema = "date_new date, id_check bigint, id_client bigint, count_products decimal(18,3), sum_payment decimal(18,2)"
    line = (dt.date(2015, 7, 1), 1, 1, Decimal(1), Decimal(5))
    rows = spark.range(25_000).selectExpr("DATE'2015-07-01' date_new", "1L id_check", "1L id_client", "1.000BD count_products", "5.00BD sum_payment")
    lines = spark.createDataFrame([(None,) * 5] * 2 + [(dt.date(2015, 8, 1), *line[1:])], schema).unionByName(rows)
    copies = typed_receipt_lines(lines).groupBy("load_month", "copies").count().collect()
    assert {tuple(r) for r in copies} == {(None, 2, 2), (dt.date(2015, 7, 1), 25_000, 25_000), (dt.date(2015, 8, 1), 1, 1)}
    path, report = write_receipt_lines(lines, str(tmp_path))
    assert report == {"rows": 25_003, "repeated_rows": 25_002, "surplus_copies": 25_000}
    for month in ("2015-07-01", "2015-08-01", "__HIVE_DEFAULT_PARTITION__"):
        assert len(list((tmp_path / path.rsplit("/", 1)[1] / f"load_month={month}").glob("*.parquet"))) == 1
