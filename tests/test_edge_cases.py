"""Hand-worked cases for the definitions that are easy to get subtly wrong."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.expressions import rounded_ratio
from ledgerline.functions.ordered import busy_keys, exact_median, running_sums, spread_join
from ledgerline.operators import market, retail, sales, workforce


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.RECEIPT_LINES)


def test_rounding_is_half_away_from_zero_from_exact_values(spark):
    df = spark.createDataFrame([(Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("1.0"), 3)], "n decimal(18,3), d int")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.13, -0.13, 0.33]


def test_three_meanings_of_operations(spark):
    # One card, a check spanning the month end, and a check id shared by two cards.
    rows = [
        (dt.date(2015, 6, 30), 1, 10, Decimal("1"), Decimal("10.00")),
        (dt.date(2015, 7, 1), 1, 10, Decimal("1"), Decimal("5.00")),
        (dt.date(2015, 7, 2), 2, 10, Decimal("1"), Decimal("7.00")),
        (dt.date(2015, 7, 2), 2, 11, Decimal("1"), Decimal("3.00")),
        (dt.date(2015, 7, 3), None, 11, Decimal("1"), Decimal("1.00")),
    ]
    lines = _lines(spark, rows)
    shoppers = spark.createDataFrame([(10, None, " F ", 25, None, None, None, None)], schemas.SHOPPERS)
    monthly = {r["month"]: r for r in retail.monthly_report(lines, "2015-06-01", "2015-08-01").collect()}
    # July: checks 1 and 2 (shared by two cards) count once each.
    assert monthly["2015-07-01"]["ops_in_month"] == 2
    # Operation shares may exceed 100 in total: check 1 counts in June and July.
    assert monthly["2015-06-01"]["ops_share_of_year_pct"] + monthly["2015-07-01"]["ops_share_of_year_pct"] > 100
    quarterly = retail.quarterly_age_report(lines, shoppers, "2015-06-01", "2015-08-01").collect()
    # (card, check) groups: (10,1), (10,2), (11,2), (11,NULL).
    assert sum(r["ops"] for r in quarterly) == 4
    gender = retail.gender_share_report(lines, shoppers, "2015-06-01", "2015-08-01").collect()
    # Card 11 is unknown: its lines form a NULL gender group, apart from 'NA'.
    assert {r["gender"] for r in gender} == {"F", None}


def test_ratio_or_zero_semantics(spark):
    deals = spark.createDataFrame(
        [(1, dt.date(2025, 1, 5), 1, 1, 1, None), (2, dt.date(2025, 1, 5), 2, 1, 1, Decimal("50.00"))], schemas.DEALS
    )
    plans = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), Decimal("100.00")), (2, dt.date(2025, 1, 1), Decimal("0.00"))], schemas.SALES_PLANS
    )
    got = {r["manager_id"]: r["kpi"] for r in sales.plan_attainment(deals, plans).collect()}
    # Missing sales over a real plan stay NULL; a zero plan gives 0.
    assert got == {1: None, 2: 0.0}


def test_headcount_counts_a_missing_id_once(spark):
    staff = spark.createDataFrame(
        [(None, 30, None, 1, None, "a", "b", 1, "M", None), (None, 31, None, 1, dt.date(2024, 1, 1), "a", "b", 1, "M", None),
         (7, 40, None, 1, None, "a", "b", 1, "M", None)],
        schemas.STAFF,
    )
    row = workforce.workforce_kpis(staff).first()
    assert (row["headcount"], row["leavers"], row["turnover_rate"]) == (2, 1, 0.5)


def test_skill_aliases_match_whole_tokens_only(spark):
    # Invented requirement texts for the test.
    vac = spark.createDataFrame(
        [("1", "PostgreSQL, python3"), ("2", "Знание MS SQL и 1с"), ("3", "<b>Postgres</b>/Python"), ("4", None)],
        "id string, requirement string",
    )
    aliases = spark.createDataFrame(
        [("PostgreSQL", "postgres"), ("Python", "python"), ("SQL", "sql"), ("MS SQL", "ms sql"), ("1C", "1c"), ("1C", "1с"), ("SQL", " SQL")],
        "skill string, alias string",
    )
    got = sorted(tuple(r) for r in market.extract_skills(vac, aliases).collect())
    assert got == [("2", "1C"), ("2", "MS SQL"), ("2", "SQL"), ("3", "PostgreSQL"), ("3", "Python")]


def test_skill_aliases_with_several_words_and_punctuation(spark):
    # Invented requirement texts for the test.
    vac = spark.createDataFrame([("1", "C++/Power  BI"), ("2", "asp.NET, c#5"), ("3", "(.net) Power BI, C#"), ("4", "a ++ b")], "id string, requirement string")
    aliases = spark.createDataFrame([("C++", "c++"), ("Power BI", "Power BI"), (".NET", ".net"), ("C#", "c#"), ("Plus", "++"), ("None", " ")], "skill string, alias string")
    got = sorted(tuple(r) for r in market.extract_skills(vac, aliases).collect())
    assert got == [("1", "C++"), ("3", ".NET"), ("3", "C#"), ("3", "Power BI"), ("4", "Plus")]


def test_exact_median_even_count_and_hot_group(spark):
    rows = [("a", float(v)) for v in range(1, 1001)] + [("b", 1.0), ("b", 4.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "city string, salary double")
    got = {r["city"]: r["m"] for r in exact_median(df, ["city"], "salary", "m").collect()}
    assert got == {"a": 500.5, "b": 2.5}


def _page(items):
    import json

    return json.dumps({"items": items, "pages": 1, "page": 0})


def _item(i, name, published):
    return {"id": i, "name": name, "area": {"name": "X"}, "published_at": published}


def test_clean_extract_trims_and_nulls(spark):
    df = spark.createDataFrame([(1, "  A  b ", "\t"), (2, "", None)], "partner_id bigint, name string, business_line string")
    got = [tuple(r) for r in sales.clean_extract(df, ["name", "business_line"]).orderBy("partner_id").collect()]
    assert got == [(1, "A  b", None), (2, None, None)]


def test_running_sums_match_a_plain_window(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = running_sums(df, ["k"], ["o"], {"s": F.col("v")}, num_partitions=7)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_busy_cards_are_split_without_changing_the_reports(spark):
    rows = [(dt.date(2015, 6, 1 + i % 28), i // 2, 100 if i % 3 else i % 7, Decimal("1"), Decimal(i)) for i in range(300)]
    rows += [(dt.date(2015, 6, 3), i, None, Decimal("1"), Decimal("2.00")) for i in range(20)]
    lines = _lines(spark, rows)
    shoppers = spark.createDataFrame([(i, None, "F" if i % 2 else "M", i * 9, None, None, None, None) for i in [*range(7), 100]], schemas.SHOPPERS)
    for report in (retail.gender_share_report, retail.age_band_report, retail.quarterly_age_report):
        whole, split = (report(lines, shoppers, card_lines=n).collect() for n in (1000, 15))
        assert whole == split and whole
    checks = lines.groupBy("id_client", "id_check").count()
    busy = busy_keys(lines, "id_client", 15)
    assert {r["id_client"]: r["_pieces"] for r in busy.collect()} == {100: 14}
    joined = spread_join(checks, shoppers.select("id_client", "gender"), "id_client", "id_check", busy)
    assert joined.count() == checks.count()
    assert joined.where("id_client = 100 AND gender IS NULL").count() == 0


def test_median_over_signs_repeats_and_close_values(spark):
    values = {"even": [-5.0, -1.5, 0.0, 2.0], "close": [1e6 + i / 100 for i in range(501)], "one": [7.0], "far": [-1e300, 1e-9, 1e300, 1e300], "none": [None, float("nan")]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v").collect()}
    assert got == {k: statistics.median(vs) for k, vs in values.items() if k != "none"}
    assert exact_median(df.where("k = 'even'"), [], "v", times=None, count="n").collect()[0].asDict() == {"median": -0.75, "n": 4}


def test_turnover_over_more_months_than_a_mask_holds(spark):
    day = dt.date
    rows = [(1, day(2018, 3, 5), None), (1, day(2018, 3, 5), day(2024, 2, 1)), (2, day(2010, 1, 1), day(2019, 1, 31)), (3, day(2025, 12, 31), None), (4, None, None)]
    staff = spark.createDataFrame(rows, "emp_id bigint, hire_date date, termination_date date")
    got = {r["month"]: (r["employed"], r["leavers"]) for r in workforce.turnover_by_month(staff, "2018-01-01", "2025-12-01").collect()}
    assert len(got) == 96
    assert got[day(2018, 1, 1)] == (1, 0) and got[day(2019, 1, 1)] == (2, 1) and got[day(2019, 2, 1)] == (1, 0)
    assert got[day(2024, 2, 1)] == (1, 1) and got[day(2025, 12, 1)] == (2, 0)
