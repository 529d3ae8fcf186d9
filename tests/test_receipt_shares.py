"""The gender and quarter reports, added up line by line in plain Python."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from support import tables_dir

from ledgerline.plans import retail
from ledgerline.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def receipts(spark, request):
    """The folder, the lines of the reporting year, and what is known of each card."""
    folder = tables_dir(request.param)
    lines = [r for r in read_table(spark, folder, "receipt_lines").collect() if r["date_new"] and date(2015, 6, 1) <= r["date_new"] < date(2016, 6, 1)]
    return folder, lines, {r["id_client"]: r for r in read_table(spark, folder, "shoppers").collect()}


def rounded(part, whole, times=100):
    return float((Decimal(times) * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def added(amounts):
    known = [a for a in amounts if a is not None]
    return sum(known) if known else None


def test_gender_share_report(spark, receipts):
    folder, lines, cards = receipts
    checks, amounts = defaultdict(set), defaultdict(list)
    for r in lines:
        card = cards.get(r["id_client"])
        key = r["date_new"].strftime("%Y-%m-01"), card and ((card["gender"] or "").strip(" ") or "NA")
        amounts[key].append(r["sum_payment"])
        checks[key] |= {r["id_check"]} - {None}
    got = {(r["month_start"], r["gender"]): tuple(r)[2:] for r in retail.gender_share_report(spark, folder).collect()}
    assert set(got) == set(amounts)
    for (month, gender), row in got.items():
        in_month = [k for k in amounts if k[0] == month]
        ops, paid = len(checks[month, gender]), added(amounts[month, gender])
        all_ops, all_paid = sum(len(checks[k]) for k in in_month), added(added(amounts[k]) for k in in_month)
        assert row == (ops, paid, rounded(ops, all_ops), None if paid is None else rounded(paid, all_paid))


def test_quarterly_age_report(spark, receipts):
    folder, lines, _ = receipts
    checks = defaultdict(list)
    for r in lines:
        checks[r["id_client"], r["id_check"]].append(r)
    quarters = defaultdict(list)
    for held in checks.values():
        day = min(r["date_new"] for r in held)
        quarters[f"{day.year}-Q{(day.month + 2) // 3}"].append(added(r["sum_payment"] for r in held))
    got = defaultdict(list)
    for r in retail.quarterly_age_report(spark, folder).collect():
        got[r["yq"]].append(r)
    assert set(got) == set(quarters)
    for quarter, amounts in quarters.items():
        rows, paid = got[quarter], added(amounts)
        assert (sum(r["ops"] for r in rows), added(r["revenue"] for r in rows)) == (len(amounts), paid)
        for r in rows:
            assert r["ops_share_pct_quarter"] == rounded(r["ops"], len(amounts))
            assert r["revenue_share_pct_quarter"] == (None if r["revenue"] is None else rounded(r["revenue"], paid))
