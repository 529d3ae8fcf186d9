"""Sales against plan: actuals from deals, monthly plans per manager, and breakdowns.

Sales and plans live at different grains, so each side is summed on its own at the
shared grain before the two are paired with a full outer join; a deal is never
multiplied by a plan row. Ratios follow the dashboard's ``DIVIDE(n, d, 0)``: a zero
or missing plan gives 0, a missing numerator over a real plan stays NULL.

Large accounts (one manager or partner holding a big share of deals) are folded by
the partial aggregation before the first shuffle; the joins to ``partners`` and
``locations`` happen after aggregation, on one row per partner or location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import blank_to_null, in_period, ratio_or_zero, share
from ledgerline.functions.ordered import null_safe_join
from ledgerline.operators.dimensions import member_key

PLAN_YEAR = 2025


def _money(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(28,2)")


def monthly_sales(deals: DataFrame) -> DataFrame:
    """Sales per (manager, month); NULL manager is a group, NULL amounts skipped."""
    return deals.groupBy("manager_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("amount").alias("sales")
    )


def monthly_plans(plans: DataFrame) -> DataFrame:
    """Plan per (manager, month); revised rows add up."""
    return plans.groupBy("manager_id", F.col("plan_month").alias("month")).agg(F.sum("plan_amount").alias("plan"))


def sales_and_plan(deals: DataFrame, plans: DataFrame) -> DataFrame:
    """Sales and plan side by side per (manager, month), either side may be missing."""
    joined = null_safe_join(monthly_sales(deals), monthly_plans(plans), ["manager_id", "month"], "full")
    return joined.select("manager_id", "month", _money("sales").alias("sales"), _money("plan").alias("plan"))


def attainment(sales: str | Column, plan: str | Column) -> Column:
    """Sales over plan; 0 when the plan is 0 or missing."""
    return ratio_or_zero(sales, plan)


def plan_attainment(deals: DataFrame, plans: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Per manager for one year: summed sales, summed plan and their ratio.

    The ratio is of the year's sums, never a mean of monthly ratios.
    """
    d = deals.where(in_period("sale_date", f"{year}-01-01", f"{year + 1}-01-01") & F.col("manager_id").isNotNull())
    p = plans.where(in_period("plan_month", f"{year}-01-01", f"{year + 1}-01-01") & F.col("manager_id").isNotNull())
    s = d.groupBy("manager_id").agg(F.sum("amount").alias("sales"))
    q = p.groupBy("manager_id").agg(F.sum("plan_amount").alias("plan"))
    return s.join(q, "manager_id", "full").select(
        "manager_id",
        _money("sales").alias("sales"),
        _money("plan").alias("plan"),
        attainment("sales", "plan").alias("kpi"),
    )


def plan_variance(deals: DataFrame, plans: DataFrame) -> DataFrame:
    """Per (manager, month): sales minus plan (missing side 0) and its fraction of plan."""
    sp = sales_and_plan(deals, plans)
    variance = F.coalesce("sales", F.lit(0)) - F.coalesce("plan", F.lit(0))
    return sp.select(
        "manager_id",
        "month",
        _money(variance).alias("variance"),
        F.coalesce(ratio_or_zero(variance, "plan"), F.lit(0.0)).alias("variance_pct"),
    )


def manager_ranking(deals: DataFrame, plans: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Managers ranked by attainment: ties share a rank, NULL attainment ranks last.

    The ranking window sorts one row per manager, a small aggregate.
    """
    att = plan_attainment(deals, plans, year)
    return att.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("kpi"))).cast("int"))


def leaders_and_laggards(deals: DataFrame, plans: DataFrame, k: int = 3, year: int = PLAN_YEAR) -> DataFrame:
    """The ``k`` best and ``k`` worst managers by attainment; ties by manager id."""
    att = plan_attainment(deals, plans, year).where(F.col("kpi").isNotNull())
    top = att.orderBy(F.desc("kpi"), F.asc("manager_id")).limit(k)
    bottom = att.orderBy(F.asc("kpi"), F.asc("manager_id")).limit(k)
    return top.select(
        F.lit("top").alias("side"),
        F.row_number().over(Window.orderBy(F.desc("kpi"), F.asc("manager_id"))).cast("int").alias("position"),
        "manager_id",
        "kpi",
    ).unionByName(
        bottom.select(
            F.lit("bottom").alias("side"),
            F.row_number().over(Window.orderBy(F.asc("kpi"), F.asc("manager_id"))).cast("int").alias("position"),
            "manager_id",
            "kpi",
        )
    )


def month_range(df: DataFrame, lo: str | Column, hi: str | Column, name: str = "month") -> DataFrame:
    """Every month start from ``lo`` to ``hi`` of a one-row frame, one row each."""
    return df.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias(name))


def monthly_sales_vs_plan(deals: DataFrame, plans: DataFrame) -> DataFrame:
    """Company sales, plan, attainment and variance for every month of the combined range."""
    s = deals.groupBy(F.trunc("sale_date", "month").alias("month")).agg(F.sum("amount").alias("sales"))
    p = plans.groupBy(F.col("plan_month").alias("month")).agg(F.sum("plan_amount").alias("plan"))
    bounds = (
        s.select("month")
        .unionByName(p.select(F.trunc("month", "month").alias("month")))
        .agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    )
    months = month_range(bounds.where(F.col("lo").isNotNull()), F.col("lo"), F.col("hi"))
    joined = months.join(s, "month", "left").join(p, "month", "left")
    sales = _money(F.coalesce("sales", F.lit(0)))
    plan = _money(F.coalesce("plan", F.lit(0)))
    return joined.select(
        "month",
        sales.alias("sales"),
        plan.alias("plan"),
        attainment(sales, plan).alias("kpi"),
        _money(sales - plan).alias("variance"),
    )


def sales_seasonality(deals: DataFrame) -> DataFrame:
    """Per calendar month: mean monthly total over the years it occurs, and its index
    against the mean of all monthly totals."""
    totals = deals.groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("month_of_year")).agg(
        F.sum("amount").alias("total")
    )
    overall = totals.agg(F.avg(F.col("total").cast("double")).alias("overall"))
    per_month = totals.groupBy("month_of_year").agg(F.avg(F.col("total").cast("double")).alias("avg_total"))
    return per_month.crossJoin(F.broadcast(overall)).select(
        F.col("month_of_year").cast("int").alias("month_of_year"),
        "avg_total",
        F.when(F.col("overall") != 0, F.col("avg_total") / F.col("overall")).alias("season_index"),
    )


def _share_of_total(value: str) -> Column:
    """``value`` over the joined ``_total``; NULL when the total is 0 or NULL."""
    return F.when(F.col("_total") != 0, F.col(value).cast("double") / F.col("_total").cast("double"))


def _with_total(grouped: DataFrame, deals: DataFrame) -> DataFrame:
    total = deals.agg(F.sum("amount").alias("_total"))
    return grouped.crossJoin(F.broadcast(total))


def sales_by_city(deals: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales and share of all sales per city of the deal's location.

    Deals are summed per location first; the locations list is joined to those few
    rows, and unknown locations fall into the NULL city.
    """
    per_loc = deals.groupBy("location_id").agg(F.sum("amount").alias("sales"))
    by_city = (
        per_loc.join(locations.select("location_id", "city"), "location_id", "left")
        .groupBy("city")
        .agg(F.sum("sales").alias("sales"))
    )
    return _with_total(by_city, deals).select(
        "city", _money("sales").alias("sales"), _share_of_total("sales").alias("share")
    )


def key_regions(deals: DataFrame, locations: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """The largest regions by sales that together first reach ``cutoff`` of all sales.

    Regions are few (one row each after aggregation), so the running share is an
    unpartitioned window over that small table.
    """
    per_loc = deals.groupBy("location_id").agg(F.sum("amount").alias("sales"))
    regions = (
        per_loc.join(locations.select("location_id", "region"), "location_id", "left")
        .groupBy("region")
        .agg(F.sum("sales").alias("sales"))
    )
    total = deals.agg(F.sum("amount").alias("_total"))
    order = Window.orderBy(F.desc("sales"), F.asc_nulls_last("region"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = regions.crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "region",
        _money("sales").alias("sales"),
        _share_of_total("sales").alias("share"),
        F.when(F.col("_total") != 0, F.sum("sales").over(running).cast("double") / F.col("_total").cast("double")).alias(
            "cum_share"
        ),
    )
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    reached_before = F.coalesce(F.max(F.col("cum_share") >= cutoff).over(before), F.lit(False))
    return (
        ranked.withColumn("_reached", reached_before)
        .where(~F.col("_reached"))
        .select("rank", "region", "sales", "share", "cum_share")
    )


def sales_by_partner(deals: DataFrame, partners: DataFrame) -> DataFrame:
    """Sales and share per partner id found in deals, with the partner's name."""
    per_partner = deals.groupBy("partner_id").agg(F.sum("amount").alias("sales"))
    named = per_partner.join(partners.select("partner_id", "name"), "partner_id", "left")
    return _with_total(named, deals).select(
        "partner_id", "name", _money("sales").alias("sales"), _share_of_total("sales").alias("share")
    )


def sales_by_business_line(deals: DataFrame, partners: DataFrame) -> DataFrame:
    """Sales, distinct partners and share per trimmed business line of the partner."""
    per_partner = deals.groupBy("partner_id").agg(F.sum("amount").alias("sales"))
    lines = partners.select("partner_id", F.nullif(F.trim("business_line"), F.lit("")).alias("business_line"))
    grouped = (
        per_partner.join(lines, "partner_id", "left")
        .groupBy("business_line")
        .agg(F.count("partner_id").alias("partners"), F.sum("sales").alias("sales"))
    )
    return _with_total(grouped, deals).select(
        "business_line",
        "partners",
        _money("sales").alias("sales"),
        _share_of_total("sales").alias("share"),
    )


def clean_extract(df: DataFrame, text_columns: list[str]) -> DataFrame:
    """Trim white space around text columns and turn empty text into NULL."""
    return df.select(*[blank_to_null(c).alias(c) if c in text_columns else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- star


def sales_fact(deals: DataFrame, plans: DataFrame) -> DataFrame:
    """Deals and plans as one fact, a row for each of theirs, keyed to its dimensions.

    A column that one of the sources lacks is NULL in its rows.
    """
    rows = deals.withColumnsRenamed({"sale_date": "day", "amount": "sales"}).withColumn("source", F.lit("deal")).unionByName(
        plans.withColumnsRenamed({"plan_month": "day", "plan_amount": "plan"}).withColumn("source", F.lit("plan")),
        allowMissingColumns=True,
    )
    members = ["manager", "location", "partner"]
    keyed = [c for m in members for c in (F.col(f"{m}_id"), member_key(f"{m}_id").alias(f"{m}_key"))]
    return rows.select("source", "deal_id", "day", *keyed, "sales", "plan")


# ---------------------------------------------------------------- forecast


def sales_forecast(deals: DataFrame, plans: DataFrame, first_month: str = "2025-10-01", months: int = 3) -> DataFrame:
    """Expected sales per manager and month from ``first_month`` on, and the attainment to expect.

    A manager's sales of the last twelve months are spread over the year as the whole
    company's were: each month gets the share that the same calendar month had. A calendar
    month without company sales counts as a twelfth. Only deals before ``first_month`` are
    looked at; a manager without sales in the last twelve months is expected to sell nothing.
    """
    start = F.lit(first_month).cast("date")
    year_ago = F.add_months(start, -12)
    known = deals.where((F.col("sale_date") < start) & F.col("manager_id").isNotNull())
    recent = F.when(F.col("sale_date") >= year_ago, F.col("amount"))
    levels = known.groupBy("manager_id").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("year_sales"))

    last_year = deals.where((F.col("sale_date") >= year_ago) & (F.col("sale_date") < start))
    by_month = last_year.groupBy(F.add_months(F.trunc("sale_date", "month"), 12).alias("month")).agg(F.sum("amount").alias("sold"))
    total = by_month.agg(F.sum("sold").alias("total"))
    ahead = deals.sparkSession.range(months).select(F.add_months(start, F.col("id").cast("int")).alias("month"))
    season = ahead.join(by_month, "month", "left").crossJoin(total).select("month", F.coalesce(share("sold", "total"), F.lit(1 / 12)).alias("season"))

    expected = levels.crossJoin(F.broadcast(season)).select(
        "manager_id", "month", (F.col("year_sales").cast("double") * F.col("season")).alias("forecast")
    )
    wanted = plans.where((F.col("plan_month") >= start) & (F.col("plan_month") < F.add_months(start, months)))
    return expected.join(monthly_plans(wanted), ["manager_id", "month"], "left").select(
        "manager_id", "month", "forecast", _money("plan").alias("plan"), attainment("forecast", "plan").alias("expected_kpi")
    )


def sales_growth_drivers(deals: DataFrame, partners: DataFrame, locations: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """What each manager, partner, business line and region added to the growth over the year before.

    ``number_effect`` is the growth from the number of deals at last year's mean size; the rest
    of ``growth`` comes from their size. Deals are summed per manager, partner and location
    first, so the four dimensions multiply few rows.
    """
    sums = {}
    for y in (year - 1, year):
        of_year = F.year("sale_date") == y
        sums[f"deals_{y}"] = F.count_if(of_year)
        sums[f"sales_{y}"] = F.coalesce(F.sum(F.when(of_year, F.col("amount"))), F.lit(0))
    known = deals.where(F.col("amount").isNotNull() & F.col("sale_date").between(f"{year - 1}-01-01", f"{year}-12-31"))
    folded = known.groupBy("manager_id", "partner_id", "location_id").agg(*[e.alias(n) for n, e in sums.items()])
    lines = partners.select("partner_id", F.nullif(F.trim("business_line"), F.lit("")).alias("business_line"))
    placed = folded.join(lines, "partner_id", "left").join(locations.select("location_id", "region"), "location_id", "left")
    members = {"manager": F.col("manager_id").cast("string"), "partner": F.col("partner_id").cast("string")}
    members |= {"business_line": F.col("business_line"), "region": F.col("region")}
    copies = placed.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), m.alias("member")) for d, m in members.items()])).alias("of"), *sums)
    totals = copies.groupBy("of.dimension", "of.member").agg(*[F.sum(n).alias(n) for n in sums])
    company = totals.agg(F.sum(F.when(F.col("dimension") == "manager", F.col(f"sales_{year - 1}"))).alias("_before"))
    before, number = F.col(f"sales_{year - 1}"), F.col(f"deals_{year - 1}")
    growth = F.col(f"sales_{year}") - before
    from_number = (F.col(f"deals_{year}") - number) * before.cast("double") / F.nullif(number, F.lit(0))
    return totals.crossJoin(F.broadcast(company)).select(
        "dimension",
        "member",
        f"deals_{year - 1}",
        f"deals_{year}",
        _money(before).alias(f"sales_{year - 1}"),
        _money(f"sales_{year}").alias(f"sales_{year}"),
        _money(growth).alias("growth"),
        F.coalesce(growth.cast("double") / F.nullif(F.col("_before"), F.lit(0)).cast("double"), F.lit(0.0)).alias("contribution"),
        F.coalesce(from_number, growth.cast("double")).alias("number_effect"),
    )
