"""Workforce headcount and turnover measures over the HR export.

Measures follow the dashboard's definitions:

* headcount: distinct employee ids, a missing id counting as one value (a struct
  around the id keeps NULL countable);
* leavers: the same count over rows with a termination date;
* turnover rate: leavers / headcount, 0 for an empty denominator or nobody leaving;
* averages are over rows, so a repeated employee weighs twice.

All breakdowns share :func:`turnover_by`, one aggregate per group. The row-level
attribute derivations (age groups, income bands) are plain ``CASE`` expressions, so
every job is a single scan and one shuffle of partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import edge_bands, ratio_or_zero, share
from ledgerline.functions.filters import under_every_filter

# Age groups of the dashboard: (exclusive upper bound, label).
AGE_GROUPS = [(26, "<=25"), (36, "26-35"), (46, "36-45"), (56, "46-55"), (None, "56+")]
# Monthly income bands in tenge, half-open: (exclusive upper bound, label).
INCOME_BANDS = [(200000, "<200k"), (400000, "200k-400k"), (600000, "400k-600k"), (None, "600k+")]


def headcount(emp_id: str = "emp_id") -> Column:
    """Distinct employee ids; a NULL id is one more value."""
    return F.count_distinct(F.struct(F.col(emp_id)))


def leavers(emp_id: str = "emp_id", left: str = "termination_date") -> Column:
    """Distinct employee ids among rows with a termination date."""
    return F.count_distinct(F.when(F.col(left).isNotNull(), F.struct(F.col(emp_id))))


def turnover_rate(n: str = "leavers", d: str = "headcount") -> Column:
    """Leavers over headcount; 0 when headcount is 0 or nobody left."""
    return F.coalesce(ratio_or_zero(n, d), F.lit(0.0))


def age_group(age: str = "age") -> Column:
    return edge_bands(age, AGE_GROUPS, "NA")


def income_band(income: str = "monthly_income") -> Column:
    return edge_bands(income, INCOME_BANDS, "NA")


def turnover_by(staff: DataFrame, *by: str | Column) -> DataFrame:
    """Headcount, leavers and turnover rate per group of ``by`` (NULL is a group)."""
    return (
        staff.groupBy(*by)
        .agg(headcount().alias("headcount"), leavers().alias("leavers"))
        .withColumn("turnover_rate", turnover_rate())
    )


def workforce_kpis(staff: DataFrame) -> DataFrame:
    """Headcount, leavers, turnover rate and mean age, income and tenure in one row."""
    return staff.agg(
        headcount().alias("headcount"),
        leavers().alias("leavers"),
        F.avg("age").cast("double").alias("avg_age"),
        F.avg("monthly_income").cast("double").alias("avg_income"),
        F.avg("years_at_company").cast("double").alias("avg_tenure"),
    ).select("headcount", "leavers", turnover_rate().alias("turnover_rate"), "avg_age", "avg_income", "avg_tenure")


def turnover_by_age(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, age_group().alias("age_group"))


def turnover_by_education(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "education")


def turnover_by_income(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, income_band().alias("income_band"))


def turnover_by_tenure(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "years_at_company")


def turnover_by_gender(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "gender")


def top_turnover_roles(staff: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` job roles with the highest rate; ties by leavers, then role name.

    Only the small per-role aggregate is sorted (a top-k of one row per role).
    """
    ranked = turnover_by(staff.where(F.col("job_role").isNotNull()), "job_role")
    order = [F.desc("turnover_rate"), F.desc("leavers"), F.asc("job_role")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_role",
        "headcount",
        "leavers",
        "turnover_rate",
    )


def satisfaction_profile(staff: DataFrame) -> DataFrame:
    """Per satisfaction level: headcount, leavers, rate and share of total headcount."""
    total = staff.agg(headcount().alias("total"))
    return (
        turnover_by(staff, "satisfaction")
        .crossJoin(F.broadcast(total))
        .select(
            "satisfaction",
            "headcount",
            "leavers",
            "turnover_rate",
            F.when(F.col("total") != 0, F.col("headcount") / F.col("total")).alias("headcount_share"),
        )
    )


#: Months that one 64-bit mask holds.
MASK_BITS = 62


def turnover_by_month(staff: DataFrame, first_month: str = "2023-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Monthly turnover: leavers over people employed at any time in the month.

    Each row marks its months in bit masks, which are merged per employee: one row for each
    employee crosses the shuffle, however many months the window has, and people are then
    counted bit by bit. Months without anyone employed appear with zeros.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    year, month = (int(part) for part in first_month.split("-")[:2])
    last_year, last = (int(part) for part in last_month.split("-")[:2])
    n = (last_year - year) * 12 + last - month + 1
    nth = lambda day: (F.year(day) - year) * 12 + F.month(day) - month
    left = F.col("termination_date")

    def mask(first: Column, last: Column, word: int) -> Column:
        start, end = F.greatest(first, F.lit(word)) - word, F.least(last, F.lit(word + MASK_BITS - 1)) - word
        ones = F.call_function("shiftleft", F.lit(1).cast("long"), end - start + 1) - 1
        return F.when(first.isNotNull() & (start <= end), F.call_function("shiftleft", ones, start)).otherwise(F.lit(0).cast("long"))

    end = F.least(F.coalesce(nth(left), F.lit(n - 1)), F.lit(n - 1))
    gone = F.when(left.between(lo, F.last_day(hi)), nth(left))
    words = range(0, n, MASK_BITS)
    people = (
        staff.where(F.col("hire_date").isNotNull())
        .groupBy("emp_id")
        .agg(
            *[F.bit_or(mask(nth("hire_date"), end, w)).alias(f"employed_{w}") for w in words],
            *[F.bit_or(mask(gone, gone, w)).alias(f"leavers_{w}") for w in words],
        )
    )
    marked = lambda name, i: F.getbit(f"{name}_{i - i % MASK_BITS}", F.lit(i % MASK_BITS)).cast("long")
    counted = lambda name: [F.coalesce(F.sum(marked(name, i)), F.lit(0)) for i in range(n)]
    months = people.agg(
        F.array(*[F.struct(e.alias("employed"), g.alias("leavers")) for e, g in zip(counted("employed"), counted("leavers"))]).alias("m")
    )
    return (
        months.select(F.posexplode("m").alias("i", "m"))
        .select(F.add_months(lo, F.col("i")).alias("month"), "m.employed", "m.leavers")
        .withColumn("turnover_rate", turnover_rate("leavers", "employed"))
    )


def risk_dimensions() -> list[tuple[str, Column]]:
    """Attributes that define one-attribute risk segments: (dimension name, value)."""
    return [
        ("job_role", F.col("job_role")),
        ("education", F.col("education")),
        ("gender", F.col("gender")),
        ("satisfaction", F.col("satisfaction").cast("string")),
        ("age_group", age_group()),
    ]


def turnover_risk_groups(staff: DataFrame, min_size: int = 30) -> DataFrame:
    """Segments of one attribute at a time whose rate exceeds the company's.

    Each row is fanned out once per attribute as (dimension, value) and all segments
    are counted in one aggregate; the company rate is a one-row aggregate joined by
    broadcast. Segments need at least ``min_size`` people.
    """
    dims = risk_dimensions()
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.alias("value")) for name, expr in dims])
    fanned = staff.select("emp_id", "termination_date", F.inline(pairs))
    segments = turnover_by(fanned, "dimension", "value")
    company = staff.agg(headcount().alias("h"), leavers().alias("l")).select(
        turnover_rate("l", "h").alias("company_rate")
    )
    return (
        segments.crossJoin(F.broadcast(company))
        .where((F.col("headcount") >= min_size) & (F.col("turnover_rate") > F.col("company_rate")))
        .select(
            "dimension",
            "value",
            "headcount",
            "leavers",
            "turnover_rate",
            (F.col("turnover_rate") / F.col("company_rate")).alias("ratio"),
        )
    )


MEASURE_FILTERS = ("job_role", "age_group", "years_at_company", "education")
MEASURE_YEARS = (2023, 2024, 2025)


def workforce_measure_cube(staff: DataFrame, years: Sequence[int] = MEASURE_YEARS) -> DataFrame:
    """Headcount, leavers, turnover rate and means under every choice of filters.

    A row counts in each year in which it was employed, and once where no year is chosen;
    with a year, only those who left in it are leavers. Rows are folded to one per person
    and choice, which makes distinct people a plain count.
    """
    left = F.col("termination_date")
    employed = F.filter(
        F.array(*[F.lit(y) for y in years]), lambda y: (F.year("hire_date") <= y) & (left.isNull() | (F.year(left) >= y))
    )
    dated = staff.withColumns(
        {
            "age_group": age_group(),
            "tenure": F.col("years_at_company"),
            "year": F.explode(F.concat(F.array(F.lit(None).cast("int")), F.coalesce(employed, F.array().cast("array<int>")))),
        }
    )
    has_left = left.isNotNull() & (F.col("year").isNull() | (F.year(left) == F.col("year")))
    averaged = {"avg_age": "age", "avg_income": "monthly_income", "avg_tenure": "tenure"}
    rows = dated.select(*MEASURE_FILTERS, "year", "emp_id", "tenure", "age", "monthly_income", has_left.cast("int").alias("has_left"))
    keys = ["filters", *MEASURE_FILTERS, "year"]
    people = (
        under_every_filter(rows, MEASURE_FILTERS)
        .groupBy(*keys, "emp_id")
        .agg(
            F.max("has_left").alias("has_left"),
            *[F.sum(c).alias(f"{name}_sum") for name, c in averaged.items()],
            *[F.count(c).alias(f"{name}_n") for name, c in averaged.items()],
        )
    )
    measures = people.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("has_left").alias("leavers"),
        *[share(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in averaged],
    )
    with_year = F.when(F.col("year").isNull(), F.col("filters")).otherwise(
        F.concat_ws(",", F.when(F.col("filters") != "", F.col("filters")), F.lit("year"))
    )
    return measures.select(
        with_year.alias("filters"), *keys[1:], "headcount", "leavers", turnover_rate().alias("turnover_rate"), *averaged
    )


def staff_survival(staff: DataFrame, start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Per year of service: how many days people were employed in it, how many left, and who stays.

    Only days between ``start`` and ``end`` count, so people hired earlier join in the service
    year they have reached. ``leave_rate`` is leavers per year of employment, ``survival`` the
    share of new hires expected to stay beyond the year. An employment gives one row for each
    service year that it meets in the period.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    hired, left = F.col("hire_date"), F.col("termination_date")
    spells = (
        staff.where(F.col("emp_id").isNotNull() & hired.isNotNull() & (left.isNull() | (left >= hired)))
        .select("emp_id", "hire_date", "termination_date")
        .distinct()
        .select(
            F.datediff(F.greatest(hired, first), hired).alias("a"),
            F.datediff(F.least(F.coalesce(left, last), last), hired).alias("b"),
            F.coalesce(left <= last, F.lit(False)).alias("left"),
        )
        .where("a <= b")
    )
    year = F.col("service_year")
    years = spells.select("*", F.explode(F.sequence(F.floor(F.col("a") / 365), F.floor(F.col("b") / 365))).alias("service_year"))
    rates = years.groupBy((year + 1).cast("int").alias("service_year")).agg(
        F.sum(F.least("b", year * 365 + 364) - F.greatest("a", year * 365) + 1).alias("exposure_days"),
        F.count_if(F.col("left") & (F.floor(F.col("b") / 365) == year)).alias("leavers"),
    )
    rated = rates.withColumn("leave_rate", F.col("leavers") / (F.col("exposure_days") / 365))
    # One row per service year: a lifetime of work at most.
    return rated.withColumn("survival", F.exp(-F.sum("leave_rate").over(Window.orderBy("service_year"))))
