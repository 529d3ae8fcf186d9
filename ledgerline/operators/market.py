"""Job-market measures over a vacancy list: salaries in tenge, roles, skills, trends.

The vacancy list (one row per vacancy id) carries salary bounds in several
currencies. Salaries are brought to tenge by :func:`salary_kzt`; the rates, the role
rules and the skill dictionary are inputs, with the dashboard's values as defaults.

Medians are exact and distributed (:func:`ledgerline.functions.ordered.exact_median`):
values are counted per (group, value) and ranked over range partitions, so a city
holding most vacancies never lands in one task. The approximate variant uses a
mergeable quantile sketch instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import first_match, local_timestamp, lookup, normalized_text, share
from ledgerline.functions.filters import under_every_filter
from ledgerline.functions.ordered import exact_median, null_safe_join
from ledgerline.operators.dimensions import keyed_dimension

# Exchange rates to tenge used by the dashboard; any other or missing currency is 1.
RATES_TO_KZT = {"RUR": 6.0, "USD": 500.0, "KZT": 1.0}

# Ordered role rules: the first rule whose text occurs in the normalized title wins.
ROLE_RULES = [
    ("data analyst", "Data analyst"),
    ("аналитик данных", "Data analyst"),
    ("bi", "BI analyst"),
    ("system analyst", "System analyst"),
    ("системный", "System analyst"),
    ("бизнес", "Business analyst"),
    ("продукт", "Product analyst"),
    ("финанс", "Financial analyst"),
]
OTHER_ROLE = "other"

# Dashboard filter values of the experience slicer.
MID_EXPERIENCE = ("От 1 года до 3 лет", "От 3 до 6 лет")


def salary_kzt(rates: Mapping[str, float] = RATES_TO_KZT) -> Column:
    """Salary in tenge: mean of both bounds, else the one present, times the rate.

    Computed in decimals and cast to double at the end; NULL without any bound.
    """
    lo, hi = F.col("salary_from"), F.col("salary_to")
    mid = F.coalesce((lo + hi) / 2, lo, hi)
    return (mid * lookup("currency", rates, 1.0).cast("decimal(10,2)")).cast("double")


def normalize_salary(vacancies: DataFrame, rates: Mapping[str, float] = RATES_TO_KZT) -> DataFrame:
    return vacancies.select("id", "currency", salary_kzt(rates).alias("salary_kzt"))


def role_of(title: str | Column = "title", rules: Sequence[tuple[str, str]] = ROLE_RULES) -> Column:
    """Role of a title by the first matching substring rule of its normalized text."""
    return first_match(normalized_text(title), rules, OTHER_ROLE)


def count_and_share(vacancies: DataFrame, by: str | Column, name: str) -> DataFrame:
    """Rows and share of all rows per group (NULL a group); shares sum to 1."""
    total = vacancies.agg(F.count(F.lit(1)).alias("_total"))
    return (
        vacancies.groupBy(F.col(by).alias(name) if isinstance(by, str) else by.alias(name))
        .agg(F.count(F.lit(1)).alias("vacancies"))
        .crossJoin(F.broadcast(total))
        .select(name, "vacancies", (F.col("vacancies") / F.col("_total")).alias("share"))
    )


def salary_stats(vacancies: DataFrame, by: str | Column, name: str, with_median: bool = True) -> DataFrame:
    """Per group: rows, rows with a salary, mean and exact median salary in tenge."""
    keyed = vacancies.select((F.col(by) if isinstance(by, str) else by).alias(name), salary_kzt().alias("salary"))
    counts = keyed.groupBy(name).agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count("salary").alias("with_salary"),
        F.avg("salary").alias("avg_salary"),
    )
    if not with_median:
        return counts
    medians = exact_median(keyed, [name], "salary", "median_salary")
    return null_safe_join(counts, medians, [name], "left")


def vacancy_kpis(vacancies: DataFrame) -> DataFrame:
    """Vacancies, companies, salary disclosure rate, mean and median salary in one row."""
    keyed = vacancies.select("id", "company", salary_kzt().alias("salary"))
    head = keyed.agg(
        F.count_distinct("id").alias("vacancies"),
        F.count_distinct("company").alias("companies"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("salary").alias("_with"),
        F.avg("salary").alias("avg_salary"),
    )
    median = exact_median(keyed, [], "salary", "median_salary")
    return head.crossJoin(F.broadcast(median)).select(
        "vacancies",
        "companies",
        F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col("_with") / F.col("_rows")).alias("disclosure_rate"),
        "avg_salary",
        "median_salary",
    )


def salary_by_city(vacancies: DataFrame) -> DataFrame:
    return salary_stats(vacancies, "city", "city")


def salary_by_role(vacancies: DataFrame, rules: Sequence[tuple[str, str]] = ROLE_RULES) -> DataFrame:
    return salary_stats(vacancies, role_of("title", rules), "role")


def salary_by_experience(vacancies: DataFrame) -> DataFrame:
    return salary_stats(vacancies, "experience", "experience")


def role_distribution(vacancies: DataFrame, rules: Sequence[tuple[str, str]] = ROLE_RULES) -> DataFrame:
    return count_and_share(vacancies, role_of("title", rules), "role")


def experience_distribution(vacancies: DataFrame) -> DataFrame:
    return count_and_share(vacancies, "experience", "experience")


def vacancy_geography(vacancies: DataFrame) -> DataFrame:
    return count_and_share(vacancies, "city", "city")


def salary_histogram(vacancies: DataFrame, width: int = 100000) -> DataFrame:
    """Vacancies per half-open salary bin ``[bin_start, bin_start + width)``."""
    s = salary_kzt()
    start = (F.floor(s / width) * width).cast("bigint")
    return (
        vacancies.where(s.isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("vacancies"))
        .select("bin_start", (F.col("bin_start") + width).alias("bin_end"), "vacancies")
    )


def publication_day(published_at: str | Column = "published_at") -> Column:
    """Date of the publication text read as local time, any offset ignored."""
    return F.to_date(local_timestamp(published_at))


def vacancy_trend(vacancies: DataFrame) -> DataFrame:
    """Vacancies published per day with zero-filled gaps and the change on the day before.

    Days are few (one row per calendar day), so the gap filling and ``lag`` run over
    a small aggregate.
    """
    per_day = (
        vacancies.select(publication_day().alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("vacancies"))
    )
    days = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = days.join(per_day, "day", "left").select("day", F.coalesce("vacancies", F.lit(0)).alias("vacancies"))
    return filled.withColumn("change", F.col("vacancies") - F.lag("vacancies").over(Window.orderBy("day")))


# ---------------------------------------------------------------- skills


def alias_pattern(alias: str | Column) -> Column:
    """Case-insensitive Unicode regex for an alias bounded by non-letters and non-digits."""
    a = F.trim(F.col(alias) if isinstance(alias, str) else alias)
    quoted = F.concat(F.lit("\\Q"), F.replace(a, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit("(?iu)(?<![\\p{L}\\p{N}])"), quoted, F.lit("(?![\\p{L}\\p{N}])"))


def _words(text: str | Column) -> Column:
    """The runs of letters and digits of a text in lower case, after an empty one."""
    return F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def extract_skills(vacancies: DataFrame, aliases: DataFrame, text_col: str = "requirement") -> DataFrame:
    """Distinct (id, skill) pairs whose alias occurs in the text as a whole token.

    Each text is cut into its words once, and the words are looked up in the dictionary by an
    equi-join, so the work does not grow with the number of aliases. An alias of one plain
    word is settled by that. One with several words or punctuation, such as ``c++``, is filed
    under its first word and then searched for in the texts that hold this word.
    """
    needle = F.lower(F.trim("alias"))
    known = (
        aliases.select("skill", needle.alias("needle"), F.coalesce(F.get(_words(needle), 1), F.lit("")).alias("word"), alias_pattern("alias").alias("pattern"))
        .where(F.col("needle") != "")
        .dropDuplicates(["skill", "needle"])
    )
    said = vacancies.select("id", F.col(text_col).alias("_text"), F.explode(_words(text_col)).alias("word"))
    # CASE keeps the order: the pattern is compiled only where the word alone does not settle it.
    found = said.join(known, "word").where(F.when(F.col("needle") == F.col("word"), F.lit(True)).otherwise(F.regexp_like("_text", F.col("pattern"))))
    return found.select("id", "skill").distinct()


def skill_frequency(vacancies: DataFrame, aliases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` skills mentioned by most vacancies, as a percentage of all rows."""
    pairs = extract_skills(vacancies, aliases)
    total = vacancies.agg(F.count(F.lit(1)).alias("_total"))
    per_skill = pairs.groupBy("skill").agg(F.count_distinct("id").alias("vacancies"))
    order = [F.desc("vacancies"), F.asc("skill")]
    top = per_skill.orderBy(*order).limit(k).crossJoin(F.broadcast(total))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "skill",
        "vacancies",
        (F.col("vacancies") / F.col("_total") * 100).alias("share_pct"),
    )


def salary_by_skill(vacancies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Median salary per skill and its gap to the overall median salary."""
    pay = vacancies.select("id", salary_kzt().alias("salary")).where(F.col("salary").isNotNull())
    pairs = extract_skills(vacancies, aliases).join(pay, "id")
    medians = exact_median(pairs, ["skill"], "salary", "median_salary", count="with_salary")
    overall = exact_median(pay, [], "salary", "overall")
    gap = F.col("median_salary") - F.col("overall")
    return (
        medians.crossJoin(F.broadcast(overall))
        .select(
            "skill",
            "with_salary",
            "median_salary",
            gap.alias("gap"),
            F.when(F.col("overall") != 0, gap / F.col("overall")).alias("gap_pct"),
        )
    )


def approx_median_salary_by_city(vacancies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median salary per city from a mergeable quantile sketch.

    The sketch's rank error is at most ``with_salary / accuracy`` positions.
    """
    keyed = vacancies.select("city", salary_kzt().alias("salary")).where(F.col("salary").isNotNull())
    counts = keyed.groupBy("city").agg(
        F.count(F.lit(1)).alias("with_salary"), F.percentile_approx("salary", 0.5, accuracy).alias("approx_median")
    )
    return counts


def filtered_vacancy_kpis(
    vacancies: DataFrame, experience: Sequence[str] = MID_EXPERIENCE, currency: str = "KZT"
) -> DataFrame:
    """Vacancy count and exact median salary per city under the dashboard filters."""
    kept = vacancies.where(F.col("experience").isin(*experience) & (F.col("currency") == currency))
    lo, hi = F.col("salary_from"), F.col("salary_to")
    keyed = kept.select("city", F.coalesce((lo + hi) / 2, lo, hi).cast("double").alias("salary"))
    counts = keyed.groupBy("city").agg(F.count(F.lit(1)).alias("vacancies"))
    medians = exact_median(keyed, ["city"], "salary", "median_salary")
    return null_safe_join(counts, medians, ["city"], "left")


def company_dimension(vacancies: DataFrame) -> DataFrame:
    """One member per company text (NULL included) with a stable key and its rows."""
    return keyed_dimension(vacancies, "company", "company_key", "vacancies")


MEASURE_FILTERS = ("city", "experience", "role", "company")


def vacancy_measure_cube(vacancies: DataFrame, rules: Sequence[tuple[str, str]] = ROLE_RULES) -> DataFrame:
    """Counts, disclosure rate, mean and exact median salary under every choice of filters.

    Vacancies that agree in all filters and the salary are folded into one row before the
    rows multiply by the 16 choices.
    """
    keyed = vacancies.select(
        "city", "experience", role_of("title", rules).alias("role"), "company", salary_kzt().alias("salary")
    )
    folded = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("rows"))
    copies = under_every_filter(folded.withColumn("employer", F.col("company")), MEASURE_FILTERS)
    keys = ["filters", *MEASURE_FILTERS]
    measures = copies.groupBy(*keys).agg(
        F.sum("rows").alias("vacancies"),
        F.count_distinct("employer").alias("companies"),
        F.sum(F.when(F.col("salary").isNotNull(), F.col("rows")).otherwise(0)).alias("with_salary"),
        F.sum(F.col("salary") * F.col("rows")).alias("paid"),
    )
    medians = exact_median(copies, keys, "salary", "median_salary", times="rows")
    return null_safe_join(measures, medians, keys, "left").select(
        *keys,
        "vacancies",
        "companies",
        "with_salary",
        (F.col("with_salary") / F.col("vacancies")).alias("disclosure_rate"),
        share("paid", "with_salary").alias("avg_salary"),
        "median_salary",
    )
