"""Learned estimates on Spark ML: attrition risk of employees, pay of silent vacancies.

Both are ordinary ML pipelines: features are built with DataFrame expressions, one
row per employee or vacancy, then indexed, encoded and assembled into a vector and
fitted with a distributed estimator. Nothing is collected to the driver beyond the
fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    Imputer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import normalized_text
from ledgerline.operators.market import extract_skills, role_of, salary_kzt
from ledgerline.session import checkpoint_root

# ---------------------------------------------------------------- attrition


def category(value: Column) -> Column:
    """A category label for encoders: NULL or empty text becomes ``na``."""
    return F.coalesce(F.nullif(value, F.lit("")), F.lit("na"))


def held_out(emp_id: str | Column = "emp_id", folds: int = 5) -> Column:
    """Employees kept out of training: ids divisible by ``folds``."""
    e = F.col(emp_id) if isinstance(emp_id, str) else emp_id
    return F.pmod(e, F.lit(folds)) == 0


def employee_features(staff: DataFrame) -> DataFrame:
    """One row per employee id: label (ever left) and features from its rows.

    Repeated rows of an employee are averaged; text attributes are normalized and
    the most frequent spelling is not needed, any row's value will do.
    """
    rows = staff.where(F.col("emp_id").isNotNull())
    return rows.groupBy("emp_id").agg(
        F.max(F.col("termination_date").isNotNull().cast("int")).cast("double").alias("label"),
        F.avg("age").cast("double").alias("age"),
        F.avg("monthly_income").cast("double").alias("income"),
        F.avg("years_at_company").cast("double").alias("tenure"),
        F.avg("satisfaction").cast("double").alias("satisfaction"),
        F.min(F.year("hire_date")).cast("double").alias("hire_year"),
        category(F.min(normalized_text("job_role"))).alias("role"),
        category(F.min(normalized_text("education"))).alias("education"),
        category(F.min(normalized_text("gender"))).alias("gender"),
    )


ATTRITION_NUMERIC = ["age", "income", "tenure", "satisfaction", "hire_year"]
ATTRITION_CATEGORIES = ["role", "education", "gender"]


def attrition_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in ATTRITION_NUMERIC]
    stages = [
        Imputer(inputCols=ATTRITION_NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(
            inputCols=ATTRITION_CATEGORIES, outputCols=[f"{c}_ix" for c in ATTRITION_CATEGORIES], handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=[f"{c}_ix" for c in ATTRITION_CATEGORIES],
            outputCols=[f"{c}_oh" for c in ATTRITION_CATEGORIES],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=imputed + [f"{c}_oh" for c in ATTRITION_CATEGORIES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
    ]
    return Pipeline(stages=stages)


def fit_attrition_model(features: DataFrame) -> PipelineModel:
    """Fit on employees outside the held-out fold only."""
    return attrition_pipeline().fit(features.where(~held_out()))


def attrition_risk(staff: DataFrame) -> DataFrame:
    """Probability of leaving for each held-out employee, from a model trained on the rest.

    Labels of held-out employees are never read by the fit.
    """
    features = employee_features(staff)
    model = fit_attrition_model(features)
    scored = model.transform(features.where(held_out()).drop("label"))
    return scored.select("emp_id", vector_to_array("probability")[1].alias("risk"))


# ---------------------------------------------------------------- salaries


#: Slots that the hashed clues share. Two clues meet in one slot by chance only.
CLUE_SLOTS = 1 << 18
#: A clue seen in this many vacancies is believed by half.
HALF_BELIEF = 30


def vacancy_features(vacancies: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per vacancy: salary in tenge (the label, may be NULL) and its ``clues``.

    Clues are texts that name the role, city, experience, each mentioned skill and each word
    of the title. The currency is none of them: vacancies that hide their pay have no currency.
    """
    skills = extract_skills(vacancies, aliases).groupBy("id").agg(F.collect_set("skill").alias("skills"))
    named = lambda kind, values: F.transform(values, lambda v: F.concat(F.lit(f"{kind}="), v))
    words = F.filter(F.split(F.coalesce(normalized_text("title"), F.lit("")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    clues = F.concat(
        named("role", F.array(category(role_of("title")))),
        named("city", F.array(category(F.trim("city")))),
        named("experience", F.array(category(F.col("experience")))),
        named("skill", F.coalesce("skills", F.array().cast("array<string>"))),
        named("word", words),
    )
    return vacancies.join(skills, "id", "left").select("id", salary_kzt().alias("salary_kzt"), clues.alias("clues"))


def salary_pipeline(vacancies: int) -> Pipeline:
    """Ridge regression on hashed clues: no vocabulary is gathered and no word is left out.

    ``vacancies`` is the number to learn from; the penalty is a mean over them.
    """
    penalty = HALF_BELIEF / max(vacancies, 1)
    return Pipeline(
        stages=[
            HashingTF(inputCol="clues", outputCol="features", numFeatures=CLUE_SLOTS, binary=True),
            LinearRegression(labelCol="log_salary", regParam=penalty, standardization=False, solver="l-bfgs"),
        ]
    )


def fit_salary_model(features: DataFrame) -> PipelineModel:
    """Fit log salary on vacancies that show a positive salary."""
    known = features.where(F.col("salary_kzt") > 0).withColumn("log_salary", F.log("salary_kzt"))
    return salary_pipeline(known.count()).fit(known)


def predict_salaries(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("id", "salary_kzt", F.exp("prediction").alias("predicted_salary_kzt"))


def salary_estimates(vacancies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimated salary in tenge for every vacancy, learned from those that show one.

    ``salary_kzt`` is the shown salary (NULL when hidden); ``predicted_salary_kzt`` is
    the model's estimate, available for hidden ones too. The clues are found once and
    written, for the fit and the estimates.
    """
    checkpoint_root(vacancies.sparkSession)
    features = vacancy_features(vacancies, aliases).checkpoint()
    return predict_salaries(fit_salary_model(features), features)
