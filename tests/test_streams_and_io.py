"""Streams equal their one-shot results over several micro-batches and a restart;
the CSV dialect round-trips; the learned models beat simple baselines."""

import math
import os
import statistics
import tempfile
from decimal import Decimal

from pyspark.sql import Window
import pytest
from pyspark.sql import functions as F
from support import rows_differ, tables_dir

from ledgerline.operators import models
from ledgerline.sources.history_csv import read_history_csv, write_history_csv
from ledgerline.sources.tables import read_table


def _split(df, folder, parts, order):
    """Land ``df`` as ``parts`` files in ``order``, one file per call, so a stream sees them arrive."""
    ranked = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(*order)))
    for slot in range(1, parts + 1):
        ranked.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(f"{folder}/part={slot:03d}")
    return folder


def _land(df, folder, parts, order):
    # Files of a stream source must sit directly in the folder; copy each part file up.
    import glob
    import shutil

    staged = _split(df, folder + "_staged", parts, order)
    os.makedirs(folder)
    for slot in range(1, parts + 1):
        for f in glob.glob(f"{staged}/part={slot:03d}/*.parquet"):
            shutil.copy(f, f"{folder}/{slot:03d}.parquet")
            os.utime(f"{folder}/{slot:03d}.parquet", (1_000_000 + slot, 1_000_000 + slot))
    return folder


def test_history_csv_round_trip(spark):
    history = read_table(spark, tables_dir("odd"), "vacancy_history")
    base = tempfile.mkdtemp(prefix="run-")
    path = write_history_csv(history, base)
    first = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb").read(3)
    assert first == "﻿".encode("utf-8")
    back = read_history_csv(spark, path)
    blank = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in history.dtypes]
    assert rows_differ(back.collect(), history.select(*blank).collect()) is None
    assert read_history_csv(spark, os.path.join(base, "missing")).count() == 0


def test_attrition_model_ranks_held_out_leavers(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    staff = read_table(spark, tables_dir("sf0.1"), "staff")
    risk = models.attrition_risk(staff)
    labels = models.employee_features(staff).select("emp_id", "label")
    scored = risk.join(labels, "emp_id")
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.6


def test_salary_model_finds_what_moves_pay_where_pay_is_hidden(spark):
    # Made-up vacancies whose pay follows city, skill and title; every fourth hides pay and currency.
    rows, pay = [], {}
    for i in range(4000):
        far, skilled, senior = i % 3 == 0, i % 5 < 2, i % 7 < 2
        pay[str(i)] = 300_000 * (0.6 if far else 1) * (1.5 if skilled else 1) * (1.8 if senior else 1)
        shown = Decimal(round(pay[str(i)])) if i % 4 else None
        title = ("Senior " if senior else "") + "analyst"
        rows.append((str(i), title, "Aktau" if far else "Almaty", "1-3", shown, shown, "KZT" if shown else None, "SQL" if skilled else "reports"))
    vacancies = spark.createDataFrame(
        rows, "id string, title string, city string, experience string, salary_from decimal(18,2), salary_to decimal(18,2), currency string, requirement string"
    )
    aliases = spark.createDataFrame([("SQL", "sql")], "skill string, alias string")
    hidden = models.salary_estimates(vacancies, aliases).where("salary_kzt IS NULL").collect()
    assert len(hidden) == 1000
    errors = [abs(math.log(r["predicted_salary_kzt"] / pay[r["id"]])) for r in hidden]
    middle = statistics.median(v for k, v in pay.items() if int(k) % 4)
    assert max(errors) < 0.2
    assert sum(errors) < 0.25 * sum(abs(math.log(middle / pay[r["id"]])) for r in hidden)


def test_salary_model_stays_near_the_median_where_nothing_explains_pay(spark):
    # In the given vacancies pay follows the currency alone, which is no clue.
    src = tables_dir("sf0.1")
    feats = models.vacancy_features(read_table(spark, src, "vacancy_history"), read_table(spark, src, "skill_aliases"))
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = models.fit_salary_model(feats.where(~held))
    scored = models.predict_salaries(model, feats.where(held & (F.col("salary_kzt") > 0)))
    median = feats.where(~held & (F.col("salary_kzt") > 0)).agg(F.median("salary_kzt")).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.log("predicted_salary_kzt") - F.log("salary_kzt"))).alias("model"),
        F.avg(F.abs(F.log(F.lit(float(median))) - F.log("salary_kzt"))).alias("median"),
    ).first()
    assert err["model"] < 1.1 * err["median"]


def test_loading_an_empty_receipt_table(spark):
    from ledgerline.plans import retail

    lines = read_table(spark, tables_dir("sf0.001"), "receipt_lines").limit(0)
    _, report = retail.write_receipt_lines(lines, tempfile.mkdtemp(prefix="run-"))
    assert report["rows"] == 0


def land(pages, folder, name):
    """One more file of landed pages."""
    pages.coalesce(1).write.parquet(f"{folder}/{name}-parts")
    part = next(f for f in os.listdir(f"{folder}/{name}-parts") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/landing", exist_ok=True)
    with open(f"{folder}/{name}-parts/{part}", "rb") as source, open(f"{folder}/landing/{name}.parquet", "wb") as target:
        target.write(source.read())


def test_more_till_lines_are_counted_by_more_tasks(spark, monkeypatch):
    from ledgerline.plans import retail

    lines = read_table(spark, tables_dir("sf0.001"), "receipt_lines")
    n, tasks = lines.count(), []
    typed = retail.retail.typed_receipt_lines
    monkeypatch.setattr(retail, "LINES_PER_TASK", n // 50)
    monkeypatch.setattr(retail.retail, "typed_receipt_lines", lambda rows, k: tasks.append(k) or typed(rows, k))
    _, report = retail.write_receipt_lines(lines, tempfile.mkdtemp(prefix="run-"))
    assert report["rows"] == n and tasks[0] >= 50
