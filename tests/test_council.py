"""Jobs for councils, forecasts and model choice, against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import forecast as FC
from cohortlens.operators import regression as R
from cohortlens.operators import schools, selection
from cohortlens.operators import univariate as U
from cohortlens.operators.reconciliation import compare_rosters
from cohortlens.operators.records import attendance_rates
from cohortlens.plans import council, jobs


def test_forecast_equals_least_squares(spark, small_dir):
    got = council.third_term_forecast(spark, small_dir).toPandas().set_index("student_id")
    terms = jobs.student_marks_average(spark, small_dir).toPandas().pivot(index="student_id", columns="term", values="avg_mark")
    grades = spark.read.parquet(f"{small_dir}/grade_records.parquet")
    exams = grades.where("term = 'T3'").agg(F.min("exam_date")).first()[0]
    events = spark.read.parquet(f"{small_dir}/attendance_events.parquet").where(F.col("session_start") < F.lit(exams))
    rates = attendance_rates(events).select("student_id", "attendance").toPandas().set_index("student_id")
    rows = terms.join(rates, how="inner").dropna(subset=["T1", "T2", "attendance"])
    assert set(got.index) == set(rows.index)
    x = np.column_stack([np.ones(len(rows)), rows[["T1", "T2", "attendance"]]])
    known = rows["T3"].notna().to_numpy()
    w, *_ = np.linalg.lstsq(x[known], rows["T3"][known], rcond=None)
    n = known.sum()
    s = np.sqrt(((rows["T3"][known] - x[known] @ w) ** 2).sum() / (n - 4))
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x[known].T @ x[known]), x)
    half = pd.Series((got["upper"] - got["lower"]) / 2, got.index)[rows.index]
    assert np.allclose(got["forecast"][rows.index], x @ w)
    ratio = half / (s * np.sqrt(1 + h))
    assert np.allclose(ratio, ratio.iloc[0]) and 1.96 < ratio.iloc[0] < 2.1  # the quantile of Student's t
    assert (got["fell"].dropna() == (got["actual"] < got["lower"])[got["fell"].dropna().index]).all()
    assert (got["fell"].isna() == got["actual"].isna()).all()


def test_no_forecast_from_dependent_or_few_rows(spark):
    rows = spark.range(20).select(F.col("id").alias("student_id"), F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"), F.rand(1).alias("y"))
    for table in (rows, rows.limit(3), rows.limit(0)):
        got = FC.forecast(table, ("a", "b"), "y")
        assert got.where("forecast is not null or fell is not null").count() == 0 and got.count() == table.count()


def test_rosters_against_the_table(spark):
    roster = [
        ("same", 12.0, 90.0, " Literary"), ("same", 12.0, 90.0, "literary"), ("missing", None, float("nan"), ""), ("other", 11.0, 90.0, "literary"),
        ("torn", 12.0, None, "literary"), ("torn", 12.0, 80.0, "scientific"), ("new", 1.0, 1.0, None),
    ]
    table = [("same", 12.0, 90.0, "LITERARY"), ("missing", float("nan"), None, None), ("other", 12.0, 90.0, None), ("torn", 12.0, 80.0, "literary")]
    schema = "student_id string, average_grade double, attendance double, major string"
    got = compare_rosters(spark.createDataFrame(roster, schema), spark.createDataFrame(table, schema)).collect()
    assert {r.student_id: tuple(r)[1:] for r in got} == {
        "same": (2, "equal", []), "missing": (1, "equal", []), "other": (1, "different", ["average_grade", "major"]),
        "torn": (2, "conflicting", ["attendance", "major"]), "new": (1, "unknown", []),
    }


def test_ranks_share_equal_averages(spark):
    students = spark.createDataFrame([("a", 1, 2024), ("b", 1, 2024), ("c", 1, 2024), ("d", 2, 2024)], "student_id string, school_id long, cohort_year int")
    marks = [(1, "a", " Art", 1, 12.0), (1, "a", " Art", 1, 12.0), (2, "b", "art", 2, 12.0), (3, "c", "ART", 1, 9.0), (4, "d", "art", 1, 5.0), (5, "x", "art", 1, 9.0), (6, "c", "art", 9, 99.0)]
    grades = spark.createDataFrame([(i, s, "T1", u, c, m) for i, s, u, c, m in marks], "record_id long, student_id string, term string, subject string, coefficient int, mark double")
    got = {(r.student_id, r.subject): (r.group_size, r.group_mean, r.rank) for r in schools.report_cards(students, grades).collect()}
    assert got == {(s, u): v for u in ("art", "ALL") for s, v in {"a": (3, 11.0, 1), "b": (3, 11.0, 1), "c": (3, 11.0, 3), "d": (1, 5.0, 1)}.items()}


def test_value_added_with_unknown_spread(spark):
    schema = "school_id long, average_grade double, attendance double"
    one = schools.value_added(spark.createDataFrame([(1, 10.0, 50.0), (1, 12.0, 60.0), (1, 9.0, 70.0)], schema)).first()
    assert one.n == 3 and one.mean_residual == pytest.approx(0) and one.effect is None and one.std_error is None
    assert schools.value_added(spark.createDataFrame([(1, None, 50.0), (1, 21.0, 60.0)], schema)).collect() == []


def test_all_folds_at_once_equal_single_fits(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    rows = selection.deal_folds(selection.stratified_split(students).drop("split"), 5, 42).persist()
    sizes = rows.groupBy("label").pivot("fold", list(range(5))).count().collect()
    assert all(max(r[1:]) - min(r[1:]) <= 1 for r in sizes)
    found = selection.fit_logistic_folds(rows, selection.FEATURES, selection.fold_scalings(rows, selection.FEATURES, 5))
    data = rows.toPandas()
    for (fold, c), w in found.items():
        train = data[data["fold"] != fold]
        x = train[list(selection.FEATURES)]
        z = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std(ddof=0)])
        slope = z.T @ (1 / (1 + np.exp(-z @ w)) - train["label"]) + w * [0, 1 / c, 1 / c]
        assert np.abs(slope).max() < 1e-6  # the objective is convex, so this is its minimum


def test_model_selection(spark, small_dir):
    got = council.major_model_selection(spark, small_dir).collect()
    n_train = jobs.stratified_split(spark, small_dir).where("split = 'train'").count()
    assert [(r.model, r.setting) for r in got] == [("logistic_regression", c) for c in (0.1, 1.0, 10.0)] + [("decision_tree", d) for d in (2.0, 4.0, 6.0)]
    assert {r.n_validated for r in got} == {n_train}
    best = next(r for r in got if r.n_correct == max(x.n_correct for x in got))
    assert [r for r in got if r.selected] == [best] == [r for r in got if r.test_accuracy is not None]
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    assert [r.n_correct for r in selection.select_major_model(students.limit(0)).collect()] == [0] * 6


def test_dossiers_agree_with_the_analyses(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    scored = students.where("average_grade between 0 and 20 and attendance between 0 and 100")
    got = {r.student_id: r for r in council.dossiers(students).collect()}
    assert len(got) == scored.count()
    outliers = {r.student_id: r.z_score for r in U.zscore_outliers(scored).collect()}
    assert {i: r.z_score for i, r in got.items() if abs(r.z_score) > 2} == pytest.approx(outliers)
    assert {i: r.residual for i, r in got.items()} == pytest.approx({r.student_id: r.residual for r in R.ols_residuals(scored).collect()})
    assert {i: r.against_trend for i, r in got.items() if r.against_trend} == {r.student_id: r.kind for r in R.counter_examples(scored).collect()}
    assert all(r.profile and r.n_signals == (abs(r.z_score) > 2) + (r.against_trend is not None) + r.review for r in got.values())
