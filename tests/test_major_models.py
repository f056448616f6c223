"""Major models on other rows than they were fitted on, against Newton's method in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import classification as CL
from cohortlens.plans import jobs


def newton(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the free intercept first, of the penalised logistic fit."""
    a, w = np.column_stack([np.ones(len(z)), z]), np.zeros(z.shape[1] + 1)
    penalty = np.diag([0.0] + [1.0] * z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (p - y) + penalty @ w)
    return w


def margins(train: pd.DataFrame, test: pd.DataFrame, features: list[str]) -> np.ndarray:
    mean, sd = train[features].mean(), train[features].std(ddof=0).replace(0, 1)
    z, zt = (((d[features] - mean) / sd).fillna(0).to_numpy() for d in (train, test))
    w = newton(z, train["label"].to_numpy())
    return w[0] + zt @ w[1:]


def loss(m: np.ndarray, y: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(y == 1, -m, m)).mean())


@pytest.fixture(scope="module")
def valid(small_dir) -> pd.DataFrame:
    s = pd.read_parquet(f"{small_dir}/students.parquet")
    s["major"] = s["major"].str.strip().str.lower()
    s["label"] = (s["major"] == "scientific").astype(int)
    return s[s["average_grade"].between(0, 20) & s["attendance"].between(0, 100)]


FEATURES = ["average_grade", "attendance"]


def test_each_cohort_is_tested_on_a_model_of_earlier_ones(spark, small_dir, valid):
    rows = valid[valid["major"].isin(["scientific", "literary"])]
    got = {r.cohort_year: r for r in jobs.major_model_by_cohort(spark, small_dir).collect()}
    assert set(got) == set(sorted(rows["cohort_year"].unique())[1:])
    for year, r in got.items():
        train, test = rows[rows["cohort_year"] < year], rows[rows["cohort_year"] == year]
        m = margins(train, test, FEATURES)
        assert (r.n_train, r.n_test) == (len(train), len(test)) == (len(train), r.tn + r.fp + r.fn + r.tp)
        assert r.accuracy == pytest.approx(((m > 0) == test["label"]).mean())
        assert r.log_loss == pytest.approx(loss(m, test["label"].to_numpy()), abs=1e-6)


def test_subject_means_as_features(spark, small_dir, valid):
    rows = valid[valid["major"].isin(["scientific", "literary"])]
    marks = pd.read_parquet(f"{small_dir}/grade_records.parquet").drop_duplicates("record_id")
    marks = marks[marks["mark"].between(0, 20)].assign(subject=marks["subject"].str.strip().str.lower())
    means = marks.pivot_table("mark", "student_id", "subject", "mean")
    rows = rows.join(means, on="student_id")
    is_test = rows["cohort_year"] == rows["cohort_year"].max()
    got = {r.feature_set: r for r in jobs.major_model_with_subjects(spark, small_dir).collect()}
    for name, features in (("base", FEATURES), ("subjects", [*FEATURES, *means.columns[rows[~is_test][means.columns].notna().any()]])):
        m = margins(rows[~is_test], rows[is_test], features)
        assert tuple(got[name])[1:4] == (len(features), (~is_test).sum(), is_test.sum())
        assert got[name].log_loss == pytest.approx(loss(m, rows[is_test]["label"].to_numpy()), abs=1e-5)


def test_suggestions(spark, small_dir, valid):
    known = valid[valid["major"].isin(["scientific", "literary"])]
    want = dict(zip(valid["student_id"], 1 / (1 + np.exp(-margins(known, valid, FEATURES))), strict=True))
    got = {r.student_id: r for r in jobs.major_suggestions(spark, small_dir).collect()}
    assert {i: r.probability for i, r in got.items()} == pytest.approx(want, abs=1e-5)
    recorded = dict(zip(known["student_id"], known["major"], strict=True))
    for i, r in got.items():
        assert r.recorded_major == recorded.get(i)
        assert r.suggested_major == ("scientific" if r.probability > 0.5 else "literary")
        assert r.review == (i in recorded and recorded[i] != r.suggested_major)


def test_no_model_without_both_classes(spark):
    rows = spark.range(9).select((F.col("id") % 3).alias("year"), F.lit(1).alias("label"), F.col("id").cast("double").alias("x"))
    assert CL.fit_scaled_logistic(rows, ["x"]) is None
    assert CL.rolling_evaluation(rows, "year", ["x"]).collect() == []
