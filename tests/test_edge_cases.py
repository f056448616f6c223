"""Degenerate inputs: empty tables, one or two rows, constant columns, one class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numeric import clean_major
from cohortlens.operators import classification as CL
from cohortlens.operators import clustering as K
from cohortlens.operators import correlation as C
from cohortlens.operators import regression as R
from cohortlens.operators import univariate as U

SCHEMA = "student_id string, average_grade double, attendance double, major string, school_id long"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("rows", [
    [],
    [("E001", 12.0, 90.0, "literary", 1)],
    [("E001", 12.0, 90.0, "literary", 1), ("E002", 13.0, 91.0, "scientific", 1)],
    [("E001", 12.0, 90.0, "literary", 1), ("E002", 12.0, 90.0, "literary", 1), ("E003", 12.0, 90.0, "literary", 1)],
])
def test_statistics_survive_degenerate_inputs(spark, rows):
    df = _df(spark, rows)
    n = len(rows)
    p = C.pearson(df).first()
    assert p["n"] == n and (p["r"] is None) == (n < 2 or len({r[1] for r in rows}) < 2)
    s = C.spearman(df).first()
    assert s["n"] == n
    sw = C.shapiro_wilk(df).collect()
    assert len(sw) == 2 and all(r["n"] == n for r in sw)
    if n < 3 or len({r[1] for r in rows}) < 2:
        assert all(r["w"] is None and not r["normal"] for r in sw if r["column_name"] == "average_grade")
    m = R.ols_fit(df, extra=True).first()
    assert m["n"] == n and m["slope"] is None and m["t_critical"] is None
    assert R.regression_band(R.ols_fit(df, extra=True)).count() == 0
    R.prediction_reliability(R.ols_fit(df, extra=True)).collect()
    assert R.counter_examples(df).count() == 0
    assert R.top_surprises(df).count() == 0
    assert all(not r["flagged"] for r in R.ols_residuals(df).collect())
    U.box_summary(df).collect()
    assert U.zscore_outliers(df).count() == 0
    assert U.iqr_outliers(df).count() == 0
    assert sum(r["n"] for r in U.histogram(df).collect()) == n


def test_grouped_regression_with_tiny_groups(spark):
    rows = [("E001", 12.0, 90.0, "literary", 1), ("E002", 13.0, 91.0, "literary", 2), ("E003", 14.0, 92.0, "literary", 2)]
    df = _df(spark, rows)
    got = {r["school_id"]: r for r in R.ols_fit(df, by=["school_id"]).collect()}
    assert got[1]["n"] == 1 and got[2]["n"] == 2 and got[2]["slope"] is None
    assert {r["school_id"]: r["n"] for r in C.spearman(df, by=["school_id"]).collect()} == {1: 1, 2: 2}


def test_perfect_fit(spark):
    df = _df(spark, [(f"E{i:03d}", 2.0 * i, float(i), "literary", 1) for i in range(1, 6)])
    m = R.ols_fit(df).first()
    assert m["rmse"] == pytest.approx(0.0, abs=1e-9) and m["r_squared"] == pytest.approx(1.0)
    assert m["p_value_slope"] == 0.0


def test_single_class_split_and_silhouette(spark):
    df = _df(spark, [(f"E{i:03d}", 10.0 + i, 80.0 + i, "literary", 1) for i in range(10)])
    split = CL.stratified_split(df).toPandas()
    assert (split["split"] == "test").sum() == 3 and set(split["label"]) == {0}
    sil = K.silhouette_given_labels(df, clean_major("major"), ("literary", "scientific")).first()
    assert sil["n"] == 10 and sil["silhouette"] is None


def test_singleton_cluster_scores_zero(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 0), (2, 1.0, 0.0, 1.0, 0), (3, 10.0, 0.0, 1.0, 1)],
                                "pid long, x double, y double, w double, l int")
    r = K.silhouette_by_labels(pts, ["l"], [2]).first()
    # Points at 0 and 1: a = 1, b = 10 and 9; the singleton scores 0.
    assert r["silhouette"] == pytest.approx(((10.0 - 1) / 10.0 + (9.0 - 1) / 9.0) / 3)


def test_empty_sweep_inputs_do_not_break_profiles(spark):
    assigned = spark.createDataFrame([(0, 10.0, 80.0), (0, 10.0, 80.0), (1, 15.0, 95.0)],
                                     "cluster int, average_grade double, attendance double")
    prof = {r["cluster"]: r for r in K.cluster_profiles(assigned).collect()}
    assert prof[0]["name"] == "Struggling students" and prof[1]["name"] == "High-performing, highly attentive"
    assert sum(r["share_pct"] for r in prof.values()) == pytest.approx(100.0)
    none = K.outlier_cluster_overlap(assigned.withColumn("student_id", F.lit("E001")), assigned.limit(0).select(F.lit("x").alias("student_id")))
    assert none.count() == 0
