import pytest
from pyspark.sql import functions as F

from cohortlens.operators import profile as P
from cohortlens.operators import univariate as U


@pytest.fixture()
def one_measure(spark):
    rows = [(f"E{i:03d}", float(v), 80.0, "literary") for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 100], 1)]
    return spark.createDataFrame(rows, "student_id string, average_grade double, attendance double, major string")


def test_descriptive_stats_known_values(one_measure):
    r = U.descriptive_stats(one_measure).first()
    assert r["n"] == 10 and r["mean"] == pytest.approx(14.5)
    assert r["std_dev"] == pytest.approx(30.152391, abs=1e-6)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((3.25, 5.5, 7.75))
    assert r["range"] == 99 and r["iqr"] == pytest.approx(4.5)


def test_outliers_known_values(one_measure):
    iqr = U.iqr_outliers(one_measure).collect()
    assert [(r["student_id"], r["type_iqr"]) for r in iqr] == [("E010", "high")]
    assert (iqr[0]["lower_fence"], iqr[0]["upper_fence"]) == pytest.approx((-3.5, 14.5))
    z = U.zscore_outliers(one_measure).collect()
    assert [(r["student_id"], r["type_z"]) for r in z] == [("E010", "high")]
    assert z[0]["z_score"] == pytest.approx(2.8356, abs=1e-4)


def test_box_summary_whiskers(one_measure):
    r = U.box_summary(one_measure).first()
    assert (r["lower_whisker"], r["upper_whisker"], r["n_marked"]) == (1.0, 9.0, 1)


def test_value_on_fence_is_not_flagged(spark):
    # q1 = 2, q3 = 4 -> fences -1 and 7; the value 7 sits exactly on the upper fence.
    df = spark.createDataFrame([(f"E{i:03d}", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 7.0], 1)],
                               "student_id string, average_grade double")
    assert U.iqr_outliers(df, keep=("student_id",)).count() == 0


def test_nulls_nan_and_empty(spark):
    df = spark.createDataFrame([("E001", None), ("E002", float("nan")), ("E003", 5.0), ("E004", 5.0)],
                               "student_id string, average_grade double")
    r = U.descriptive_stats(df).first()
    assert r["n"] == 2 and r["std_dev"] == 0.0
    assert U.zscore_outliers(df, keep=("student_id",)).count() == 0
    h = U.histogram(df).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in h] == [(1, 5.0, 5.0, 2)]
    empty = df.where(F.lit(False))
    e = U.descriptive_stats(empty).first()
    assert e["n"] == 0 and e["mean"] is None
    assert U.histogram(empty).count() == 0
    b = U.box_summary(empty).first()
    assert b["n_marked"] == 0 and b["q1"] is None


def test_histogram_counts_and_last_bin(spark):
    vals = [float(v) for v in range(0, 31)]
    df = spark.createDataFrame([(v,) for v in vals], "average_grade double")
    h = U.histogram(df).orderBy("bin").collect()
    assert len(h) == 15 and sum(r["n"] for r in h) == 31
    assert h[-1]["n"] == 3  # 28, 29 and the maximum 30
    for r in h:
        inside = [v for v in vals if r["lower"] <= v < r["upper"] or (r["bin"] == 15 and v == r["upper"])]
        assert len(inside) == r["n"]


def test_grouped_statistics_are_per_group(spark):
    rows = [(g, float(v)) for g in (1, 2) for v in range(g * 10)]
    df = spark.createDataFrame(rows, "school_id long, average_grade double")
    got = {r["school_id"]: r for r in U.descriptive_stats(df, by="school_id").collect()}
    assert got[1]["n"] == 10 and got[2]["n"] == 20
    assert got[2]["median"] == pytest.approx(9.5)


def test_partitioning_does_not_change_results(spark, one_measure):
    a = U.descriptive_stats(one_measure.repartition(1)).first().asDict()
    b = U.descriptive_stats(one_measure.repartition(7)).first().asDict()
    assert a == pytest.approx(b, rel=1e-12)


def test_approx_quantiles_rank_error(spark):
    df = spark.createDataFrame([(float(v % 1000),) for v in range(20000)], "mark double")
    q = U.approx_quantiles(df, "mark", [0.1, 0.5, 0.9], relative_error=0.001).collect()
    vals = sorted(float(v % 1000) for v in range(20000))
    n = len(vals)
    for r in q:
        below = sum(1 for v in vals if v < r["value"])
        at_or_below = sum(1 for v in vals if v <= r["value"])
        assert below <= (r["p"] + 0.01) * n and at_or_below >= (r["p"] - 0.01) * n


def test_profile_operators(spark):
    df = spark.createDataFrame(
        [("E1000", "a", 1.0), ("E999", "b", float("nan")), ("E002", "a", None), ("E010", None, 4.0)],
        "student_id string, major string, x double",
    )
    assert [r["student_id"] for r in P.preview(df, 3).collect()] == ["E002", "E010", "E999"]
    d = P.describe_table(df, ["x"]).first()
    assert d["count"] == 2 and d["median"] == pytest.approx(2.5)
    assert [(r["major"], r["n"]) for r in P.value_counts(df).collect()] == [("a", 2), ("b", 1)]
