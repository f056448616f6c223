import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import correlation as C
from cohortlens.operators import ranks
from cohortlens.operators import regression as R

PAIR = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]


@pytest.fixture()
def pair(spark):
    return spark.createDataFrame([(f"E{i:03d}", x, y, "literary") for i, (x, y) in enumerate(PAIR, 1)],
                                 "student_id string, attendance double, average_grade double, major string")


def test_pearson_spearman_known_values(pair):
    p = C.pearson(pair).first()
    assert p["n"] == 5 and p["r"] == pytest.approx(0.774597, abs=1e-6)
    s = C.spearman(pair).first()
    assert s["rho"] == pytest.approx(0.737865, abs=1e-6)
    # t = r sqrt(3 / (1 - r^2)) with 3 df.
    assert 0.0 < p["p_value"] < 1.0 and 0.0 < s["p_value"] < 1.0


def test_spearman_matches_pandas_ranks_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 15, 400).astype(float)
    y = x + rng.integers(0, 6, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "attendance double, average_grade double")
    pdf = pd.DataFrame({"x": x, "y": y})
    want = pdf["x"].rank().corr(pdf["y"].rank())
    assert C.spearman(df).first()["rho"] == pytest.approx(want, abs=1e-12)
    assert C.spearman(df.repartition(7)).first()["rho"] == pytest.approx(want, abs=1e-12)


def test_ordered_offsets_is_a_running_count(spark):
    vals = [(i % 5, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(vals, "g int, v double").groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = ranks.ordered_offsets(df, ["v"], ["g"], weight="c", buckets=4).toPandas()
    for _, r in got.iterrows():
        assert r["_start"] == sum(1 for g, v in vals if g == r["g"] and v < r["v"])


def test_null_rules(spark):
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "attendance double, average_grade double")
    assert C.pearson(const).first()["r"] is None
    assert C.spearman(const).first()["rho"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "attendance double, average_grade double")
    assert C.pearson(one).first()["p_value"] is None
    perfect = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "attendance double, average_grade double")
    assert C.pearson(perfect).first()["p_value"] == 0.0


def _swilk_numpy(x):
    """Royston (1992) W and p straight from the published formulas, for comparison."""
    x = np.sort(np.asarray(x, float))
    n = len(x)
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    S = float(np.sum(m * m))
    u = 1 / math.sqrt(n)
    an = m[-1] / math.sqrt(S) + 0.221157 * u - 0.147981 * u**2 - 2.071190 * u**3 + 4.434685 * u**4 - 2.706056 * u**5
    an1 = m[-2] / math.sqrt(S) + 0.042981 * u - 0.293762 * u**2 - 1.752461 * u**3 + 5.682633 * u**4 - 3.582633 * u**5
    phi = (S - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
    a = m / math.sqrt(phi)
    a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
    W = float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))
    L = math.log(n)
    mu = -1.5861 - 0.31082 * L - 0.083751 * L**2 + 0.0038915 * L**3
    sigma = math.exp(-0.4803 - 0.082676 * L + 0.0030302 * L**2)
    p = 1 - nd.cdf((math.log(1 - W) - mu) / sigma)
    return W, p


def test_shapiro_wilk_matches_direct_formula(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.normal(80, 10, 300), 1)  # rounded, so values repeat
    b = np.round(rng.exponential(3, 300), 2)
    df = spark.createDataFrame([(float(u), float(v)) for u, v in zip(a, b)], "attendance double, average_grade double")
    got = {r["column_name"]: r for r in C.shapiro_wilk(df, chunk=7).collect()}
    for name, values in (("attendance", a), ("average_grade", b)):
        w, p = _swilk_numpy(values)
        assert got[name]["w"] == pytest.approx(w, abs=1e-10)
        assert got[name]["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
        assert got[name]["n"] == 300 and got[name]["p_calibrated"]
    assert got["attendance"]["normal"] and not got["average_grade"]["normal"]


def test_shapiro_wilk_small_and_degenerate(spark):
    three = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (4.0, 2.0)], "attendance double, average_grade double")
    got = {r["column_name"]: r for r in C.shapiro_wilk(three).collect()}
    w = got["attendance"]["w"]
    assert 0.75 <= w <= 1.0
    assert got["attendance"]["p_value"] == pytest.approx(max(6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3), 0), abs=1e-12)
    assert got["average_grade"]["w"] is not None
    const = spark.createDataFrame([(1.0, 1.0)] * 5, "attendance double, average_grade double")
    r = C.shapiro_wilk(const).collect()
    assert all(x["w"] is None and not x["normal"] for x in r)


def test_auto_correlation_choice(spark):
    nd = NormalDist()
    # Normal scores of a permutation: both columns are as normal as a sample can be.
    x = np.array([nd.inv_cdf((i + 0.5) / 400) for i in range(400)])
    y = 0.6 * x + 0.8 * np.roll(x, 97)
    df = spark.createDataFrame([(float(u), float(v)) for u, v in zip(x, y)], "attendance double, average_grade double")
    r = C.auto_correlation(df).first()
    assert r["method"] == "Pearson" and r["direction"] == "positive"
    assert r["strength"] in ("moderate", "moderate to strong")


def test_ols_known_values(pair):
    m = R.ols_fit(pair).first()
    assert (m["slope"], m["intercept"], m["r_squared"]) == pytest.approx((0.6, 2.2, 0.6))
    assert m["ss_x"] == pytest.approx(10.0) and m["rmse"] == pytest.approx(math.sqrt(0.8))
    assert m["df"] == 3 and m["t_critical"] == pytest.approx(3.182446, abs=1e-6)
    res = {r["student_id"]: r["residual"] for r in R.ols_residuals(pair).collect()}
    assert [res[f"E{i:03d}"] for i in range(1, 6)] == pytest.approx([-0.8, 0.6, 1.0, -0.6, -0.2])


def test_prediction_interval_published_example(spark):
    model = spark.createDataFrame(
        [(150, 0.1832, -4.2670, 2.24, 87.5, 14600.0, 148)],
        "n long, slope double, intercept double, rmse double, x_mean double, ss_x double, df long",
    ).withColumn("t_critical", F.lit(1.976122))
    new = spark.createDataFrame([("E001", 80.0)], "student_id string, attendance double")
    r = R.prediction_interval(new, model).first()
    assert round(r["predicted_grade"], 2) == 10.39
    assert (round(r["lower"], 2), round(r["upper"], 2)) == (5.94, 14.84)


def test_reliability_and_band(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(55, 100, 200)
    y = -4 + 0.18 * x + rng.normal(0, 2.2, 200)
    df = spark.createDataFrame([(float(u), float(v)) for u, v in zip(x, y)], "attendance double, average_grade double")
    model = R.ols_fit(df, extra=True)
    rel = R.prediction_reliability(model).first()
    m = model.first()
    assert rel["min_half_width"] == pytest.approx(m["t_critical"] * m["rmse"] * math.sqrt(1 + 1 / m["n"]))
    assert rel["half_width_center"] <= max(rel["half_width_at_min"], rel["half_width_at_max"])
    band = R.regression_band(model).orderBy("j").collect()
    assert len(band) == 200 and band[0]["x"] == pytest.approx(m["x_min"] - 2) and band[-1]["x"] == pytest.approx(m["x_max"] + 2)


def test_ols_null_model_and_groups(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 3.0), (2, 5.0, 1.0), (2, 5.0, 2.0), (2, 5.0, 4.0), (3, 1.0, 1.0), (3, 2.0, 2.5), (3, 3.0, 2.9)]
    df = spark.createDataFrame([(f"E{i:03d}", g, x, y) for i, (g, x, y) in enumerate(rows)],
                               "student_id string, school_id long, attendance double, average_grade double")
    got = {r["school_id"]: r for r in R.ols_fit(df, by=["school_id"]).collect()}
    assert got[1]["n"] == 2 and got[1]["slope"] is None
    assert got[2]["slope"] is None
    assert got[3]["slope"] is not None
    top = R.top_surprises(df, by=["school_id"], keep=()).collect()
    assert {r["school_id"] for r in top} == {3}


def test_counter_examples_and_top_surprises(spark):
    base = [(f"E{i:03d}", 60.0 + i, 0.2 * (60.0 + i) - 4, "literary") for i in range(1, 40)]
    base[35] = ("E036", 96.0, 2.0, "literary")  # high attendance, low grade
    base[2] = ("E003", 63.0, 19.0, "scientific")  # low attendance, high grade
    df = spark.createDataFrame(base, "student_id string, attendance double, average_grade double, major string")
    kinds = {r["student_id"]: r["kind"] for r in R.counter_examples(df).collect()}
    assert kinds == {"E036": "high_attendance_fail", "E003": "low_attendance_succeed"}
    top = R.top_surprises(df).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert {top[0]["student_id"], top[1]["student_id"]} == {"E036", "E003"}
