import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cohortlens.functions.numeric import clean_major
from cohortlens.operators import classification as CL
from cohortlens.operators import clustering as K
from cohortlens.operators import evaluation as E


def test_standardize_uses_population_sd(spark):
    df = spark.createDataFrame([(f"E{i:03d}", x, 1.0) for i, x in enumerate([0.0, 1.0, 2.0, 6.0, 8.0, 10.0])],
                               "student_id string, average_grade double, attendance double")
    z = K.standardize(df).toPandas()
    assert np.std(z["z_grade"]) == pytest.approx(1.0)
    sd = K.scaling_stats(df).first()
    assert sd["average_grade_sd"] == pytest.approx(3.730505, abs=1e-6)
    assert sd["attendance_sd"] == 1.0 and (z["z_attendance"] == 0).all()


def test_exact_silhouette_known_value(spark):
    xs = [0.0, 1.0, 2.0, 6.0, 8.0, 10.0]
    pts = spark.createDataFrame([(i, x, 0.0, 1.0, 0 if x < 5 else 1) for i, x in enumerate(xs)],
                                "pid long, x double, y double, w double, l int")
    r = K.silhouette_by_labels(pts, ["l"], [2], block_size=2).first()
    assert r["silhouette"] == pytest.approx(0.700099, abs=1e-6) and r["n"] == 6


def _brute_silhouette(x, y, lab):
    pts = np.c_[x, y]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_given_labels_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    g = np.round(rng.normal(12, 3, 300), 1)
    a = np.round(rng.normal(85, 8, 300), 0)  # coarse values: duplicate points
    major = np.where(g + rng.normal(0, 2, 300) > 12, "scientific", " Literary")
    df = spark.createDataFrame([(f"E{i:03d}", float(u), float(v), m) for i, (u, v, m) in enumerate(zip(g, a, major))],
                               "student_id string, average_grade double, attendance double, major string")
    got = K.silhouette_given_labels(df, clean_major("major"), ("literary", "scientific"), block_size=64).first()
    zg = (g - g.mean()) / g.std()  # every row has a grade and an attendance
    za = (a - a.mean()) / a.std()
    want = _brute_silhouette(zg, za, np.where(major == "scientific", 1, 0))
    assert got["n"] == 300 and got["silhouette"] == pytest.approx(want, abs=1e-9)
    sampled = K.silhouette_sampled(df, clean_major("major"), ("literary", "scientific"), sample_size=5000).first()
    assert sampled["n_scored"] == 300 and sampled["silhouette"] == pytest.approx(want, abs=1e-9)
    small = K.silhouette_sampled(df, clean_major("major"), ("literary", "scientific"), sample_size=120).first()
    assert small["n_scored"] == 120 and abs(small["silhouette"] - want) < 0.1


def test_choose_k_rules():
    inertia = dict(zip(range(2, 9), [100, 80, 40, 35, 31, 28, 26]))
    assert K.elbow_k(inertia) == 4
    sil6 = {k: (0.9 if k == 6 else 0.1) for k in inertia}
    sil2 = {k: (0.9 if k == 2 else 0.1) for k in inertia}
    assert K.choose_k(inertia, sil6) == 4 and K.choose_k(inertia, sil2) == 2
    assert K.choose_k({2: 5.0, 3: 4.0}, {2: 0.1, 3: 0.3}) == 3


def test_kmeans_invariants(spark):
    rng = np.random.default_rng(4)
    pts = np.r_[rng.normal([8, 75], [1, 4], (60, 2)), rng.normal([15, 95], [1, 2], (60, 2))]
    df = spark.createDataFrame([(f"E{i:03d}", float(g), float(a)) for i, (g, a) in enumerate(np.round(pts, 1))],
                               "student_id string, average_grade double, attendance double")
    out = K.kmeans_assign(df, 2).toPandas()
    assert sorted(out["cluster"].unique()) == [0, 1]
    cents = out.groupby("cluster")[["z_grade", "z_attendance"]].mean()
    assert cents.loc[0, "z_grade"] < cents.loc[1, "z_grade"]
    for _, r in out.iterrows():
        d = ((cents - [r["z_grade"], r["z_attendance"]]) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() + 1e-9
        assert r["centroid_grade"] == pytest.approx(cents.loc[r["cluster"], "z_grade"])


def test_class_quotas_exact():
    assert CL.class_quotas({0: 105, 1: 45}, 0.30) == {0: 32, 1: 13}
    q = CL.class_quotas({0: 7, 1: 3}, 0.30)
    assert sum(q.values()) == 3
    assert CL.class_quotas({0: 0, 1: 10}, 0.3) == {0: 0, 1: 3}


def test_stratified_split_quotas_and_reproducibility(spark):
    rows = [(f"E{i:03d}", 10.0 + i % 7, 80.0 + i % 11, "scientific" if i % 3 == 0 else " literary ") for i in range(1, 301)]
    rows.append(("E999", float("nan"), 80.0, "literary"))  # unusable grade
    rows.append(("E998", 12.0, 90.0, "arts"))  # unusable major
    df = spark.createDataFrame(rows, "student_id string, average_grade double, attendance double, major string")
    a = CL.stratified_split(df).toPandas()
    b = CL.stratified_split(df.repartition(5)).toPandas()
    assert len(a) == 300 and (a["split"] == "test").sum() == 90
    assert a.groupby("label")["split"].apply(lambda s: (s == "test").sum()).to_dict() == {0: 60, 1: 30}
    assert a.sort_values("student_id")["split"].tolist() == b.sort_values("student_id")["split"].tolist()
    scaled, stats = CL.train_scaling(CL.stratified_split(df))
    tr = scaled.where(F.col("split") == "train").toPandas()
    assert tr["z_grade"].mean() == pytest.approx(0, abs=1e-12) and np.std(tr["z_grade"]) == pytest.approx(1)


def test_logistic_regression_known_value(spark):
    rows = [(float(x), lab) for x, lab in zip([0, 1, 2, 6, 8, 10], [0, 0, 1, 0, 1, 1])]
    df = spark.createDataFrame(rows, "x double, label int")
    fit = CL.fit_logistic(df, features=("x",))
    assert fit.coefficients[0] == pytest.approx(0.350875, abs=1e-5)
    assert fit.intercept == pytest.approx(-1.546917, abs=1e-5)


def test_decision_tree_leaves_partition_rows(spark):
    rng = np.random.default_rng(9)
    g = rng.normal(12, 3, 400)
    a = rng.normal(85, 10, 400)
    lab = ((0.42 * g + 0.028 * a + rng.normal(0, 0.85, 400)) >= 7.4).astype(int)
    df = spark.createDataFrame([(float(u), float(v), int(w)) for u, v, w in zip(g, a, lab)],
                               "average_grade double, attendance double, label int")
    model = CL.fit_tree(df, ["average_grade", "attendance"])
    leaves = CL.leaf_counts(df, model, ["average_grade", "attendance"]).toPandas()
    assert (leaves["n_literary"] + leaves["n_scientific"]).sum() == 400
    assert (leaves["depth"] <= 4).all() and ((leaves["n_literary"] + leaves["n_scientific"]) > 0).all()
    correct = np.maximum(leaves["n_literary"], leaves["n_scientific"]).sum()
    assert correct >= max(lab.sum(), 400 - lab.sum())
    pred = df.select(CL.tree_predict(model, ["average_grade", "attendance"]).alias("p")).toPandas()["p"]
    vec = VectorAssembler(inputCols=["average_grade", "attendance"], outputCol="_features").transform(df)
    mllib = model.transform(vec).toPandas()["prediction"].astype(int)
    assert (pred.values == mllib.values).all()


@pytest.fixture()
def predictions(spark):
    # Made up for the test: counts of a 45-row test set scored by two models.
    def rows(model, tn, fp, fn, tp):
        out = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
        return [(model, lab, pred) for lab, pred in out]

    data = rows("logistic_regression", 14, 9, 3, 19) + rows("decision_tree", 13, 10, 3, 19)
    data = [(i, 1, m, f"E{i:03d}", lab, pred) for i, (m, lab, pred) in enumerate(data)]
    return spark.createDataFrame(data, "prediction_id long, run_id long, model string, student_id string, label int, prediction int")


def test_metrics_choice_and_errors(predictions):
    m = {r["model"]: r for r in E.confusion_metrics(predictions).collect()}
    lr = m["logistic_regression"]
    assert (lr["tn"], lr["fp"], lr["fn"], lr["tp"]) == (14, 9, 3, 19)
    assert round(lr["accuracy"], 4) == 0.7333 and round(lr["precision"], 4) == 0.6786 and round(lr["recall"], 4) == 0.8636
    assert round(lr["f1"], 2) == 0.76
    assert round(m["decision_tree"]["accuracy"], 4) == 0.7111
    choice = E.choose_model(E.confusion_metrics(predictions)).first()
    assert choice["selected_model"] == "logistic_regression" and choice["other_accuracy"] == 0.7111
    err = {r["model"]: r for r in E.error_summary(predictions).collect()}
    assert round(err["logistic_regression"]["error_rate_pct"], 1) == 26.7 and err["logistic_regression"]["bias"] == "positive"


def test_single_class_gives_four_counts(spark):
    df = spark.createDataFrame([(1, "m", 0, 0), (1, "m", 0, 0)], "run_id long, model string, label int, prediction int")
    r = E.confusion_metrics(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 0, 0, 0) and r["precision"] == 0.0 and r["f1"] == 0.0


def test_ties_choose_logistic(spark):
    df = spark.createDataFrame([(1, "decision_tree", 1, 1), (1, "logistic_regression", 1, 1), (2, "decision_tree", 0, 0)],
                               "run_id long, model string, label int, prediction int")
    got = {r["run_id"]: r for r in E.choose_model(E.confusion_metrics(df)).collect()}
    assert got[1]["selected_model"] == "logistic_regression" and got[1]["other_accuracy"] == 1.0
    assert got[2]["selected_model"] == "decision_tree" and got[2]["other_accuracy"] is None


def test_decision_grid_shape(spark):
    rows = spark.createDataFrame([(float(i), float(i % 5), i % 2) for i in range(20)], "z_grade double, z_attendance double, label int")
    stats = spark.createDataFrame([(10.0, 2.0, 80.0, 5.0)], "average_grade_mean double, average_grade_sd double, attendance_mean double, attendance_sd double")
    fit = CL.LogisticFit(-1.0, (0.5, 0.0), 20)
    grid = CL.decision_grid(rows, stats, fit, size=30)
    pdf = grid.toPandas()
    assert len(pdf) == 900 and pdf["i"].max() == 29
    assert pdf["z_grade"].min() == pytest.approx(-0.5) and pdf["z_grade"].max() == pytest.approx(19.5)
    assert ((pdf["prediction"] == 1) == (-1 + 0.5 * pdf["z_grade"] > 0)).all()
    assert pdf["average_grade"].iloc[0] == pytest.approx(pdf["z_grade"].iloc[0] * 2 + 10)


def test_sampled_silhouette_is_close_when_it_samples(spark):
    rng = np.random.default_rng(21)
    n = 7000
    g = np.round(rng.normal(12, 3, n), 2)
    a = np.round(np.clip(rng.normal(87, 10, n), 55, 100), 1)
    major = np.where(0.42 * g + 0.028 * a + rng.normal(0, 0.85, n) >= 7.4, "scientific", "literary")
    df = spark.createDataFrame([(f"E{i:04d}", float(u), float(v), m) for i, (u, v, m) in enumerate(zip(g, a, major))],
                               "student_id string, average_grade double, attendance double, major string")
    got = K.silhouette_sampled(df, clean_major("major"), ("literary", "scientific")).first()
    assert got["n"] == n and got["n_scored"] == 5000
    zg = (g - g.mean()) / g.std()
    za = (a - a.mean()) / a.std()
    lab = (major == "scientific").astype(int)
    total = 0.0
    for start in range(0, n, 1000):  # exact value in slices to bound memory
        d = np.hypot(zg[start:start + 1000, None] - zg[None, :], za[start:start + 1000, None] - za[None, :])
        own = lab[start:start + 1000]
        same = (lab[None, :] == own[:, None])
        n_same = same.sum(axis=1)
        a_ = (d * same).sum(axis=1) / (n_same - 1)
        b_ = (d * ~same).sum(axis=1) / (~same).sum(axis=1)
        total += np.where(n_same <= 1, 0.0, (b_ - a_) / np.maximum(a_, b_)).sum()
    assert abs(got["silhouette"] - total / n) <= 0.02
