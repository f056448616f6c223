"""Laws that named jobs must satisfy on the small data folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import univariate as U
from cohortlens.plans import analyses as A
from cohortlens.plans import jobs
from cohortlens.session import new_run_dir
from cohortlens.sources.results import append_result_list, outlier_ids_from_bodies, read_result_bodies


def test_approximate_fences_come_from_near_quartiles(spark, small_dir):
    out = jobs.iqr_outliers_approx(spark, small_dir).collect()
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    vals = np.sort(np.array([r[0] for r in students.where(F.col("average_grade").isNotNull() & ~F.isnan("average_grade"))
                             .select("average_grade").collect()]))
    n = len(vals)
    if out:
        lo, hi = out[0]["lower_fence"], out[0]["upper_fence"]
        # Fences are q1 - 1.5 iqr and q3 + 1.5 iqr, so q1 and q3 are recovered from them.
        q1 = (2.5 * lo + 1.5 * hi) / 4.0
        q3 = (1.5 * lo + 2.5 * hi) / 4.0
        for q, p in ((q1, 0.25), (q3, 0.75)):
            nearest = vals[np.argmin(np.abs(vals - q))]
            assert abs(nearest - q) < 1e-9
            assert np.searchsorted(vals, nearest, "left") <= (p + 0.01) * n + 1
            assert np.searchsorted(vals, nearest, "right") >= (p - 0.01) * n
        flagged = {r["student_id"] for r in out}
        for r in students.collect():
            g = r["average_grade"]
            if g is not None and g == g and (g < lo or g > hi):
                assert r["student_id"] in flagged


def test_seed_collisions_are_real(spark, data_root):
    out = jobs.name_hash_collisions(spark, f"{data_root}/sf0.01").collect()
    seeds = {}
    for row in jobs.name_hash(spark, f"{data_root}/sf0.01").where("name_key <> ''").collect():
        seeds.setdefault(row["seed"], set()).add(row["name_key"])
    assert {r["seed"]: r["name_keys"] for r in out} == {s: sorted(ks) for s, ks in seeds.items() if len(ks) >= 2}


def test_outlier_ids_of_a_long_document(spark):
    # made-up documents: a long list, a truncated one and a missing one
    ids = ", ".join(f'{{"student_id": "E{i:07d}"}}' for i in range(200_000))
    body = '{"zscore_detection": {"n_outliers": 200000, "students": [' + ids + "]}}"
    scan = outlier_ids_from_bodies(spark.createDataFrame([(body,), (body[:-9],), (None,)], "body string"))
    assert scan.ids.count() == 200_000
    assert tuple(scan.health.first()) == (3, 1, 2)
    assert "parse_json" not in scan.ids._jdf.queryExecution().toString()  # that type has a size limit


def test_univariate_report_counts_its_lists(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/students.parquet")
    out = new_run_dir(spark, "test-univariate")
    row = A.univariate_report(s, out).first()
    assert row["n_iqr_outliers"] == U.iqr_outliers(s).count()
    assert row["n_z_outliers"] == row["n_z_low"] + row["n_z_high"] == U.zscore_outliers(s).count()
    stored = A.stored_outlier_ids(spark, f"{out}/results_univariate").collect()
    assert {r[0] for r in stored} == {r["student_id"] for r in U.zscore_outliers(s).collect()}
    assert spark.read.parquet(f"{out}/histogram").count() and spark.read.parquet(f"{out}/box_summary").count() == 1


def test_long_result_lists_are_cut_into_slices(spark):
    rows = spark.range(50_000).select(F.format_string("E%03d", "id").alias("student_id"))
    path = new_run_dir(spark, "test-slices")
    append_result_list(rows, ["student_id"], "zscore_detection.students", path)
    sizes = [r[0] for r in spark.read.json(path).select(F.size("zscore_detection.students")).collect()]
    assert sum(sizes) == 50_000 and max(sizes) <= 8192
    assert outlier_ids_from_bodies(read_result_bodies(spark, path)).ids.count() == 50_000


def test_bivariate_report_agrees_with_its_parts(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/students.parquet")
    out = new_run_dir(spark, "test-bivariate")
    row = A.bivariate_report(s, out).first()
    normal = row["normal_x"] and row["normal_y"]
    assert row["method"] == ("Pearson" if normal else "Spearman")
    assert row["coefficient"] == (row["pearson_r"] if normal else row["spearman_rho"])
    assert abs(row["r_squared"] - row["pearson_r"] ** 2) < 1e-9
    listed = spark.read.json(f"{out}/results_bivariate").select(F.explode("counter_examples.kind").alias("kind"))
    kinds = {r["kind"]: r["count"] for r in listed.groupBy("kind").count().collect()}
    assert kinds.get("high_attendance_fail", 0) == row["n_high_attendance_fail"]
    assert kinds.get("low_attendance_succeed", 0) == row["n_low_attendance_succeed"]


def test_sweep_selects_k_from_its_own_values(spark, small_dir):
    sweep = {r["k"]: r for r in jobs.auto_kmeans(spark, small_dir).collect()}
    inertia, silhouette = ({k: r[c] for k, r in sweep.items()} for c in ("inertia", "silhouette"))
    assert sorted(sweep) == list(range(2, 9))
    bends = {k: inertia[k - 1] - 2 * inertia[k] + inertia[k + 1] for k in range(3, 8)}
    want = min(max(bends, key=bends.get), max(silhouette, key=silhouette.get))
    assert [k for k, r in sweep.items() if r["selected"]] == [want]
    alone = {r["k"]: r["inertia"] for r in jobs.inertia_sweep(spark, small_dir).collect()}
    assert alone.keys() == inertia.keys() and all(abs(alone[k] - inertia[k]) <= 1e-6 * inertia[k] for k in alone)


def test_clustering_report_places_every_outlier(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/students.parquet")
    out = new_run_dir(spark, "test-clustering")
    result = A.clustering_report(s, out)
    row = result.summary.first()
    clusters = spark.read.parquet(f"{out}/clusters")
    assert row["n"] == clusters.count() == sum(r["n"] for r in result.profiles.collect())
    assert row["k_selected"] == row["n_clusters"] == clusters.select("cluster").distinct().count()
    flagged = U.zscore_outliers(s).join(clusters.select("student_id"), "student_id", "left_semi").count()
    listed = spark.read.json(f"{out}/results_clustering").select(F.explode("overlap.students")).count()
    assert row["n_z_outliers"] == row["n_z_outliers_in_clusters"] == flagged == listed


def test_classification_report_metrics_follow_from_counts(spark, small_dir):
    out = new_run_dir(spark, "test-classification")
    rows = A.classification_report(spark.read.parquet(f"{small_dir}/students.parquet"), out).summary.collect()
    assert {r["model"] for r in rows} == {"logistic_regression", "decision_tree"} and sum(r["selected"] for r in rows) == 1
    for r in rows:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
        assert abs(r["accuracy"] - (r["tn"] + r["tp"]) / r["n_test"]) < 1e-9
    listed = spark.read.json(f"{out}/results_classification").select(F.explode("errors.rows")).count()
    assert listed == sum(r["fp"] + r["fn"] for r in rows)
    assert spark.read.parquet(f"{out}/decision_surface").count() == 90_000


def test_full_run_stores_every_analysis(spark, small_dir):
    rows = {r["analysis"]: r for r in jobs.full_analysis_run(spark, small_dir).collect()}
    assert list(rows) == ["generation", "univariate", "bivariate", "clustering", "classification"]
    n = spark.read.parquet(f"{small_dir}/students.parquet").count()
    assert rows["generation"]["n"] == rows["univariate"]["n"] == rows["clustering"]["n"] == n
    assert jobs.seeded_student_generation(spark, small_dir).count() == n
    for name in ("univariate", "bivariate", "clustering", "classification"):
        assert spark.read.json(f"{rows[name]['output']}/results_{name}").count() >= 1
