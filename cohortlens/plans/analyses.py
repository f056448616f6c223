"""The four analyses of a students table, each writing a JSON result document.

- univariate: distribution of the grade, IQR and z-score outliers, chart data;
- bivariate: normality, correlation choice, regression, reliability, counter-examples;
- clustering: k sweep, chosen k, profiles, overlap with the z-score outliers;
- classification: split, scaling, two classifiers, metrics, choice, errors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classification as CL
from ..operators import clustering as K
from ..operators import correlation as C
from ..operators import evaluation as E
from ..operators import records as REC
from ..operators import regression as R
from ..operators import univariate as U
from ..sources.results import (
    append_result_list,
    outlier_ids_from_bodies,
    read_result_bodies,
    read_result_document,
    write_result_document,
)
from ..session import ensure_checkpoint_dir, stored
from .common import materialize, one_row

RECORD = ("student_id", "average_grade", "attendance", "major")


def univariate_report(students: DataFrame, out_dir: str, column: str = "average_grade",
                      multiplier: float = 1.5, threshold: float = 2.0) -> DataFrame:
    """Statistics, both outlier lists, histogram and box data; writes
    ``results_univariate`` (JSON), ``histogram`` and ``box_summary`` under ``out_dir``."""
    spark = students.sparkSession
    # Exact quartiles bring all values together, so they are computed once for all that follows.
    spread = materialize(one_row(spark, s=U.descriptive_stats(students, column), f=U.iqr_fences(students, column, multiplier)))
    stats, fences = spread.select("s.*"), spread.select("f.*")
    iqr_rows = U.iqr_outliers(students, column, multiplier, fences=fences)
    z_stats = U.zscore_stats(students, column)
    z_rows = U.zscore_outliers(students, column, threshold)
    iqr_count = iqr_rows.agg(F.count(F.lit(1)).alias("n"))
    z_counts = z_rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type_z") == "low").alias("low"),
        F.count_if(F.col("type_z") == "high").alias("high"),
    )
    parts = one_row(spark, s=stats, f=fences, ic=iqr_count, zs=z_stats, zc=z_counts)
    doc = parts.select(
        F.lit(column).alias("indicator"),
        F.col("s").alias("descriptive_statistics"),
        F.struct(
            F.struct(F.col("f.q1").alias("q1"), F.col("f.q3").alias("q3"), F.lit(multiplier).alias("multiplier"),
                     F.col("f.lower_fence").alias("lower_fence"), F.col("f.upper_fence").alias("upper_fence")).alias("parameters"),
            F.col("ic.n").alias("n_outliers"),
        ).alias("iqr_detection"),
        F.struct(
            F.struct(F.col("zs.mean").alias("mean"), F.col("zs.std_dev").alias("std_dev"),
                     F.lit(threshold).alias("z_threshold")).alias("parameters"),
            F.col("zc.n").alias("n_outliers"), F.col("zc.low").alias("n_low"), F.col("zc.high").alias("n_high"),
        ).alias("zscore_detection"),
    )
    results = write_result_document(doc, f"{out_dir}/results_univariate")
    append_result_list(iqr_rows, [*RECORD, "type_iqr"], "iqr_detection.students", results)
    append_result_list(z_rows, [*RECORD, "z_score", "type_z"], "zscore_detection.students", results)
    U.histogram(students, column).write.mode("overwrite").parquet(f"{out_dir}/histogram")
    U.box_summary(students, column, multiplier, threshold).write.mode("overwrite").parquet(f"{out_dir}/box_summary")
    document = read_result_document(spark, results, doc.schema).where(F.col("indicator").isNotNull())
    z = F.col("zscore_detection")
    return document.select(
        F.col("descriptive_statistics.n").cast("bigint").alias("n"),
        *[F.col(f"descriptive_statistics.{c}").cast("double").alias(c)
          for c in ("mean", "median", "std_dev", "q1", "q3", "iqr", "minimum", "maximum")],
        F.col("iqr_detection.parameters.lower_fence").cast("double").alias("lower_fence"),
        F.col("iqr_detection.parameters.upper_fence").cast("double").alias("upper_fence"),
        F.col("iqr_detection.n_outliers").cast("bigint").alias("n_iqr_outliers"),
        z["parameters"]["mean"].cast("double").alias("z_mean"),
        z["parameters"]["std_dev"].cast("double").alias("z_std_dev"),
        z["n_outliers"].cast("bigint").alias("n_z_outliers"),
        z["n_low"].cast("bigint").alias("n_z_low"),
        z["n_high"].cast("bigint").alias("n_z_high"),
    )


def bivariate_report(students: DataFrame, out_dir: str, x: str = "attendance", y: str = "average_grade",
                     alert: float = 4.5, threshold_sigma: float = 1.5) -> DataFrame:
    """Normality, chosen correlation, regression and its reliability, counter-examples.

    Writes ``results_bivariate`` (JSON, with the counter-example and top-surprise
    lists) and ``regression_band`` under ``out_dir``.
    """
    spark = students.sparkSession
    sw = materialize(C.shapiro_wilk(students, (x, y)))
    flags = sw.agg(
        F.max(F.when(F.col("column_name") == x, F.col("normal"))).alias("normal_x"),
        F.max(F.when(F.col("column_name") == y, F.col("normal"))).alias("normal_y"),
    )
    pr = materialize(C.pearson(students, x, y))
    sr = materialize(C.spearman(students, x, y))
    auto = C.auto_correlation(students, x, y, sw, pr, sr)
    model = materialize(R.ols_fit(students, x, y, extra=True))
    rel = R.prediction_reliability(model, alert)
    ce = R.counter_examples(students, x, y, threshold_sigma=threshold_sigma, model=model)
    ce_counts = ce.agg(
        F.count_if(F.col("kind") == "high_attendance_fail").alias("hi"),
        F.count_if(F.col("kind") == "low_attendance_succeed").alias("lo"),
    )
    top = R.top_surprises(students, 3, x, y, model=model)
    top_list = top.agg(F.sort_array(F.collect_list(F.struct("rank", "student_id", "residual"))).alias("records"))
    parts = one_row(spark, f=flags, a=auto, p=pr, s=sr, m=model, r=rel, c=ce_counts, tl=top_list)
    summary_cols = [
        F.col("f.normal_x").alias("normal_x"), F.col("f.normal_y").alias("normal_y"),
        F.col("a.method").alias("method"), F.col("a.coefficient").alias("coefficient"), F.col("a.p_value").alias("p_value"),
        F.col("a.strength").alias("strength"), F.col("a.direction").alias("direction"),
        F.col("p.r").alias("pearson_r"), F.col("s.rho").alias("spearman_rho"),
        F.col("m.slope").alias("slope"), F.col("m.intercept").alias("intercept"), F.col("m.r_squared").alias("r_squared"),
        F.col("m.rmse").alias("rmse"), F.col("m.p_value_slope").alias("p_value_slope"),
        F.col("r.min_half_width").alias("min_half_width"), F.col("r.reliable_from").alias("reliable_from"),
        F.col("r.reliable_to").alias("reliable_to"), F.col("r.globally_unreliable").alias("globally_unreliable"),
        F.col("c.hi").cast("bigint").alias("n_high_attendance_fail"),
        F.col("c.lo").cast("bigint").alias("n_low_attendance_succeed"),
    ]
    doc = parts.select(
        F.struct(*summary_cols).alias("summary"),
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")).alias("variables"),
        F.col("a").alias("correlation"), F.col("m").alias("regression"), F.col("r").alias("reliability"),
        F.col("tl.records").alias("top_surprises"),
    )
    results = write_result_document(doc, f"{out_dir}/results_bivariate")
    append_result_list(ce, ["student_id", "kind", x, y, "predicted_grade", "residual", "major"], "counter_examples", results)
    R.regression_band(model).write.mode("overwrite").parquet(f"{out_dir}/regression_band")
    document = read_result_document(spark, results, doc.schema).where(F.col("summary").isNotNull())
    return document.select("summary.*")


@dataclass
class ClusteringResult:
    summary: DataFrame
    sweep: K.KSweep
    assigned: DataFrame
    profiles: DataFrame
    overlap: DataFrame  # cluster, n_outliers


def clustered_students(students: DataFrame, sweep: K.KSweep) -> DataFrame:
    """Used students with the cluster of the selected k and their original values."""
    fit = sweep.fits[sweep.k]
    pts = K.standardize(students, keep=("student_id",))
    return K.assign_clusters(pts, fit)


def clustering_report(students: DataFrame, out_dir: str, outlier_ids: DataFrame | None = None,
                      ks=range(2, 9), seed: int = 42) -> ClusteringResult:
    """Sweep k, choose it, profile the clusters and cross-check z-score outliers.

    ``outlier_ids`` are the ids flagged by the univariate analysis (read from
    its stored result); writes ``results_clustering`` (JSON) and every student's
    cluster as the table ``clusters``.
    """
    spark = students.sparkSession
    sweep = K.kmeans_sweep(students, ks, seed)
    members = clustered_students(students, sweep)
    members.write.mode("overwrite").parquet(f"{out_dir}/clusters")
    assigned = spark.read.schema(members.schema).parquet(f"{out_dir}/clusters")
    profiles = materialize(K.cluster_profiles(assigned))
    if outlier_ids is None:
        outlier_ids = U.zscore_outliers(students).select("student_id")
    flagged = assigned.select("cluster", "student_id").join(outlier_ids.select("student_id").distinct(), "student_id", "left_semi")
    overlap = materialize(flagged.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_outliers")))
    n_used = assigned.agg(F.count(F.lit(1)).alias("n"))
    n_out = flagged.agg(F.count(F.lit(1)).alias("n"))
    n_in = overlap.agg(F.coalesce(F.sum("n_outliers"), F.lit(0)).alias("n"))
    sel = sweep.table.where(F.col("selected")).select("k", "silhouette")
    parts = materialize(one_row(spark, u=n_used, o=n_out, i=n_in, s=sel))
    summary = parts.select(
        F.col("u.n").cast("bigint").alias("n"),
        F.col("s.k").cast("int").alias("k_selected"),
        F.col("s.silhouette").alias("silhouette_selected"),
        F.col("s.k").cast("int").alias("n_clusters"),
        F.col("o.n").cast("bigint").alias("n_z_outliers"),
        F.col("i.n").cast("bigint").alias("n_z_outliers_in_clusters"),
    )
    doc = one_row(
        spark,
        sweep=sweep.table.agg(F.sort_array(F.collect_list(F.struct("k", "inertia", "silhouette", "selected"))).alias("ks")),
        profiles=profiles.agg(F.sort_array(F.collect_list(F.struct(*profiles.columns))).alias("clusters")),
        overlap=overlap.agg(F.sort_array(F.collect_list(F.struct(*overlap.columns))).alias("clusters")),
        summary=summary,
    )
    results = write_result_document(doc, f"{out_dir}/results_clustering")
    append_result_list(flagged, ["cluster", "student_id"], "overlap.students", results)
    return ClusteringResult(summary, sweep, assigned, profiles, overlap)


def stored_outlier_ids(spark: SparkSession, result_dir: str) -> DataFrame:
    """Outlier ids listed in stored univariate results (empty if none are stored)."""
    return outlier_ids_from_bodies(read_result_bodies(spark, result_dir)).ids.select("student_id")


@dataclass
class ClassificationResult:
    summary: DataFrame
    predictions: DataFrame
    surface: DataFrame


def classification_report(students: DataFrame, out_dir: str, test_size: float = 0.30, seed: int = 42,
                          max_depth: int = 4) -> ClassificationResult:
    """Split, train-only scaling, logistic regression and a Gini tree, their test
    metrics, the chosen model and the error analysis. Writes ``results_classification``
    (JSON with metrics and error lists) and the chosen model's ``decision_surface``."""
    scaled, stats = CL.train_scaling(stored(CL.stratified_split(students, test_size, seed), "split"))
    scaled = scaled.persist()
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    lr = CL.fit_logistic(train)
    tree = CL.fit_tree(train, list(CL.Z_NAMES), max_depth=max_depth, seed=seed)
    preds = test.select(
        "student_id", "label", "average_grade", "attendance",
        F.lit("logistic_regression").alias("model"), lr.predict().alias("prediction"),
    ).unionByName(
        test.select(
            "student_id", "label", "average_grade", "attendance",
            F.lit("decision_tree").alias("model"), CL.tree_predict(tree, list(CL.Z_NAMES)).alias("prediction"),
        )
    )
    ensure_checkpoint_dir(students.sparkSession)
    preds = preds.checkpoint(eager=True)
    metrics = E.confusion_metrics(preds, ["model"])
    errors = E.error_summary(preds, ["model"])
    choice = E.choose_model(metrics.withColumn("_k", F.lit(1)), ["_k"])
    summary = metrics.join(errors.select("model", "n_test", "error_rate_pct", "bias"), "model")
    summary = summary.withColumn("selected", F.col("model") == choice.select("selected_model").scalar())
    summary = materialize(summary.select(
        "model", "n_test", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "error_rate_pct", "bias", "selected",
    ))
    wrong = E.misclassified(preds.withColumn("prediction_id", F.lit(None).cast("bigint")).withColumn("run_id", F.lit(None).cast("bigint")),
                            preds.select("student_id", "average_grade", "attendance").distinct(), keys=("model",))
    doc = one_row(
        students.sparkSession,
        models=summary.agg(F.sort_array(F.collect_list(F.struct(*summary.columns))).alias("models")),
    )
    results = write_result_document(doc, f"{out_dir}/results_classification")
    append_result_list(wrong, ["model", "kind", "student_id", "average_grade", "attendance"], "errors.rows", results)
    selected = summary.where(F.col("selected")).first()["model"]
    grid = CL.decision_grid(scaled, stats, lr)
    if selected == "decision_tree":
        grid = grid.withColumn("prediction", CL.tree_predict(tree, list(CL.Z_NAMES)))
    grid.write.mode("overwrite").parquet(f"{out_dir}/decision_surface")
    scaled.unpersist()
    return ClassificationResult(summary, preds, grid)


def current_students_report(students: DataFrame, out_dir: str) -> DataFrame:
    """One row with the main figures of all four analyses of the valid students.

    Writes the valid students (``analysis``), the others with a reason (``quarantine``) and the
    result documents of the four analyses under ``out_dir``. The clustering takes its outliers
    from the stored univariate result.
    """
    spark = students.sparkSession
    checked = REC.students_validation(students).persist()
    checked.where("valid").drop("valid", "reason").withColumnRenamed("major_clean", "major").write.parquet(f"{out_dir}/analysis")
    checked.where("not valid").write.parquet(f"{out_dir}/quarantine")
    n_current = checked.count()
    checked.unpersist()
    valid = spark.read.parquet(f"{out_dir}/analysis")
    grade = univariate_report(valid, f"{out_dir}/univariate").first()
    trend = bivariate_report(valid, f"{out_dir}/bivariate").first()
    groups = clustering_report(valid, f"{out_dir}/clustering", stored_outlier_ids(spark, f"{out_dir}/univariate/results_univariate"))
    major = classification_report(valid, f"{out_dir}/classification").summary.where("selected").first()
    row = (
        n_current, grade["n"], grade["mean"], grade["std_dev"], grade["n_iqr_outliers"], grade["n_z_outliers"],
        trend["pearson_r"], trend["spearman_rho"], trend["slope"], trend["intercept"], trend["r_squared"],
        groups.sweep.k, major["model"], major["accuracy"],
    )
    return spark.createDataFrame([row], (
        "n_current bigint, n_valid bigint, mean_grade double, std_dev double, n_iqr_outliers bigint, n_z_outliers bigint, "
        "pearson_r double, spearman_rho double, slope double, intercept double, r_squared double, k_selected int, "
        "selected_model string, accuracy double"
    ))
