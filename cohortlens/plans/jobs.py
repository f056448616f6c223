"""Named jobs: each reads the tables it needs from a data folder and returns
its result as a DataFrame. Jobs that store results write under a fresh folder
inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one
``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import name_key as name_key_expr
from ..functions.names import name_key as name_key_of
from ..functions.names import name_seed
from ..functions.numeric import clean_major, is_value
from ..operators import classification as CL
from ..operators import clustering as K
from ..operators import correlation as C
from ..operators import evaluation as E
from ..operators import profile as P
from ..operators import records as REC
from ..operators import regression as R
from ..operators import synthetic as SYN
from ..operators import univariate as U
from ..session import new_run_dir, stored
from ..sources import csv_files
from ..sources.results import (
    ZSCORE_DETECTION_SCHEMA,
    outlier_ids_from_bodies,
    read_result_document,
    write_result_document,
)
from ..sources.roster import column_types, infer_roster_types, parse_roster, split_fields
from ..sources.tables import read_table
from . import analyses as A
from .common import materialize, one_row

# Full name whose key seeds the generated students table unless another is given.
DEFAULT_GENERATOR_NAME = "Dupont Éloïse"
STUDENTS_SCHEMA = (
    "student_id string, full_name string, school_id bigint, cohort_year int, average_grade double, "
    "attendance double, major string, exported_at timestamp"
)


def _students(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "students")


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return REC.dedup_by_key(read_table(spark, base_dir, "model_predictions"), "prediction_id")


# ---- profiles and univariate statistics ----------------------------------

def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five students in id order."""
    return P.preview(_students(spark, base_dir))


def describe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of the students' numeric columns."""
    return P.describe_table(_students(spark, base_dir), ["school_id", "cohort_year", "average_grade", "attendance"])


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per major value exactly as stored."""
    return P.value_counts(_students(spark, base_dir), "major")


def descriptive_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution summary of the students' average grade."""
    return U.descriptive_stats(_students(spark, base_dir), "average_grade")


def descriptive_stats_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary per school."""
    return U.descriptive_stats(_students(spark, base_dir), "average_grade", ["school_id"])


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students outside the interquartile fences of the average grade."""
    df = U.iqr_outliers(_students(spark, base_dir), "average_grade")
    return df.select("student_id", "average_grade", "attendance", "major", "type_iqr", "lower_fence", "upper_fence")


def iqr_outliers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR outliers with fences from sketch quartiles (rank error below 0.01 n)."""
    students = _students(spark, base_dir)
    q = U.approx_quantiles(students, "average_grade", [0.25, 0.75], relative_error=0.0005)
    fences = q.agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    ).select(
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    df = U.iqr_outliers(students, "average_grade", fences=fences)
    return df.select("student_id", "average_grade", "attendance", "major", "type_iqr", "lower_fence", "upper_fence")


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students more than two sample sds from the mean grade."""
    df = U.zscore_outliers(_students(spark, base_dir), "average_grade", 2.0)
    return df.select("student_id", "average_grade", "attendance", "major", "z_score", "type_z", "mean", "std_dev")


def zscore_outliers_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students atypical within their own school."""
    df = U.zscore_outliers(_students(spark, base_dir), "average_grade", 2.0, ["school_id"], keep=("student_id",))
    return df.select("school_id", "student_id", "average_grade", "z_score", "type_z", "mean", "std_dev")


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 equal-width bins of the average grade."""
    return U.histogram(_students(spark, base_dir), "average_grade", 15)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot data of the average grade."""
    return U.box_summary(_students(spark, base_dir), "average_grade")


def univariate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole univariate analysis of the grade; stores its JSON result."""
    return A.univariate_report(_students(spark, base_dir), new_run_dir(spark, "univariate"))


# ---- raw marks ------------------------------------------------------------

def _used_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return REC.clean_marks(read_table(spark, base_dir, "grade_records")).where(F.col("_used"))


def school_subject_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable marks profiled per school and subject."""
    return REC.school_subject_stats(read_table(spark, base_dir, "grade_records"))


def describe_grade_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the coefficient and mark columns of the deduplicated marks."""
    g = REC.dedup_by_key(read_table(spark, base_dir, "grade_records"), "record_id")
    return P.describe_table(g, ["coefficient", "mark"])


def iqr_outliers_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks outside their subject's interquartile fences (impossible marks included)."""
    marks = REC.clean_marks(read_table(spark, base_dir, "grade_records"))
    df = U.iqr_outliers(marks, "mark", 1.5, ["subject"], keep=("record_id", "student_id"))
    return df.select("record_id", "student_id", "subject", "mark", "type_iqr", "lower_fence", "upper_fence")


def subject_mark_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """15-bin histogram of usable marks per subject."""
    return U.histogram(_used_marks(spark, base_dir), "mark", 15, ["subject"])


def approx_mark_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles of usable marks per subject from a mergeable sketch."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return U.approx_quantiles(_used_marks(spark, base_dir), "mark", probs, ["subject"], relative_error=0.001)


def mark_zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable marks more than two sample sds from their subject's mean."""
    df = U.zscore_outliers(_used_marks(spark, base_dir), "mark", 2.0, ["subject"], keep=("record_id", "student_id"))
    return df.select("record_id", "student_id", "subject", "mark", "z_score", "type_z")


def student_marks_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted average mark per student and term, and for the whole year."""
    return REC.student_marks_average(read_table(spark, base_dir, "grade_records"))


def grade_records_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks with re-deliveries removed, written as a clean table and read back."""
    out = new_run_dir(spark, "grade_records_clean")
    REC.dedup_by_key(read_table(spark, base_dir, "grade_records"), "record_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---- attendance, students feed and the analysis table --------------------

def attendance_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance percentage per student from roll calls."""
    return REC.attendance_rates(read_table(spark, base_dir, "attendance_events"))


def school_attendance_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rates summarised per school, with students below 80%."""
    rates = REC.attendance_rates(read_table(spark, base_dir, "attendance_events"))
    return REC.school_attendance(rates, _students(spark, base_dir))


def attendance_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rate per school and month from counted roll calls."""
    calls = REC.final_roll_calls(read_table(spark, base_dir, "attendance_events"))
    return REC.attendance_by_month(calls, _students(spark, base_dir))


def students_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity of every students row; valid rows and the quarantine are written."""
    checked = REC.students_validation(_students(spark, base_dir)).persist()
    out = new_run_dir(spark, "students_validation")
    checked.where(F.col("valid")).write.mode("overwrite").parquet(f"{out}/analysis")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.unpersist()
    return spark.read.parquet(f"{out}/analysis").unionByName(spark.read.parquet(f"{out}/quarantine"))


def student_updates_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current students after applying the change feed (written as a table)."""
    current = REC.merge_student_changes(_students(spark, base_dir), read_table(spark, base_dir, "student_updates"))
    out = new_run_dir(spark, "students_current")
    current.write.parquet(out)
    return spark.read.schema(current.schema).parquet(out)


def student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of each student with the time they held, written as a table."""
    history = REC.student_history(_students(spark, base_dir), read_table(spark, base_dir, "student_updates"))
    return stored(history, "student_history")


def mark_drift_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the mean mark between terms per school and subject, with a test."""
    return REC.mark_drift(read_table(spark, base_dir, "grade_records"))


def attendance_effect_within_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a student's marks rise in months of better attendance."""
    months = REC.student_months(read_table(spark, base_dir, "grade_records"), read_table(spark, base_dir, "attendance_events"))
    fit = R.within_fit(months, "student_id", "attendance", "avg_mark")
    return fit.withColumnsRenamed({"n_units": "n_students", "n": "n_months"})


def student_profile_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis table from the snapshot, rebuilt averages and attendance rates."""
    students = _students(spark, base_dir)
    avg = REC.student_marks_average(read_table(spark, base_dir, "grade_records"))
    rates = REC.attendance_rates(read_table(spark, base_dir, "attendance_events"))
    out = new_run_dir(spark, "student_profile")
    REC.student_profile(students, avg, rates).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def profile_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year average mark regressed on the attendance rate, over students with both."""
    avg = REC.student_marks_average(read_table(spark, base_dir, "grade_records")).where(F.col("term") == "ALL")
    rates = REC.attendance_rates(read_table(spark, base_dir, "attendance_events"))
    joined = avg.select("student_id", "avg_mark").join(rates.select("student_id", "attendance"), "student_id")
    return R.ols_fit(joined, "attendance", "avg_mark")


def school_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile line per school."""
    return REC.school_summary(read_table(spark, base_dir, "schools"), _students(spark, base_dir))


def major_counts_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per school, cohort and cleaned major."""
    return REC.major_counts(_students(spark, base_dir))


# ---- names and generation ---------------------------------------------------

def name_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised name key of every named student."""
    s = _students(spark, base_dir).where(F.col("full_name").isNotNull())
    return s.select("student_id", "full_name", name_key_expr("full_name").alias("name_key"))


def name_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed derived from each student's name key."""
    k = name_key(spark, base_dir)
    return k.select("student_id", "name_key", name_seed("name_key").alias("seed"))


def name_hash_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeds shared by distinct name keys."""
    h = name_hash(spark, base_dir).where(F.length("name_key") > 0)
    g = h.groupBy("seed").agg(
        F.sort_array(F.collect_set("name_key")).alias("name_keys"), F.count(F.lit(1)).alias("n_students")
    )
    g = g.where(F.size("name_keys") >= 2)
    return g.select("seed", F.size("name_keys").cast("bigint").alias("n_keys"), "name_keys", F.col("n_students").cast("bigint"))


def _generation_inputs(spark: SparkSession, base_dir: str, full_name: str = DEFAULT_GENERATOR_NAME) -> tuple[int, int]:
    n = _students(spark, base_dir).count()
    seed = spark.range(1).select(name_seed(name_key_of(F.lit(full_name)), strict=True)).first()[0]
    return n, seed


def correlated_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic students with correlated grade and attendance (as many as students)."""
    n, seed = _generation_inputs(spark, base_dir)
    return SYN.correlated_table(spark, n, seed)


def noisy_score_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic students labelled by a noisy linear score."""
    n, seed = _generation_inputs(spark, base_dir)
    return SYN.noisy_score_label(spark, n, seed)


def seeded_student_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generate step: seed from a name, labelled table, CSV export, profile.

    Writes the CSV and the profile (preview, description, major counts) and
    returns the table read back from the CSV.
    """
    n, seed = _generation_inputs(spark, base_dir)
    table = SYN.noisy_score_label(spark, n, seed)
    out = new_run_dir(spark, "generated")
    csv_files.write_csv(table, f"{out}/students_data")
    back = csv_files.read_csv(spark, f"{out}/students_data", "student_id string, average_grade double, attendance double, major string")
    P.preview(back).write.mode("overwrite").parquet(f"{out}/preview")
    P.describe_table(back, ["average_grade", "attendance"]).write.mode("overwrite").parquet(f"{out}/describe")
    P.value_counts(back, "major").write.mode("overwrite").parquet(f"{out}/major_counts")
    return back


def full_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generate students from a name-derived seed, then run the four analyses,
    each writing its result document; returns one line per analysis."""
    n, seed = _generation_inputs(spark, base_dir)
    out = new_run_dir(spark, "full_run")
    table = SYN.noisy_score_label(spark, n, seed)
    csv_files.write_csv(table, f"{out}/students_data")
    students = csv_files.read_csv(spark, f"{out}/students_data", "student_id string, average_grade double, attendance double, major string")
    uni = A.univariate_report(students, f"{out}/univariate")
    biv = A.bivariate_report(students, f"{out}/bivariate")
    ids = A.stored_outlier_ids(spark, f"{out}/univariate/results_univariate")
    clu = A.clustering_report(students, f"{out}/clustering", ids)
    cla = A.classification_report(students, f"{out}/classification")
    rows = [
        ("generation", f"{out}/students_data", int(n)),
        ("univariate", f"{out}/univariate", int(uni.first()["n"])),
        ("bivariate", f"{out}/bivariate", int(biv.count())),
        ("clustering", f"{out}/clustering", int(clu.summary.first()["n"])),
        ("classification", f"{out}/classification", int(cla.summary.agg(F.sum("n_test")).first()[0])),
    ]
    return spark.createDataFrame(rows, "analysis string, output string, n bigint")


# ---- bivariate ---------------------------------------------------------------

def shapiro_wilk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normality of attendance and average grade."""
    return C.shapiro_wilk(_students(spark, base_dir), ("attendance", "average_grade"))


def pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of attendance and grade."""
    return C.pearson(_students(spark, base_dir))


def spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of attendance and grade."""
    return C.spearman(_students(spark, base_dir))


def auto_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation method chosen by normality, with strength and direction."""
    return C.auto_correlation(_students(spark, base_dir))


def correlation_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman correlations per school."""
    s = _students(spark, base_dir)
    p = C.pearson(s, by=["school_id"]).select("school_id", "n", F.col("r").alias("pearson_r"), F.col("p_value").alias("pearson_p"))
    r = C.spearman(s, by=["school_id"]).select("school_id", F.col("rho").alias("spearman_rho"), F.col("p_value").alias("spearman_p"))
    return p.join(r, "school_id", "left").select("school_id", "n", "pearson_r", "pearson_p", "spearman_rho", "spearman_p")


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade on attendance: the model row."""
    return R.ols_fit(_students(spark, base_dir))


def ols_fit_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model row per school."""
    return R.ols_fit(_students(spark, base_dir), by=["school_id"])


def ols_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted grade, residual and flag per student."""
    return R.ols_residuals(_students(spark, base_dir))


def prediction_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted grade with a 95% interval for students whose grade is missing."""
    s = _students(spark, base_dir)
    model = R.ols_fit(s)
    missing = s.where(is_value("attendance") & ~is_value("average_grade"))
    return R.prediction_interval(missing, model)


def regression_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted line and 95% band on 200 attendance values."""
    return R.regression_band(R.ols_fit(_students(spark, base_dir), extra=True))


def prediction_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the model's intervals are narrow enough to use."""
    return R.prediction_reliability(R.ols_fit(_students(spark, base_dir), extra=True))


def counter_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students against the attendance trend."""
    return R.counter_examples(_students(spark, base_dir))


def top_surprises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three largest departures from the trend."""
    t = R.top_surprises(_students(spark, base_dir))
    return t.select("rank", "student_id", "attendance", "average_grade", "predicted_grade", "residual", "major")


def top_surprises_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three largest departures from each school's own trend."""
    t = R.top_surprises(_students(spark, base_dir), by=["school_id"], keep=())
    return t.select("school_id", "rank", "student_id", "attendance", "average_grade", "residual")


def bivariate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole bivariate analysis; stores its JSON result and band data."""
    return A.bivariate_report(_students(spark, base_dir), new_run_dir(spark, "bivariate"))


# ---- clustering ---------------------------------------------------------------

def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade and attendance centred and scaled by their population sd."""
    z = K.standardize(_students(spark, base_dir))
    return z.select("student_id", "average_grade", "attendance", "z_grade", "z_attendance")


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster (k = 2) and centroid of every used student."""
    return K.kmeans_assign(_students(spark, base_dir), 2)


def kmeans_assign_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two clusters of each school's own students, to compare profiles across schools."""
    possible = F.col("average_grade").between(0, 20) & F.col("attendance").between(0, 100)
    return K.kmeans_by_group(_students(spark, base_dir).where(possible))


def auto_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2..8 and the chosen k."""
    return K.kmeans_sweep(_students(spark, base_dir)).table


def inertia_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..8."""
    return K.inertia_sweep(_students(spark, base_dir))


def silhouette_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette for k = 2..8."""
    return auto_kmeans(spark, base_dir).select("k", "silhouette")


def silhouette_given_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact silhouette of the two majors."""
    return K.silhouette_given_labels(_students(spark, base_dir), clean_major("major"), ("literary", "scientific"))


def silhouette_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the majors from a bounded sample scored against all points."""
    return K.silhouette_sampled(_students(spark, base_dir), clean_major("major"), ("literary", "scientific"))


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the clusters of the chosen k."""
    s = _students(spark, base_dir)
    sweep = K.kmeans_sweep(s)
    return K.cluster_profiles(A.clustered_students(s, sweep))


def cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every student's cluster and its profile name, written next to the clustering result."""
    out = new_run_dir(spark, "clustering")
    result = A.clustering_report(_students(spark, base_dir), out)
    members = result.assigned.join(F.broadcast(result.profiles.select("cluster", "name")), "cluster")
    members.select("student_id", "cluster", "name").write.parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def outlier_cluster_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-score outliers per chosen cluster."""
    s = _students(spark, base_dir)
    sweep = K.kmeans_sweep(s)
    ids = U.zscore_outliers(s).select("student_id")
    return K.outlier_cluster_overlap(A.clustered_students(s, sweep), ids)


def clustering_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole clustering analysis, cross-checked with the stored univariate result."""
    s = _students(spark, base_dir)
    out = new_run_dir(spark, "clustering")
    A.univariate_report(s, f"{out}/univariate")
    ids = A.stored_outlier_ids(spark, f"{out}/univariate/results_univariate")
    return A.clustering_report(s, out, ids).summary


# ---- classification ----------------------------------------------------------

def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 split with exact class quotas."""
    return CL.stratified_split(_students(spark, base_dir)).select("student_id", "label", "split")


def train_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features scaled with train-only statistics."""
    scaled, _ = CL.train_scaling(CL.stratified_split(_students(spark, base_dir)))
    return scaled.select("student_id", "split", "average_grade", "attendance", "z_grade", "z_attendance")


def _logistic_inputs(spark: SparkSession, base_dir: str):
    rows = CL.labelled_rows(_students(spark, base_dir), ("student_id",))
    stats = K.scaling_stats(rows)
    z = K.apply_scaling(rows, stats)
    return z, stats


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) of the major on standardised features."""
    z, _ = _logistic_inputs(spark, base_dir)
    fit = CL.fit_logistic(z)
    counted = z.agg(F.count_if(fit.margin() > 0).alias("pos"))
    return counted.select(
        F.lit(fit.n).cast("bigint").alias("n"),
        F.lit(fit.intercept).alias("intercept"),
        F.lit(fit.coefficients[0]).alias("coef_grade"),
        F.lit(fit.coefficients[1]).alias("coef_attendance"),
        F.col("pos").cast("bigint").alias("n_predicted_positive"),
    )


def _valid_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students that pass all rules, with label 1 for the scientific major."""
    checked = REC.students_validation(_students(spark, base_dir), ("cohort_year",)).where("valid")
    return checked.withColumn("label", (F.col("major_clean") == CL.POSITIVE).cast("int"))


def major_model_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The major model fitted on all earlier cohorts and tested on each new one."""
    return CL.rolling_evaluation(_valid_students(spark, base_dir), "cohort_year", K.FEATURES)


def major_model_with_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether marks in each subject predict the major better than grade and attendance alone."""
    marks, rows = _used_marks(spark, base_dir), _valid_students(spark, base_dir)
    subjects = sorted(r[0] for r in marks.select("subject").distinct().collect())
    rows = CL.with_subject_means(rows, marks, subjects)
    latest = F.col("cohort_year") == rows.agg(F.max("cohort_year")).scalar()
    sets = {"base": K.FEATURES, "subjects": (*K.FEATURES, *[f"subject_{i}" for i in range(len(subjects))])}
    return CL.compare_feature_sets(rows, sets, latest)


def major_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested major for every student with usable values, and whether the recorded one differs."""
    return CL.suggest_majors(_students(spark, base_dir))


def decision_surface(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic predictions on a 300 x 300 grid of standardised features."""
    z, stats = _logistic_inputs(spark, base_dir)
    return CL.decision_grid(z, stats, CL.fit_logistic(z))


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-4 Gini tree of the major; class counts per leaf."""
    rows = CL.labelled_rows(_students(spark, base_dir), ("student_id",)).persist()
    feats = ["average_grade", "attendance"]
    model = CL.fit_tree(rows, feats)
    out = materialize(CL.leaf_counts(rows, model, feats))
    rows.unpersist()
    return out


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole classification analysis; stores its JSON result and decision surface."""
    return A.classification_report(_students(spark, base_dir), new_run_dir(spark, "classification")).summary


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and metrics per stored run and model."""
    return E.confusion_metrics(_predictions(spark, base_dir))


def compare_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The better model per run (logistic regression on ties)."""
    return E.choose_model(E.confusion_metrics(_predictions(spark, base_dir)))


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error counts, rate and bias per run and model."""
    return E.error_summary(_predictions(spark, base_dir))


def misclassified_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong predictions with the student's grade and attendance."""
    feats = _students(spark, base_dir).select("student_id", "average_grade", "attendance")
    m = E.misclassified(_predictions(spark, base_dir), feats)
    return m.select("prediction_id", "run_id", "model", "student_id", "kind", "average_grade", "attendance")


# ---- files: CSV and JSON -----------------------------------------------------

def roster_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good roster rows, typed; good rows and the quarantine are written."""
    parsed = parse_roster(read_table(spark, base_dir, "roster_csv"))
    out = new_run_dir(spark, "roster")
    parsed.good.write.mode("overwrite").parquet(f"{out}/students_roster")
    parsed.rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/students_roster")


def roster_csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster lines that fail validation, with the first failed rule."""
    return parse_roster(read_table(spark, base_dir, "roster_csv")).rejected


def roster_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type that each column of each roster file would be loaded with.

    The lines are written as CSV files, which one reader then takes in together. Values are counted by
    position before the columns' names come in from the headers.
    """
    out = new_run_dir(spark, "roster_files")
    files = stored(csv_files.write_line_files(read_table(spark, base_dir, "roster_csv"), out), "roster_headers")
    headers = files.select("file_name", "folder", F.posexplode(split_fields(F.col("header"))).alias("column", "column_name"))
    n = headers.agg(F.coalesce(F.max("column") + 1, F.lit(0))).first()[0]
    if n == 0:
        return spark.createDataFrame([], "file_name string, column_name string, inferred_type string, n_rows bigint, n_missing bigint")
    rows = csv_files.read_line_files(spark, out, n)
    values = rows.select("folder", F.posexplode(F.array(*[f"c{i}" for i in range(n)])).alias("column", "value"))
    types = headers.join(column_types(values, ("folder", "column")), ["folder", "column"], "left")
    none = F.lit(0).cast("bigint")
    return types.select(
        "file_name", "column_name", F.coalesce("inferred_type", F.lit("empty")).alias("inferred_type"),
        F.coalesce("n_rows", none).alias("n_rows"), F.coalesce("n_missing", none).alias("n_missing"),
    )


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster data lines with column types inferred from their text."""
    return infer_roster_types(read_table(spark, base_dir, "roster_csv"))


def students_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students written as CSV (overwriting) and read back with their schema."""
    out = f"{new_run_dir(spark, 'export')}/data/generated/students_csv"
    students = _students(spark, base_dir)
    csv_files.write_csv(students, out)
    return csv_files.read_csv(spark, out, STUDENTS_SCHEMA)


def result_outlier_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct z-score outlier ids in stored result documents."""
    scan = outlier_ids_from_bodies(read_table(spark, base_dir, "result_files"))
    out = new_run_dir(spark, "result_scan")
    scan.health.write.mode("overwrite").parquet(f"{out}/health")
    return scan.ids


def current_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's students, with the averages and attendance that marks and roll calls give."""
    current = REC.merge_student_changes(_students(spark, base_dir), read_table(spark, base_dir, "student_updates"))
    averages = REC.student_marks_average(read_table(spark, base_dir, "grade_records"))
    rates = REC.attendance_rates(read_table(spark, base_dir, "attendance_events"))
    return REC.with_rebuilt_values(current, averages, rates)


def current_year_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four analyses of today's students, from changes, marks and roll calls.

    The analysis table and the rejected students are written once; every figure describes the students of the former.
    """
    return A.current_students_report(current_students(spark, base_dir), new_run_dir(spark, "current_year"))


def results_json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-score outliers stored as a nested JSON document and read back."""
    s = _students(spark, base_dir)
    z = U.zscore_outliers(s, "average_grade", 2.0)
    st_ = U.zscore_stats(s, "average_grade")
    records = F.collect_list(F.struct("student_id", "average_grade", "attendance", "major", "z_score", "type_z"))
    recs = z.agg(F.struct(records.alias("students")).alias("r"))
    doc = one_row(spark, p=st_.select("mean", "std_dev"), l=recs).select("p", F.col("l.r").alias("r")).select(
        F.struct(
            F.struct(F.col("p.mean").alias("mean"), F.col("p.std_dev").alias("std_dev"), F.lit(2.0).alias("z_threshold")).alias("parameters"),
            F.size("r.students").cast("bigint").alias("n_outliers"),
            F.col("r.students").alias("students"),
        ).alias("zscore_detection")
    )
    out = f"{new_run_dir(spark, 'univariate_json')}/results_univariate"
    write_result_document(doc, out)
    back = read_result_document(spark, out, ZSCORE_DETECTION_SCHEMA)
    return back.select(F.explode("zscore_detection.students").alias("s")).select("s.*")
