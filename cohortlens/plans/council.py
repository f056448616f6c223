"""Jobs that prepare decisions about students and schools: class councils, report cards,
forecasts, comparisons of schools, roster checks and the choice of the major model.

Like the other named jobs, each takes ``(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as K
from ..operators import regression as R
from ..operators import univariate as U
from ..operators.classification import suggest_majors
from ..operators.common import attach, st
from ..operators.forecast import forecast
from ..operators.reconciliation import compare_rosters
from ..operators.records import attendance_rates, merge_student_changes, student_marks_average
from ..operators.schools import report_cards as cards_of
from ..operators.schools import value_added
from ..operators.selection import select_major_model
from ..session import new_run_dir, stored
from ..sources.roster import parse_roster
from ..sources.tables import read_table
from .analyses import clustered_students
from .jobs import current_students


def school_value_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each school's grades exceed what attendance lets expect, allowing for chance."""
    return value_added(read_table(spark, base_dir, "students"))


def report_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every student's averages per term with the rank in school and cohort.

    They are written with a folder for each school. Rows are first brought together by school and
    student, so a school has few files and a large one is written by several tasks.
    """
    cards = cards_of(read_table(spark, base_dir, "students"), read_table(spark, base_dir, "grade_records"))
    out = new_run_dir(spark, "report_cards")
    cards.repartitionByRange("school_id", "student_id").write.partitionBy("school_id").parquet(out)
    return spark.read.schema(cards.schema).parquet(out).select(*cards.columns)


def third_term_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third-term average to expect from the first two and from attendance before its exams."""
    grades, events = read_table(spark, base_dir, "grade_records"), read_table(spark, base_dir, "attendance_events")
    first_exam = grades.where("term = 'T3'").agg(F.min("exam_date")).scalar()
    before = events.where(F.coalesce(F.col("session_start") < first_exam, F.lit(True)))  # all, while there were no exams
    terms = student_marks_average(grades).groupBy("student_id").agg(
        *[F.max(F.when(F.col("term") == t, F.col("avg_mark"))).alias(t.lower()) for t in ("T1", "T2", "T3")]
    )
    rows = terms.join(attendance_rates(before).select("student_id", "attendance"), "student_id")
    return forecast(stored(rows, "term-forecast"), ("t1", "t2", "attendance"), "t3")


def roster_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students on the delivered rosters that are unknown or differ from the current table."""
    current = merge_student_changes(read_table(spark, base_dir, "students"), read_table(spark, base_dir, "student_updates"))
    return compare_rosters(parse_roster(read_table(spark, base_dir, "roster_csv")).good, current)


def major_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind and setting of the major model by cross-validation, with an honest test accuracy."""
    return select_major_model(read_table(spark, base_dir, "students"))


def dossiers(students: DataFrame) -> DataFrame:
    """The findings of all four analyses on each student with a possible grade and attendance.

    Every figure describes just these students. ``n_signals`` counts the findings that call for
    discussion: an atypical grade, a grade against the attendance trend, an unexpected major.
    """
    possible = F.col("average_grade").between(0, 20) & F.col("attendance").between(0, 100)
    columns = ["student_id", "school_id", "average_grade", "attendance", "major"]
    scored = stored(students.where(possible).select(*columns), "scored_students")
    model = stored(R.ols_fit(scored), "trend")
    members = stored(clustered_students(scored, K.kmeans_sweep(scored)), "clusters")
    names = K.cluster_profiles(members).select("cluster", F.col("name").alias("profile"))
    residuals = R.ols_residuals(scored, model, keep=("school_id",)).drop("predicted_grade", "flagged")
    grades = attach(residuals, U.zscore_stats(scored, "average_grade"), (), "_z")
    z = F.when(st("std_dev", "_z") > 0, (F.col("average_grade") - st("mean", "_z")) / st("std_dev", "_z"))
    against = R.counter_examples(scored, model=model).select("student_id", F.col("kind").alias("against_trend"))
    found = (
        grades.withColumn("z_score", z).join(against, "student_id", "left")
        .join(attach(members.select("student_id", "cluster"), names, ["cluster"], "_p"), "student_id", "left")
        .join(suggest_majors(scored), "student_id")
    )
    signals = [F.abs("z_score") > 2, F.col("against_trend").isNotNull(), F.col("review")]
    return found.select(
        "student_id", "school_id", "average_grade", "attendance", "z_score", "residual", "against_trend", st("profile", "_p").alias("profile"),
        "recorded_major", "probability", "suggested_major", "review",
        sum((F.coalesce(s, F.lit(False)).cast("int") for s in signals), F.lit(0)).alias("n_signals"),
    )


def council_dossiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's students with the findings of all analyses side by side, written as a table."""
    return stored(dossiers(current_students(spark, base_dir)), "council_dossiers")
