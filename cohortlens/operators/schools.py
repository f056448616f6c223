"""Comparisons of schools and of the students within them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_double, normalized_text
from ..session import stored
from .common import attach, st
from .records import ATTENDANCE_MAX, MARK_MAX, MARK_MIN

CARD_GROUP = ("school_id", "cohort_year", "term", "subject")
#: Averages closer than this share a rank: sums of the same marks in another order differ by less.
SAME_AVERAGE = 1e-9


def value_added(students: DataFrame, by: str = "school_id", x: str = "attendance", y: str = "average_grade") -> DataFrame:
    """How far each school's grades exceed what attendance lets expect, shrunk by chance.

    The students' distances from the common line of ``y`` on ``x`` are averaged per school.
    The spread within schools tells how far chance alone moves such a mean, so that of a
    small school is drawn closer to 0. Students cross the network only as partial sums. Impossible
    grades and attendances don't count. Effects are null where a single school, or none with two
    students, leaves a spread unknown.
    """
    used = students.where(F.col(y).between(MARK_MIN, MARK_MAX) & F.col(x).between(0, ATTENDANCE_MAX)).select(by, x, y)
    line = used.agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)).alias("slope"))
    residual = F.col(y) - st("y", "_line") - st("slope", "_line") * (F.col(x) - st("x", "_line"))
    n, mean = F.col("n"), F.col("mean_residual")
    schools = attach(used, line, (), "_line").withColumn("_e", residual).groupBy(by).agg(
        F.count("*").alias("n"), F.avg("_e").alias("mean_residual"), (F.var_pop("_e") * F.count("_e")).alias("_within")
    )
    schools = stored(schools, "school-residuals")
    total, groups = F.sum("n"), F.count("*")
    within = F.try_divide(F.sum("_within"), total - groups)
    between = F.try_divide(F.sum(n * mean * mean) - (groups - 1) * within, total - F.sum(n.cast("double") * n) / total)
    spread = schools.agg(within.alias("within"), F.when(between < 0, 0.0).otherwise(between).alias("between"))
    s, t = st("within", "_spread"), st("between", "_spread")
    return attach(schools, spread, (), "_spread").select(
        by, "n", "mean_residual", F.try_divide(mean * t, t + s / n).alias("effect"),
        F.sqrt(F.try_divide(t * s, n * t + s)).alias("std_error"),
    )


def term_averages(grades: DataFrame) -> DataFrame:
    """Weighted average per student, term and subject, and over all subjects as ``ALL``.

    A re-sent mark counts once, an impossible or missing one not at all.
    """
    columns = ["record_id", "student_id", "term", normalized_text("subject").alias("subject"), "coefficient", "mark"]
    used = grades.where(clean_double("mark").between(MARK_MIN, MARK_MAX)).select(*columns).distinct()
    sums = used.groupBy("student_id", "term", "subject").agg(
        F.sum(F.col("mark") * F.col("coefficient")).alias("_marks"), F.sum("coefficient").alias("_weight")
    )
    overall = sums.groupBy("student_id", "term").agg(F.lit("ALL").alias("subject"), F.sum("_marks").alias("_marks"), F.sum("_weight").alias("_weight"))
    average = F.try_divide("_marks", F.col("_weight").cast("double")).alias("average")
    return sums.unionByName(overall).select("student_id", "term", "subject", average).where("average is not null")


def report_cards(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Every average beside the mean, the size and the rank within school, cohort, term and subject.

    Ranks are found among the distinct averages of a group, of which there are few however large a
    school is, and then given to the students. Marks of unknown students are left out.
    """
    places = students.select("student_id", "school_id", "cohort_year")
    cards = stored(term_averages(grades).join(places, "student_id"), "term-averages")
    group = ", ".join(CARD_GROUP)
    higher = f"sum(_n) over (partition by {group} order by average desc range between unbounded preceding and {SAME_AVERAGE}D preceding)"
    size = f"sum(_n) over (partition by {group})"
    ranked = cards.groupBy(*CARD_GROUP, "average").agg(F.count("*").alias("_n")).select(
        *CARD_GROUP, "average", F.expr(size).alias("group_size"),
        F.expr(f"sum(_n * average) over (partition by {group}) / {size}").alias("group_mean"),
        (1 + F.coalesce(F.expr(higher), F.lit(0))).alias("rank"),
    )
    found = [st(c, "_group").alias(c) for c in ("group_size", "group_mean", "rank")]
    return attach(cards, ranked, [*CARD_GROUP, "average"], "_group").select(
        "student_id", "term", "subject", "school_id", "cohort_year", "average", *found
    )
