"""Preparation of raw school records into analysable tables.

Raw feeds repeat rows (re-deliveries share an id), correct earlier rows (a later
event for the same key wins) and carry typing noise (case, blanks, impossible
values). These operators clean them with ordinary aggregations that combine map
side before every shuffle: raw rows cross the network once, hashed on a key
that spreads them (record id, or student and session), and later levels
(per student, per school) move only partial aggregates. A student, school or
group of copies holding a third of all rows therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_two_sided_p
from ..functions.numeric import clean_double, clean_major, is_value, normalized_text, strip_blanks
from .univariate import descriptive_stats, iqr_fences, used_values

MARK_MIN, MARK_MAX = 0.0, 20.0
ATTENDANCE_MAX = 100.0
STATUSES = ("present", "late", "absent", "excused")


def students_validation(students: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every students row with its cleaned major, a validity flag and the failed rules,
    behind which come the columns to ``keep``."""
    g, a = F.col("average_grade"), F.col("attendance")
    major = clean_major("major")
    reasons = F.array(
        F.when(g.isNull(), F.lit("average_grade is missing")),
        F.when(g.isNotNull() & F.isnan(g), F.lit("average_grade is NaN")),
        F.when(is_value(g) & ((g < MARK_MIN) | (g > MARK_MAX)), F.lit("average_grade outside [0, 20]")),
        F.when(a.isNull(), F.lit("attendance is missing")),
        F.when(a.isNotNull() & (F.isnan(a) | (a < 0) | (a > ATTENDANCE_MAX)), F.lit("attendance outside [0, 100]")),
        F.when(major.isNull(), F.lit("major is not scientific or literary")),
    )
    failed = F.filter(reasons, lambda r: r.isNotNull())
    return students.select(
        "student_id",
        g,
        a,
        major.alias("major_clean"),
        (F.size(failed) == 0).alias("valid"),
        F.when(F.size(failed) > 0, F.array_join(failed, "; ")).alias("reason"),
        *keep,
    )


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key. Only for feeds whose repeated keys are exact copies."""
    return df.dropDuplicates([key])


def clean_marks(grades: DataFrame) -> DataFrame:
    """Deduplicated marks with a normalised subject and the usable-mark flag.

    Re-deliveries are exact copies, so distinct rows of the few columns needed are enough;
    Spark then hashes them, where one row per key would take two sorts."""
    m = F.col("mark")
    needed = [c for c in ("record_id", "student_id", "school_id", "subject", "mark") if c in grades.columns]
    return grades.select(*needed).distinct().withColumn("subject", normalized_text("subject")).withColumn(
        "_used", is_value(m) & (m >= MARK_MIN) & (m <= MARK_MAX)
    )


def student_marks_average(grades: DataFrame) -> DataFrame:
    """Coefficient-weighted average mark per student and term, plus term ``ALL``.

    Re-deliveries collapse map side in the deduplication; the per-term
    aggregate is combined map side too, and the year level re-aggregates the
    small per-term sums.
    """
    m = F.col("mark")
    dedup = grades.select("record_id", "student_id", "term", "coefficient", "mark").distinct()
    used = is_value(m) & (m >= MARK_MIN) & (m <= MARK_MAX)
    per_term = dedup.groupBy("student_id", "term").agg(
        F.sum(F.when(used, m * F.col("coefficient"))).alias("_num"),
        F.sum(F.when(used, F.col("coefficient"))).alias("_den"),
        F.count_if(used).alias("n_marks"),
        F.count_if(m.isNull()).alias("n_missing"),
        F.count_if(m.isNotNull() & ~used).alias("n_invalid"),
    )
    year = per_term.groupBy("student_id").agg(
        F.lit("ALL").alias("term"),
        *[F.sum(c).alias(c) for c in ("_num", "_den", "n_marks", "n_missing", "n_invalid")],
    )
    both = per_term.unionByName(year)
    return both.select(
        "student_id",
        "term",
        F.try_divide(F.col("_num"), F.col("_den").cast("double")).alias("avg_mark"),
        F.col("n_marks").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        F.col("n_invalid").cast("bigint"),
    )


def final_roll_calls(events: DataFrame, statuses: Sequence[str] = ()) -> DataFrame:
    """The counted roll call of each (student, session): the latest ``recorded_at``,
    ties by the larger ``event_id``; null statuses ignored. Re-sent copies of an
    event cannot change a maximum, so they need no separate pass.

    With ``statuses`` (up to 7), only status and minutes come back, and any other status as null. They
    are then packed into one number, as are time and id: Spark combines numbers by hash, where
    text would make it sort all events twice.
    """
    if statuses:
        status, minutes = normalized_text("status"), F.coalesce("minutes_late", F.lit(0)).cast("bigint")
        code = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in statuses]), status), F.lit(0)).cast("bigint")
        time = F.coalesce(F.unix_micros("recorded_at"), F.lit(-(10**17))).cast("decimal(18,0)")
        order = time * F.lit("1" + 19 * "0").cast("decimal(20,0)") + F.coalesce("event_id", F.lit(-1)).cast("decimal(19,0)")
        packed = events.where(F.col("status").isNotNull()).select(
            "student_id", "session_start", (F.shiftleft(minutes, 3) + code).alias("_v"), order.alias("_order")
        )
        last = packed.groupBy("student_id", "session_start").agg(F.max_by("_v", "_order").alias("_v"))
        names = F.array(F.lit(None).cast("string"), *[F.lit(s) for s in statuses])
        return last.select(
            "student_id", "session_start", names[F.col("_v").bitwiseAND(7).cast("int")].alias("status"), F.shiftright("_v", 3).alias("minutes_late")
        )
    ev = events.withColumn("status", normalized_text("status")).where(F.col("status").isNotNull())
    return ev.groupBy("student_id", "session_start").agg(
        F.max_by(
            F.struct("status", "minutes_late", "recorded_at", "event_id"),
            F.struct("recorded_at", "event_id"),
        ).alias("_f")
    ).select("student_id", "session_start", "_f.*")


def rates_from_roll_calls(calls: DataFrame) -> DataFrame:
    """Per-student counts by final status and the attendance percentage."""
    s = F.col("status")
    agg = calls.groupBy("student_id").agg(
        F.count_if(s == "present").alias("n_present"),
        F.count_if(s == "late").alias("n_late"),
        F.count_if(s == "absent").alias("n_absent"),
        F.count_if(s == "excused").alias("n_excused"),
        F.sum(F.when(s == "late", F.coalesce(F.col("minutes_late"), F.lit(0))).otherwise(0)).alias("total_minutes_late"),
    )
    attended = F.col("n_present") + F.col("n_late")
    return agg.select(
        "student_id",
        *[F.col(c).cast("bigint") for c in ("n_present", "n_late", "n_absent", "n_excused")],
        (100.0 * F.try_divide(attended.cast("double"), (attended + F.col("n_absent")).cast("double"))).alias("attendance"),
        F.col("total_minutes_late").cast("bigint"),
    )


def attendance_rates(events: DataFrame) -> DataFrame:
    """Attendance percentage per student from raw roll-call events."""
    return rates_from_roll_calls(final_roll_calls(events, STATUSES))


STUDENT_COLUMNS = ["student_id", "full_name", "school_id", "cohort_year", "average_grade", "attendance", "major", "updated_at"]
IMAGE_COLUMNS = ["school_id", "average_grade", "attendance", "major"]


def change_version(changed_at: Column, change_id: Column) -> Column:
    """Order of changes for one student: later ``changed_at``, then larger id."""
    return F.struct(changed_at.alias("at"), change_id.alias("id"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per student, whatever the arrival order."""
    c = changes.withColumn("_op", normalized_text("op"))
    return c.groupBy("student_id").agg(
        F.max_by(
            F.struct("change_id", "changed_at", "_op", *IMAGE_COLUMNS),
            change_version(F.col("changed_at"), F.col("change_id")),
        ).alias("_c")
    ).select("student_id", "_c.*")


def merge_student_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current students table: snapshot rows overridden by their winning change.

    A winning delete removes the student; other changes set the school, grade,
    attendance and major exactly (null stays null). Name and cohort come from
    the snapshot. The merge is idempotent and order-free.
    """
    win = latest_changes(changes)
    snap = snapshot.select("student_id", "full_name", "school_id", "cohort_year", "average_grade", "attendance", "major", "exported_at")
    j = snap.alias("s").join(win.alias("c"), "student_id", "full_outer")
    changed = F.col("c.change_id").isNotNull()
    out = j.where(~changed | (F.col("c._op") != "delete")).select(
        "student_id",
        F.col("s.full_name").alias("full_name"),
        *[F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ["school_id"]],
        F.col("s.cohort_year").alias("cohort_year"),
        *[F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ["average_grade", "attendance", "major"]],
        F.when(changed, F.col("c.changed_at")).otherwise(F.col("s.exported_at")).alias("updated_at"),
    )
    return out.select(*STUDENT_COLUMNS)


def student_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each student with the time it held, from the snapshot and all changes.

    The snapshot's row holds until the first change (``valid_from`` is null). Re-sent
    changes count once, and of a student's changes at the same time only the one with the
    largest id. A delete ends the version before it and adds none. ``version`` counts from 1.
    """
    at_once = changes.groupBy("student_id", "changed_at").agg(
        F.max_by(F.struct(normalized_text("op").alias("op"), *IMAGE_COLUMNS), "change_id").alias("c")
    )
    counted = at_once.select("student_id", F.col("changed_at").alias("valid_from"), "c.*")
    first = snapshot.select("student_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("snapshot").alias("op"), *IMAGE_COLUMNS)
    in_time = Window.partitionBy("student_id").orderBy(F.col("valid_from").asc_nulls_first())
    ends = first.unionByName(counted).withColumn("valid_to", F.lead("valid_from").over(in_time))
    kept = ends.where(F.col("op") != "delete").withColumn("version", F.row_number().over(in_time))
    return kept.select("student_id", "version", "valid_from", "valid_to", *IMAGE_COLUMNS)


TERM_PAIRS = (("T1", "T2"), ("T1", "T3"), ("T2", "T3"))


def mark_drift(grades: DataFrame) -> DataFrame:
    """Change of the mean mark between terms per school and subject, with Welch's test.

    Marks are reduced to count, mean and variance of each school, subject and term; the
    pairs of terms are formed from these. The test is null where a term has a single mark or neither term's marks vary.
    """
    m = F.col("mark")
    columns = ["record_id", "school_id", normalized_text("subject").alias("subject"), "term", "mark"]
    used = grades.where(is_value(m) & m.between(MARK_MIN, MARK_MAX)).select(*columns).distinct()
    terms = sorted({t for pair in TERM_PAIRS for t in pair})
    per_term = used.groupBy("school_id", "subject", "term").agg(
        F.count("mark").alias("n"), F.avg("mark").alias("mean"), F.var_samp("mark").alias("variance")
    )
    moments = per_term.groupBy("school_id", "subject").agg(
        *[F.max(F.when(F.col("term") == t, F.struct("n", "mean", "variance"))).alias(t) for t in terms]
    )
    pairs = F.array(*[F.struct(F.lit(a).alias("term_from"), F.lit(b).alias("term_to"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in TERM_PAIRS])
    both = moments.select("school_id", "subject", F.inline(pairs)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    change = F.col("b.mean") - F.col("a.mean")
    va, vb = F.col("a.variance") / F.col("a.n"), F.col("b.variance") / F.col("b.n")
    tested = both.withColumn("change", change).withColumn("t_statistic", F.when(va + vb > 0, change / F.sqrt(va + vb)))
    df = (va + vb) ** 2 / (va**2 / (F.col("a.n") - 1) + vb**2 / (F.col("b.n") - 1))
    tested = tested.withColumn("df", F.when(va + vb > 0, df))
    return tested.select(
        "school_id", "subject", "term_from", "term_to", F.col("a.n").alias("n_from"), F.col("b.n").alias("n_to"),
        F.col("a.mean").alias("mean_from"), F.col("b.mean").alias("mean_to"), "change", "t_statistic", "df",
        t_two_sided_p(F.col("t_statistic"), F.col("df")).alias("p_value"),
    )


def student_months(grades: DataFrame, events: DataFrame) -> DataFrame:
    """Attendance and average mark of every student and calendar month that has both.

    Roll calls and marks are reduced as for the whole year, with the month of the session
    or the exam as part of the key.
    """
    def month(c: str) -> Column:
        return F.date_format(c, "yyyy-MM").alias("month")

    calls = final_roll_calls(events).withColumn("student_id", F.struct("student_id", month("session_start")))
    marks = grades.withColumn("student_id", F.struct("student_id", month("exam_date")))
    rates = rates_from_roll_calls(calls).where(F.col("attendance").isNotNull()).select("student_id", "attendance")
    averages = student_marks_average(marks).where((F.col("term") == "ALL") & F.col("avg_mark").isNotNull())
    both = rates.join(averages.select("student_id", "avg_mark"), "student_id")
    return both.select("student_id.*", "attendance", "avg_mark")


def with_rebuilt_values(students: DataFrame, marks_avg: DataFrame, rates: DataFrame) -> DataFrame:
    """``students`` with the year's average mark and attendance rate where these exist."""
    year = marks_avg.where((F.col("term") == "ALL") & F.col("avg_mark").isNotNull()).select("student_id", F.col("avg_mark").alias("_avg"))
    rate = rates.select("student_id", F.col("attendance").alias("_rate"))
    new = {"average_grade": F.coalesce("_avg", "average_grade"), "attendance": F.coalesce("_rate", "attendance")}
    return students.join(year, "student_id", "left").join(rate, "student_id", "left").withColumns(new).drop("_avg", "_rate")


def student_profile(students: DataFrame, marks_avg: DataFrame, rates: DataFrame) -> DataFrame:
    """Analysis table: rebuilt year average and attendance rate where they exist,
    else the snapshot values (NaN as null); major cleaned or null."""
    year = marks_avg.where(F.col("term") == "ALL").select("student_id", F.col("avg_mark").alias("_avg"))
    att = rates.select("student_id", F.col("attendance").alias("_att"))
    j = students.join(year, "student_id", "left").join(att, "student_id", "left")
    return j.select(
        "student_id",
        "school_id",
        F.coalesce(F.col("_avg"), clean_double("average_grade")).alias("average_grade"),
        F.coalesce(F.col("_att"), F.col("attendance").cast("double")).alias("attendance"),
        clean_major("major").alias("major"),
    )


def school_summary(schools: DataFrame, students: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """One line per school: size, grade centre, attendance, scientific share and
    the number of students outside the school's own IQR fences."""
    g = clean_double("average_grade")
    major = normalized_text("major")
    per = students.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg(g).alias("mean_grade"),
        F.percentile(g, 0.5).alias("median_grade"),
        F.avg(clean_double("attendance")).alias("mean_attendance"),
        F.count_if(major == "scientific").alias("_sci"),
        F.count_if(major == "literary").alias("_lit"),
    )
    fences = iqr_fences(students, "average_grade", multiplier, ["school_id"])
    outl = (
        used_values(students, "average_grade", ["school_id"])
        .join(fences, "school_id")
        .groupBy("school_id")
        .agg(F.count_if((F.col("_x") < F.col("lower_fence")) | (F.col("_x") > F.col("upper_fence"))).alias("n_iqr_outliers"))
    )
    j = schools.select("school_id", strip_blanks("school_name").alias("school_name"), "region")
    j = j.join(per, "school_id", "left").join(outl, "school_id", "left")
    return j.select(
        "school_id",
        "school_name",
        "region",
        F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint").alias("n_students"),
        "mean_grade",
        "median_grade",
        "mean_attendance",
        F.try_divide(F.col("_sci").cast("double"), (F.col("_sci") + F.col("_lit")).cast("double")).alias("scientific_share"),
        F.coalesce(F.col("n_iqr_outliers"), F.lit(0)).cast("bigint").alias("n_iqr_outliers"),
    )


def school_subject_stats(grades: DataFrame) -> DataFrame:
    """Usable marks profiled per (school, subject); null school is its own group."""
    marks = clean_marks(grades).where(F.col("_used"))
    d = descriptive_stats(marks, "mark", ["school_id", "subject"])
    return d.select("school_id", "subject", "n", "mean", "std_dev", "minimum", "q1", "median", "q3", "maximum")


def major_counts(students: DataFrame, by: tuple[str, ...] = ("school_id", "cohort_year")) -> DataFrame:
    """Students per group and cleaned major; unusable majors count as ``unknown``."""
    m = F.coalesce(clean_major("major"), F.lit("unknown"))
    return students.groupBy(*by, m.alias("major")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def school_attendance(rates: DataFrame, students: DataFrame, alert: float = 80.0) -> DataFrame:
    """Per school: students with a rate, mean and median rate, and how many fall
    below ``alert`` percent (students to follow up)."""
    j = rates.where(F.col("attendance").isNotNull()).join(students.select("student_id", "school_id"), "student_id")
    agg = j.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg("attendance").alias("mean_attendance"),
        F.percentile("attendance", 0.5).alias("median_attendance"),
        F.count_if(F.col("attendance") < alert).alias("n_below_alert"),
    )
    return agg.select(
        "school_id",
        F.col("n_students").cast("bigint"),
        "mean_attendance",
        "median_attendance",
        F.col("n_below_alert").cast("bigint"),
        (F.col("n_below_alert") / F.col("n_students")).alias("share_below_alert"),
    )


def attendance_by_month(calls: DataFrame, students: DataFrame) -> DataFrame:
    """Counted roll calls per school and calendar month, with the attendance rate.

    Roll calls join the students on id (adaptive execution splits a hot student's
    partition), then counts are combined map side per school and month.
    """
    j = calls.join(students.select("student_id", "school_id"), "student_id")
    s = F.col("status")
    agg = j.groupBy("school_id", F.to_date(F.date_trunc("month", "session_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_roll_calls"),
        F.count_if(s.isin("present", "late")).alias("_att"),
        F.count_if(s == "absent").alias("n_absent"),
    )
    return agg.select(
        "school_id",
        "month",
        F.col("n_roll_calls").cast("bigint"),
        F.col("n_absent").cast("bigint"),
        (100.0 * F.try_divide(F.col("_att").cast("double"), (F.col("_att") + F.col("n_absent")).cast("double"))).alias("attendance"),
    )
