"""Comparison of delivered rows with the table that they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_double, normalized_text

COMPARED = ("average_grade", "attendance", "major")


def _comparable(rows: DataFrame) -> DataFrame:
    """NaN and empty text count as missing; case and outer blanks of the major don't matter."""
    return rows.select(
        "student_id", clean_double("average_grade").alias("average_grade"), clean_double("attendance").alias("attendance"),
        F.nullif(normalized_text("major"), F.lit("")).alias("major"),
    )


def _names(differs: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]))


def compare_rosters(roster: DataFrame, current: DataFrame) -> DataFrame:
    """What each student's roster rows say against the ``current`` students table.

    ``status`` is ``conflicting`` when a student's rows contradict each other, ``unknown`` when the
    table lacks the student, ``different`` or ``equal``; ``differing`` lists the columns behind the
    first and third. Only the smallest and largest value of each column and their number are kept per
    student, so a student may be on any number of rosters.
    """
    stats = [s for c in COMPARED for s in (F.min(c).alias(c), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}"))]
    seen = _comparable(roster).groupBy("student_id").agg(F.count("*").alias("n_rows"), *stats)
    known = _comparable(current).select("student_id", F.struct(*COMPARED).alias("_current"))
    among = {c: (F.col(c) != F.col(f"_max_{c}")) | F.col(f"_n_{c}").between(1, F.col("n_rows") - 1) for c in COMPARED}
    against = {c: ~F.col(c).eqNullSafe(F.col(f"_current.{c}")) for c in COMPARED}
    both = seen.join(known, "student_id", "left").withColumn("_among", _names(among)).withColumn("_against", _names(against))
    status = (
        F.when(F.size("_among") > 0, "conflicting").when(F.col("_current").isNull(), "unknown")
        .when(F.size("_against") > 0, "different").otherwise("equal")
    )
    differing = F.when(F.size("_among") > 0, F.col("_among")).when(F.col("_current").isNotNull(), F.col("_against"))
    return both.select("student_id", "n_rows", status.alias("status"), F.coalesce(differing, F.array().cast("array<string>")).alias("differing"))
