"""Reproducible synthetic students: correlated grade and attendance, and a
major drawn from a noisy linear score.

Rows come from ``spark.range`` and every random draw is a hash of
(seed, student id, stream), so the table is identical for any partitioning and
can be generated at any size in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.random import standard_normal


@dataclass(frozen=True)
class GenerationParams:
    """Moments, bounds and label rule of the generated table."""

    grade_mean: float = 11.8
    grade_sd: float = 3.1
    grade_min: float = 4.0
    grade_max: float = 19.5
    attendance_mean: float = 87.5
    attendance_sd: float = 11.0
    attendance_min: float = 55.0
    attendance_max: float = 100.0
    correlation: float = 0.58
    weight_grade: float = 0.42
    weight_attendance: float = 0.028
    threshold: float = 7.4
    noise_sd: float = 0.85


def _clip(c, lo: float, hi: float):
    return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def _draws(spark: SparkSession, n: int, seed: int, p: GenerationParams, partitions: int | None) -> DataFrame:
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    sid = F.format_string("E%03d", F.col("id"))
    z1 = standard_normal(seed, sid, 0)
    z2 = standard_normal(seed, sid, 1)
    rho = p.correlation
    g = p.grade_mean + p.grade_sd * z1
    a = p.attendance_mean + p.attendance_sd * (rho * z1 + math.sqrt(1.0 - rho * rho) * z2)
    return ids.select(
        sid.alias("student_id"),
        _clip(g, p.grade_min, p.grade_max).alias("_g"),
        _clip(a, p.attendance_min, p.attendance_max).alias("_a"),
        standard_normal(seed, sid, 2).alias("_e"),
    )


def correlated_table(spark: SparkSession, n: int, seed: int, params: GenerationParams = GenerationParams(),
                     partitions: int | None = None) -> DataFrame:
    """n rows ``E001 ..`` with bivariate-normal grade and attendance, clipped to
    their bounds and rounded half to even (2 and 1 decimals)."""
    d = _draws(spark, n, seed, params, partitions)
    return d.select(
        "student_id",
        round_half_even(F.col("_g"), 2).alias("average_grade"),
        round_half_even(F.col("_a"), 1).alias("attendance"),
    )


def noisy_score_label(spark: SparkSession, n: int, seed: int, params: GenerationParams = GenerationParams(),
                      partitions: int | None = None) -> DataFrame:
    """The correlated table with ``major``: scientific when
    ``w_g g + w_a a + noise >= threshold`` on clipped, unrounded values."""
    p = params
    d = _draws(spark, n, seed, p, partitions)
    score = p.weight_grade * F.col("_g") + p.weight_attendance * F.col("_a") + p.noise_sd * F.col("_e")
    return d.select(
        "student_id",
        round_half_even(F.col("_g"), 2).alias("average_grade"),
        round_half_even(F.col("_a"), 1).alias("attendance"),
        F.when(score >= p.threshold, "scientific").otherwise("literary").alias("major"),
    )
