"""Distribution summaries and outlier detection for one numeric column.

All operators accept an optional ``by`` list: the statistics are then computed
per group and every row is compared with its own group. Quantiles are exact and
interpolated at position ``(n - 1) p`` (Spark's ``percentile``). Its aggregation
buffer holds one counter per distinct value and group, and it is combined map
side, so a group that holds a third of all rows costs no more than the number of
distinct values it contains (marks and grades have a few thousand at most).
For columns with very many distinct values, use ``approx_quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_double
from .common import as_list, attach, st


def used_values(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is a number (not null, not NaN), as ``_x``."""
    cols = [F.col(c) for c in keep if c != "_x"]
    return df.select(*cols, clean_double(column).alias("_x")).where(F.col("_x").isNotNull())


def _quartiles(x: Column) -> Column:
    return F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def descriptive_stats(df: DataFrame, column: str = "average_grade", by: Sequence[str] | str = ()) -> DataFrame:
    """n, mean, median, sample sd and variance, range, extremes and quartiles.

    One row per group (one row overall without ``by``, with n = 0 and null
    statistics on an empty input).
    """
    by = as_list(by)
    used = used_values(df, column, by)
    agg = used.groupBy(*by).agg(
        F.count("_x").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std_dev"),
        F.var_samp("_x").alias("variance"),
        F.min("_x").alias("minimum"),
        F.max("_x").alias("maximum"),
        _quartiles(F.col("_x")).alias("_q"),
    )
    q = F.col("_q")
    return agg.select(
        *by,
        "n",
        "mean",
        q[1].alias("median"),
        "std_dev",
        "variance",
        (F.col("maximum") - F.col("minimum")).alias("range"),
        "minimum",
        "maximum",
        q[0].alias("q1"),
        q[1].alias("q2"),
        q[2].alias("q3"),
        (q[2] - q[0]).alias("iqr"),
    )


def iqr_fences(df: DataFrame, column: str, multiplier: float = 1.5, by: Sequence[str] | str = ()) -> DataFrame:
    """q1, q3 and the fences ``q1 - m iqr`` and ``q3 + m iqr`` per group."""
    by = as_list(by)
    used = used_values(df, column, by)
    q = used.groupBy(*by).agg(F.count("_x").alias("n"), _quartiles(F.col("_x")).alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return q.select(
        *by,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[2].alias("q3"),
        (F.col("_q")[0] - multiplier * iqr).alias("lower_fence"),
        (F.col("_q")[2] + multiplier * iqr).alias("upper_fence"),
    )


def iqr_outliers(
    df: DataFrame,
    column: str = "average_grade",
    multiplier: float = 1.5,
    by: Sequence[str] | str = (),
    keep: Sequence[str] = ("student_id", "attendance", "major"),
    fences: DataFrame | None = None,
) -> DataFrame:
    """Rows strictly outside their group's fences, tagged ``low`` or ``high``.

    ``fences`` may be given (for example from approximate quartiles); it needs
    the ``by`` columns plus ``lower_fence`` and ``upper_fence``.
    """
    by = as_list(by)
    if fences is None:
        fences = iqr_fences(df, column, multiplier, by)
    fences = fences.select(*by, "lower_fence", "upper_fence")
    keep = [c for c in keep if c not in by]
    used = df.where(clean_double(column).isNotNull()).select(*by, *keep, clean_double(column).alias(column))
    scored = attach(used, fences, by)
    x = F.col(column)
    flagged = scored.where((x < st("lower_fence")) | (x > st("upper_fence")))
    return flagged.select(
        *by,
        *keep,
        x,
        F.when(x < st("lower_fence"), "low").otherwise("high").alias("type_iqr"),
        st("lower_fence").alias("lower_fence"),
        st("upper_fence").alias("upper_fence"),
    )


def zscore_stats(df: DataFrame, column: str, by: Sequence[str] | str = ()) -> DataFrame:
    by = as_list(by)
    used = used_values(df, column, by)
    return used.groupBy(*by).agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std_dev")
    )


def zscore_outliers(
    df: DataFrame,
    column: str = "average_grade",
    threshold: float = 2.0,
    by: Sequence[str] | str = (),
    keep: Sequence[str] = ("student_id", "attendance", "major"),
) -> DataFrame:
    """Rows with ``abs((x - mean) / sample sd) > threshold`` within their group.

    A group whose sd is 0 or null (fewer than two values) flags nothing.
    """
    by = as_list(by)
    stats = zscore_stats(df, column, by).select(*by, "mean", "std_dev")
    keep = [c for c in keep if c not in by]
    used = df.where(clean_double(column).isNotNull()).select(*by, *keep, clean_double(column).alias(column))
    scored = attach(used, stats, by)
    sd = st("std_dev")
    z = F.try_divide(F.col(column) - st("mean"), sd)
    scored = scored.withColumn("z_score", F.when(sd > 0, z))
    flagged = scored.where(F.abs(F.col("z_score")) > threshold)
    return flagged.select(
        *by,
        *keep,
        F.col(column),
        "z_score",
        F.when(F.col("z_score") < 0, "low").otherwise("high").alias("type_z"),
        st("mean").alias("mean"),
        sd.alias("std_dev"),
    )


def histogram(df: DataFrame, column: str = "average_grade", bins: int = 15, by: Sequence[str] | str = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin i covers ``[lo + (i-1) w, lo + i w)`` and the last bin also holds the
    maximum. Empty bins are listed with n = 0; a constant column gives a single
    bin. Bin edges are generated from the statistics row, not by a cross join.
    """
    by = as_list(by)
    used = used_values(df, column, by)
    bounds = used.groupBy(*by).agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).where(F.col("lo").isNotNull())
    width = (st("hi") - st("lo")) / F.lit(float(bins))
    scored = attach(used, bounds, by)
    raw = F.floor((F.col("_x") - st("lo")) / width).cast("int") + 1
    # Correct for rounding so the bin agrees with the reported edges.
    raw = F.when(raw < bins, F.when(F.col("_x") >= st("lo") + raw * width, raw + 1).otherwise(raw)).otherwise(raw)
    raw = F.when((raw > 1) & (F.col("_x") < st("lo") + (raw - 1) * width), raw - 1).otherwise(raw)
    bin_expr = F.when(st("hi") == st("lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counts = scored.groupBy(*by, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = bounds.select(
        *by,
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins)))).alias("bin"),
    ).select(
        *by,
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    out = edges.join(counts, on=[*by, "bin"], how="left")
    return out.select(*by, F.col("bin").cast("int"), "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def box_summary(
    df: DataFrame, column: str = "average_grade", multiplier: float = 1.5, z_threshold: float = 2.0
) -> DataFrame:
    """Quartiles, fences, whiskers (most extreme values inside the fences) and
    the number of z-score outliers that a box plot marks."""
    used = used_values(df, column)
    stats = used.agg(
        _quartiles(F.col("_x")).alias("_q"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("sd")
    ).select(
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "mean",
        "sd",
    )
    s = attach(used, stats, ())
    iqr = st("q3") - st("q1")
    lo = st("q1") - multiplier * iqr
    hi = st("q3") + multiplier * iqr
    z = F.try_divide(F.col("_x") - st("mean"), st("sd"))
    agg = s.agg(
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if((st("sd") > 0) & (F.abs(z) > z_threshold)).alias("n_marked"),
    )
    out = attach(agg, stats, ())
    iqr_o = st("q3") - st("q1")
    return out.select(
        st("q1").alias("q1"),
        st("median").alias("median"),
        st("q3").alias("q3"),
        iqr_o.alias("iqr"),
        (st("q1") - multiplier * iqr_o).alias("lower_fence"),
        (st("q3") + multiplier * iqr_o).alias("upper_fence"),
        "lower_whisker",
        "upper_whisker",
        F.col("n_marked").cast("bigint"),
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] | str = (),
    relative_error: float = 0.001,
) -> DataFrame:
    """Quantiles from Spark's Greenwald-Khanna sketch, one row per group and p.

    Each value is an observed value whose rank is within ``relative_error * n``
    of the exact position; the sketch is merged map side, so memory does not
    grow with the group size.
    """
    by = as_list(by)
    used = used_values(df, column, by)
    accuracy = int(round(1.0 / relative_error))
    probs = [float(p) for p in probabilities]
    agg = used.groupBy(*by).agg(
        F.count("_x").alias("n"),
        F.percentile_approx("_x", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v"),
    )
    return agg.select(
        *by,
        F.posexplode(F.col("_v")).alias("_i", "value"),
        "n",
    ).select(
        *by,
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "value",
        "n",
    )
