"""Normality tests and correlation between two numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import normal_upper_tail, t_two_sided_p, with_normal_quantile
from ..functions.numeric import clean_double, round_half_even
from ..session import shuffle_partitions, stored
from .common import as_list, attach
from .ranks import average_ranks, ordered_offsets


def paired_values(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows where both ``x`` and ``y`` are numbers; NaN counts as missing."""
    cols = [F.col(c) for c in keep if c not in (x, y)]
    out = df.select(*cols, clean_double(x).alias(x), clean_double(y).alias(y))
    return out.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def _r_p(r: Column, n: Column) -> Column:
    df = n - 2
    t = r * F.sqrt(F.try_divide(df.cast("double"), 1.0 - r * r))
    p = t_two_sided_p(t, df)
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(p)


def _clamp_r(r: Column) -> Column:
    return F.when(r.isNull(), r).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(df: DataFrame, x: str = "attendance", y: str = "average_grade", by: Sequence[str] | str = ()) -> DataFrame:
    """n, Pearson r and its two-sided p-value (t test with n - 2 df), per group."""
    by = as_list(by)
    used = paired_values(df, x, y, by)
    agg = used.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
    )
    r = _clamp_r(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(F.col("n") >= 2, r)
    out = agg.select(*by, "n", r.alias("r"))
    return out.select(*by, F.col("n").cast("bigint"), "r", _r_p(F.col("r"), F.col("n")).alias("p_value"))


def spearman(df: DataFrame, x: str = "attendance", y: str = "average_grade", by: Sequence[str] | str = ()) -> DataFrame:
    """n, Spearman rho (Pearson on average ranks) and its two-sided p-value.

    Pairs are collapsed to (x, y, count) and each column is ranked on its
    distinct values; ranks are centred on the known mean (n + 1) / 2 before the
    products are summed, which keeps precision at billions of rows.
    """
    by = as_list(by)
    used = paired_values(df, x, y, by)
    # Everything below derives from one collapsed table of distinct pairs.
    pairs = stored(used.groupBy(*by, x, y).agg(F.count(F.lit(1)).alias("_w")), "pairs")
    rx = average_ranks(pairs, x, by, "_rx", weight="_w").drop("_cnt")
    ry = average_ranks(pairs, y, by, "_ry", weight="_w").drop("_cnt")
    sizes = pairs.groupBy(*by).agg(F.sum("_w").alias("_n"))
    ranked = pairs.join(rx, on=[*by, x]).join(ry, on=[*by, y])
    ranked = attach(ranked, sizes, by, "_sz")
    mid = (F.col("_sz").getField("_n") + 1) / 2.0
    cx = F.col("_rx") - mid
    cy = F.col("_ry") - mid
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("_w") * cx * cy).alias("sxy"),
        F.sum(F.col("_w") * cx * cx).alias("sxx"),
        F.sum(F.col("_w") * cy * cy).alias("syy"),
    )
    res = sizes.join(agg, on=by, how="left") if by else attach(agg, sizes, (), "_sz").select(
        F.col("_sz").getField("_n").alias("_n"), "sxy", "sxx", "syy"
    )
    rho = _clamp_r(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    rho = F.when(n >= 2, rho)
    out = res.select(*by, n.alias("n"), rho.alias("rho"))
    if not by:
        # An empty input still gives one row with n = 0.
        out = out.unionByName(
            df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("rho"))
        ).agg(F.max("n").alias("n"), F.max("rho").alias("rho"))
    return out.select(*by, "n", "rho", _r_p(F.col("rho"), F.col("n")).alias("p_value"))


# Royston (1992) polynomial coefficients, algorithm AS R94, lowest power first.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]  # a_n correction in 1/sqrt(n)
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]  # a_(n-1) correction in 1/sqrt(n)
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]  # mean of the transform, n <= 11, in n
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]  # log sd of the transform, n <= 11, in n
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]  # mean of log(1 - W), n >= 12, in log n
SW_C6 = [-0.4803, -0.082676, 0.0030302]  # log sd of log(1 - W), n >= 12, in log n
SW_G = [-2.273, 0.459]  # gamma bound for n <= 11, in n


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(
    df: DataFrame,
    columns: Sequence[str] = ("attendance", "average_grade"),
    chunk: int = 100_000,
) -> DataFrame:
    """Shapiro-Wilk W and p-value per column (Royston's approximation, AS R94).

    Rows are those where every listed column is a number. For each column the
    values are collapsed to (value, count), given their sorted positions by a
    distributed running sum, and expanded back to positions in chunks that are
    spread over all tasks, so one value repeated a billion times is no hotter
    than any other. The statistic needs only sums over positions:
    ``S = sum m_i^2`` and ``sum m_i x_(i)``, plus the two smallest and two
    largest values.
    """
    columns = list(columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & clean_double(c).isNotNull()
    used = df.where(cond)
    long = used.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), clean_double(c).alias("x")) for c in columns])
        ).alias("_v")
    ).select("_v.column_name", "_v.x")
    counts = stored(long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_cnt")), "values")
    pos = ordered_offsets(counts, ["x"], ["column_name"], weight="_cnt")
    # Every used row gives one value per column.
    n_total = counts.agg(F.coalesce((F.sum("_cnt") / len(columns)).cast("bigint"), F.lit(0).cast("bigint")).alias("n")).scalar()
    n = n_total.cast("double")
    # Split long runs of one value into chunks, then spread the chunks.
    chunks = pos.select(
        "column_name",
        "x",
        "_start",
        "_cnt",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_cnt") - 1) / chunk).cast("bigint"))).alias("_k"),
    ).repartition(shuffle_partitions(df.sparkSession))
    lo = F.col("_start") + F.col("_k") * chunk + 1
    hi = F.least(F.col("_start") + F.col("_cnt"), F.col("_start") + (F.col("_k") + 1) * chunk)
    positions = chunks.select("column_name", "x", F.explode(F.sequence(lo, hi)).alias("i"))
    i = F.col("i")
    positions = with_normal_quantile(positions, (i.cast("double") - 0.375) / (n + 0.25), "m")
    m = F.col("m")
    special = (i == 1) | (i == n_total) | ((n_total > 5) & ((i == 2) | (i == n_total - 1)))
    sums = positions.groupBy("column_name").agg(
        F.sum(m * m).alias("S"),
        F.sum(F.when(~special, m * F.col("x"))).alias("T"),
        F.max(F.when(i == 1, F.col("x"))).alias("x1"),
        F.max(F.when(i == 2, F.col("x"))).alias("x2"),
        F.max(F.when(i == n_total - 1, F.col("x"))).alias("xn1"),
        F.max(F.when(i == n_total, F.col("x"))).alias("xn"),
        # Sum of squares about the mean, by a numerically stable aggregate.
        (F.var_pop("x") * F.count("x")).alias("ss"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    res = names.join(sums, "column_name", "left").withColumn("n", n_total)
    return _shapiro_finish(res)


def _shapiro_finish(res: DataFrame) -> DataFrame:
    """W and its p-value from the per-column sums, in small staged projections."""
    N = F.col("n").cast("double")
    res = with_normal_quantile(res, (N - 0.375) / (N + 0.25), "mn")
    res = with_normal_quantile(res, (N - 1.375) / (N + 0.25), "mn1")
    u = F.try_divide(F.lit(1.0), F.sqrt(N))
    S = F.col("S")
    res = res.withColumn("an", F.try_divide(F.col("mn"), F.sqrt(S)) + _poly(SW_C1, u)).withColumn(
        "an1", F.try_divide(F.col("mn1"), F.sqrt(S)) + _poly(SW_C2, u)
    )
    an, an1, mn, mn1 = F.col("an"), F.col("an1"), F.col("mn"), F.col("mn1")
    big = F.col("n") > 5
    phi = F.when(
        big, F.try_divide(S - 2 * mn * mn - 2 * mn1 * mn1, 1 - 2 * an * an - 2 * an1 * an1)
    ).otherwise(F.try_divide(S - 2 * mn * mn, 1 - 2 * an * an))
    res = res.withColumn("fac", F.sqrt(phi))
    t_mid = F.coalesce(F.col("T"), F.lit(0.0))
    spread = F.col("xn") - F.col("x1")
    lin = (
        F.when(F.col("n") == 3, F.lit(math.sqrt(0.5)) * spread)
        .when(big, an * spread + an1 * (F.col("xn1") - F.col("x2")) + F.try_divide(t_mid, F.col("fac")))
        .otherwise(an * spread + F.try_divide(t_mid, F.col("fac")))
    )
    res = res.withColumn("lin", lin)
    valid = (F.col("n") >= 3) & (F.col("ss") > 0) & (spread > 0)
    res = res.withColumn("w", F.when(valid, F.least(F.try_divide(F.col("lin") * F.col("lin"), F.col("ss")), F.lit(1.0))))
    W = F.col("w")
    res = res.withColumn("y", F.when(W < 1.0, F.log(1.0 - W)))
    y = F.col("y")
    L = F.log(N)
    gamma = _poly(SW_G, N)
    p_small = F.when(y >= gamma, F.lit(1e-99)).otherwise(
        normal_upper_tail((-F.log(gamma - y) - _poly(SW_C3, N)) / F.exp(_poly(SW_C4, N)))
    )
    p_big = normal_upper_tail((y - _poly(SW_C5, L)) / F.exp(_poly(SW_C6, L)))
    p_three = F.greatest(F.lit(6.0 / math.pi) * (F.asin(F.sqrt(W)) - F.lit(math.pi / 3.0)), F.lit(0.0))
    p = (
        F.when(W.isNull(), F.lit(None).cast("double"))
        .when(W >= 1.0, F.lit(1.0))
        .when(F.col("n") == 3, p_three)
        .when(F.col("n") <= 11, p_small)
        .otherwise(p_big)
    )
    res = res.withColumn("p_value", p)
    return res.select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        "w",
        "p_value",
        F.coalesce(F.col("p_value") > 0.05, F.lit(False)).alias("normal"),
        (F.col("n") <= 5000).alias("p_calibrated"),
    )


def describe_strength(coef: Column) -> Column:
    """weak / moderate / moderate to strong / strong from abs(r) rounded to 4 places."""
    a = F.abs(round_half_even(coef, 4))
    return (
        F.when(coef.isNull(), F.lit(None).cast("string"))
        .when(a < 0.30, "weak")
        .when(a < 0.50, "moderate")
        .when(a < 0.70, "moderate to strong")
        .otherwise("strong")
    )


def describe_direction(coef: Column) -> Column:
    return F.when(coef.isNull(), F.lit(None).cast("string")).when(coef > 0, "positive").otherwise("negative")


def auto_correlation(
    df: DataFrame,
    x: str = "attendance",
    y: str = "average_grade",
    normality: DataFrame | None = None,
    pearson_row: DataFrame | None = None,
    spearman_row: DataFrame | None = None,
) -> DataFrame:
    """Pearson when both columns pass Shapiro-Wilk (p > 0.05), else Spearman.

    Already computed test results may be passed in to avoid recomputing them.
    """
    sw = normality if normality is not None else shapiro_wilk(df, (x, y))
    normal_both = sw.agg(F.min(F.col("normal").cast("int")).alias("both")).scalar()
    pr = (pearson_row if pearson_row is not None else pearson(df, x, y)).select(
        F.col("r").alias("pr"), F.col("p_value").alias("pp")
    )
    sr = (spearman_row if spearman_row is not None else spearman(df, x, y)).select(
        F.struct(F.col("rho").alias("sr"), F.col("p_value").alias("sp"))
    )
    joined = pr.withColumn("_s", sr.scalar())
    pearson_chosen = F.coalesce(normal_both == 1, F.lit(False))
    coef = F.when(pearson_chosen, F.col("pr")).otherwise(F.col("_s.sr"))
    p = F.when(pearson_chosen, F.col("pp")).otherwise(F.col("_s.sp"))
    return joined.select(
        F.when(pearson_chosen, "Pearson").otherwise("Spearman").alias("method"),
        coef.alias("coefficient"),
        p.alias("p_value"),
        describe_strength(coef).alias("strength"),
        describe_direction(coef).alias("direction"),
    )
