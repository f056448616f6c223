"""Simple linear regression of y on x: fit, residuals and prediction intervals.

A fit is one aggregate of Spark's ``regr_*`` moments (numerically stable,
merged map side), so it costs one pass whatever the size of the table, and a
``by`` list fits one model per group in the same pass. The model is a small
DataFrame row; scoring attaches it to the rows (a scalar subquery for one model,
an equi-join for grouped models) and stays in whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_quantile, t_two_sided_p
from ..functions.numeric import clean_double, round_half_even, student_number
from .common import as_list, attach, st
from .correlation import paired_values

MODEL_COLUMNS = [
    "n", "slope", "intercept", "r_squared", "r", "p_value_slope", "rmse", "x_mean", "ss_x", "df", "t_critical",
]


def ols_fit(
    df: DataFrame,
    x: str = "attendance",
    y: str = "average_grade",
    by: Sequence[str] | str = (),
    confidence: float = 0.95,
    extra: bool = False,
) -> DataFrame:
    """Least-squares model row(s): slope, intercept, R², r, slope p-value, RMSE,
    x mean, sum of squares of x, degrees of freedom and the t quantile for
    ``confidence``. With n < 3 or no spread in x, everything but n is null.

    ``extra`` adds the range and sample sd of x, used by reliability checks.
    """
    by = as_list(by)
    used = paired_values(df, x, y, by)
    X, Y = F.col(x), F.col(y)
    agg = used.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_avgx(Y, X).alias("ax"),
        F.regr_avgy(Y, X).alias("ay"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.min(X).alias("x_min"),
        F.max(X).alias("x_max"),
        F.stddev_samp(X).alias("x_sd"),
    )
    n = F.col("n")
    valid = (n >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    ssres = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    rmse = F.sqrt(ssres / (n - 2))
    se = rmse / F.sqrt(F.col("sxx"))
    t = F.try_divide(slope, se)
    p = F.when(se == 0, F.when(slope != 0, F.lit(0.0))).otherwise(t_two_sided_p(t, n - 2))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))

    def v(c: Column) -> Column:
        return F.when(valid, c)

    cols = [
        *by,
        n.cast("bigint").alias("n"),
        v(slope).alias("slope"),
        v(F.col("ay") - slope * F.col("ax")).alias("intercept"),
        v(1.0 - F.try_divide(ssres, F.col("syy"))).alias("r_squared"),
        v(r).alias("r"),
        v(p).alias("p_value_slope"),
        v(rmse).alias("rmse"),
        v(F.col("ax")).alias("x_mean"),
        v(F.col("sxx")).alias("ss_x"),
        v(n - 2).cast("bigint").alias("df"),
    ]
    if extra:
        cols += ["x_min", "x_max", "x_sd"]
    model = agg.select(*cols)
    tq = t_quantile((1.0 + confidence) / 2.0, F.col("df"))
    return model.withColumn("t_critical", F.when(F.col("df").isNotNull(), tq)).select(
        *by, *MODEL_COLUMNS, *(["x_min", "x_max", "x_sd"] if extra else [])
    )


def _predict(x: Column) -> Column:
    return st("intercept", "_m") + st("slope", "_m") * x


def _half_width(x: Column) -> Column:
    def m(c: str) -> Column:
        return st(c, "_m")

    return m("t_critical") * m("rmse") * F.sqrt(
        1.0 + 1.0 / m("n").cast("double") + (x - m("x_mean")) * (x - m("x_mean")) / m("ss_x")
    )


def ols_residuals(
    df: DataFrame,
    model: DataFrame | None = None,
    x: str = "attendance",
    y: str = "average_grade",
    id_col: str = "student_id",
    threshold_sigma: float = 1.5,
    by: Sequence[str] | str = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fitted value, residual and a flag for ``abs(residual) > k * rmse`` per used row."""
    by = as_list(by)
    if model is None:
        model = ols_fit(df, x, y, by)
    used = paired_values(df, x, y, [*by, id_col, *keep])
    scored = attach(used, model, by, "_m")
    pred = _predict(F.col(x))
    resid = F.col(y) - pred
    return scored.select(
        *by,
        id_col,
        *[c for c in keep if c not in (id_col, x, y, *by)],
        F.col(x),
        F.col(y),
        pred.alias("predicted_grade"),
        resid.alias("residual"),
        F.coalesce(F.abs(resid) > threshold_sigma * st("rmse", "_m"), F.lit(False)).alias("flagged"),
    )


def prediction_interval(
    new_rows: DataFrame, model: DataFrame, x: str = "attendance", keep: Sequence[str] = ("student_id",)
) -> DataFrame:
    """Predicted y with its prediction interval for every row of ``new_rows``.

    The model row carries ``t_critical`` for its confidence level.
    """
    scored = attach(new_rows.select(*keep, clean_double(x).alias(x)), model, (), "_m")
    pred = _predict(F.col(x))
    hw = _half_width(F.col(x))
    return scored.select(
        *keep,
        F.col(x),
        pred.alias("predicted_grade"),
        (pred - hw).alias("lower"),
        (pred + hw).alias("upper"),
        hw.alias("half_width"),
    )


def regression_band(model: DataFrame, points: int = 200, pad: float = 2.0) -> DataFrame:
    """Fitted line and prediction band on ``points`` x values spanning the data
    range widened by ``pad`` on each side (for charts). Needs ``ols_fit(extra=True)``."""
    g = model.where(F.col("slope").isNotNull()).select(F.struct(*model.columns).alias("_m"))
    lo = st("x_min", "_m") - pad
    hi = st("x_max", "_m") + pad
    grid = g.select("_m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    xx = lo + F.col("j") * (hi - lo) / float(points - 1)
    grid = grid.withColumn("x", xx)
    pred = _predict(F.col("x"))
    hw = _half_width(F.col("x"))
    return grid.select(
        F.col("j").cast("int"), "x", pred.alias("predicted_grade"), (pred - hw).alias("lower"), (pred + hw).alias("upper")
    )


def prediction_reliability(model: DataFrame, alert: float = 4.5, points: int = 200, zone_sd: float = 1.5) -> DataFrame:
    """Where the interval is narrow enough: half-widths at the ends and centre of
    the observed range, the first and last grid x with half-width <= ``alert``,
    the narrowest possible half-width and the dense zone ``mean ± 1.5 sd``."""
    g = model.select(F.struct(*model.columns).alias("_m"))
    lo, hi = st("x_min", "_m"), st("x_max", "_m")
    grid = g.select("_m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    grid = grid.withColumn("x", lo + F.col("j") * (hi - lo) / float(points - 1)).withColumn("hw", _half_width(F.col("x")))
    agg = grid.groupBy().agg(
        F.max(F.when(F.col("j") == 0, F.col("hw"))).alias("half_width_at_min"),
        F.max(F.when(F.col("j") == points // 2, F.col("hw"))).alias("half_width_center"),
        F.max(F.when(F.col("j") == points - 1, F.col("hw"))).alias("half_width_at_max"),
        F.min(F.when(F.col("hw") <= alert, F.col("x"))).alias("reliable_from"),
        F.max(F.when(F.col("hw") <= alert, F.col("x"))).alias("reliable_to"),
    )
    m = attach(agg, model.select(*model.columns), (), "_m")
    mhw = st("t_critical", "_m") * st("rmse", "_m") * F.sqrt(1.0 + 1.0 / st("n", "_m").cast("double"))
    return m.select(
        mhw.alias("min_half_width"),
        "half_width_at_min",
        "half_width_center",
        "half_width_at_max",
        "reliable_from",
        "reliable_to",
        F.coalesce(mhw > alert, F.lit(False)).alias("globally_unreliable"),
        F.greatest(lo, st("x_mean", "_m") - zone_sd * st("x_sd", "_m")).alias("sparse_below"),
        F.least(hi, st("x_mean", "_m") + zone_sd * st("x_sd", "_m")).alias("sparse_above"),
    )


def counter_examples(
    df: DataFrame,
    x: str = "attendance",
    y: str = "average_grade",
    id_col: str = "student_id",
    threshold_sigma: float = 1.5,
    decimals: int = 2,
    keep: Sequence[str] = ("major",),
    model: DataFrame | None = None,
) -> DataFrame:
    """Rows against the trend: x at or above its median with a residual below
    ``-k rmse`` (high_attendance_fail), or x below the median with a residual
    above ``k rmse`` (low_attendance_succeed). Residuals are rounded first.
    ``model`` may be a fit already made on the same rows."""
    if model is None:
        model = ols_fit(df, x, y)
    used = paired_values(df, x, y, [id_col, *keep])
    med = used.agg(F.percentile(F.col(x), 0.5).alias("median")).scalar()
    scored = attach(used, model, (), "_m")
    pred = _predict(F.col(x))
    resid = round_half_even(F.col(y) - pred, decimals)
    thr = threshold_sigma * st("rmse", "_m")
    kind = F.when((F.col(x) >= med) & (resid < -thr), "high_attendance_fail").when(
        (F.col(x) < med) & (resid > thr), "low_attendance_succeed"
    )
    out = scored.select(
        id_col, kind.alias("kind"), F.col(x), F.col(y), pred.alias("predicted_grade"), resid.alias("residual"), *keep
    )
    return out.where(F.col("kind").isNotNull())


def top_surprises(
    df: DataFrame,
    k: int = 3,
    x: str = "attendance",
    y: str = "average_grade",
    id_col: str = "student_id",
    decimals: int = 2,
    by: Sequence[str] | str = (),
    keep: Sequence[str] = ("major",),
    model: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest absolute rounded residual, per group.

    Ties go to the smaller id number. Per group this is ``row_number() <= k``,
    which Spark executes as a map-side group limit before the shuffle, so a
    group holding a third of the table sends only k rows per task.
    """
    by = as_list(by)
    if model is None:
        model = ols_fit(df, x, y, by)
    model = model.where(F.col("slope").isNotNull())
    used = paired_values(df, x, y, [*by, id_col, *keep])
    scored = attach(used, model, by, "_m")
    pred = _predict(F.col(x))
    scored = scored.select(
        *by, id_col, F.col(x), F.col(y), pred.alias("predicted_grade"),
        round_half_even(F.col(y) - pred, decimals).alias("residual"), *[c for c in keep if c not in by],
    )
    scored = scored.where(F.col("residual").isNotNull())  # no model, no ranking
    order = [F.abs(F.col("residual")).desc(), student_number(id_col).asc(), F.col(id_col).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        top = scored.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def within_fit(df: DataFrame, unit: str, x: str, y: str) -> DataFrame:
    """Slope of ``y`` on ``x`` within the units of a panel, beside that over all rows.

    Each value is taken as its difference from the unit's mean, so what sets units apart
    plays no part; a degree of freedom goes to each of these means. Units with
    fewer than two rows are left out. Returns one row: ``n_units``, ``n``, ``slope``,
    ``std_error``, ``p_value`` and ``pooled_slope``, null where they are not defined.
    """
    def products(a: str, b: str) -> Column:
        return F.count("*") * F.covar_pop(a, b)

    per_unit = df.groupBy(unit).agg(
        F.count("*").alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        products(x, x).alias("xx"), products(x, y).alias("xy"), products(y, y).alias("yy"),
    ).where("n > 1")
    grand = per_unit.agg(F.sum(F.col("n") * F.col("mx")) / F.sum("n"), F.sum(F.col("n") * F.col("my")) / F.sum("n")).toDF("gx", "gy")
    about = attach(per_unit, grand, (), "_g")
    dx, dy = F.col("mx") - st("gx", "_g"), F.col("my") - st("gy", "_g")
    sums = about.agg(
        F.count("*").alias("n_units"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")],
        F.sum(F.col("n") * dx * dx).alias("between_xx"), F.sum(F.col("n") * dx * dy).alias("between_xy"),
    )
    freedom = F.col("n") - F.col("n_units") - 1
    fit = sums.withColumn("slope", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))).withColumn("df", F.when(freedom >= 1, freedom))
    rest = F.greatest(F.col("yy") - F.col("slope") * F.col("xy"), F.lit(0.0))
    fit = fit.withColumn("std_error", F.when(F.col("slope").isNotNull(), F.sqrt(rest / F.col("df") / F.col("xx"))))
    t = F.when(F.col("std_error") > 0, F.col("slope") / F.col("std_error")).when(F.col("slope") != 0, F.lit(float("inf")))
    all_xx, all_xy = F.col("xx") + F.col("between_xx"), F.col("xy") + F.col("between_xy")
    return fit.select(
        "n_units", "n", "slope", "std_error", F.when(F.col("std_error").isNotNull(), t_two_sided_p(t, F.col("df"))).alias("p_value"),
        F.when(all_xx > 0, all_xy / all_xx).alias("pooled_slope"),
    )
