"""Normal and Student t distribution functions as Spark expressions.

Spark SQL has no distribution functions, but it ships Apache Commons Math, whose
static ``Beta.regularizedBeta`` and ``Erf.erfc`` are reachable through
``java_method``. They run inside the JVM, row by row, with no Python worker.
The normal quantile is the Wichura (1988, algorithm AS 241) rational
approximation written as a column expression. The Student t quantile is needed
once per fitted model, so it is a small vectorised pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _safe_reflect(cls: str, method: str, args: list[Column], ok: Column) -> Column:
    # java_method raises on null arguments, so feed placeholders and mask the result.
    safe = [F.when(ok, a).otherwise(F.lit(0.5)).cast("double") for a in args]
    return F.when(ok, F.call_function("java_method", F.lit(cls), F.lit(method), *safe).cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom.

    Uses ``I_{df/(df+t^2)}(df/2, 1/2)``. An infinite t gives 0; null in, null out.
    """
    df = df.cast("double")
    ok = t.isNotNull() & df.isNotNull() & (df > 0)
    x = df / (df + t * t)
    inf_t = F.abs(t) == F.lit(float("inf"))
    p = _safe_reflect(_BETA, "regularizedBeta", [x, df / 2.0, F.lit(0.5)], ok & ~inf_t & ~F.isnan(t))
    return F.when(ok & inf_t, F.lit(0.0)).otherwise(p)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, through the complementary error function."""
    ok = z.isNotNull() & ~F.isnan(z)
    return 0.5 * _safe_reflect(_ERF, "erfc", [z / math.sqrt(2.0)], ok)


# Coefficients of algorithm AS 241 (PPND16), lowest power first.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF (AS 241), accurate to about 1e-16 relative."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(_A, r_central) / _horner(_B, r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _horner(_C, r - 1.6) / _horner(_D, r - 1.6)
    far = _horner(_E, r - 5.0) / _horner(_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """Add column ``out`` = inverse standard normal CDF of ``p`` (AS 241).

    Same values as :func:`normal_quantile`, but the probability and its
    transforms are projected once as columns, so the generated code holds one
    copy of each instead of dozens (several times faster to compile).
    """
    tmp = ["_nq_p", "_nq_q", "_nq_rc", "_nq_rt"]
    df = df.withColumn("_nq_p", p).withColumn("_nq_q", F.col("_nq_p") - 0.5)
    df = df.withColumn("_nq_rc", F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q")).withColumn(
        "_nq_rt", F.sqrt(-F.log(F.least(F.col("_nq_p"), 1.0 - F.col("_nq_p"))))
    )
    q, rc, rt = F.col("_nq_q"), F.col("_nq_rc"), F.col("_nq_rt")
    central = q * _horner(_A, rc) / _horner(_B, rc)
    near = _horner(_C, rt - 1.6) / _horner(_D, rt - 1.6)
    far = _horner(_E, rt - 5.0) / _horner(_F, rt - 5.0)
    tail = F.when(rt <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return df.withColumn(out, F.when(F.abs(q) <= 0.425, central).otherwise(tail)).drop(*tmp)


def normal_quantile_scalar(p: float) -> float:
    """Python twin of :func:`normal_quantile`, for parameters computed on the driver."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly(_A, r) / _poly(_B, r)
    r = math.sqrt(-math.log(min(p, 1.0 - p)))
    if r <= 5.0:
        x = _poly(_C, r - 1.6) / _poly(_D, r - 1.6)
    else:
        x = _poly(_E, r - 5.0) / _poly(_F, r - 5.0)
    return -x if q < 0 else x


def _poly(coefs: list[float], x: float) -> float:
    acc = 0.0
    for c in reversed(coefs):
        acc = acc * x + c
    return acc


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-16):
            break
    return h


def regularized_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, with the usual symmetry switch for convergence."""
    x = np.clip(np.asarray(x, dtype=float), 0.0, 1.0)
    lg = np.vectorize(math.lgamma)
    with np.errstate(divide="ignore", invalid="ignore"):
        lbt = lg(a + b) - lg(a) - lg(b) + a * np.log(np.where(x > 0, x, 1.0)) + b * np.log1p(-np.where(x < 1, x, 0.0))
        front = np.exp(lbt)
        direct = x < (a + 1.0) / (a + b + 2.0)
        res = np.where(
            direct,
            front * _betacf(a, b, np.where(direct, x, 0.5)) / a,
            1.0 - front * _betacf(b, a, np.where(direct, 0.5, 1.0 - x)) / b,
        )
    res = np.where(x <= 0.0, 0.0, np.where(x >= 1.0, 1.0, res))
    return res


def t_quantile_values(p: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Quantile of Student's t for arrays of probabilities and degrees of freedom.

    Exact closed forms for 1 and 2 degrees of freedom; otherwise a
    Cornish-Fisher start refined by Newton steps on the CDF
    ``1 - I_{df/(df+t^2)}(df/2, 1/2) / 2``.
    """
    p = np.asarray(p, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = np.isfinite(p) & np.isfinite(df) & (df > 0) & (p > 0) & (p < 1)
    if not ok.any():
        return out
    pp, nu = p[ok], df[ok]
    z = np.array([normal_quantile_scalar(v) for v in pp])
    t = (
        z
        + (z**3 + z) / (4 * nu)
        + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * nu**2)
        + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * nu**3)
        + (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / (92160 * nu**4)
    )
    lg = np.vectorize(math.lgamma)
    log_norm = lg((nu + 1) / 2) - lg(nu / 2) - 0.5 * np.log(nu * math.pi)
    for _ in range(8):
        upper = 0.5 * regularized_beta(nu / (nu + t * t), nu / 2.0, np.full_like(nu, 0.5))
        cdf = np.where(t >= 0, 1.0 - upper, upper)
        pdf = np.exp(log_norm - (nu + 1) / 2 * np.log1p(t * t / nu))
        step = (cdf - pp) / pdf
        # the series is exact for many degrees of freedom, where rounding spoils the step
        t = np.where(nu > 1e6, t, t - np.clip(step, -abs(t) - 1.0, abs(t) + 1.0))
    t = np.where(nu == 1, np.tan(math.pi * (pp - 0.5)), t)
    t = np.where(nu == 2, (2 * pp - 1) / np.sqrt(2 * pp * (1 - pp)), t)
    out[ok] = t
    return out


@pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_quantile_values(p.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


def t_quantile(p: Column | float, df: Column) -> Column:
    """Student t quantile as a column; evaluated once per model row."""
    p = F.lit(float(p)) if isinstance(p, (int, float)) else p
    q = _t_quantile_udf(p.cast("double"), df.cast("double"))
    return F.when(df.isNotNull() & (df > 0), q)
