import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import (
    normal_quantile,
    normal_quantile_scalar,
    t_quantile,
    t_quantile_values,
    t_two_sided_p,
)
from cohortlens.functions.numeric import clean_major, round_half_even, student_number

# Made-up names with the awkward cases: accents, particles, letters without decomposition.
NAMES = [
    ("Dupont Éloïse", "ELOISEDUPONT", 206809692),
    ("de la Tour Anne-Marie", "TOURANNEMARIEDELA", 1506855920),
    ("Plato", "PLATO", 76210944),
    ("Weiß Jörg", "JORGWEISS", 1511451589),
    ("Wałek Jan", "EKJANWA", 1178269240),
    ("A B", "BA", 2111),
    ("123 !", "", None),
    ("  dupont   ÉLOÏSE ", "ELOISEDUPONT", 206809692),
]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 9.845, 2.675, -1.005, 0.5, 1.5, 2.5, 123.456789]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even("x", 2).alias("r")).collect()
    assert [r["r"] for r in rows] == [float(np.round(v, 2)) for v in values]


def test_normal_quantile_matches_reference(spark):
    probs = [1e-12, 0.001, 0.02425, 0.3, 0.5, 0.7, 0.975, 0.999999]
    rows = spark.createDataFrame([(p,) for p in probs], "p double").select(normal_quantile(F.col("p")).alias("z")).collect()
    for p, r in zip(probs, rows):
        assert r["z"] == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)
        assert normal_quantile_scalar(p) == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)


def test_student_t_quantile_and_p_value(spark):
    assert t_quantile_values(np.array([0.975]), np.array([148.0]))[0] == pytest.approx(1.976122, abs=1e-6)
    assert t_quantile_values(np.array([0.975]), np.array([1.0]))[0] == pytest.approx(12.7062047, abs=1e-6)
    assert t_quantile_values(np.array([0.025]), np.array([10.0]))[0] == pytest.approx(-2.2281389, abs=1e-6)
    df = spark.createDataFrame([(2.2281388519862677, 10.0), (0.0, 5.0), (None, 3.0)], "t double, df double")
    rows = df.select(t_two_sided_p(F.col("t"), F.col("df")).alias("p"), t_quantile(0.975, F.col("df")).alias("q")).collect()
    assert rows[0]["p"] == pytest.approx(0.05, abs=1e-9)
    assert rows[1]["p"] == pytest.approx(1.0, abs=1e-12)
    assert rows[2]["p"] is None
    assert rows[0]["q"] == pytest.approx(2.2281388519862677, abs=1e-9)


def test_clean_major_and_student_number(spark):
    df = spark.createDataFrame([(" Literary",), ("SCIENTIFIC ",), ("arts",), (None,)], "m string")
    assert [r[0] for r in df.select(clean_major("m")).collect()] == ["literary", "scientific", None, None]
    ids = spark.createDataFrame([("E999",), ("E1000",), ("E4000000017",)], "s string")
    assert [r[0] for r in ids.select(student_number("s")).collect()] == [999, 1000, 4000000017]


def test_t_quantile_monotone_in_df():
    q = t_quantile_values(np.full(50, 0.975), np.arange(1, 51, dtype=float))
    assert all(a > b for a, b in zip(q, q[1:]))
    assert math.isclose(q[-1], 2.0085591, abs_tol=1e-6)


def test_staged_normal_quantile_equals_expression(spark):
    from cohortlens.functions.distributions import with_normal_quantile

    df = spark.range(1, 2001).withColumn("p", (F.col("id") - 0.375) / 2000.25)
    rows = with_normal_quantile(df, F.col("p"), "z").withColumn("plain", normal_quantile(F.col("p"))).collect()
    assert all(r["z"] == r["plain"] for r in rows)
