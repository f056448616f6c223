"""Drift between terms and effects within students, against plain versions in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.regression import within_fit
from cohortlens.plans import jobs


def two_sided_p(t: float, df: float) -> float:
    """Area under Student's density beyond t, by the substitution x = t + u / (1 - u)."""
    u = (np.arange(400_000) + 0.5) / 400_000
    x = abs(t) + u / (1 - u)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    return float(2 * np.mean(np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df)) / (1 - u) ** 2))


def usable_marks(folder: str) -> pd.DataFrame:
    marks = pd.read_parquet(f"{folder}/grade_records.parquet").drop_duplicates("record_id")
    return marks.assign(subject=marks["subject"].str.strip().str.lower()), marks["mark"].between(0, 20)


def test_mark_drift_is_welchs_test(spark, small_dir):
    marks, usable = usable_marks(small_dir)
    marks = marks[usable]
    got = {tuple(-1 if v is None else v for v in r[:4]): r for r in jobs.mark_drift_by_term(spark, small_dir).collect()}
    groups = {k: v["mark"].to_numpy() for k, v in marks.assign(school_id=marks["school_id"].fillna(-1)).groupby(["school_id", "subject", "term"])}
    want = {(s, b, t, u) for (s, b, t) in groups for u in ("T2", "T3") if t < u and (s, b, u) in groups}
    assert set(got) == want
    for i, (key, r) in enumerate(sorted(got.items())):
        a, b = groups[(*key[:2], key[2])], groups[(*key[:2], key[3])]
        assert (r.n_from, r.n_to) == (len(a), len(b)) and r.change == pytest.approx(b.mean() - a.mean(), abs=1e-9)
        if min(len(a), len(b)) < 2 or (np.ptp(a) == 0 and np.ptp(b) == 0):
            assert (r.t_statistic, r.df, r.p_value) == (None, None, None)
            continue
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        assert r.t_statistic == pytest.approx((b.mean() - a.mean()) / math.sqrt(va + vb))
        assert r.df == pytest.approx((va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))
        if i % 10 == 0:
            assert r.p_value == pytest.approx(two_sided_p(r.t_statistic, r.df), abs=1e-6)


def test_attendance_effect_equals_regression_on_differences(spark, small_dir):
    marks, usable = usable_marks(small_dir)
    marks = marks[usable].assign(month=marks["exam_date"].dt.strftime("%Y-%m"))
    marks = marks.assign(weighted=marks["mark"] * marks["coefficient"]).groupby(["student_id", "month"])[["weighted", "coefficient"]].sum()
    calls = pd.read_parquet(f"{small_dir}/attendance_events.parquet")
    calls = calls.assign(status=calls["status"].str.strip().str.lower()).dropna(subset=["status"])
    calls = calls.sort_values(["recorded_at", "event_id"]).drop_duplicates(["student_id", "session_start"], keep="last")
    calls = calls[calls["status"] != "excused"].assign(month=calls["session_start"].dt.strftime("%Y-%m"))
    rate = calls["status"].isin(["present", "late"]).groupby([calls["student_id"], calls["month"]]).mean() * 100
    both = pd.DataFrame({"x": rate, "y": marks["weighted"] / marks["coefficient"]}).dropna().reset_index()
    both = both[both.groupby("student_id")["x"].transform("size") > 1]
    d = both[["x", "y"]] - both.groupby("student_id")[["x", "y"]].transform("mean")
    slope = (d.x * d.y).sum() / (d.x**2).sum()
    df = len(both) - both["student_id"].nunique() - 1
    error = math.sqrt(((d.y - slope * d.x) ** 2).sum() / df / (d.x**2).sum())
    r = jobs.attendance_effect_within_student(spark, small_dir).first()
    assert (r.n_students, r.n_months) == (both["student_id"].nunique(), len(both))
    assert (r.slope, r.std_error, r.p_value) == pytest.approx((slope, error, two_sided_p(slope / error, df)), rel=1e-6)
    assert r.pooled_slope == pytest.approx(np.polyfit(both.x, both.y, 1)[0])


def test_a_better_student_changes_only_the_pooled_slope(spark):
    rows = [(f"E{i}", float(m), float((i * 7 + m * m) % 11)) for i in range(8) for m in range(1 + i % 4)]
    panel = spark.createDataFrame(rows, "unit string, x double, y double")
    raised = panel.withColumn("y", F.col("y") + F.when(F.col("unit") == "E3", 5.0).otherwise(0.0))
    before, after = (within_fit(p, "unit", "x", "y").first() for p in (panel, raised))
    assert tuple(after)[:5] == pytest.approx(tuple(before)[:5])
    assert abs(after.pooled_slope - before.pooled_slope) > 0.01
    assert tuple(within_fit(panel.where("x = 0"), "unit", "x", "y").first()) == (0, 0, None, None, None, None)
    assert within_fit(panel.withColumn("x", F.lit(1.0)), "unit", "x", "y").first().slope is None
