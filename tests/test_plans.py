"""Plan checks: ranks never sort whole columns in one task, statistics are
attached without joins, scans read only the needed columns, and per-group
top-k is limited before the shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import classification as CL
from cohortlens.operators import correlation as C
from cohortlens.operators import regression as R
from cohortlens.operators import univariate as U
from cohortlens.plans import jobs


def _plan(df) -> str:
    """The physical plan after execution (adaptive final and initial plans)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _final(plan: str) -> str:
    return plan.split("Initial Plan")[0]


def _windows_without_bucket(plan: str) -> list[str]:
    """Window operators whose partitioning does not include the rank bucket."""
    out = []
    for line in plan.splitlines():
        m = re.search(r"windowspecdefinition\((.*?)specifiedwindowframe", line)
        if "Window [" not in line or not m:
            continue
        args = [a.strip() for a in m.group(1).split(",")]
        partition = [a for a in args if a and not re.search(r"\b(ASC|DESC)\b", a)]
        if not any(a.startswith("_b#") for a in partition):
            out.append(line.strip())
    return out


@pytest.fixture(scope="module")
def rows(spark):
    n = F.col("id")
    return spark.range(6000).select(
        F.format_string("E%03d", n).alias("student_id"),
        (n % 97).cast("double").alias("attendance"),
        (n % 13).cast("double").alias("average_grade"),
        F.when(n % 3 == 0, "scientific").otherwise("literary").alias("major"),
        (n % 5).alias("school_id"),
    )


@pytest.mark.parametrize("build", [
    lambda d: C.spearman(d),
    lambda d: C.shapiro_wilk(d),
])
def test_whole_column_windows_only_see_bucket_totals(rows, build):
    plan = _plan(build(rows))
    wide = _windows_without_bucket(plan)
    assert wide, "expected the small bucket-offset window"
    assert all("sum(_bw" in line for line in wide), wide


def test_split_shuffles_only_the_range_of_the_cut_off(rows):
    plan = _final(_plan(CL.stratified_split(rows)))
    shuffles = plan.split("Exchange hashpartitioning")
    assert len(shuffles) == 2 and "Join" not in plan
    below = next(line for line in shuffles[1].splitlines() if "Filter" in line)
    assert re.search(r"(?<!NOT \()cast\(FLOOR\(.* = coalesce\(", below)


def test_one_row_statistics_need_no_join(rows):
    plan = _plan(U.zscore_outliers(rows))
    assert "Subquery" in plan
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_grouped_top_k_is_limited_before_the_shuffle(rows):
    plan = _plan(R.top_surprises(rows, by=["school_id"], keep=()))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.descriptive_stats_by_school(spark, small_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(s == "school_id:bigint,average_grade:double" for s in schemas)


def test_raw_marks_cross_the_network_once(spark, small_dir):
    final = _final(_plan(jobs.student_marks_average(spark, small_dir)))
    # Raw rows are shuffled only by record id, after a map-side deduplication.
    assert len(re.findall(r"- Exchange hashpartitioning\(record_id", final)) == 1
    assert "REPARTITION_BY_COL" not in final
