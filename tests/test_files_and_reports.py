"""Real CSV files with inferred types, strict result documents, and reports that join all sources."""

from __future__ import annotations

import csv
import math
import re

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import jobs
from cohortlens.sources.results import outlier_ids_from_bodies
from cohortlens.sources.roster import split_fields


def test_types_of_each_roster_file(spark, tmp_path, small_dir):
    more = {  # made-up files: no data, one column, quotes, blanks, missing and surplus fields
        "a": ["﻿x,y", "1,2\r", "", '"3",', "4,5,6"],
        "1/b c": ["x"],
        "d=e": ["x,y,z", "1,abs", ' 1,"say ""hi""",-.5', '1,"2,5",+7.'],
        "f": ["only", "1", "1e5"],
    }
    lines = pd.read_parquet(f"{small_dir}/roster_csv.parquet")
    rows = [(f, i, t) for f, texts in more.items() for i, t in enumerate(texts, 1)]
    rows += [(r.file_name, int(r.line_no), r.line) for r in lines.itertuples()]
    table = spark.createDataFrame([*rows, rows[1]], "file_name string, line_no int, line string")
    table.write.parquet(f"{tmp_path}/roster_csv.parquet")
    want = {}
    for name in {r[0] for r in rows}:
        texts = [t.lstrip("﻿").removesuffix("\r") for f, _, t in sorted(rows) if f == name]
        head, *data = csv.reader(t for t in texts if t)
        for i, column in enumerate(head):
            values = [r[i] if i < len(r) else "" for r in data]
            full = [v for v in values if v]
            number = all(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) for v in full)
            want[name, column] = ("empty" if not full else "number" if number else "text", len(values), len(values) - len(full))
    got = jobs.roster_column_types(spark, str(tmp_path)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)


def test_enclosed_fields_lose_their_quotes(spark):
    line = '"a\rb","c d","g,h"'
    assert spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0] == ["a\rb", "c d", "g,h"]


def test_only_whole_documents_give_ids(spark):
    listed = '{"zscore_detection": {"students": [{"student_id": "E1"}, 5, "x", null, {"student_id": "E2", "more": [1]}, {}]}}'
    bodies = [listed, f" {listed}\n", f"{listed} and more", f"{listed}{listed}", f"{listed},{listed}", f"{listed}] [", listed[:-1], "", None, "[1]", '{"a": 1}']
    scan = outlier_ids_from_bodies(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert sorted(map(tuple, scan.ids.collect())) == [("E1", 2), ("E2", 2)]
    assert tuple(scan.health.first()) == (11, 4, 7)


def test_members_of_each_profile(spark, small_dir):
    students = pd.read_parquet(f"{small_dir}/students.parquet").set_index("student_id")[["average_grade", "attendance"]].dropna()
    members = jobs.cluster_members(spark, small_dir).toPandas().set_index("student_id")
    assert members.index.is_unique and set(members.index) == set(students.index)
    z = (students - students.mean()) / students.std(ddof=0)
    means = z.groupby(members["cluster"]).mean()
    assert means.index.tolist() == list(range(len(means))) and 2 <= len(means) <= 7
    distance = np.linalg.norm(z.to_numpy()[:, None] - means.to_numpy()[None], axis=2)
    assert (distance[np.arange(len(z)), members["cluster"].loc[z.index]] <= distance.min(1) + 1e-6).all()
    assert members.groupby("cluster")["name"].nunique().eq(1).all()


def test_current_year_figures_describe_the_same_students(spark, small_dir):
    r = jobs.current_year_analysis(spark, small_dir).first()
    students = jobs.student_updates_merge(spark, small_dir).toPandas().set_index("student_id")
    marks = jobs.student_marks_average(spark, small_dir).toPandas()
    rebuilt = marks[marks["term"] == "ALL"].set_index("student_id")["avg_mark"]
    rates = jobs.attendance_rates(spark, small_dir).toPandas().set_index("student_id")["attendance"]
    grade = rebuilt.reindex(students.index).fillna(students["average_grade"])
    attendance = rates.reindex(students.index).fillna(students["attendance"])
    known = students["major"].str.strip().str.lower().isin(["scientific", "literary"])
    valid = grade.between(0, 20) & attendance.between(0, 100) & known
    x, y = attendance[valid], grade[valid]
    slope, intercept = np.polyfit(x, y, 1)
    assert (r.n_current, r.n_valid) == (len(students), valid.sum())
    got = (r.mean_grade, r.std_dev, r.pearson_r, r.spearman_rho, r.slope, r.intercept, r.r_squared)
    want = (y.mean(), y.std(), np.corrcoef(x, y)[0, 1], np.corrcoef(x.rank(), y.rank())[0, 1], slope, intercept, np.corrcoef(x, y)[0, 1] ** 2)
    assert got == pytest.approx(want, rel=1e-6)
    assert r.n_z_outliers == ((y - y.mean()).abs() > 2 * y.std()).sum()
    tested = r.accuracy * math.ceil(0.3 * r.n_valid)
    assert 2 <= r.k_selected <= 7 and tested == pytest.approx(round(tested), abs=1e-6)
