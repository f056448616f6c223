"""k-means of many groups at once, against the laws of a fitted clustering."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators import clustering as K
from cohortlens.plans import jobs

SCHEMA = "student_id string, school_id bigint, average_grade double, attendance double"


def check(rows: list, k: int) -> None:
    """Laws of one group's clusters: members' means, numbering, and nobody nearer to another."""
    x = np.array([(r["average_grade"], r["attendance"]) for r in rows])
    label = np.array([r["cluster"] for r in rows])
    clusters = np.unique(label)
    assert len(clusters) == min(k, len(np.unique(x, axis=0)))
    means = np.array([x[label == c].mean(0) for c in clusters])
    assert means.tolist() == sorted(means.tolist())
    for r in rows:
        assert (r["centroid_grade"], r["centroid_attendance"]) == pytest.approx(means[r["cluster"]])
    sd = np.where(x.std(0) > 0, x.std(0), 1)
    distance = np.linalg.norm((x[:, None] - means[None]) / sd, axis=2)
    assert (distance[np.arange(len(x)), label] <= distance.min(1) + 1e-6).all()


def by_school(found, students) -> dict:
    values = {r["student_id"]: r for r in students.collect()}
    out: dict = {}
    for r in found.collect():
        out.setdefault(r["school_id"], []).append(r.asDict() | {c: values[r["student_id"]][c] for c in ("average_grade", "attendance")})
    return out


def test_every_school_is_clustered_alone(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    found = by_school(jobs.kmeans_assign_by_school(spark, small_dir), students)
    used = students.where("average_grade between 0 and 20 and attendance between 0 and 100 and not isnan(average_grade)")
    assert {g: len(r) for g, r in found.items()} == {r[0]: r[1] for r in used.groupBy("school_id").count().collect()}
    for group in found.values():
        check(group, 2)


def _cloud(spark, n: int):
    """Points without gaps between clusters, so that many steps are needed."""
    x = np.random.default_rng(3).normal(0, 1, (n, 2))
    return x, spark.createDataFrame([(k, k, float(a), float(b), 1.0) for k in (3, 6) for a, b in x], "group int, k int, x double, y double, w double")


def test_silhouettes_of_a_region_are_computed_once(spark, monkeypatch, tmp_path):
    sums, log = K.distance_sums, str(tmp_path / "parts")

    def logged(tree, part, *rest):
        with open(log, "a") as f:
            f.write(f"{part}\n")
        return sums(tree, part, *rest)

    monkeypatch.setattr(K, "distance_sums", logged)
    x = np.random.default_rng(4).normal(0, 1, (600, 2))
    points = spark.createDataFrame([(float(a), float(b), 1.0, int(a > 0)) for a, b in x], "x double, y double, w double, l int")
    assert K.silhouette_by_labels(points, ["l"], [2], block_size=10).first()["n"] == 600
    with open(log) as f:
        parts = f.read().split()
    assert len(parts) > 1 and len(parts) == len(set(parts))
