"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm.embeddings import near_vectors

SCHEMA = "vec_id long, embedding array<float>, size string, node long"


def plain(vectors: dict[int, list[float] | None], min_cosine: float) -> dict[int, tuple]:
    good = [i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.float32(vectors[i]).astype(float) / np.linalg.norm(np.float32(vectors[i]).astype(float)) for i in good}
    links = {i: {j for j in good if j != i and unit[i] @ unit[j] >= min_cosine} if i in unit else set() for i in vectors}
    group = {i: i for i in vectors}
    while changed := [i for i in vectors if any(group[j] < group[i] for j in links[i])]:
        for i in changed:
            group[i] = min(group[j] for j in links[i] | {i})
    return {i: (len(links[i]), group[i], group[i] == i) for i in vectors}


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()], SCHEMA).repartition(3)


@pytest.mark.parametrize("dim,min_cosine,cell,block", [(3, 0.95, 12, 5), (3, 0.99, 200, 1000), (24, 0.95, 20, 7), (2, 0.999, 9, 30)])
def test_every_link_is_found(spark, dim, min_cosine, cell, block):
    rng = np.random.default_rng(dim)
    centre = rng.normal(size=(12, dim))
    vectors: dict = {i: (centre[i % 12] + rng.normal(size=dim) * 0.1).tolist() for i in range(150)}
    vectors |= {200 + i: vectors[7] for i in range(60)}  # a large group of copies
    vectors |= {300: None, 301: [], 302: [0.0] * dim, 303: [float("nan")] + [1.0] * (dim - 1), 304: [None] * dim, 305: [float("inf")] * dim}
    got = near_vectors(table(spark, vectors), min_cosine=min_cosine, cell=cell, block=block).collect()
    assert len(got) == len(vectors)
    assert {r[0]: tuple(r)[1:] for r in got} == plain(vectors, min_cosine)


def test_odd_rows(spark):
    assert near_vectors(table(spark, {})).collect() == []
    rows = [(1, [1.0, 0.0], "x", 1), (1, [1.0, 0.0], "x", 1), (None, [1.0, 0.0], "x", 1), (4, [2.0], "x", 1), (5, None, "x", 1)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (4, 2, 1, False), (5, 0, 5, True), (None, 0, None, True)]
