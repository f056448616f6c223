"""Exact nearest vectors by inner product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

_LONG = np.iinfo(np.int64)
_WHOLE = 2.0**53  # doubles from here on have no fraction


def integer_vectors(table: DataFrame, vec_id: str, vector: str, scale: float) -> DataFrame:
    """``id`` and ``floor(scale * x)`` of every usable vector, as whole doubles.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    scaled = F.transform(vector, lambda v: v.cast("double") * F.lit(float(scale)))
    floored = F.transform(scaled, lambda v: F.when(F.abs(v) < _WHOLE, F.floor(v).cast("double")).otherwise(v))
    return table.where(F.col(vector).isNotNull() & usable).select(F.col(vec_id).alias("id"), floored.alias("x"))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, query_block: int = 1024, vector_block: int = 8192
) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all vectors.

    Both inputs have ``id`` and ``x`` (see :func:`integer_vectors`). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller id. A query
    is never its own answer. Repeated ids are further queries and candidates. Vectors of
    different length count as padded with zeros, an empty table gives no rows, and scores
    beyond the range of a long are set to its ends before they are ranked.

    Blocks of queries meet blocks of vectors, each pair in one task: the block's vectors
    become postings per dimension, every non-zero query entry adds its weighted postings to
    a dense row of scores, and only the best ``k`` of the row leave the task. The best of
    all blocks are then merged per query.
    """
    q_blocks = -(-queries.count() // query_block) or 1
    v_blocks = -(-vectors.count() // vector_block) or 1

    def blocks(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.select(blocks(q_blocks).alias("q"), every(v_blocks).alias("v"), "id", "x")
    given = vectors.select(every(q_blocks).alias("q"), blocks(v_blocks).alias("v"), "id", "x")
    found = (
        asked.groupBy("q", "v")
        .cogroup(given.groupBy("q", "v"))
        .applyInPandas(lambda a, b: _best_of_block(a, b, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best_of_block(asked: pd.DataFrame, given: pd.DataFrame, k: int) -> pd.DataFrame:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(asked) and len(given):
        given = given.sort_values("id")
        ids = given["id"].to_numpy()
        rows, weights = _matrices(asked["x"], given["x"])
        postings = []
        for column in weights.T:
            at = np.flatnonzero(column)
            postings.append((at, column[at]))
        for query, entries in zip(asked["id"], rows, strict=True):
            scores = np.zeros(len(ids), weights.dtype)
            for term in np.flatnonzero(entries):
                at, values = postings[term]
                scores[at] += entries[term] * values
            if scores.dtype == object:
                scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
            others = np.flatnonzero(ids != query)
            best = others[_largest(scores[others], k)]
            out["query_id"] += [query] * len(best)
            out["vec_id"] += ids[best].tolist()
            out["score"] += scores[best].tolist()
    return pd.DataFrame(out).astype("int64")


def _matrices(asked: pd.Series, given: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Entries of both sets of vectors; Python integers if longs could overflow."""
    width = max(given.map(len).max(), asked.map(len).max())
    both = [np.zeros((len(s), width)) for s in (asked, given)]
    for matrix, series in zip(both, (asked, given), strict=True):
        for i, x in enumerate(series):
            matrix[i, : len(x)] = x
    largest = [float(np.abs(m).max(initial=0)) for m in both]
    if largest[0] * largest[1] * max(width, 1) < 2.0**62 and max(largest) < 2.0**62:
        return both[0].astype(np.int64), both[1].astype(np.int64)
    return tuple(np.array([[int(v) for v in row] for row in m], dtype=object).reshape(m.shape) for m in both)


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, the first ones among equals."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best other embeddings for every fiftieth one."""
    vectors = integer_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_k(vectors.where(F.col("id") % 50 == 0), vectors)
