"""Near duplicates among embedding vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import join_groups, written
from cohortlens.llm.components import smallest_reachable
from cohortlens.sources.tables import read_table

#: Vectors that the cells are fitted on, at most.
SAMPLE = 50_000
#: Vectors that a cell should hold, and the most cells there are.
CELL, CELLS = 4_000, 1_000
#: Vectors of a cell that are compared with as many others in one task.
BLOCK = 16_384


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 42) -> np.ndarray:
    """Centres of length one, each in the direction of the sum of the unit vectors nearest to it."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(vectors, len(vectors) // 10_000 + 1)])
        order = np.argsort(nearest, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(nearest[order]) > 0))
        sums = np.add.reduceat(vectors[order], first)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[nearest[order][first]] = np.where(length > 0, sums / np.maximum(length, 1e-300), centres[nearest[order][first]])
    return np.unique(centres, axis=0)


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows scaled to length one in double precision; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _placed(nodes: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """Nodes with the cell they live in (``home``) and the cells that they visit (``visits``).

    A vector within reach of ``min_cosine`` from x that lives in cell d is on d's side of the plane
    midway between the centres of d and of x's own cell. So x has to visit d only if
    it is within that reach of the plane; of two cells, only the one with the smaller
    number is visited, so that each pair meets once.
    """
    reach = math.sqrt(1 - min_cosine**2) + 1e-9
    gap = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    lower = np.tril(np.ones_like(gap, bool), -1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearness = _unit(batch["vector"], centres.shape[1]) @ centres.T
            home = nearness.argmax(1)
            own = nearness[np.arange(len(home)), home]
            near = (own[:, None] - nearness <= reach * gap[home]) & lower[home]
            batch["home"], batch["visits"] = home, [np.flatnonzero(x) for x in near]
            yield batch

    return nodes.mapInPandas(place, "node long, size long, vector array<double>, home int, visits array<int>")


def _blocks(placed: DataFrame, block: int) -> DataFrame:
    """One row for each task in which a vector is compared: ``cell``, and blocks ``i`` and ``j`` of it.

    The first blocks of a cell hold those who live there, the others its visitors, who are
    compared with the former only.
    """
    stays = F.array(F.struct(F.col("home").alias("cell"), F.lit(0).alias("guest")))
    all_stays = F.concat(stays, F.transform("visits", lambda c: F.struct(c.alias("cell"), F.lit(1).alias("guest"))))
    inside = placed.select("node", "size", "vector", F.explode(all_stays).alias("s")).select("node", "size", "vector", "s.*")
    sizes = placed.select(F.explode(all_stays).alias("s")).groupBy("s.cell", "s.guest").count().collect()  # two rows a cell
    n_blocks = {(r["cell"], r["guest"]): -(-r["count"] // block) for r in sizes}
    plan = [(c, g, n_blocks.get((c, 0), 0), n_blocks.get((c, 1), 0)) for c, g in n_blocks]
    plan = placed.sparkSession.createDataFrame(plan, "cell int, guest int, own int, guests int")
    number = F.pmod(F.xxhash64("node"), F.when(F.col("guest") == 1, F.col("guests")).otherwise(F.col("own"))).cast("int")
    number = number + F.when(F.col("guest") == 1, F.col("own")).otherwise(0)
    last = F.col("own") + F.when(F.col("guest") == 1, 0).otherwise(F.col("guests")) - 1
    met = inside.join(F.broadcast(plan), ["cell", "guest"]).withColumn("block", number).where(last >= 0)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return met.select("cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "size", "vector")


def _compare(rows: pd.DataFrame, min_cosine: float, dim: int, step: int = 256) -> pd.DataFrame:
    """How many vectors each node is linked with in two blocks, and a node of its linked group.

    The links themselves never leave the task, however many there are.
    """
    i, j = rows["i"].iloc[0], rows["j"].iloc[0]
    left, right = np.flatnonzero(rows["block"] == i), np.flatnonzero(rows["block"] == j)
    vectors, size = _unit(rows["vector"], dim), rows["size"].to_numpy()
    found, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start in range(0, len(left), step):
        part = left[start : start + step]
        near = vectors[part] @ vectors[right].T >= min_cosine
        if i == j:
            near[np.arange(len(part)), start + np.arange(len(part))] = False
        else:
            found[right] += size[part] @ near
        found[part] += near @ size[right]
        for row in np.flatnonzero(near.any(1)):
            groups = np.unique(np.append(group[right[near[row]]], group[part[row]]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    linked = np.flatnonzero(found)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"a": node[linked], "b": node[group[linked]], "n": found[linked]})


def near_vectors(
    table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95, cell: int = CELL, block: int = BLOCK
) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``min_cosine`` (above 0).

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, its own included) and ``kept``, true
    for the one that represents its group (``vec_id = component_id``).

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing, and neither do rows with a null id, which are kept. Repeated rows are linked
    like other copies and share their id's fate. Vectors of different lengths are compared
    as if the shorter ones ended in zeros. An empty table gives an empty result.

    Equal vectors are compared once. Spherical k-means, fitted on at most 50,000 of them, assigns each to a cell,
    and vectors near the border of another cell visit it, so that no link is missed.
    Large cells are compared in blocks.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.exists(values, lambda x: x != 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = table.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.when(F.coalesce(usable, F.lit(False)) & F.col(vec_id).isNotNull(), values).alias("vector")
    )
    keys = [F.xxhash64(F.lit(i), "vector").alias(f"h{i}") for i in (0, 1)]
    rows = rows.select("vec_id", *[F.when(F.col("vector").isNotNull(), k).alias(f"h{i}") for i, k in enumerate(keys)], "vector")
    groups = rows.where("vector is not null").groupBy("h0", "h1").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size"), F.any_value("vector").alias("vector")
    )
    groups = written(groups, "vectors")
    n, dim = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    links = "a long, b long, n long"
    if n:
        sample = groups.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * SAMPLE * 0.9 / n)) if n > SAMPLE * 0.9 else groups
        sample = _unit(sample.select("vector").limit(SAMPLE).toPandas()["vector"], dim)
        centres = spherical_kmeans(sample, min(len(sample), CELLS, -(-n // cell)))
        placed = written(_placed(groups.select("node", "size", "vector"), centres, min_cosine), "vector-cells")
        near = _blocks(placed, block).groupBy("cell", "i", "j").applyInPandas(lambda x: _compare(x, min_cosine, dim), links)
        near = written(near, "vector-links")
    else:
        near = table.sparkSession.createDataFrame([], links)
    reached = smallest_reachable(near, "vector-groups")
    found = groups.join(near.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left").join(reached, "node", "left")
    found = found.select("h0", "h1", "size", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("component", "node").alias("component"))
    out = join_groups(rows.drop("vector"), found, ["h0", "h1"], "size")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce(F.col("n") + F.col("size") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and fate of every vector of the ``embeddings`` table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
