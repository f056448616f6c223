"""Standardisation, k-means with an automatically chosen k, and silhouettes.

k-means runs on points collapsed to distinct coordinates with a weight, for all numbers of
clusters or all groups at once (see ``kmeans``). The Euclidean
silhouette counts every pair of points, but its cost grows like the number of points (see
``distances``): each task looks after one region of the plane, gets the points close to it and a
summary of all others, and scores its own points. All label sets (every k of a sweep) share
the same distance computation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_double
from ..functions.random import uniform
from ..session import stored
from .common import attach, st
from .distances import Tree, distance_sums, leaf_moments, tree_depth
from .kmeans import fit_groups, nearest

FEATURES = ("average_grade", "attendance")
Z_NAMES = ("z_grade", "z_attendance")
#: Points between which distances are computed one by one.
BLOCK = 400

# Profile names for a cluster centroid compared with the global means, in order:
# both above, both below, first feature above, anything else.
PROFILE_NAMES = (
    "High-performing, highly attentive",
    "Struggling students",
    "Irregular high-performers",
    "Attentive but mediocre performers",
)


def feature_rows(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("student_id",)) -> DataFrame:
    """Rows where every feature is a number (NaN counts as missing)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & clean_double(f).isNotNull()
    return df.where(cond).select(*[c for c in keep if c not in features], *[clean_double(f).alias(f) for f in features])


def scaling_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and population sd per feature (sd 0 replaced by 1), as one row."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_sd_raw")]
    s = df.agg(*aggs)
    return s.select(
        *[c for f in features for c in (
            F.col(f"{f}_mean"),
            F.when(F.col(f"{f}_sd_raw") > 0, F.col(f"{f}_sd_raw")).otherwise(F.lit(1.0)).alias(f"{f}_sd"),
        )]
    )


def apply_scaling(
    df: DataFrame, stats: DataFrame, features: Sequence[str] = FEATURES, names: Sequence[str] = Z_NAMES
) -> DataFrame:
    """Add z columns ``(x - mean) / sd`` using a one-row statistics table."""
    out = attach(df, stats, (), "_sc")
    for f, z in zip(features, names):
        out = out.withColumn(z, (F.col(f) - st(f"{f}_mean", "_sc")) / st(f"{f}_sd", "_sc"))
    return out.drop("_sc")


def standardize(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    names: Sequence[str] = Z_NAMES,
    keep: Sequence[str] = ("student_id",),
) -> DataFrame:
    """Centre each feature and divide by its population sd (1 when constant)."""
    rows = feature_rows(df, features, keep)
    return apply_scaling(rows, scaling_stats(rows, features), features, names)


def _collapsed(points: DataFrame, names: Sequence[str] = Z_NAMES) -> DataFrame:
    """Different points with the number of their rows, stored in as many parts as their size calls for."""
    return stored(points.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("_w")), "points")


def _fit_ks(collapsed: DataFrame, ks: Sequence[int], seed: int, max_iter: int) -> dict[int, list[list[float]]]:
    """Centres for every number of clusters, all fitted by the same steps over the points."""
    fitted = fit_groups(collapsed.withColumn("group", F.lit(0)), Z_NAMES, "_w", seed, max_iter, ks=ks)
    return {r["k"]: r["centres"] for r in fitted.collect()}


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]], names: Sequence[str] = Z_NAMES, out: str = "cluster") -> DataFrame:
    """Number of the nearest centre of every point; the first among equals."""
    if not centres:
        return points.withColumn(out, F.lit(None).cast("int"))
    away = F.array(*[sum(((F.col(n) - float(v)) ** 2 for n, v in zip(names, c, strict=True)), F.lit(0.0)) for c in centres])
    return points.withColumn(out, (F.array_position(away, F.array_min(away)) - 1).cast("int"))


def kmeans_assign(df: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Each used student's cluster and the centroid (mean of its members)."""
    points = standardize(df)
    centres = _fit_ks(_collapsed(points), [k], seed, max_iter).get(k, [])
    labelled = assign_clusters(points, centres)
    cents = labelled.groupBy("cluster").agg(
        F.avg("z_grade").alias("centroid_grade"), F.avg("z_attendance").alias("centroid_attendance")
    )
    return attach(labelled, cents, ["cluster"]).select(
        "student_id", "z_grade", "z_attendance", "cluster", st("centroid_grade").alias("centroid_grade"),
        st("centroid_attendance").alias("centroid_attendance"),
    )


def kmeans_by_group(df: DataFrame, by: str = "school_id", k: int = 2, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Clusters of each group of rows on its own, numbered by their centroids in original units.

    Every group is standardised with its own means and population deviations, and
    all groups are fitted together. ``by`` and ``student_id`` come with the cluster and the means of its members.
    """
    rows = feature_rows(df, keep=(by, "student_id"))
    means = [F.avg(f).alias(f"{f}_mean") for f in FEATURES]
    deviations = [F.when(F.stddev_pop(f) > 0, F.stddev_pop(f)).otherwise(1.0).alias(f"{f}_sd") for f in FEATURES]
    scaled = attach(rows.withColumn("group", F.col(by)), rows.groupBy(F.col(by).alias("group")).agg(*means, *deviations), ["group"])
    for f, z in zip(FEATURES, Z_NAMES):
        scaled = scaled.withColumn(z, (F.col(f) - st(f"{f}_mean")) / st(f"{f}_sd"))
    collapsed = scaled.groupBy("group", *Z_NAMES).agg(F.count(F.lit(1)).cast("double").alias("w"), F.lit(k).alias("k"))
    collapsed = collapsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fit_groups(collapsed, Z_NAMES, "w", seed, max_iter)
    finally:
        collapsed.unpersist()
    labelled = scaled.drop("_st").join(centres, "group").withColumn("label", nearest("centres", Z_NAMES)["label"])
    members = labelled.groupBy("group", "label").agg(
        F.avg("average_grade").alias("centroid_grade"), F.avg("attendance").alias("centroid_attendance")
    )
    order = Window.partitionBy("group").orderBy("centroid_grade", "centroid_attendance", "label")
    named = attach(labelled, members.withColumn("cluster", F.row_number().over(order) - 1), ["group", "label"])
    return named.select(by, "student_id", *[st(c).alias(c) for c in ("cluster", "centroid_grade", "centroid_attendance")])


def _scores(sums: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Silhouette of points, from their summed distances to each label, its size, and their own label."""
    rows = np.arange(len(own))
    with np.errstate(divide="ignore", invalid="ignore"):
        a = sums[rows, own] / (sizes[own] - 1.0)
        means = np.where(sizes > 0, sums / sizes, np.inf)
        means[rows, own] = np.inf
        b = means.min(axis=1)
        m = np.maximum(a, b)
        return np.where((sizes[own] <= 1) | (m == 0), 0.0, (b - a) / m)


def silhouette_by_labels(
    points: DataFrame,
    label_cols: Sequence[str],
    label_sizes: Sequence[int],
    block_size: int = BLOCK,
) -> DataFrame:
    """Exact mean Euclidean silhouette for several labelings of the same points.

    ``points`` has ``x``, ``y``, ``w`` (how many rows share the point) and one integer column per
    labeling with values ``0 .. size-1``. Returns one row per labeling: ``labels`` (the column
    name), ``n`` and ``silhouette`` (null when fewer than two labels occur).
    """
    label_cols, label_sizes = list(label_cols), [int(s) for s in label_sizes]
    spark = points.sparkSession
    kinds = points.groupBy(*label_cols).agg(F.count("*").alias("n"), F.sum("w").alias("w")).orderBy(*label_cols).toPandas()
    n_points, n = int(kinds["n"].sum()), int(kinds["w"].sum())
    schema = "labels string, n bigint, silhouette double"
    if not n_points:
        return spark.createDataFrame([(c, None, None) for c in label_cols], schema)
    labels = [kinds[c].to_numpy(np.int64) for c in label_cols]
    members = [np.eye(size)[of_kind] for size, of_kind in zip(label_sizes, labels, strict=True)]
    sizes = [kinds["w"].to_numpy(float) @ m for m in members]

    depth = tree_depth(n_points, block_size)
    every = max(1, n_points // (20 << depth))  # some points tell where to cut; all of them are then placed
    some = points.where(F.pmod(F.xxhash64("x", "y"), F.lit(every)) == 0).select("x", "y").toPandas()
    tree = Tree.over(some.to_numpy(float), depth)
    below = max(0, min(depth - 5, 5))  # levels of the tree that one task looks after
    columns, first = np.hstack(members), np.cumsum([0, *label_sizes])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            leaf = tree.leaf_of(rows[["x", "y"]].to_numpy(float))
            yield rows.assign(leaf=leaf, part=leaf >> below)

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        found = [m for leaf, own in rows.groupby("leaf") for m in leaf_moments(
            int(leaf), own[["x", "y"]].to_numpy(float), own["w"].to_numpy(float), own["kind"].to_numpy()
        )]
        return pd.DataFrame(found, columns=["leaf", "kind", "box", "moments"])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        part, weight, kind = int(rows["for_part"].iloc[0]), rows["w"].to_numpy(float), rows["kind"].to_numpy()
        total = np.zeros(len(labels))
        for at, sums in distance_sums(tree, part, rows, len(kinds), columns):
            total += [weight[at] @ _scores(sums[:, a : a + len(s)], s, of_kind[kind[at]]) for a, s, of_kind in zip(first[:-1], sizes, labels, strict=True)]
        return pd.DataFrame({"part": [part], "total": [total.tolist()]})

    numbered = spark.createDataFrame([(*map(int, k), i) for i, k in enumerate(zip(*labels, strict=True))], ", ".join(f"{c} int" for c in [*label_cols, "kind"]))
    placed = points.join(F.broadcast(numbered), label_cols).select("x", "y", "w", "kind").mapInPandas(place, "x double, y double, w double, kind int, leaf long, part long")
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        leaves = placed.groupBy("part").applyInPandas(summarise, "leaf long, kind int, box array<double>, moments array<double>").toArrow()
        of_leaf = [leaves[c].combine_chunks().flatten().to_numpy().reshape(len(leaves), -1) for c in ("box", "moments")]
        tree.summarise(zip(leaves["leaf"].to_pylist(), leaves["kind"].to_pylist(), *of_leaf, strict=True))
        close = sorted({(other, leaf >> below) for leaf, near, _ in tree.leaves_under(1) for other in near.tolist()})
        needed = placed.drop("part").join(F.broadcast(spark.createDataFrame(close, "leaf long, for_part long")), "leaf")
        # As many tasks as parts: they have few rows but much to compute.
        parts = needed.repartition(1 << (depth - below), "for_part").groupBy("for_part").applyInPandas(score, "part long, total array<double>")
        totals = [r["total"] for r in sorted(parts.collect())]  # sorting them in Spark would compute them twice
    finally:
        placed.unpersist()
    means = [math.fsum(t) / n if (s > 0).sum() > 1 else None for t, s in zip(zip(*totals, strict=True), sizes, strict=True)]
    return spark.createDataFrame([(c, n, m) for c, m in zip(label_cols, means, strict=True)], schema)


def _point_table(df: DataFrame, label_exprs: dict[str, Column]) -> DataFrame:
    grouped = df.groupBy(F.col("z_grade").alias("x"), F.col("z_attendance").alias("y"), *[e.alias(n) for n, e in label_exprs.items()])
    return grouped.agg(F.count(F.lit(1)).cast("double").alias("w"))


def _labelled_points(df: DataFrame, label: Column, classes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Standardised points of all used rows, then restricted to rows with a class."""
    points = standardize(df.withColumn("_label", label), keep=(*keep, "_label"))
    return points.where(F.col("_label").isin(*classes))


def silhouette_given_labels(df: DataFrame, label: Column, classes: Sequence[str], block_size: int = BLOCK) -> DataFrame:
    """Exact silhouette of the classes of ``label`` on standardised features.

    Features are standardised over every row with both features; rows without
    a class among ``classes`` are then left out.
    """
    points = _labelled_points(df, label, classes, ("student_id",))
    code = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("_label")).cast("int") - 1
    table = _point_table(points, {"l": code})
    res = silhouette_by_labels(table, ["l"], [len(classes)], block_size)
    return res.select("n", "silhouette")


def silhouette_sampled(
    df: DataFrame,
    label: Column,
    classes: Sequence[str],
    sample_size: int = 5000,
    seed: int = 42,
    id_col: str = "student_id",
) -> DataFrame:
    """Mean silhouette over a reproducible sample of at least ``sample_size`` rows,
    each scored exactly against every point.

    The sample is the rows with the smallest hash of (seed, id): a top-k, so its
    size is bounded and it can be shipped to every task. Each task sums the
    distances from the sample to its own share of the points, per class.
    """
    points = _labelled_points(df, label, classes, (id_col,))
    code = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("_label")).cast("int") - 1
    points = points.withColumn("l", code)
    k = len(classes)
    sample = (
        points.withColumn("_h", uniform(seed, F.col(id_col), 0))
        .orderBy("_h", id_col)
        .limit(sample_size)
        .select(F.col("z_grade").alias("x"), F.col("z_attendance").alias("y"), "l")
        .toPandas()
    )
    n_scored = len(sample)
    sx, sy = sample["x"].to_numpy(float), sample["y"].to_numpy(float)
    spark = df.sparkSession
    bsample = spark.sparkContext.broadcast((sx, sy))
    all_pts = _point_table(points, {"l": F.col("l")})

    def partial(batches):
        bx, by = bsample.value
        acc = np.zeros((len(bx), k))
        for pdf in batches:
            if pdf.empty:
                continue
            onehot = np.zeros((len(pdf), k))
            onehot[np.arange(len(pdf)), pdf["l"].to_numpy(np.int64)] = pdf["w"].to_numpy(float)
            px, py = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
            step = max(1, 4_000_000 // max(len(bx), 1))  # bounds the distance matrix
            for a in range(0, len(pdf), step):
                d = np.hypot(bx[:, None] - px[None, a : a + step], by[:, None] - py[None, a : a + step])
                acc += d @ onehot[a : a + step]
        out = pd.DataFrame(acc, columns=[f"s{i}" for i in range(k)])
        out.insert(0, "sid", np.arange(len(bx), dtype=np.int64))
        yield out

    schema = "sid bigint, " + ", ".join(f"s{i} double" for i in range(k))
    sums = all_pts.select("x", "y", "l", "w").mapInPandas(partial, schema).groupBy("sid").agg(
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)]
    ).toPandas().sort_values("sid")
    sizes = all_pts.groupBy("l").agg(F.sum("w").alias("n")).toPandas()
    n_by = np.zeros(k)
    for _, r in sizes.iterrows():
        n_by[int(r["l"])] = r["n"]
    n_total = int(n_by.sum())
    bsample.unpersist()
    S = sums[[f"s{i}" for i in range(k)]].to_numpy()
    own = sample["l"].to_numpy(np.int64)
    if (n_by > 0).sum() < 2 or n_scored == 0:
        value = None
    else:
        value = float(_scores(S, n_by, own).mean())
    return spark.createDataFrame([(n_total, n_scored, value)], "n bigint, n_scored bigint, silhouette double")


def elbow_k(inertia: dict[int, float]) -> int | None:
    """k in the interior maximising I(k-1) - 2 I(k) + I(k+1); the smallest wins ties."""
    ks = sorted(inertia)
    if len(ks) < 3:
        return None
    best, best_v = None, None
    for k in ks[1:-1]:
        v = inertia[k - 1] - 2 * inertia[k] + inertia[k + 1]
        if best_v is None or v > best_v:
            best, best_v = k, v
    return best


def choose_k(inertia: dict[int, float], silhouette: dict[int, float | None]) -> int:
    """min(elbow, best silhouette); the silhouette decides alone without an elbow."""
    valid = {k: s for k, s in silhouette.items() if s is not None}
    best_s = min((k for k in valid if valid[k] == max(valid.values())), default=min(inertia))
    e = elbow_k(inertia)
    return best_s if e is None else min(e, best_s)


@dataclass
class KSweep:
    table: DataFrame  # k, inertia, silhouette, selected
    k: int
    fits: dict[int, list[list[float]]]  # centres in order, by k
    points: DataFrame  # standardised points


def _fit_sweep(collapsed: DataFrame, ks: Sequence[int], seed: int, max_iter: int) -> tuple[dict[int, list[list[float]]], DataFrame]:
    """Centres for every k, and the points with their cluster of each k in ``l<k>``."""
    fits = _fit_ks(collapsed, ks, seed, max_iter)
    labelled = collapsed
    for k in ks:
        labelled = assign_clusters(labelled, fits.get(k, []), out=f"l{k}")
    return fits, labelled


def _inertia(labelled: DataFrame, ks: Sequence[int]) -> dict[int, float]:
    """Within-cluster sum of squares of every k, from one pass over the points."""
    w, x, y = F.col("_w"), F.col("z_grade"), F.col("z_attendance")
    parts = {"w": w, "x": w * x, "y": w * y, "q": w * (x * x + y * y)}
    found = labelled.groupBy(*[f"l{k}" for k in ks]).agg(*[F.sum(v).alias(n) for n, v in parts.items()]).toPandas()

    def within(k: int) -> float:
        m = found.groupby(f"l{k}")[list(parts)].sum()
        return float((m["q"] - (m["x"] ** 2 + m["y"] ** 2) / m["w"]).sum())

    return {k: max(within(k), 0.0) for k in ks}


def inertia_sweep(df: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Inertia for every k, without the silhouettes of :func:`kmeans_sweep`."""
    inertia = _inertia(_fit_sweep(_collapsed(standardize(df)), list(ks), seed, max_iter)[1], ks)
    return df.sparkSession.createDataFrame(sorted(inertia.items()), "k int, inertia double")


def kmeans_sweep(df: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42, max_iter: int = 300,
                 block_size: int = BLOCK) -> KSweep:
    """Fit k-means for every k, measure inertia and exact silhouette, choose k."""
    spark = df.sparkSession
    points = standardize(df)
    fits, labelled = _fit_sweep(_collapsed(points), list(ks), seed, max_iter)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inertia = _inertia(labelled, ks)
        table = labelled.select(
            F.col("z_grade").alias("x"), F.col("z_attendance").alias("y"), F.col("_w").alias("w"),
            *[F.col(f"l{k}") for k in ks],
        )
        sil = silhouette_by_labels(table, [f"l{k}" for k in ks], list(ks), block_size)
        silhouette = {int(r["labels"][1:]): r["silhouette"] for r in sil.collect()}
    finally:
        labelled.unpersist()
    k_sel = choose_k(inertia, silhouette)
    rows = [(int(k), float(inertia[k]), silhouette[k], k == k_sel) for k in ks]
    table = spark.createDataFrame(rows, "k int, inertia double, silhouette double, selected boolean")
    return KSweep(table, k_sel, fits, points)


def cluster_profiles(assigned: DataFrame, names: Sequence[str] = PROFILE_NAMES) -> DataFrame:
    """Size, share, centroid in original units and a profile name per cluster."""
    overall = assigned.agg(
        F.count(F.lit(1)).alias("total"), F.avg("average_grade").alias("g"), F.avg("attendance").alias("a")
    )
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("average_grade").alias("centroid_grade"),
        F.avg("attendance").alias("centroid_attendance"),
    )
    per = attach(per, overall, (), "_o")
    rg = F.rint(F.col("centroid_grade") * 100) / 100
    ra = F.rint(F.col("centroid_attendance") * 100) / 100
    name = (
        F.when((rg > st("g", "_o")) & (ra > st("a", "_o")), names[0])
        .when((rg < st("g", "_o")) & (ra < st("a", "_o")), names[1])
        .when(rg > st("g", "_o"), names[2])
        .otherwise(names[3])
    )
    return per.select(
        F.col("cluster").cast("int"),
        name.alias("name"),
        F.col("n").cast("bigint"),
        (100.0 * F.col("n") / st("total", "_o")).alias("share_pct"),
        "centroid_grade",
        "centroid_attendance",
    )


def outlier_cluster_overlap(assigned: DataFrame, outlier_ids: DataFrame, id_col: str = "student_id") -> DataFrame:
    """Per cluster with at least one, the outliers among its members, sorted by id number."""
    members = assigned.select("cluster", id_col).join(outlier_ids.select(id_col).distinct(), id_col, "left_semi")
    num = F.substring(F.col(id_col), 2, 1 << 30).try_cast("bigint")
    grouped = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.sort_array(F.collect_list(F.struct(num.alias("k"), F.col(id_col).alias("id")))).alias("_ids"),
    )
    return grouped.select(
        F.col("cluster").cast("int"), F.col("n_outliers").cast("bigint"), F.transform("_ids", lambda s: s["id"]).alias("student_ids")
    )
