"""Choice of the major model by cross-validation.

The logistic models of all folds and settings are fitted together: each Newton step is one
aggregation over the training rows, in which a row adds to every model that may learn from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.random import uniform
from ..session import stored
from .classification import fit_tree, stratified_split
from .clustering import FEATURES
from .ranks import ordered_offsets

STRENGTHS = (0.1, 1.0, 10.0)
DEPTHS = (2, 4, 6)
_ALL = -1  # in place of a fold: the model learns from all rows
_MAX_STEPS = 60


def deal_folds(rows: DataFrame, folds: int, seed: int, label: str = "label", id_col: str = "student_id") -> DataFrame:
    """Add ``fold``: rows of each label are dealt out in turn, in the order of a hash of seed and id."""
    hashed = rows.withColumn("_h", uniform(seed, F.col(id_col), 8))
    dealt = ordered_offsets(hashed, ["_h", id_col], [label])
    return dealt.select(*rows.columns, (F.col("_start") % folds).cast("int").alias("fold"))


@dataclass
class Scaling:
    """Means and deviations of the features in the rows outside of a fold."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def columns(self, features: Sequence[str]) -> list[Column]:
        return [(F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in zip(features, self.means, self.deviations, strict=True)]


def fold_scalings(rows: DataFrame, features: Sequence[str], folds: int) -> dict[int, Scaling]:
    held = [_ALL, *range(folds)]
    outside = [F.when(F.col("fold") != e, F.col(f)) for e in held for f in features]
    found = list(rows.agg(*[agg(c) for agg in (F.avg, F.stddev_pop) for c in outside]).first())
    means, deviations = found[: len(outside)], found[len(outside) :]
    k = len(features)
    return {
        e: Scaling(tuple(m or 0.0 for m in means[i * k : i * k + k]), tuple(d or 1.0 for d in deviations[i * k : i * k + k]))
        for i, e in enumerate(held)
    }


def fit_logistic_folds(
    rows: DataFrame, features: Sequence[str], scalings: dict[int, Scaling], strengths: Sequence[float] = STRENGTHS, label: str = "label"
) -> dict[tuple[int, float], np.ndarray]:
    """Weights, the free intercept first, for every held-out fold and ``C``.

    Minimises ``||w||^2 / 2C`` plus the summed logistic loss of the rows outside the fold, on
    features scaled by these rows, with Newton steps that are halved when they don't help.
    """
    k = len(features) + 1
    keys = [(e, c) for e in scalings for c in strengths]
    at, step, best = {m: np.zeros(k) for m in keys}, {m: np.zeros(k) for m in keys}, dict.fromkeys(keys, np.inf)
    open_ = set(keys)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    z = [F.lit(1.0), *[(F.col(f) - F.col("m.mean")[i]) / F.col("m.sd")[i] for i, f in enumerate(features)]]
    margin = sum((F.col("m.w")[i] * F.col(f"z{i}") for i in range(1, k)), F.col("m.w")[0])
    wrong = F.when(F.col(label) == 1, -F.col("b")).otherwise(F.col("b"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
    p = 1.0 / (1.0 + F.exp(-F.col("b")))

    def numbers(values: Sequence[float]) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])

    for _ in range(_MAX_STEPS):
        models = F.array(*[
            F.struct(
                F.lit(i).alias("id"), F.lit(e).alias("held"), numbers(at[e, c] + step[e, c]).alias("w"),
                numbers(scalings[e].means).alias("mean"), numbers(scalings[e].deviations).alias("sd"),
            )
            for i, (e, c) in enumerate(keys) if (e, c) in open_
        ])
        each = rows.select(label, "fold", *features, F.explode(models).alias("m")).where("fold != m.held")
        each = each.select(label, "m", *[x.alias(f"z{i}") for i, x in enumerate(z)]).withColumn("b", margin)
        each = each.select(F.col("m.id").alias("id"), loss.alias("loss"), (p - F.col(label)).alias("e"), (p * (1 - p)).alias("v"), *[f"z{i}" for i in range(k)])
        sums = each.groupBy("id").agg(
            F.sum("loss"), *[F.sum(F.col("e") * F.col(f"z{i}")) for i in range(k)],
            *[F.sum(F.col("v") * F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs],
        )
        for i, value, *rest in sums.collect():  # a row for each model
            m = keys[i]
            w, penalty = at[m] + step[m], np.array([0.0] + [1 / m[1]] * (k - 1))
            value += (penalty * w * w).sum() / 2
            if value > best[m] * (1 + 1e-12):
                step[m] = step[m] / 2
            else:
                at[m], best[m], curve = w, value, np.diag(penalty + 1e-12)
                for (a, b), v in zip(pairs, rest[k:], strict=True):
                    curve[a, b] += v
                    curve[b, a] += v if a != b else 0.0
                step[m] = -np.linalg.solve(curve, np.array(rest[:k]) + penalty * w)
            if np.abs(step[m]).max() < 1e-9:
                open_.discard(m)
        if not open_:
            break
    return at


def _logistic_right(w: np.ndarray, scaling: Scaling, features: Sequence[str]) -> Column:
    terms = zip(w[1:], scaling.columns(features), strict=True)
    margin = sum((F.lit(float(a)) * x for a, x in terms), F.lit(float(w[0])))
    return (margin > 0).cast("int") == F.col("label")


def _tree_hits(train: DataFrame, judged: DataFrame, scaling: Scaling, depth: int, features: Sequence[str]) -> int:
    """Rows of ``judged`` that a tree grown on ``train`` gets right."""
    names = [f"z_{f}" for f in features]
    z = dict(zip(names, scaling.columns(features), strict=True))
    model = fit_tree(train.withColumns(z), names, max_depth=depth)
    seen = model.transform(VectorAssembler(inputCols=names, outputCol="_features").transform(judged.withColumns(z)))
    return seen.agg(F.count_if(F.col("prediction") == F.col("label"))).first()[0]


def select_major_model(
    students: DataFrame, folds: int = 5, seed: int = 42, strengths: Sequence[float] = STRENGTHS, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Cross-validated hits of each kind and setting of the major model, and the test accuracy of the best.

    Test rows take no part in the choice. Ties go to logistic regression, then to the smaller setting.
    Without training rows nothing is right and the accuracy is null.
    """
    split = stored(stratified_split(students, seed=seed), "major-split")
    train = stored(deal_folds(split.where("split = 'train'").drop("split"), folds, seed), "major-folds")
    test = split.where("split = 'test'")
    candidates = [("logistic_regression", float(c)) for c in strengths] + [("decision_tree", float(d)) for d in depths]
    schema = "model string, setting double, n_validated bigint, n_correct bigint, selected boolean, test_accuracy double"
    n, n_test = train.count(), test.count()
    if n == 0:
        return students.sparkSession.createDataFrame([(*c, 0, 0, i == 0, None) for i, c in enumerate(candidates)], schema)
    scalings = fold_scalings(train, FEATURES, folds)
    weights = fit_logistic_folds(train, FEATURES, scalings, strengths)
    right = [
        F.count_if(F.coalesce(*[F.when(F.col("fold") == e, _logistic_right(weights[e, c], scalings[e], FEATURES)) for e in range(folds)]))
        for c in strengths
    ]
    fold = F.col("fold")
    trees = [(d, e) for d in depths for e in range(folds)]
    with ThreadPoolExecutor(folds) as pool:  # Spark shares its tasks among the fits
        found = list(pool.map(lambda t: _tree_hits(train.where(fold != t[1]), train.where(fold == t[1]), scalings[t[1]], t[0], FEATURES), trees))
    hits = [*train.agg(*right).first(), *[sum(h for h, (d, _) in zip(found, trees, strict=True) if d == depth) for depth in depths]]
    chosen = max(range(len(hits)), key=lambda i: (hits[i], -i))
    kind, setting = candidates[chosen]
    if kind == "decision_tree":
        correct = _tree_hits(train, test, scalings[_ALL], int(setting), FEATURES)
    else:
        correct = test.agg(F.count_if(_logistic_right(weights[_ALL, setting], scalings[_ALL], FEATURES))).first()[0]
    accuracy = correct / n_test if n_test else None
    out = [(*c, n, h, i == chosen, accuracy if i == chosen else None) for i, (c, h) in enumerate(zip(candidates, hits, strict=True))]
    return students.sparkSession.createDataFrame(out, schema)
