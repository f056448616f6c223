"""Binary classification of the major: exact stratified split, train-only
scaling, L2 logistic regression, a depth-limited Gini tree and a decision grid."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_major
from ..functions.random import uniform
from .clustering import FEATURES, Z_NAMES, apply_scaling, feature_rows, scaling_stats
from .common import attach, st
from .evaluation import confusion_metrics

POSITIVE = "scientific"
#: Ranges of the split's hash that are counted to find the cut-off.
HASH_RANGES = 4096


def labelled_rows(df: DataFrame, keep: tuple[str, ...] = ("student_id",)) -> DataFrame:
    """Rows with both features and a recognised major; label 1 = scientific."""
    rows = feature_rows(df.withColumn("_major", clean_major("major")), FEATURES, (*keep, "_major"))
    rows = rows.where(F.col("_major").isNotNull())
    return rows.withColumn("label", (F.col("_major") == POSITIVE).cast("int")).drop("_major")


def class_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size n) in total, floor of each class's
    share, the rest by largest remainder (exact integer arithmetic)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    frac = Fraction(test_size).limit_denominator(10**9)
    n_test = -((-frac.numerator * n) // frac.denominator)
    base = {c: (cnt * n_test) // n for c, cnt in counts.items()}
    rest = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_test) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, test_size: float = 0.30, seed: int = 42, id_col: str = "student_id") -> DataFrame:
    """Label each used row ``train`` or ``test`` with exact class quotas.

    Within a class, the test rows are those ranked first by a hash of
    (seed, id), which is reproducible for any partitioning. The hash is uniform,
    so counts of its ranges tell on which side of the cut-off nearly every row
    lies; only the range that holds a class's cut-off is sorted.
    """
    hashed = labelled_rows(df, (id_col,)).withColumn("_h", uniform(seed, F.col(id_col), 7))
    rows = hashed.withColumn("_range", F.floor(F.col("_h") * HASH_RANGES).cast("int"))
    sizes = sorted(tuple(r) for r in rows.groupBy("label", "_range").agg(F.count(F.lit(1)).alias("n")).collect())
    counts: dict[int, int] = {}
    for label, _, n in sizes:
        counts[label] = counts.get(label, 0) + n
    left, cut = class_quotas(counts, test_size), {}
    for label, number, n in sizes:
        if label not in cut:
            if n > left[label]:
                cut[label] = number
            else:
                left[label] -= n

    def of_class(values: dict[int, int], otherwise: int) -> Column:
        return F.coalesce(*[F.when(F.col("label") == c, F.lit(v)) for c, v in values.items()], F.lit(otherwise))

    at = of_class(cut, HASH_RANGES)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_h", id_col))
    near = rows.where(F.col("_range") == at).withColumn("split", F.when(rank <= of_class(left, 0), "test").otherwise("train"))
    far = rows.where(F.col("_range") != at).withColumn("split", F.when(F.col("_range") < at, "test").otherwise("train"))
    return far.unionByName(near).drop("_h", "_range")


def train_scaling(split_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scale both sets with the train rows' mean and population sd.

    Returns the scaled rows and the one-row statistics (to invert the scaling:
    ``z * sd + mean``).
    """
    stats = scaling_stats(split_rows.where(F.col("split") == "train"), FEATURES)
    return apply_scaling(split_rows, stats, FEATURES, Z_NAMES), stats


@dataclass
class LogisticFit:
    intercept: float
    coefficients: tuple[float, ...]
    n: int

    def margin(self, cols=Z_NAMES) -> Column:
        m = F.lit(self.intercept)
        for c, w in zip(cols, self.coefficients):
            m = m + F.lit(w) * F.col(c)
        return m

    def predict(self, cols=Z_NAMES) -> Column:
        return (self.margin(cols) > 0).cast("int")


def fit_logistic(rows: DataFrame, features=Z_NAMES, label: str = "label", c: float = 1.0) -> LogisticFit:
    """Minimise ``||w||^2 / (2C) + sum log(1 + exp(-s (b + w.x)))``, intercept free.

    MLlib minimises the mean loss plus ``regParam ||w||^2 / 2``; with
    ``regParam = 1 / (C n)`` the two objectives have the same minimiser.
    """
    n = rows.count()
    if n == 0:
        return LogisticFit(float("nan"), tuple(float("nan") for _ in features), 0)
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    lr = LogisticRegression(
        featuresCol="_features", labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
    )
    model = lr.fit(vec.withColumn(label, F.col(label).cast("double")))
    return LogisticFit(float(model.intercept), tuple(float(v) for v in model.coefficients), n)


@dataclass
class ScaledLogistic:
    """A logistic model together with the scaling of its training rows."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    fit: LogisticFit

    def margin(self) -> Column:
        """``b + w . z`` of a row; a missing value counts as the training mean."""
        out = F.lit(self.fit.intercept)
        for f, mean, sd, w in zip(self.features, self.means, self.deviations, self.fit.coefficients):
            out = out + F.lit(w) * _scaled(f, mean, sd)
        return out


def _scaled(feature: str, mean: float, sd: float) -> Column:
    return F.coalesce((F.col(feature) - F.lit(mean)) / F.lit(sd), F.lit(0.0))


def fit_scaled_logistic(train: DataFrame, features: Sequence[str], label: str = "label", c: float = 1.0) -> ScaledLogistic | None:
    """Standardise with the training rows that have a value, then fit.

    Features that no training row has are left out. Without rows of both classes there
    is no model.
    """
    wanted = [F.struct(F.count(f), F.avg(f), F.stddev_pop(f)).alias(f"f{i}") for i, f in enumerate(features)]
    classes, *stats = train.agg(F.count_distinct(label), *wanted).first()
    if classes < 2:
        return None
    used = [(f, mean, sd if sd > 0 else 1.0) for f, (n, mean, sd) in zip(features, stats) if n > 0]
    names = [f"z{i}" for i in range(len(used))]
    scaled = train.select(label, *[_scaled(*u).alias(n) for u, n in zip(used, names)]).persist()
    try:
        fit = fit_logistic(scaled, names, label, c)
    finally:
        scaled.unpersist()
    return ScaledLogistic(*(tuple(x) for x in zip(*used)), fit)


def log_loss(margin: Column, label: Column) -> Column:
    """``-ln`` of the probability that a margin gives to the true label (0 or 1)."""
    wrong = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def rolling_evaluation(rows: DataFrame, period: str, features: Sequence[str], label: str = "label") -> DataFrame:
    """Test a model on each period (there must be few) after fitting it on all earlier ones.

    Returns ``period``, ``n_train``, ``n_test``, the confusion counts and metrics of class 1
    and the mean log loss. The first period and those with a single class before them are left out.
    """
    sizes = sorted(tuple(r) for r in rows.groupBy(period).count().collect())
    margin, n_train = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    for i, (value, _) in enumerate(sizes[1:], 1):
        if (model := fit_scaled_logistic(rows.where(F.col(period) < value), features, label)) is not None:
            here = F.col(period) == value
            margin = F.when(here, model.margin()).otherwise(margin)
            n_train = F.when(here, F.lit(sum(n for _, n in sizes[:i]))).otherwise(n_train)
    scored = rows.withColumn("n_train", n_train).where("n_train is not null").withColumn("_margin", margin)
    scored = scored.withColumn("prediction", (F.col("_margin") > 0).cast("int")).withColumn("_loss", log_loss(F.col("_margin"), F.col(label)))
    keys = [period, "n_train"]
    losses = scored.groupBy(*keys).agg(F.count("*").alias("n_test"), F.avg("_loss").alias("log_loss"))
    metrics = confusion_metrics(scored, keys, label)
    return losses.join(metrics, keys).select(*keys, "n_test", *[c for c in metrics.columns if c not in keys], "log_loss")


def with_subject_means(rows: DataFrame, marks: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """``rows`` with the student's mean mark of each subject as ``subject_0``, ``subject_1`` and so on."""
    means = marks.groupBy("student_id").agg(*[F.avg(F.when(F.col("subject") == s, F.col("mark"))).alias(f"subject_{i}") for i, s in enumerate(subjects)])
    return rows.join(means, "student_id", "left")


def compare_feature_sets(rows: DataFrame, sets: dict[str, Sequence[str]], is_test: Column, label: str = "label") -> DataFrame:
    """Accuracy and log loss on the test rows of a model for each named set of features."""
    split = rows.withColumn("_test", is_test).persist()
    try:
        out = []
        n_train, n_test = split.agg(F.count_if(~F.col("_test")), F.count_if("_test")).first()
        for name, features in sets.items():
            if (model := fit_scaled_logistic(split.where(~F.col("_test")), features, label)) is None:
                continue
            scored = split.where("_test").select(model.margin().alias("m"), F.col(label).alias("label"))
            row = scored.agg(
                F.avg(((F.col("m") > 0).cast("int") == F.col("label")).cast("double")), F.avg(log_loss(F.col("m"), F.col("label")))
            ).first()
            out.append((name, len(model.features), n_train, n_test, *row))
    finally:
        split.unpersist()
    return rows.sparkSession.createDataFrame(
        out, "feature_set string, n_features int, n_train bigint, n_test bigint, accuracy double, log_loss double"
    )


def suggest_majors(students: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Probability of the scientific major and the likelier major of every student with possible values.

    The model learns from the students with a recorded major; ``review`` is true where that differs
    from the suggestion. Students of both majors are needed.
    """
    grade, attendance = features
    possible = F.col(grade).between(0, 20) & F.col(attendance).between(0, 100)
    rows = students.where(possible).select("student_id", *features, clean_major("major").alias("recorded_major"))
    known = rows.where("recorded_major is not null").withColumn("label", (F.col("recorded_major") == POSITIVE).cast("int"))
    model = fit_scaled_logistic(known, features)
    if model is None:
        raise ValueError("students of both majors are needed to suggest one")
    scored = rows.withColumn("probability", 1.0 / (1.0 + F.exp(-model.margin())))
    scored = scored.withColumn("suggested_major", F.when(F.col("probability") > 0.5, "scientific").otherwise("literary"))
    differs = F.coalesce(F.col("recorded_major") != F.col("suggested_major"), F.lit(False))
    return scored.select("student_id", "recorded_major", "probability", "suggested_major", differs.alias("review"))


@dataclass
class Leaf:
    leaf_id: int
    depth: int
    condition: Column


_IF = re.compile(r"^\s*If \(feature (\d+) <= ([^)]+)\)\s*$")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) > ([^)]+)\)\s*$")
_PREDICT = re.compile(r"^\s*Predict: (.+)$")


def tree_leaves(model: DecisionTreeClassificationModel, features: list[str]) -> list[Leaf]:
    """Leaves of a fitted tree, left to right, with the predicate that reaches each."""
    lines = [ln for ln in model.toDebugString.splitlines()[1:] if ln.strip()]
    leaves: list[Leaf] = []
    pos = 0

    def walk(cond: Column, depth: int) -> None:
        nonlocal pos
        line = lines[pos]
        m = _IF.match(line)
        if m:
            f, thr = features[int(m.group(1))], float(m.group(2))
            pos += 1
            walk(cond & (F.col(f) <= thr), depth + 1)
            e = _ELSE.match(lines[pos])
            if not e:
                raise ValueError(f"unexpected tree line: {lines[pos]!r}")
            pos += 1
            walk(cond & (F.col(f) > thr), depth + 1)
            return
        if _PREDICT.match(line):
            pos += 1
            leaves.append(Leaf(len(leaves), depth, cond))
            return
        raise ValueError(f"unexpected tree line: {line!r}")

    walk(F.lit(True), 0)
    return leaves


def fit_tree(rows: DataFrame, features: list[str], label: str = "label", max_depth: int = 4, seed: int = 42,
             max_bins: int = 256) -> DecisionTreeClassificationModel:
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    dt = DecisionTreeClassifier(featuresCol="_features", labelCol=label, maxDepth=max_depth, impurity="gini",
                                seed=seed, maxBins=max_bins)
    return dt.fit(vec.withColumn(label, F.col(label).cast("double")))


def leaf_expression(leaves: list[Leaf], what: str = "leaf_id") -> Column:
    expr = None
    for leaf in leaves:
        v = F.lit(leaf.leaf_id if what == "leaf_id" else leaf.depth)
        expr = F.when(leaf.condition, v) if expr is None else expr.when(leaf.condition, v)
    return expr


def tree_predict(model: DecisionTreeClassificationModel, features: list[str]) -> Column:
    """The tree's prediction as a column expression (the class each leaf predicts)."""
    lines = [ln for ln in model.toDebugString.splitlines()[1:] if ln.strip()]
    preds = [int(float(_PREDICT.match(ln).group(1))) for ln in lines if _PREDICT.match(ln)]
    expr = None
    for leaf, p in zip(tree_leaves(model, features), preds):
        expr = F.when(leaf.condition, F.lit(p)) if expr is None else expr.when(leaf.condition, F.lit(p))
    return expr.cast("int")


def leaf_counts(rows: DataFrame, model: DecisionTreeClassificationModel, features: list[str], label: str = "label") -> DataFrame:
    """Training rows per leaf and class, the majority class (0 on a tie) and depth."""
    leaves = tree_leaves(model, features)
    depth_of = F.element_at(F.array(*[F.lit(lf.depth) for lf in leaves]), F.col("leaf_id") + 1)
    counted = rows.withColumn("leaf_id", leaf_expression(leaves)).groupBy("leaf_id").agg(
        F.count_if(F.col(label) == 0).alias("n_literary"), F.count_if(F.col(label) == 1).alias("n_scientific")
    )
    return counted.select(
        F.col("leaf_id").cast("int"),
        depth_of.cast("int").alias("depth"),
        F.col("n_literary").cast("bigint"),
        F.col("n_scientific").cast("bigint"),
        F.when(F.col("n_scientific") > F.col("n_literary"), 1).otherwise(0).alias("prediction"),
    )


def decision_grid(rows: DataFrame, stats: DataFrame, fit: LogisticFit, size: int = 300, pad: float = 0.5) -> DataFrame:
    """Predictions on a ``size`` x ``size`` grid over the z ranges padded by ``pad``.

    The grid comes from ``spark.range(size * size)`` (i = id div size,
    j = id mod size), so its cost is fixed and no join is involved.
    """
    bounds = rows.agg(
        F.min("z_grade").alias("g0"), F.max("z_grade").alias("g1"),
        F.min("z_attendance").alias("a0"), F.max("z_attendance").alias("a1"),
    )
    grid = rows.sparkSession.range(size * size).select(
        (F.col("id") / size).cast("int").alias("i"), (F.col("id") % size).cast("int").alias("j")
    )
    grid = attach(grid, bounds, (), "_b")
    step = float(size - 1)
    zg = (st("g0", "_b") - pad) + F.col("i") * ((st("g1", "_b") + pad) - (st("g0", "_b") - pad)) / step
    za = (st("a0", "_b") - pad) + F.col("j") * ((st("a1", "_b") + pad) - (st("a0", "_b") - pad)) / step
    grid = grid.select("i", "j", zg.alias("z_grade"), za.alias("z_attendance"))
    grid = attach(grid, stats, (), "_sc")
    return grid.select(
        "i",
        "j",
        "z_grade",
        "z_attendance",
        (F.col("z_grade") * st("average_grade_sd", "_sc") + st("average_grade_mean", "_sc")).alias("average_grade"),
        (F.col("z_attendance") * st("attendance_sd", "_sc") + st("attendance_mean", "_sc")).alias("attendance"),
        fit.predict().alias("prediction"),
    )
