"""Scoring of binary predictions: confusion counts, metrics, model choice, errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even

PREFERRED_MODEL = "logistic_regression"


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_metrics(pred: DataFrame, keys: Sequence[str] = ("run_id", "model"),
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp, accuracy, precision, recall and F1 of class 1 per key.

    All four counts are always present; an empty denominator gives 0.
    """
    L, P = F.col(label), F.col(prediction)
    agg = pred.groupBy(*keys).agg(
        F.count_if((L == 0) & (P == 0)).alias("tn"),
        F.count_if((L == 0) & (P == 1)).alias("fp"),
        F.count_if((L == 1) & (P == 0)).alias("fn"),
        F.count_if((L == 1) & (P == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return agg.select(
        *keys,
        *[F.col(c).cast("bigint") for c in ("tn", "fp", "fn", "tp")],
        _safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def choose_model(metrics: DataFrame, keys: Sequence[str] = ("run_id",), decimals: int = 4,
                 preferred: str = PREFERRED_MODEL) -> DataFrame:
    """Per key, the model with the higher rounded accuracy; ``preferred`` wins ties."""
    m = metrics.select(*keys, "model", round_half_even(F.col("accuracy"), decimals).alias("acc"))
    w = Window.partitionBy(*keys).orderBy(F.desc("acc"), F.desc(F.col("model") == preferred), F.asc("model"))
    ranked = m.withColumn("_r", F.row_number().over(w))
    best = ranked.where(F.col("_r") == 1).select(*keys, F.col("model").alias("selected_model"), F.col("acc").alias("accuracy"))
    other = ranked.where(F.col("_r") == 2).select(*keys, F.col("acc").alias("other_accuracy"))
    return best.join(other, on=list(keys), how="left")


def error_summary(pred: DataFrame, keys: Sequence[str] = ("run_id", "model"),
                  label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Test rows, false positives and negatives, error rate in % and bias direction."""
    L, P = F.col(label), F.col(prediction)
    agg = pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if((L == 0) & (P == 1)).alias("fp"),
        F.count_if((L == 1) & (P == 0)).alias("fn"),
    )
    errors = F.col("fp") + F.col("fn")
    return agg.select(
        *keys,
        F.col("n_test").cast("bigint"),
        errors.cast("bigint").alias("n_errors"),
        F.col("fp").cast("bigint").alias("n_false_positives"),
        F.col("fn").cast("bigint").alias("n_false_negatives"),
        (100.0 * _safe_ratio(errors, F.col("n_test"))).alias("error_rate_pct"),
        F.when(F.col("fp") > F.col("fn"), "positive").when(F.col("fp") < F.col("fn"), "negative").otherwise("balanced").alias("bias"),
    )


def misclassified(pred: DataFrame, features: DataFrame, id_col: str = "student_id",
                  keys: Sequence[str] = ("prediction_id", "run_id", "model"),
                  label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Wrong predictions with the student's features (null when unknown)."""
    wrong = pred.where(F.col(label) != F.col(prediction)).select(
        *keys, id_col, F.when(F.col(label) == 0, "false_positive").otherwise("false_negative").alias("kind")
    )
    return wrong.join(features, on=id_col, how="left").select(*keys, id_col, "kind", *[c for c in features.columns if c != id_col])
