"""Whole-table profiles: first rows, numeric summaries and category counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_double, student_number


def preview(df: DataFrame, n: int = 5, id_col: str = "student_id") -> DataFrame:
    """The first ``n`` rows in id order (E999 before E1000): a top-k, not a sort."""
    return df.orderBy(student_number(id_col).asc_nulls_last(), F.col(id_col)).limit(n)


def describe_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max of each numeric column.

    One aggregate pass computes every statistic of every column; the result is
    reshaped to one row per column. NaN is treated as missing.
    """
    if columns is None:
        numeric = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
        columns = [n for n, t in df.dtypes if t.split("(")[0] in numeric]
    aggs = []
    for i, c in enumerate(columns):
        x = clean_double(c)
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q1"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q3"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def value_counts(df: DataFrame, column: str = "major") -> DataFrame:
    """Rows per distinct non-null value as stored, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
    )
