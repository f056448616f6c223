"""Helpers for composing one-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def one_row(spark: SparkSession, **parts: DataFrame) -> DataFrame:
    """A single row whose columns are structs holding each one-row ``part``.

    The parts are stacked (each in its own column, nulls elsewhere) and folded
    by one global aggregate, so the combined row is built on an executor: no
    join, and nothing passes through the driver even when a part holds a list.
    """
    names = list(parts)
    packed = {n: parts[n].select(F.struct(*parts[n].columns).alias(n)) for n in names}
    types = {n: packed[n].schema[n].dataType for n in names}
    stacked = None
    for n in names:
        row = packed[n].select(*[F.col(n) if m == n else F.lit(None).cast(types[m]).alias(m) for m in names])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result now and keep its rows (for results that are both
    written and returned)."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
