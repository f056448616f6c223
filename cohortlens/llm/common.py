"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import new_run_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Store ``df`` under the shared folder and read it back.

    Later steps then read files that survive the loss of an executor instead of
    repeating the work behind ``df``. They hold thousands of rows in memory at a time; where rows have
    megabytes each, ``rows_at_once`` limits that.
    """
    path = new_run_dir(df.sparkSession, name)
    # Spark's reader never takes rows of two row groups together.
    options = {} if rows_at_once is None else {"parquet.block.row.count.limit": rows_at_once}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, parts: int = 64) -> DataFrame:
    """Left join of ``rows`` with one row per key, when a few keys may hold most of the rows.

    ``size`` says how many rows a key has. Keys with more than a thousandth of all rows, of
    which there are fewer than a thousand, are dealt over ``parts`` tasks, as are rows without a key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total / 1000
    large = groups.where(is_large).select(*keys, F.lit(True).alias("_large"))
    part = F.when(F.col("_large") | F.col(keys[0]).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0)
    dealt = rows.join(F.broadcast(large), keys, "left").withColumn("_part", part.cast("int")).drop("_large")
    copies = F.sequence(F.lit(0), F.when(is_large, parts - 1).otherwise(0))
    return dealt.join(groups.withColumn("_part", F.explode(copies)), [*keys, "_part"], "left").drop("_part")


def slices(texts: pd.Series, size: int) -> Iterator[slice]:
    """Cut a batch of texts into parts of about ``size`` characters; longer texts stay whole."""
    start = length = 0
    for i, t in enumerate(texts):
        if length and length + len(t) > size:
            yield slice(start, i)
            start, length = i, 0
        length += len(t)
    yield slice(start, len(texts))
