"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import written


def smallest_reachable(links: DataFrame, name: str) -> DataFrame:
    """For each id in ``links`` (``a``, ``b``): ``node`` and ``component``, the smallest id
    that a chain of links reaches. Null ids and links of an id with itself are ignored.

    Every round hangs all neighbours of an id below the smallest one it knows, first those
    above it and then those below, until each group is a star around its smallest id.
    Each round is written to shared storage, and only its row count and checksum reach the
    driver.
    """
    stars = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = written(stars.distinct(), name), None
    while (now := _checksum(stars)) != before:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.where("a != b").distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        stars, before = written(below.select("x.*").where("a != b").distinct(), name), now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
