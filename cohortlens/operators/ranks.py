"""Global ranks without a single-partition sort.

``Window.orderBy`` with no partition moves every row to one task. Instead, rows
are cut into ordered buckets at approximate quantiles of the first ordering
column, each bucket's weight is summed, the small table of bucket sums gets a
running total (its offset), and ranks are finished inside each bucket. Every
step is partitioned, so a table of billions of rows ranks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .common import as_list


def ordered_offsets(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] | str = (),
    weight: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``_start``: the total weight of the rows before each row in ``order``
    within its ``by`` group (0 for the first row).

    Rows must be unique in ``by + order`` (collapse ties with a count first and
    pass it as ``weight``). ``weight`` defaults to 1 per row.
    """
    by = as_list(by)
    order = list(order)
    nb = buckets or max(shuffle_partitions(df.sparkSession), 1)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    data = df.withColumn("_w", w)
    first = F.col(order[0])
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        cuts = data.agg(
            F.percentile_approx(first.cast("double"), F.array(*[F.lit(p) for p in probs]), 10000).alias("c")
        ).scalar()
        data = data.withColumn("_cuts", cuts)
        bucket = F.size(F.filter(F.col("_cuts"), lambda c: c < first.cast("double")))
    else:
        bucket = F.lit(0)
    data = data.withColumn("_b", bucket.cast("int")).drop("_cuts")
    sizes = data.groupBy(*by, "_b").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_b", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"))
    joined = data.join(offsets, on=[*by, "_b"], how="inner")
    inside = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_off") + F.coalesce(F.sum("_w").over(inside), F.lit(0))
    return joined.withColumn("_start", start.cast("bigint")).drop("_b", "_off")


def average_ranks(
    df: DataFrame, column: str, by: Sequence[str] | str = (), name: str = "rank", weight: str | None = None
) -> DataFrame:
    """Distinct values of ``column`` per group with their average rank (1-based).

    Tied values share the mean of the ranks they span. Values are collapsed to
    (value, count) first, so heavy ties never overload one task. ``weight``
    names a column of row multiplicities when ``df`` is already collapsed.
    """
    by = as_list(by)
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*by, column).agg(size.alias("_cnt"))
    pos = ordered_offsets(counts, [column], by, weight="_cnt")
    return pos.select(*by, column, "_cnt", (F.col("_start") + (F.col("_cnt") + 1) / 2.0).alias(name))
