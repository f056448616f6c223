"""Small plan-building helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def as_list(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str], name: str = "_st") -> DataFrame:
    """Give every row of ``df`` the statistics row of its group as struct ``name``.

    Without grouping columns the statistics are one row, attached as a scalar
    subquery: Spark computes it once and inlines the value, with no join. With
    grouping columns it is an equi-join on them. The statistics are stored first, so that
    Spark knows their size and broadcasts them when they are small, without shuffling ``df``
    on keys of which a few may hold most rows.
    """
    by = as_list(by)
    value_cols = [c for c in stats.columns if c not in by]
    packed = stats.select(*by, F.struct(*value_cols).alias(name))
    if not by:
        return df.withColumn(name, packed.scalar())
    return df.join(stored(packed, "group-statistics"), on=by, how="inner")


def st(name: str, struct: str = "_st") -> Column:
    return F.col(struct).getField(name)
