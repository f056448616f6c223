"""Reproducible random numbers keyed by (seed, row key, stream).

``rand(seed)`` depends on how rows are partitioned. Here every draw is a pure
function of the seed, the row's key and a stream number, so a table generated
on one core or on a thousand executors is the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int | Column, key: Column, stream: int) -> Column:
    """Uniform on (0, 1): 53 bits of ``xxhash64(seed, key, stream)``."""
    s = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("bigint")
    bits = F.shiftrightunsigned(F.xxhash64(s, key, F.lit(int(stream))), 11)
    return (bits.cast("double") + 0.5) / _TWO_53


def standard_normal(seed: int | Column, key: Column, stream: int) -> Column:
    """Standard normal by Box-Muller from two independent uniform streams."""
    u1 = uniform(seed, key, 2 * stream)
    u2 = uniform(seed, key, 2 * stream + 1)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
