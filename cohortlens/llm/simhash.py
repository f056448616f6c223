"""SimHash fingerprints and the groups that their near matches form."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import written
from cohortlens.llm.components import smallest_reachable
from cohortlens.session import shuffle_partitions
from cohortlens.sources.tables import read_table

_ODD = np.uint64(0x5555555555555555)
_PAIRED = np.uint64(0x3333333333333333)


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """64 bits, each set if more than half of the shingles' XXH64 hashes set it.

    Words are separated by ASCII white space, A-Z is lowered, repeats count. Fewer words
    than a shingle are hashed together; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), (ends[len(words) - n :] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        votes += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">u8")[0])


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row; null counts as empty."""
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    return docs.mapInPandas(run, "doc_id long, fingerprint long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, kept in the segment's place (0, 1 or 2)."""
    return (bits & _ODD) + ((bits >> np.uint64(1)) & _ODD)


def count_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of segment counts, which is never above the bits that differ."""
    total = np.zeros(len(a), np.int64)
    for shift in (0, 2):  # segments by turns, so that a difference has room for its sign
        x, y = (a >> np.uint64(shift)) & _PAIRED, (b >> np.uint64(shift)) & _PAIRED
        gap = x + np.uint64(0x4444444444444444) - y  # 4 + difference in each four bits
        low = gap & np.uint64(0x1111111111111111)
        high = (gap >> np.uint64(1)) & ~low & np.uint64(0x1111111111111111)
        # 3 and 5 differ by one, 2 and 6 by two
        total += np.bitwise_count(low).astype(np.int64) + 2 * np.bitwise_count(high).astype(np.int64)
    return total


def near_links(groups: DataFrame, max_bits: int = 4, shared: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at ``max_bits`` or fewer bits.

    ``groups`` has distinct ``fingerprint`` values with an id ``node`` each. A fingerprint
    becomes the counts of set bits in its 32 two-bit segments; two of them are no farther
    apart in Manhattan distance than their bits are. The segments are cut into
    ``max_bits + shared`` ranges, of which at least ``shared`` are then equal, so each
    fingerprint enters one grid cell for every choice of that many ranges. Within a cell,
    pairs whose counts are near enough are compared bit by bit.

    Linked members of a cell are joined at once, and only one link per member leaves it,
    however many pairs there are.
    """
    ranges = np.array_split(np.arange(32), max_bits + shared)
    masks = [sum(3 << int(2 * i) for r in choice for i in r) for choice in combinations(ranges, shared)]

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = segment_counts(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            for i, mask in enumerate(masks):
                key = (counts & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
                key ^= key >> np.uint64(29)
                key *= np.uint64(0xBF58476D1CE4E5B9)
                yield pd.DataFrame({"cell": key.view(np.int64), "fingerprint": batch["fingerprint"], "node": batch["node"]})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [[b[c].to_numpy(np.int64) for c in ("cell", "fingerprint", "node")] for b in batches]
        if parts:
            cell, bits, node = (np.concatenate(x) for x in zip(*parts, strict=True))
            root = _join_cells(cell, bits.view(np.uint64), max_bits)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": node[moved], "b": node[root[moved]]})

    n = shuffle_partitions(groups.sparkSession)
    spread = groups.where(F.col("node").isNotNull()).mapInPandas(cells, "cell long, fingerprint long, node long")
    return spread.repartition(n, "cell").sortWithinPartitions("cell", "fingerprint").mapInPandas(joined, "a long, b long")


def _join_cells(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, sorted by cell, the first row of its linked group within the cell."""
    root = np.arange(len(cell))
    counts = segment_counts(bits)
    left, step = np.arange(len(cell)), 1
    while len(left := left[left + step < len(cell)]) and len(left := left[cell[left] == cell[left + step]]):
        near = left[count_distance(counts[left], counts[left + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = _top(root, i), _top(root, i + step)
            root[max(a, b)] = min(a, b)
        if len(near):
            while (above := root[root]).tobytes() != root.tobytes():
                root = above
        step += 1
    return root


def _top(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)


def near_groups(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row: the smallest id that
    a chain of near fingerprints reaches, its own included.

    Texts without words have fingerprint zero and are linked like any other. Repeated rows
    stay; rows with a null id keep their fingerprint, link nothing and get the id of their
    group, if it has one. An empty table gives an empty result. Equal fingerprints are one
    node, so copies are never compared with each other.
    """
    marked = written(fingerprints(documents, shingle=shingle), "simhash")
    groups = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-groups")
    reached = smallest_reachable(near_links(groups, max_bits), "simhash-links").withColumnRenamed("node", "of")
    named = groups.join(reached, F.col("node") == F.col("of"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_groups(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, as it is: that with the smallest id, null last.

    Rows are told apart by a stored number of their own, so repeated rows count as copies,
    and rows with a null id are grouped like any other.
    """
    numbered = documents.select("*", F.monotonically_increasing_id().alias("_row"), F.xxhash64(*documents.columns).alias("_hash"))
    stored = written(numbered, "simhash-rows")
    found = near_groups(stored.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_of"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_hash", "_row")
    firsts = stored.select("_row", order.alias("order")).join(found, F.col("_row") == F.col("_of")).groupBy("component_id").agg(F.min("order").alias("first"))
    kept = firsts.select(F.col("first._row").alias("_row"))
    return stored.join(kept, "_row", "left_semi").select(*documents.columns)
