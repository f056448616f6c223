"""Removal of long passages that occur more than once in a corpus, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import written
from cohortlens.llm.suffixes import suffix_array
from cohortlens.session import shuffle_partitions
from cohortlens.sources.tables import read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)  # of the rolling hash; odd, so that it has an inverse
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SORTED_BYTES = 50_000  # in one suffix array, more if a single group needs it
_CROWD = 2000  # different surroundings of an anchor that are sorted together
_AT = "doc_id long, first int, last int"
_MARK = 3  # bytes that stand for an anchor where surroundings are sorted


class _Hashes:
    """Hashes of any stretch of a text from sums over its start."""

    powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, text: bytes) -> None:
        n = len(text) + 1
        if len(self.powers[0]) < n:
            size = max(n, 2 * len(self.powers[0]))
            ones = np.ones(size, np.uint64)
            type(self).powers = tuple(np.cumprod(np.where(np.arange(size) > 0, x, ones), dtype=np.uint64) for x in (_BASE, _INVERSE))
        letters = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(letters * self.powers[0][: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.powers[1][start]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Deal the strings of ``length`` bytes in a text out to anchors inside them.

    A string's anchor is the half-length piece of it with the lowest hash, so equal strings
    have equal anchors wherever they are. Returns for each anchor its hash, the first and
    the last start of its strings, its place after the first, and the hash of all the bytes
    that they cover.
    """
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int32, np.int64))
    hashes, piece = _Hashes(text), length // 2
    at = np.arange(len(text) - piece + 1)
    values = hashes.of(at, at + piece)
    ranked = (values & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (_least(ranked, length - piece + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.concatenate([first[1:], [len(chosen)]]) - 1
    around = hashes.of(first, last + length)
    places = (x.astype(np.int32) for x in (first, last, chosen[first] - first))
    return values[chosen[first]].view(np.int64), *places, around.view(np.int64)


def repeated_strings(contexts: list[tuple[int, int, int, bytes]], length: int) -> list[np.ndarray]:
    """For each context (anchor, its place, copies, bytes), sorted by anchor, the offsets
    whose string of ``length`` bytes also starts at another offset, context or copy.

    The contexts are sorted as one text; strings that are equal then follow each other in
    its suffix array. As every string holds its anchor, a short mark takes its place: 0xFF,
    which is not in UTF-8, and the anchor's number in this text.
    """
    parts, number, piece = [], -1, length // 2
    for i, (anchor, inside, _, text) in enumerate(contexts):
        number += not i or anchor != contexts[i - 1][0]
        mark = bytes([255, number // 250, number % 250])
        parts.append(text[:inside] + mark + text[inside + piece :])
    length += _MARK - piece
    text = b"\xfe".join(parts)
    owner = np.repeat(np.arange(len(parts)), [len(c) + 1 for c in parts])
    starts = np.cumsum([0, *(len(c) + 1 for c in parts)])
    order = np.array(suffix_array(text), np.int64)
    order = order[order + length < starts[owner[order] + 1]]  # strings within one context
    same = np.array([text[a : a + length] == text[b : b + length] for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True)], bool)
    found = np.zeros(len(order), bool)
    if len(order):
        found[1:] |= same
        found[:-1] |= same
    hits = np.sort(order[found])
    return [
        np.arange(max(0, len(c) - length + 1)) if n > 1 else hits[(hits >= a) & (hits < a + len(c))] - a
        for c, (_, _, n, _), a in zip(parts, contexts, starts, strict=False)
    ]


def _runs(offsets: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    if not len(offsets):
        return []
    cut = np.flatnonzero(np.diff(offsets) > 1)
    return list(zip(offsets[[0, *(cut + 1)]].tolist(), offsets[[*cut, len(offsets) - 1]].tolist(), strict=True))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: runs of starts in ``docs`` (``doc_id``, ``text``)
    whose strings of ``length`` bytes also start elsewhere.

    Strings meet by their anchors. Anchors that occur once are dropped, and surroundings
    that occur twice as a whole are repeated throughout; counts tell both, however many
    copies there are. What differs around an anchor is compared in suffix arrays. An
    anchor with very many different surroundings would make one large array, so there the
    single strings are counted instead.
    """
    spark = docs.sparkSession

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), -(-int(batch["text"].str.len().sum()) // 20_000_000) or 1):
                found = [anchors(t.encode(), length) for t in batch["text"].iloc[rows]]
                columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * 5
                ids = np.repeat(batch["doc_id"].to_numpy()[rows], [len(f[0]) for f in found])
                yield pd.DataFrame({"doc_id": ids, "anchor": columns[0], "first": columns[1], "last": columns[2], "inside": columns[3], "around": columns[4]})

    placed = docs.mapInPandas(cut, "doc_id long, anchor long, first int, last int, inside int, around long")
    often = placed.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike")).where("n > 1")
    near = written(placed.join(often.drop("n"), "anchor"), "repeat-anchors")
    unlike = near.where("not alike")
    kinds = written(
        unlike.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last", "inside")).alias("at")),
        "repeat-surroundings",
    )
    whole = unlike.join(kinds.where("copies > 1").select("anchor", "around"), ["anchor", "around"])
    open_anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("least = 1")
    asked = kinds.join(open_anchors.drop("least"), "anchor").groupBy(F.col("at.doc_id").alias("of")).agg(
        F.collect_list(F.struct("anchor", "kinds", F.col("copies").cast("int").alias("copies"), "at.first", "at.last", "at.inside")).alias("parts")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, parts in batch.itertuples(index=False):
                text = text.encode()
                rows += [(doc_id, *(p[c] for c in ("anchor", "kinds", "copies", "first", "last", "inside")), text[p["first"] : p["last"] + length]) for p in parts]
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "kinds", "copies", "first", "last", "inside", "bytes"])

    held = docs.join(asked, F.col("doc_id") == F.col("of")).select("doc_id", "text", "parts")
    contexts = written(held.mapInPandas(read, "doc_id long, anchor long, kinds long, copies int, first int, last int, inside int, bytes binary"), "repeat-contexts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        size = 0

        def found() -> pd.DataFrame:
            hits = repeated_strings([(r.anchor, r.inside, r.copies, bytes(r.bytes)) for r in rows], length)
            out = [(r.doc_id, r.first + a, r.first + b) for r, h in zip(rows, hits, strict=True) if r.copies == 1 for a, b in _runs(h)]
            return pd.DataFrame(out, columns=["doc_id", "first", "last"])

        for batch in batches:
            for row in batch.itertuples(index=False):
                if size > _SORTED_BYTES and row.anchor != rows[-1].anchor:
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += len(row.bytes)
        if rows:
            yield found()

    few = contexts.where(F.col("kinds") <= _CROWD).repartition(shuffle_partitions(spark), "anchor").sortWithinPartitions("anchor")
    start = F.explode(F.sequence("first", "last")).alias("start")
    strings = contexts.where(F.col("kinds") > _CROWD).select("doc_id", "copies", "first", "bytes", start)
    digest = F.unhex(F.md5(F.substring("bytes", F.col("start") - F.col("first") + 1, F.lit(length))))
    strings = strings.select("doc_id", "copies", "start", digest.alias("string"))
    again = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    crowded = strings.where("copies = 1").join(again, "string").select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))
    spans = ["doc_id", "first", "last"]
    return near.where("alike").select(spans).unionAll(whole.select(spans)).unionAll(few.mapInPandas(compare, _AT)).unionAll(crowded)


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere
    else in ``documents`` (``doc_id``, ``text``), the same document included.

    Texts are judged as UTF-8 and as they came in, so no copy of a repeated passage stays.
    Returns ``doc_id``, ``rest`` (the remaining bytes, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). Null and short texts lose
    nothing by themselves; ids are expected to be unique, and rows without one are kept
    whole and not compared. An empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs.where("doc_id is not null"), length)
    by_doc = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                text, rest, at, runs = text.encode(), [], 0, 0
                for a, b in sorted((s["first"], s["last"] + length) for s in found) if found is not None else ():
                    if a > at or not runs:
                        rest.append(text[at:a])
                        runs += 1
                    at = max(at, b)
                rest = b"".join([*rest, text[at:]])
                rows.append((rest, len(text), len(text) - len(rest), runs))
            yield pd.DataFrame(rows, columns=["rest", "n_bytes", "n_removed", "n_spans"]).assign(doc_id=batch["doc_id"].array)

    joined = docs.join(by_doc, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(strip, "doc_id long, rest binary, n_bytes long, n_removed long, n_spans long")


def repeat_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses with the passages of 200 bytes or more that repeat."""
    out = remove_repeats(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
