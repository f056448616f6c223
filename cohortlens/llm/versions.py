"""Fingerprints of documents that tell how much two versions share.

Everything here is SQL expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import shuffle_partitions
from cohortlens.sources.tables import read_table

SLOTS = (4, 4, 8, 16)  # a region's slots in a fingerprint, and in the tables tried after it
LOAD = 5  # keys that a table is meant for
ROUNDS = 8


def paragraph_keys(text: Column) -> Column:
    """Distinct 64-bit keys of a text's non-empty lines and of their sentences. All texts are
    cut alike, so that versions with more or fewer lines still share keys. The last 16 bits
    follow from the others, which tells one key from several combined."""
    parts = F.array_union(F.split(text, "\n", -1), F.split(text, r"\n|(?<=[.!?]) ", -1))
    high = F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.shiftright(F.xxhash64(p), 16))
    return F.array_distinct(F.transform(high, lambda h: F.shiftleft(h, 16).bitwiseOR(F.xxhash64(h).bitwiseAND(65535))))


def _shifts(size: int) -> list[int]:
    """Where the bits start that give a key's slot in each region; every size has its own."""
    bits = [n.bit_length() - 1 for n in SLOTS]
    return [28 + 3 * sum(bits[:size]) + bits[size] * region for region in range(3)]


def _cells(keys: str, size: int) -> str:
    """Invertible Bloom lookup table: each key is combined, by exclusive or, into one cell
    of each of three regions."""
    slots = ", ".join(f"{i}L" for i in range(SLOTS[size]))
    return (
        f"flatten(transform(array({', '.join(map(str, _shifts(size)))}), r -> transform(array({slots}), i -> "
        f"aggregate({keys}, 0L, (a, k) -> if((shiftrightunsigned(k, r) & {SLOTS[size] - 1}L) = i, a ^ k, a)))))"
    )


def _peeled(cells: str, size: int) -> str:
    """Number of keys that a difference of tables holds, or null if it can't be unravelled.

    Cells with a single key give it away; taken out of its other cells, it leaves more
    cells with a single key, and so on. What seemed a key by chance turns up again when it
    is taken out, so keys found twice don't count."""
    n = SLOTS[size]
    shift = f"array({', '.join(str(x) for x in _shifts(size) for _ in range(n))})[i]"
    at, own = (f"(shiftrightunsigned({key}, {shift}) & {n - 1}) = (i & {n - 1})" for key in "kv")
    true = "(xxhash64(shiftright(v, 16)) & 65535) = (v & 65535)"
    singles = f"filter(s.c, (v, i) -> v <> 0 and {own} and {true})"
    once = "concat(array_except(s.f, found), array_except(found, s.f))"
    step = (
        f"if(s.end, s, transform(array(array_distinct({singles})), found -> if(size(found) = 0, named_struct('c', s.c, 'f', s.f, 'end', true), named_struct("
        f"'c', transform(s.c, (v, i) -> aggregate(found, v, (a, k) -> if({at}, a ^ k, a))), 'f', {once}, 'end', false)))[0])"
    )
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('c', {cells}, 'f', cast(array() as array<bigint>), 'end', false), (s, _) -> {step}, "
        "s -> if(exists(s.c, v -> v <> 0), null, size(s.f)))"
    )


def _difference(a: str, b: str) -> str:
    """Number of keys in one list only: from the fingerprints, else from larger sketches.

    If the fingerprints' difference can't be unravelled, the keys are dealt out to as many
    tables as they need, in two steps, so that long texts don't pass over their keys for
    every table. A table that fails is tried again with more cells; keys that stay tangled
    are counted one by one."""
    def dealt(keys: str, by: str, n: str, part: str) -> str:
        return f"filter({keys}, x -> pmod({by}, {n}) = {part})"

    def table(size: int) -> str:
        return _peeled(f"zip_with({_cells('p.a', size)}, {_cells('p.b', size)}, (x, y) -> x ^ y)", size)

    tries = [table(size) for size in range(1, len(SLOTS))]
    exact = "size(array_except(p.a, p.b)) + size(array_except(p.b, p.a))"
    outer = [dealt(f"{x}.keys", "shiftright(x, 16)", "g", "u") for x in (a, b)]
    inner = [dealt(f"o.{x}", "shiftright(x, 16) div g", "g", "w") for x in "ab"]
    of_part = f"transform(array(named_struct('a', {inner[0]}, 'b', {inner[1]})), p -> coalesce({', '.join(tries)}, {exact}))[0]"
    of_group = (
        f"transform(array(named_struct('a', {outer[0]}, 'b', {outer[1]})), "
        f"o -> aggregate(transform(sequence(0, g - 1), w -> {of_part}), 0, (t, n) -> t + n))[0]"
    )
    groups = f"cast(ceil(sqrt((size({a}.keys) + size({b}.keys)) / {LOAD})) as int)"
    larger = f"transform(array({groups}), g -> aggregate(transform(sequence(0, g - 1), u -> {of_group}), 0, (t, n) -> t + n))[0]"
    return f"coalesce({_peeled(f'zip_with({a}.cells, {b}.cells, (x, y) -> x ^ y)', 0)}, {larger})"


def likeness(a: str, b: str) -> Column:
    """Shared paragraphs of two sketched columns among all of theirs; 1 if both are empty."""
    total = f"(size({a}.keys) + size({b}.keys))"
    return F.expr(f"transform(array({_difference(a, b)}), d -> if({total} = 0, 1D, ({total} - d) / ({total} + d)))[0]")


def fingerprint(sketch: str) -> Column:
    """The cells of a sketch in hexadecimal."""
    return F.expr(f"array_join(transform({sketch}.cells, v -> lpad(hex(v), 16, '0')), '')")


def sketched(texts: DataFrame, text: str) -> DataFrame:
    """Turn column ``text`` into a struct of the text, its ``keys`` and their ``cells``."""
    keyed = texts.withColumn("keys", paragraph_keys(F.col(text))).withColumn("cells", F.expr(_cells("keys", 0)))
    return keyed.withColumn(text, F.struct(F.col(text).alias("text"), "keys", "cells")).drop("keys", "cells")


def with_next(documents: DataFrame, ranges: int) -> DataFrame:
    """``doc_id``, ``text`` and ``next``, the text of the document with the next lower id,
    both :func:`sketched`; after the lowest id comes the highest. Equal ids follow each
    other in the order of their texts.

    Documents are dealt out by ranges of ids. Only the first document of each range is
    looked up for the last one of the range before.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else []
    above = F.size(F.filter(F.lit(sorted(set(cuts or []))).cast("array<bigint>"), lambda c: c >= F.col("doc_id")))
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), ranges).otherwise(above))
    order = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), "text.text")
    dealt = sketched(ranged.repartition(ranges, "range"), "text")
    following = dealt.select("*", F.lead("text").over(order).alias("next"))
    # at most one row for each range
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    firsts = docs.join(F.broadcast(tops), F.col("doc_id").eqNullSafe(F.col("top"))).groupBy("range").agg(F.min("text").alias("first"))
    around = Window.partitionBy(F.lit(0)).orderBy("range")
    borders = sketched(
        firsts.select(F.col("range").alias("before"), F.coalesce(F.lead("first").over(around), F.first("first").over(around)).alias("first")),
        "first",
    )
    last = (F.col("range") == F.col("before")) & F.col("next").isNull()
    return following.join(borders, last, "left").select("doc_id", "text", F.coalesce("next", "first").alias("next"))


def version_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has the second half of the text replaced by as many characters (or
    all) of the next document's start, see :func:`with_next`. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    :func:`likeness` of the text to the edited one (``near_edited``) and to the next
    document (``near_next``). Null texts count as empty, and texts without paragraphs are
    alike. A single document is its own next. An empty table gives an empty result.
    """
    n, half = F.length("text.text"), F.floor(F.length("text.text") / 2).cast("int")
    edited = F.concat(F.substring("text.text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    texts = with_next(documents, shuffle_partitions(documents.sparkSession))
    return sketched(texts.withColumn("edited", edited), "edited").select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited.text", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "next").alias("near_next"),
    )


def document_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version fingerprints of all documents."""
    return version_fingerprints(read_table(spark, base_dir, "documents"))
