"""Mixing sources to target weights, in whole documents dealt out to output shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import word_count
from cohortlens.sources.tables import read_table

_DRAWS = "array<struct<shard:int,at:long,words:long>>"
_MOST_BLOCKS = 500_000_000  # of which the hypergeometric draw can tell the colours


@dataclass(frozen=True)
class Mix:
    """Sources in code point order, null last, get ``weights`` in turn. They share
    ``budget`` times all words, and none gives more than ``repeats`` times its own."""

    weights: tuple[float, ...] = (5, 2, 1)
    budget: float = 1.5
    repeats: float = 2.0
    shards: int = 64
    block_words: int = 2048
    seed: int = 17


def share_out(sizes: list[int], mix: Mix) -> list[float]:
    """Target words of each source: by weight, with what exceeds a limit given to the rest."""
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), mix.budget * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > mix.repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(mix.repeats * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        free = free - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int, node: int = 1) -> np.ndarray:
    """Blocks of each source for each shard: half of the shards draw their blocks from the
    quotas without replacement (multivariate hypergeometric), the others get the rest, and
    so on down to single shards. Columns sum to the quotas; shards differ by a block or so."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    rng = np.random.default_rng([seed, node])
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(q, n, seed, 2 * node + i) for i, (q, n) in enumerate([(first, half), (quotas - first, shards - half)])])


def _placed(documents: DataFrame, mix: Mix) -> DataFrame:
    """The columns of :func:`mix_sources`, and each document's columns as struct ``row``."""
    spark = documents.sparkSession
    docs = documents.select(
        F.struct("*").alias("row"), F.col("doc_id"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), F.xxhash64(F.lit(mix.seed), "doc_id", "text").alias("order"),
    )
    sizes = docs.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    sizes.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    words = [r["words"] for r in sizes]
    targets = share_out(words, mix)
    block_words = max(mix.block_words, -(-int(mix.repeats * sum(words)) // _MOST_BLOCKS))
    wanted = [min(round(t), 2**62) for t in targets]
    quotas = np.array([-(-w // block_words) for w in wanted], np.int64)
    ends = np.cumsum(split_quotas(quotas, mix.shards, mix.seed), axis=0) if len(quotas) else np.zeros((mix.shards, 0), np.int64)
    sources = spark.createDataFrame(
        [(r["key"], r["words"], t, w, ends[:, i].tolist()) for i, (r, t, w) in enumerate(zip(sizes, targets, wanted, strict=True))],
        "key string, source_size long, target double, wanted long, ends array<long>",
    )

    bits = max(1, (sum(r["n"] for r in sizes) // 4096).bit_length())
    ranged = docs.withColumn("range", F.shiftright("order", 64 - bits))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("key", "range").agg(F.sum("size").alias("sum")).select(
        "key", "range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("key", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["key", "range"])
    # where the document starts in each pass over its source
    at = "transform(sequence(0L, wanted div source_size), i -> i * source_size + start + within)"
    draw = f"named_struct('shard', size(filter(ends, e -> e <= a div {block_words})), 'at', a, 'words', size)"
    # the last document is taken if the source then ends nearer to its target
    draws = F.expr(f"if(size = 0, cast(array() as {_DRAWS}), transform(filter({at}, a -> 2 * a + size <= 2 * wanted), a -> {draw}))")
    drawn = placed.join(F.broadcast(sources), "key").withColumn("draws", draws)
    total = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    return drawn.select("row", "key", "doc_id", "size", "source_size", "target", total.alias("taken"), "draws")


def mix_sources(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What a mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted) and ``draws``: for each time the document is taken,
    the shard, the place of its first word among all words drawn from the source, and the
    number of words.

    A source's documents, in a pseudo-random order, form one stream of words, which is
    passed over until the target is reached. Documents are taken whole. The one on which the
    target falls is taken if that comes nearer to it than leaving it out, so each source is
    within half a document of its target. The drawn stream
    is divided into blocks, which the tree of :func:`split_quotas` deals out to shards; a
    document goes where the block goes that it starts in. Equal input gives equal output on
    any cluster. Documents without words are kept with nothing taken; repeated rows and
    rows with a null id are further documents; an empty table gives an empty result.

    Offsets in the stream come from word sums of hash ranges, so a source that holds most
    documents is spread over many tasks. The driver sees one row per source.
    """
    return _placed(documents, mix).drop("row", "key")


def mixed_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: a row for each time a document is drawn, with the columns of
    ``documents``.

    Texts are whole. Shards follow each other, each in an order of its own that is
    unrelated to source and input order.
    """
    drawn = _placed(documents, mix).select("row", "key", F.explode("draws").alias("draw"))
    order = F.xxhash64(F.lit(mix.seed), "key", "draw.at")
    dealt = drawn.select("row", F.col("draw.shard").alias("shard"), order.alias("order")).repartitionByRange("shard", "order")
    return dealt.sortWithinPartitions("shard", "order").select(*[F.col("row")[c].alias(c) for c in documents.columns])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    return mix_sources(read_table(spark, base_dir, "documents")).drop("draws")
