"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import ascii_lower
from cohortlens.sources.tables import read_table


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(ascii_lower(bare))


def drop_shared_lines(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Keep each shared line only in the document with the smallest id.

    A line's key is :func:`line_key`; keys of at least ``min_chars`` characters found in at
    least ``min_documents`` documents lose all their lines elsewhere. Returns one row per
    input row: ``doc_id``, ``new_text`` (the other lines, joined by line feeds),
    ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line. Repeated lines within a document count as one
    holder and stay or go together; repeated rows of one id count as one document while no
    other document holds the line. Rows with a null id hold no line for themselves, so
    they lose every shared one. An empty table gives an empty result.

    Each document sends the distinct hashes of its lines, which are counted map side before
    they are shuffled, so a line found everywhere costs one row per task. Only the hashes
    to drop travel back to the documents.
    """
    return _cut(documents, doc_id, text, min_chars, min_documents).drop("row")


def without_shared_lines(documents: DataFrame) -> DataFrame:
    """Every row of ``documents``, with the text that :func:`drop_shared_lines` leaves and,
    where present, its length (``n_chars``)."""
    put = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return _cut(documents).select(*[put.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def _cut(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """The columns of :func:`drop_shared_lines`, and each document's other columns as struct ``row``."""
    row = F.struct(*[c for c in documents.columns if c != text]).alias("row")
    docs = documents.select(row, F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keys = F.filter(F.transform(F.split("text", "\n", -1), line_key), lambda k: F.length(k) >= min_chars)
    held = docs.select("doc_id", F.explode(F.array_distinct(F.transform(keys, _digest))).alias("digest"))
    shared = (
        held.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        .where((F.col("n") >= min_documents) & ((F.col("keeper") != F.col("last")) | F.col("keeper").isNull()))
        .select("digest", "keeper")
    )
    lost = (
        held.join(shared, "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("lost"))
        .select(F.col("doc_id").alias("lost_id"), "lost")
    )
    kept = F.filter(
        "lines",
        lambda line: (F.length(line) < min_chars) | ~F.array_contains(F.col("lost"), _digest(line_key(line))),
    )
    return (
        docs.join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")), "left")
        .select("row", "doc_id", "lost", F.split("text", "\n", -1).alias("lines"))
        .select("row", "doc_id", F.size("lines").alias("n"), F.when(F.col("lost").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
        .select(
            "row",
            "doc_id",
            F.array_join("kept", "\n").alias("new_text"),
            F.col("n").cast("long").alias("n_lines"),
            (F.col("n") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def _digest(key: Column) -> Column:
    """128 bits of a key, so that different lines do not meet in a corpus of any size."""
    return F.md5(key)


def shared_line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts of every document and the digest of what remains of it."""
    out = drop_shared_lines(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("new_text", 256).alias("kept_sha256"))
