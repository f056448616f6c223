"""From raw documents to training tokens: drop toxic documents, shared lines and near
copies, mix the sources to their target weights, and encode what is left.

``run`` applies the stages in order. Each can also be run on its own: it takes the session,
the documents that the stage before it kept, and the data folder with the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.common import written
from cohortlens.llm.lines import without_shared_lines
from cohortlens.llm.mixing import mixed_documents
from cohortlens.llm.pieces import encode_texts
from cohortlens.llm.simhash import one_of_each_group
from cohortlens.llm.toxicity import without_toxic
from cohortlens.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table doesn't call toxic."""
    return without_toxic(spark, docs, base_dir)


def shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that one with a smaller id has too."""
    return without_shared_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies."""
    return one_of_each_group(docs)


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, dealt out to shards and shuffled."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_decoded=False)


STAGES = [
    ("toxicity", toxicity),
    ("shared lines", shared_lines),
    ("near copies", near_copies),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of the ``documents`` table after all stages, each stored for the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base_dir)
