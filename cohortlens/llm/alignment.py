"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import slices, written
from cohortlens.sources.tables import read_table

#: How byte-level BPE files cut text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are aligned at once and share one list of id pairs.
CHUNK = 500_000


class ByteTokens:
    """Ids of a byte-level BPE file (JSON), with special tokens taken as plain text.

    ``bytes`` holds what each id stands for. A blank is put before each text.
    """

    def __init__(self, file: bytes) -> None:
        content = json.loads(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        # Such files write printable bytes as themselves and the others as U+0100 onwards.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the file merges its tokens in another order than that of their ids")
        special = {t["content"] for t in content["added_tokens"]}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items() if token not in special}
        ranks = {token: i for i, token in self.bytes.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Ids of a SentencePiece model, which itself puts a blank before each text."""

    def __init__(self, file: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i)}
        self.bytes = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def intervals(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each A and each B token, given where the tokens of both sides end.

    All tokens are sorted by their start. A new group begins where a start reaches the
    furthest end so far, which is where a token of each side ends.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([np.append(0, side)[:-1] for side in (a_ends, b_ends)])
    order = np.lexsort((starts,))
    begins = np.ones(len(ends), bool)
    begins[1:] = starts[order][1:] >= np.maximum.accumulate(ends[order])[:-1]
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(begins) - 1
    return group[: len(a_ends)], group[len(a_ends) :]


def _sums(keys: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weight[order], first) if len(first) else weight


def links(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, A id, B id and number of links of all ids that meet within a group.

    Equal ids of a group are counted before they are paired, so that a long run of one
    character costs no more than its different tokens.
    """
    a_keys, n_a = np.unique(a_group << 24 | a, return_counts=True)
    b_keys, n_b = np.unique(b_group << 24 | b, return_counts=True)
    first = np.searchsorted(b_keys >> 24, a_keys >> 24)
    size = np.searchsorted(b_keys >> 24, a_keys >> 24, "right") - first
    left = np.repeat(np.arange(len(a_keys)), size)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(size) + size, size)
    low = (1 << 24) - 1
    return a_keys[left] >> 24, a_keys[left] & low, b_keys[right] & low, n_a[left] * n_b[right]


def _in_writing(group: np.ndarray, is_b: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2`` of each document, whose tokens lie between two neighbouring bounds."""
    between = np.full(len(ids), ",", object)
    between[1:][is_b[1:] & ~is_b[:-1]] = "|"
    between[1:][group[1:] != group[:-1]] = ";"
    between[bounds[:-1][bounds[:-1] < bounds[1:]]] = ""
    decimal = np.array([str(i) for i in range(ids.max(initial=0) + 1)], object)
    parts = (between + decimal[ids]).tolist()
    return ["".join(parts[i:j]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def align_texts(texts: list[str], a: ByteTokens, b: PieceTokens) -> dict[str, list | np.ndarray]:
    """Counts and written groups of each text, and the id pairs that each links.

    ``pairs`` holds the different pairs of all texts (A id times 2^24 plus B id) and
    ``held`` how many texts link them; ``of_text``, ``at`` and ``links`` say which text links
    which of these pairs how often.
    """
    whole = [(" " + t).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    tokens = [[ids if t else [] for ids, t in zip(side.encode(texts), texts, strict=True)] for side in (a, b)]
    for i, text in enumerate(whole):
        if any(b"".join([side.bytes[x] for x in ids[i]]) != text for side, ids in zip((a, b), tokens, strict=True)):
            tokens[0][i] = tokens[1][i] = []
    sizes = [np.array([len(x) for x in ids], np.int64) for ids in tokens]
    flat = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(tokens, sizes, strict=True)]
    text_of = [np.repeat(np.arange(len(texts)), n) for n in sizes]
    ends = []
    for side, ids in zip((a, b), flat, strict=True):
        length = np.zeros(max(side.bytes) + 1, np.int64)
        length[list(side.bytes)] = [len(x) for x in side.bytes.values()]
        ends.append(np.cumsum(length[ids]))
    group = intervals(*ends)
    of_group = np.zeros(group[0][-1] + 1 if len(group[0]) else 0, np.int64)
    of_group[group[0]] = text_of[0]
    in_group, id_a, id_b, n = links(group[0], flat[0], group[1], flat[1])
    pair = id_a << 24 | id_b
    pairs, at = np.unique(pair, return_inverse=True)
    keys, n = _sums(of_group[in_group] << 32 | at, n)
    of_text, at = keys >> 32, keys & 0xFFFFFFFF

    is_b = np.repeat([False, True], [len(x) for x in flat])
    order = np.argsort(np.concatenate(group) * 2 + is_b, kind="stable")
    bounds = np.append(0, np.cumsum(sizes[0] + sizes[1]))
    count = len(texts)
    return {
        "n_a": sizes[0],
        "n_b": sizes[1],
        "n_groups": np.bincount(of_group, minlength=count),
        "n_links": np.bincount(of_text, n, count).astype(np.int64),
        "groups": _in_writing(np.concatenate(group)[order], is_b[order], np.concatenate(flat)[order], bounds),
        "pairs": pairs,
        "held": np.bincount(at, minlength=len(pairs)),
        "of_text": of_text,
        "at": at,
        "links": n,
    }


_TOKENS: dict[str, ByteTokens | PieceTokens] = {}


def _tokens(kind: type, file: bytes) -> ByteTokens | PieceTokens:
    """One tokenizer for each file and Python worker, kept for the worker's next tasks."""
    key = hashlib.sha256(file).hexdigest()
    if key not in _TOKENS:
        _TOKENS[key] = kind(file)
    return _TOKENS[key]


def align_tokenizers(
    documents: DataFrame, byte_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text",
    with_groups: bool = False, chunk: int = CHUNK,
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and of a SentencePiece model (B) in every text.

    Both encode the text with a blank before it. Places where tokens of both end cut the
    text into groups; every A token of a group is linked with every B token of it. Returns
    one row per input row: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``count_sum`` (over its links, the number of rows of the whole table that link the same two
    ids), ``n_best`` (links that no other partner of their A id beats in that number) and
    ``groups_sha256`` over the groups in writing, ``a1,a2|b1;a3|b2,b3``, which ``with_groups``
    adds as ``groups``.

    Null and empty texts, and those that the tokens of A or B do not give back byte by
    byte, have no tokens: all numbers are 0 and the digest is empty. Repeated rows count as
    rows of their own. An empty table gives an empty result.

    Texts are aligned ``chunk`` characters at a time. Only the different id pairs of such a
    chunk are shuffled, to be counted and to bring their counts back to it.
    """
    files = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as f:
            files.append(f.read())
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ("n_a", "n_b", "n_groups", "n_links")
    of_docs = [*counts, "groups_sha256", *(["groups"] if with_groups else [])]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = _tokens(ByteTokens, files[0]), _tokens(PieceTokens, files[1])
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"], chunk):
                found = align_texts(batch["text"][part].tolist(), a, b)
                found["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
                found["chunk"], found["doc_id"] = number, batch["doc_id"][part].astype(object).where(batch["doc_id"][part].notna(), None).tolist()
                yield pd.DataFrame({c: [found[c]] for c in ("chunk", "doc_id", *of_docs, "pairs", "held", "of_text", "at", "links")})
                number += 1

    kinds = {"groups_sha256": "array<string>", "groups": "array<string>"}
    schema = f"chunk long, doc_id array<{id_type}>, " + "".join(f"{c} {kinds.get(c, 'array<long>')}, " for c in of_docs)
    chunks = written(docs.mapInPandas(encode, schema + "pairs array<long>, held array<int>, of_text array<int>, at array<int>, links array<long>"), "aligned", rows_at_once=8)

    held = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("chunk", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))
    corpus = held.groupBy("pair").agg(F.sum("held").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 24))  # as many rows as B has ids, at most
    known = corpus.select("pair", "n", (F.col("n") == F.max("n").over(of_a)).alias("best"))
    back = held.select(F.col("chunk").alias("for_chunk"), "pair").join(known, "pair")

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.to_dict("records"):
            place = np.searchsorted(row["pairs"], known["pair"].to_numpy(np.int64))
            n, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
            n[place], best[place] = known["n"], known["best"]
            part = pd.DataFrame({c: row[c] for c in ("doc_id", *of_docs)}, dtype=object)
            for name, value in (("n_best", best), ("count_sum", n)):
                sums = np.zeros(len(part), np.int64)
                np.add.at(sums, row["of_text"], row["links"] * value[row["at"]])
                part[name] = sums
            out.append(part)
        return pd.concat(out) if out else pd.DataFrame(columns=["doc_id", *of_docs, "n_best", "count_sum"])

    order = ["doc_id", *counts, "n_best", "count_sum", *of_docs[4:]]
    types = {"doc_id": id_type} | {c: "string" for c in of_docs[4:]}
    return chunks.groupBy("chunk").cogroup(back.groupBy("for_chunk")).applyInPandas(
        lambda rows, known: score(rows, known)[order], ", ".join(f"{c} {types.get(c, 'long')}" for c in order)
    )


def tokenizer_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the 50k byte-level vocabulary and the 32k pieces line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, base_dir, "documents"), *paths)
