"""Token alignment against a plain version that walks through the bytes."""

from __future__ import annotations

import glob
import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm.alignment import align_tokenizers
from cohortlens.session import shared_dir


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: dict[int, str | None], paths: list[str]) -> dict[int, tuple]:
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or 174 <= x <= 255]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}

    def piece(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    groups: dict[int, list[tuple[list[int], list[int]]]] = {}
    for doc, text in texts.items():
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [piece(i) for i in ids_b]
        groups[doc] = []
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        i = j = 0
        while i < len(ids_a):
            left, right = [i], [j]
            end_a, end_b = len(bytes_a[i]), len(bytes_b[j])
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    left.append(i)
                    end_a += len(bytes_a[i])
                else:
                    j += 1
                    right.append(j)
                    end_b += len(bytes_b[j])
            groups[doc].append(([ids_a[x] for x in left], [ids_b[x] for x in right]))
            i, j = i + 1, j + 1
    linked = {doc: [(x, y) for g in found for x in g[0] for y in g[1]] for doc, found in groups.items()}
    count = Counter(pair for pairs in linked.values() for pair in set(pairs))
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = {}
    for doc, found in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        pairs = linked[doc]
        out[doc] = (
            sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(pairs),
            sum(count[p] == highest[p[0]] for p in pairs), sum(count[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if found else "",
        )
    return out


@pytest.mark.parametrize("chunk", [500_000, 700])
def test_every_row_equals_the_plain_version(spark, documents, texts, paths, chunk):
    odd = {100: "<|endoftext|> and <s>", 101: "a ▁ b", 102: " 　 \x00\x1f é 👩‍👩‍👧 " * 3, 103: "-" * 5001 + "=" * 333, 104: "word " * 9000}
    more = spark.createDataFrame([(i, t) for i, t in odd.items()], "doc_id long, text string")
    table = documents.select("doc_id", "text", "lang", documents["score"].alias("pairs")).unionByName(more, allowMissingColumns=True)
    found = align_tokenizers(table, *paths, chunk=chunk).collect()
    got = {r[0]: tuple(r)[1:] for r in found}
    assert len(got) == len(found)
    assert got == plain(texts | odd, paths)


def test_repeated_rows_null_ids_and_no_rows(spark, no_documents, paths):
    assert align_tokenizers(no_documents, *paths).collect() == []
    table = spark.createDataFrame([(1, "a text"), (1, "a text"), (None, "a text"), (None, None)], "doc_id long, text string")
    got = align_tokenizers(table, *paths, with_groups=True).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 0), (0, 2), (1, 2), (1, 2)]
    assert {r.count_sum for r in got if r.n_links} == {6}
    assert {r.groups for r in got if r.n_links}.pop().count("|") == 2


def test_chunks_are_read_a_few_at_a_time(spark, paths):
    folder = shared_dir(spark)
    before = set(glob.glob(f"{folder}/aligned-*"))
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    assert align_tokenizers(docs, *paths, chunk=10).count() == 40
    (new,) = set(glob.glob(f"{folder}/aligned-*")) - before
    stored = [pq.ParquetFile(f).metadata for f in glob.glob(f"{new}/*.parquet")]
    groups = [m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= 8  # as one batch may hold a whole group of rows
