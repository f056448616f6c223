"""Vector search against brute force, suffix arrays against sorting, and archives read back."""

from __future__ import annotations

import gzip
import random

import brute
from pyspark.sql import functions as F

from cohortlens.llm import archives, search
from cohortlens.llm.suffixes import suffix_array
from cohortlens.session import new_run_dir


def test_top_k_matches_brute_force(spark):
    rng = random.Random(2)
    vectors: dict[int, list | None] = {i: [rng.uniform(-2, 2) for _ in range(6)] for i in range(120)}
    vectors |= {i: [0.5] * 6 for i in range(120, 150)}  # ties
    vectors |= {150: [0.5] * 6, 151: None, 152: [1.0, None], 153: [float("nan")] * 6, 154: [float("inf")] * 6, 200: [1.0, 2.0], 250: []}
    table = spark.createDataFrame(list(vectors.items()), "id long, x array<double>")
    usable = search.integer_vectors(table, "id", "x", 256)
    found = search.top_k(usable.where("id % 50 = 0"), usable, query_block=2, vector_block=40)
    got: dict[int, list] = {}
    for q, rank, i, score in sorted(found.collect()):
        got.setdefault(q, []).append((i, score))
        assert rank == len(got[q])
    assert got == brute.top_five(vectors)
    assert search.top_k(usable.limit(0), usable.limit(0)).collect() == []


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for n in range(300):
        text = bytes(rng.randrange(97, 97 + (1, 2, 3, 26)[n % 4]) for _ in range(rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_archives_are_converted_and_read_back(spark):
    big, small = b"<html>" + b"\r\n\r\nx" * 300, b"tiny"
    # made-up pages: copies of a large and of a small payload, an empty one, bytes that are no text
    pages = [(b"http://a.example/a b", big), (b"http://b.example/", big), (b"http://c.example/", small), (b"http://d.example/", small), (b"dns:e.example", b"\xff\x00raw"), (b"http://f.example/", b"")]
    files = []
    for version, line in ((1, b""), (2, b"200 - - 0 x.arc ")):
        head = archives._FIELDS[str(version).encode()]
        head = b"%d 0 Example\n%s\n" % (version, head)
        content = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(head), head)
        for k, (url, payload) in enumerate(pages):
            block = payload if url.startswith(b"dns") else b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n%s" % (10 * version + k, payload)
            content += b"%s 192.0.2.1 20200102030405 text/html %s%d\n%s\n" % (url, line, len(block), block)
        files.append((f"v{version}.arc", gzip.compress(content) if version == 2 else content))
    table = spark.createDataFrame([*files, ("none.arc", None), ("empty.arc", b"")], "path string, content binary")
    number = F.regexp_extract("headers", r"X-N: (\d+)", 1).try_cast("int")
    path = new_run_dir(spark, "warc-test")
    archives.convert_archives(table, path, number)
    read = archives.warc_records(spark, path).withColumn("n", number).collect()
    assert len(read) == 12
    stored = {r["n"]: r for r in read}
    assert {r["date"] for r in read} == {"2020-01-02T03:04:05Z"}
    assert {n for n, r in stored.items() if r["record_type"] == "revisit"} == {10, 11, 20}
    assert all(stored[n]["refers_to"] == stored[21]["record_id"] for n in (10, 11, 20))
    assert bytes(stored[21]["payload"]) == big and stored[10]["uri"] == "http://a.example/a b"
    assert sorted(bytes(r["payload"]) for r in read if r["record_type"] == "resource") == [b"\xff\x00raw"] * 2
    sizes = archives.stored_payloads(spark, path).groupBy("payload_bytes").count()
    assert dict(sizes.collect()) == {len(big): 4, 4: 4, 5: 2, 0: 2}


def test_records_behind_a_damaged_header_are_read():
    # a made-up archive whose second header lost its length and whose fourth declares a wrong one
    def record(name: str, length: str, body: str) -> str:
        return f"http://{name}.example/a b 192.0.2.1 20200101000000 text/plain {length}\n{body}\n"

    about = "1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    head = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}"
    text = head + record("a", "4", "body") + record("b", "", "lost\ntext") + record("c", "4", "more") + record("d", "1", "wrong") + record("e", "3", "end")
    found = [(r["url"], r["block"]) for r in archives.parse_arc(text.encode())]
    assert found == [("http://a.example/a b", b"body"), ("http://c.example/a b", b"more"), ("http://d.example/a b", b"w"), ("http://e.example/a b", b"end")]
