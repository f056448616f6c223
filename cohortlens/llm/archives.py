"""Conversion of legacy ARC web archives to WARC, and reading of WARC files."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import written

_END = "\r\n\r\n"
#: Names of a record's header fields where an archive does not list them itself.
_FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_BATCH_BYTES = 16_000_000


@lru_cache
def _header_pattern(names: tuple[bytes, ...]) -> re.Pattern[bytes]:
    """A line break and a header line: a URL, then the other fields, the date and length in digits."""
    rest = [rb"\d{14}" if n == b"Archive-date" else rb"[^ \n]+" for n in names[1:-1]]
    return re.compile(rb"\n[A-Za-z][A-Za-z0-9+.-]*:[^\n]* " + b" ".join([*rest, rb"\d+"]) + rb"(?=\r?\n)")


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, each as long as its header line declares.

    The version block at the start names the version and the header fields. Fields are
    taken from the right, as only the URL may hold blanks. Behind a damaged header or a wrong
    length, reading goes on at the next line that looks like a record's header.
    """
    names, at = _FIELDS[b"1"].split(), 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line:
            at += 1 + (content[at : at + 1] == b"\r")
            continue
        version = at == 0 and line.startswith(b"filedesc:")
        fields = line.rsplit(b" ", (len(_FIELDS[b"1"].split()) if version else len(names)) - 1)
        if end < 0:
            return
        if not fields[-1].isdigit() or not version and len(fields) != len(names):
            if (found := _header_pattern(tuple(names)).search(content, end)) is None:
                return
            at = found.start() + 1
            continue
        start = end + 1
        stop = start + int(fields[-1])
        if version:
            head = content[start:stop].split(b"\n")
            listed = head[1].split() if len(head) > 1 else []
            names = listed if listed[:1] == [b"URL"] else _FIELDS.get(head[0][:1], _FIELDS[b"1"]).split()
        else:
            yield {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in zip(names, fields, strict=True)} | {
                "offset_read": at, "block": content[start:stop]
            }
        at = stop


def arc_records(files: DataFrame) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content`` (uncompressed or gzip).

    Returns ``record_id`` (derived from file and position), ``uri``, ``date``, ``mime``,
    ``headers`` (of an HTTP response, else empty) and ``payload``. Files without content
    have no records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in batch.itertuples(index=False):
                content = bytes(content)
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                rows, size = [], 0
                for r in parse_arc(content):
                    http = r["block"].startswith(b"HTTP/")
                    headers, _, payload = r["block"].partition(b"\r\n\r\n") if http else (b"", b"", r["block"])
                    rows.append((path, r["offset_read"], r["url"], r["archive-date"], r["content-type"], headers.decode("utf-8", "replace"), payload))
                    size += len(r["block"])
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["path", "position", "uri", "date", "mime", "headers", "payload"]
    read = files.where(F.col("content").isNotNull()).select("path", "content").mapInPandas(
        run, "path string, position long, uri string, date string, mime string, headers string, payload binary"
    )
    h = F.md5(F.concat_ws("\n", "path", "position", "uri", "date"))
    uuid = F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return read.select(F.concat(F.lit("urn:uuid:"), uuid).alias("record_id"), *names[2:])


def convert_archives(files: DataFrame, path: str, newest: Column, least_bytes: int = 1000) -> None:
    """Write the records of ARC ``files`` as gzipped WARC files under ``path``.

    Identifiers, times, types and SHA-1 payload digests are made up from what the old
    format tells. Of records with equal payloads of at least ``least_bytes``, the one with
    the highest ``newest`` (an expression over :func:`arc_records`; ties: highest record
    id) is stored whole, and the others as revisits of it. Records that are no HTTP
    response become resources. An empty input writes no record.

    The archives are parsed twice, first for the digests alone, so that payloads are
    neither stored in between nor shuffled more than once. Adaptive execution sizes the
    files (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    records = arc_records(files).withColumn("digest", F.sha1("payload"))
    slim = written(records.select("record_id", "digest", F.length("payload").alias("n"), newest.alias("newest")), "archive-digests")
    large = slim.where(F.col("n") >= least_bytes)
    stored = large.groupBy("digest").agg(F.max(F.struct("newest", "record_id")).alias("top"), F.count("*").alias("copies"))
    copies = stored.where("copies > 1").select("digest", F.col("top.record_id").alias("original"))
    revisits = large.join(copies, "digest").where("record_id <> original").select("record_id", "original")

    http, again = F.col("headers") != "", F.col("original").isNotNull()
    day = F.rpad(F.regexp_replace(F.coalesce("date", F.lit("")), "[^0-9]", ""), 14, "0")
    time = F.regexp_replace(day, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:$6Z")
    head = F.when(http, F.concat("headers", F.lit(_END))).otherwise("")
    block = F.concat(head.cast("binary"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(again, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": time,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.concat(F.lit("<"), "original", F.lit(">")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    whole = F.concat(F.concat(lines, F.lit(_END)).cast("binary"), block).cast("string")
    (
        records.join(revisits, "record_id", "left")
        .select(whole.alias("value"))
        .write.option("lineSep", _END).option("compression", "gzip").text(path)
    )


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, by declared length."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of gzipped WARC files: ``record_id``, ``record_type``, ``uri``, ``date``,
    ``refers_to`` (a record id), ``digest``, ``headers`` and ``payload``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for f, block in parse_warc(gzip.open(io.BytesIO(content))):
                    http = f["content-type"].startswith("application/http")
                    headers, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    refers = f.get("warc-refers-to")
                    digest = f["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((f["warc-record-id"][1:-1], f["warc-type"], f.get("warc-target-uri"), f["warc-date"], refers and refers[1:-1], digest, headers.decode("utf-8", "replace"), payload))
                    size += len(block)
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["record_id", "record_type", "uri", "date", "refers_to", "digest", "headers", "payload"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(run, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Size and digest of every record's full payload, read from the archives at ``path``.

    Stored payloads are measured; a revisit has those of the record it refers to, whose
    headers are in ``original_headers``. Returns ``headers``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``original_headers``.
    """
    read = warc_records(spark, path).select(
        "record_id", "record_type", "refers_to", "headers", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    slim = written(read, "archive-payloads")
    full = slim.where("record_type <> 'revisit'")
    original = full.select(F.col("record_id").alias("refers_to"), F.col("headers").alias("original_headers"), "payload_bytes", "payload_digest")
    again = slim.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(original, "refers_to")
    names = ["headers", "payload_bytes", "payload_digest", "record_type", "original_headers"]
    return full.withColumn("original_headers", F.lit(None).cast("string")).select(names).unionByName(again.select(names))
