"""Web archives (WARC 1.1): writing, reading and reassembly of segmented records.

Writing: a long block is cut into a first record and continuation records that
name its id, with segment numbers and a total length. Payloads are framed by
chunked transfer coding. Repeated payloads are stored once; the other captures
are revisit records that refer to it. Spark's text writer puts the records into
files, so archives go to any store that Spark can write.

Reading: every file is parsed by its records' declared lengths. Continuation
records are grouped by their origin, ordered by segment number and joined; the
total length is checked, the chunks are decoded and the payload's digest is
computed anew.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.session import materialize, scratch_path

END = "\r\n\r\n"
PARSED = ("record_id string, type string, target_uri string, refers_to string, digest string, "
          "segment int, total long, block binary")
CAPTURE = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 1 << 14) -> bytes:
    """Frame ``payload`` by chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size])
             for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer coding, ignoring chunk extensions and trailers."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("chunked payload ends early")
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def records_of(record_id: str, uri: str | None, payload: bytes, refers_to: str | None,
               date: str, segment_bytes: int) -> Iterator[bytes]:
    """The archive records of one capture, without the blank lines that end each."""
    uri = None if uri is None else re.sub(
        r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date, "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
            "Content-Type": "application/http; msgtype=response"}
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        yield _record(head, f"{status}Content-Length: {len(payload)}{END}".encode())
        return
    block = f"{status}Transfer-Encoding: chunked{END}".encode() + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record(head | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{n}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def write_archives(captures: DataFrame, path: str, date: str, segment_bytes: int = 1 << 16) -> None:
    """Write ``record_id, uri, payload, refers_to`` rows as gzip archives, one per partition.

    A row with ``refers_to`` becomes a revisit record. A block of more than
    ``segment_bytes`` is segmented. Where a partition repeats an id, the later
    records get it with ``;copy=2`` and so on, so keep equal ids in one partition.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            out = []
            for name, *row in zip(*(batch.column(c).to_pylist()
                                    for c in ("record_id", "uri", "payload", "refers_to"))):
                seen[name] += 1
                unique = name if seen[name] == 1 else f"{name};copy={seen[name]}"
                out.extend(records_of(unique, *row, date, segment_bytes))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    records = captures.mapInArrow(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END).text(
        path, compression="gzip")


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file as ``PARSED`` tuples."""
    at = data.find(b"WARC/1.")
    while at >= 0:
        body = data.index(END.encode(), at) + len(END)
        lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        field = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}
        size = int(field["content-length"])
        name = {k: v.strip("<>") for k, v in field.items() if v.startswith("<")}
        total = field.get("warc-segment-total-length")
        segment = field.get("warc-segment-number")
        yield (name.get("warc-segment-origin-id") or name.get("warc-record-id"),
               field["warc-type"], field.get("warc-target-uri"), name.get("warc-refers-to"),
               field.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               int(segment) if segment else None, int(total) if total else None,
               data[body:body + size])
        if len(data) < body + size:
            raise ValueError("archive ends inside a record")
        at = data.find(b"WARC/1.", body + size)


def _capture(record_id, kind, uri, refers_to, label, total, block: bytes) -> tuple:
    """Decode a whole HTTP block into a ``CAPTURE`` tuple, checking length and digest."""
    if total is not None and len(block) != total:
        raise ValueError(f"{record_id}: segments hold {len(block)} of {total} bytes")
    head, _, body = block.partition(END.encode())
    if kind == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        return record_id, kind, uri, refers_to, int(size[1]) if size else None, label, None
    payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
    found = digest(payload)
    if label and label != found:
        raise ValueError(f"{record_id}: payload digest {found} is not {label}")
    return record_id, kind, uri, refers_to, len(payload), found, payload


def _columns(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.RecordBatch:
    keys = [c.split()[0] for c in names.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in keys]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], keys)


_TEXT, _LONG, _BYTES = pa.string(), pa.int64(), pa.binary()
_PARSED = [_TEXT] * 5 + [pa.int32(), _LONG, _BYTES]
_CAPTURE = [_TEXT] * 4 + [_LONG, _TEXT, _BYTES]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the plain or gzip archives under ``path``, decoded (``CAPTURE``).

    Only segmented records are shuffled. Revisit records have no payload; their
    length and digest are those of the payload they refer to. A missing segment,
    a wrong total length or a wrong digest stops the job with an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                yield _columns(list(parse_archive(data)), PARSED, _PARSED)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))
            yield _columns([_capture(*row) for row in rows], CAPTURE, _CAPTURE)

    parsed = files.mapInArrow(parse, PARSED)
    meta = ["type", "target_uri", "refers_to", "digest"]
    whole = parsed.filter("segment IS NULL AND type IN ('response', 'revisit')").select(
        "record_id", *meta, F.lit(None).cast("long").alias("total"), "block")
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = parsed.filter("segment IS NOT NULL").groupBy("record_id").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in meta],
        F.coalesce(F.max("total"), F.lit(-1)).cast("long").alias("total"), parts.alias("parts"))
    joined = joined.select("record_id", *meta, "total", F.aggregate(
        "parts", F.lit(b""), lambda s, p: F.concat(s, p["block"])).alias("block"))
    return whole.unionByName(joined).mapInArrow(decode, CAPTURE)


def refer_repeats(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``keeper`` for every page whose payload another page keeps.

    Of equal payloads of at least ``least_bytes``, the largest id is the keeper.
    Only ids and digests are shuffled. Repeated rows of one page give one row.
    """
    marked = pages.filter(F.octet_length(payload) >= least_bytes).select(
        page_id, F.sha1(payload).alias("sha1"))
    keepers = marked.groupBy("sha1").agg(F.max(page_id).alias("keeper"), F.count("*").alias("n"))
    return (marked.join(keepers.filter("n > 1").drop("n"), "sha1")
            .filter(F.col(page_id) != F.col("keeper")).select(page_id, "keeper").distinct())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and describe the captures."""
    return archive_and_read(tables.read(spark, data_dir, "pages"))


def archive_and_read(table: DataFrame, archive_bytes: int = 16 << 20) -> DataFrame:
    """Write ``page_id, url, html`` rows to archives of about ``archive_bytes`` and read them back.

    Every row is a capture, repeated ones too. NULL and empty pages have an empty payload.
    """
    spark = table.sparkSession
    pages = table.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    total = pages.agg(F.sum(F.octet_length("payload") + 1000)).first()[0] or 0
    files = max(1, math.ceil(total / archive_bytes))
    keepers = materialize(refer_repeats(pages, "page_id", "payload"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    captures = (pages.repartition(files, "page_id")
                .join(keepers.repartition(files, "page_id"), "page_id", "left")
                .select(name("page_id").alias("record_id"), F.col("url").alias("uri"), "payload",
                        name("keeper").alias("refers_to")))
    path = scratch_path(spark, "archives")
    write_archives(captures, path, date="2026-01-01T00:00:00Z")
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)", 1).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
