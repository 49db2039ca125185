"""Write and read WARC archives with segmented records and chunked payloads.

Records are text written and compressed by Spark, one folder of archives per call.  Long
records are split into a first segment and continuations, which may land in
different archives.  The reader groups continuations by their origin, orders
them by number, checks the total length and decodes the chunked framing.

Equal payloads are stored once: the record with the largest id is the
response and the others are revisits of it.  A null payload is empty, a null id
is written as an empty one and reads as null.  Rows with equal id and payload
are all responses; a number after the id keeps their records apart.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.session import run_dir

#: Characters in a chunk and in a segment, and records in one archive; together they bound an archive's size.
CHUNK = 4_096
SEGMENT = 32_768
ARCHIVE_RECORDS = 500

URN = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD = (
    "record_id string, type string, uri string, digest string, refers_to string, "
    "segment int, origin string, total long, block binary"
)


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def chunked(payload: str) -> str:
    """Chunked transfer framing with CHUNK characters in each chunk."""
    pieces = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in pieces) + "0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked body; extensions and trailers are skipped, a broken frame is an error."""
    at, parts = 0, []
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk does not end where its size says")
        parts.append(body[end + 2 : at])
        at += 2


def _record(headers: dict[str, object], block: str) -> str:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def _records(key: str, uri: str | None, payload: str | None, refers_to: str | None) -> Iterator[str]:
    """The records of one page; the record separator follows each."""
    payload = payload or ""
    name = f"<{URN}{key}>"
    own = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Target-URI": "".join((uri or "").split()) or None,
           "WARC-Payload-Digest": f"sha1:{base32_digest(payload.encode())}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record(own | {"WARC-Type": "revisit", "WARC-Refers-To": f"<{URN}{refers_to}>"}, HTTP.replace("Transfer-Encoding: chunked\r\n", ""))
        return
    block = HTTP + chunked(payload)
    pieces = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    if len(pieces) == 1:
        yield _record(own, block)
        return
    yield _record(own | {"WARC-Segment-Number": 1}, pieces[0])
    for i, piece in enumerate(pieces[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{URN}{key}#{i}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i}
        yield _record(more | ({"WARC-Segment-Total-Length": len(block.encode())} if i == len(pieces) else {}), piece)


def write_archives(pages: DataFrame, record_id: str = "page_id", uri: str = "url", payload: str = "html") -> str:
    """Write ``pages`` as WARC archives to a new folder below the shared one; returns the folder."""
    rows = pages.select(
        F.col(record_id).alias("id"), F.col(uri).cast("string").alias("uri"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    # Only payloads that occur twice need a look-up; their number of rows doesn't matter after map-side aggregation.
    shared = rows.groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "last")
    rows = rows.join(shared, "digest", "left").select(
        F.concat_ws("-", F.coalesce(F.col("id").cast("string"), F.lit("")), F.monotonically_increasing_id()).alias("key"),
        "uri", "payload", F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last").cast("string")).alias("refers_to"),
    )

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [r for row in batch.itertuples(index=False) for r in _records(*row)]})

    path = run_dir(pages.sparkSession, "llm-warc")
    writer = rows.mapInPandas(render, "value string").write.option("maxRecordsPerFile", ARCHIVE_RECORDS)
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    return path


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an archive, read by their lengths, as RECORD tuples."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        get = lambda name: headers.get(name)
        number = lambda name: int(headers[name]) if name in headers else None
        stop = end + 4 + int(headers["content-length"])
        if data[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"record at byte {at} does not end where its length says")
        yield (
            get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-payload-digest"), get("warc-refers-to"),
            number("warc-segment-number"), get("warc-segment-origin-id"), number("warc-segment-total-length"), data[end + 4 : stop],
        )
        at = stop + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, compressed or not, segments apart, as RECORD rows."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                content = gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
                yield pd.DataFrame(list(parse_archive(content)), columns=[c.split()[0] for c in RECORD.split(", ")]).astype({"segment": "Int32", "total": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def _payload(block: bytes, kind: str, digest: str | None) -> bytes:
    """Payload of an HTTP block, checked against the digest of its record."""
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if kind == "response" and digest and digest != f"sha1:{base32_digest(payload)}":
        raise ValueError("payload does not match its digest")
    return payload


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records with decoded payloads: ``record_id, type, uri, digest, refers_to, payload``.

    Only segmented records are shuffled.  A missing segment or a wrong total length is an error.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payload = [_payload(*row) for row in zip(batch["block"], batch["type"], batch["digest"])]
            yield batch.assign(payload=payload).drop(columns="block")

    def join(parts) -> bytes:
        parts = sorted(parts, key=lambda p: p["segment"])
        block = b"".join(p["block"] for p in parts)
        if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
            raise ValueError("segments are missing or do not add up to the total length")
        return block

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payload = [_payload(join(p), kind, digest) for p, kind, digest in zip(batch["parts"], batch["type"], batch["digest"])]
            yield batch.assign(payload=payload).drop(columns="parts")

    fields = ["type", "uri", "digest", "refers_to"]
    schema = "record_id string, type string, uri string, digest string, refers_to string, payload binary"
    whole = records.where("segment is null").select("record_id", *fields, "block").mapInPandas(decode, schema)
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(f))).alias(f) for f in fields), F.collect_list(F.struct("segment", "total", "block")).alias("parts")
    )
    return whole.union(parts.mapInPandas(assemble, schema))
