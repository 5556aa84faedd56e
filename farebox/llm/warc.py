"""Web archives: write pages as WARC records, and read archives that may be damaged.

The reader checks every record (version line, header, length, closing line breaks,
payload digest). When a check fails it searches for the next version line or gzip
member from which a record can be read, goes on there, and reports the bytes in
between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small

#: Payloads from this size on are stored once; later copies refer to the first.
REVISIT_BYTES = 100
BROADCAST_PAGES = 500_000
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD = (
    "file string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under ``path``.

    The payload is the html in UTF-8 (null: empty). Of the pages with equal payloads
    of at least ``REVISIT_BYTES`` bytes, the one with the smallest page_id is a
    response and the others revisit it; all smaller ones are responses. Record ids
    carry the page_id. A null url is replaced by the record id. ``date`` is the time
    of the crawl. Spark's text writer joins the records by the line breaks that close
    each of them."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("n"), F.sha2(html, 256).alias("digest"))
    large = pages.where(F.col("n") >= REVISIT_BYTES)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    firsts = firsts.where("first_id < last_id").drop("last_id")
    revisits = large.join(firsts, "digest").where("page_id > first_id").select("page_id", "first_id").distinct()
    pages = pages.join(broadcast_if_small(revisits, BROADCAST_PAGES), "page_id", "left")

    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit("\r\n\r\n"))
    stored = F.when(revisit, "").otherwise(F.col("html"))
    header = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.translate(record_id, "<>", "")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            "first_id", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.octet_length(stored), F.lit("\r\n\r\n"),
    ]
    pages.select(F.concat(*header, http, stored).alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _header(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in lines.split(b"\r\n"))
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs if v}


def _record(data: bytes, at: int) -> tuple[int, dict]:
    """The end of the record at ``at`` and what it holds. Raises ValueError with the check that failed."""
    if not (version := _VERSION.match(data, at)):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", version.end()) + 4
    if body < 4:
        raise ValueError("header without end")
    header = _header(data[version.end() : body - 4])
    if not header.get("content-length", "").isascii() or not header.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = body + int(header["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record cut off" if end + 4 > len(data) else "wrong content length")
    payload, size = data[body:end], None
    if header.get("content-type", "").startswith("application/http"):
        top, gap, payload = payload.partition(b"\r\n\r\n")
        length = _header(top).get("content-length", "")
        size = int(length) if length.isascii() and length.isdigit() else None
    digest = header.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = header.get("warc-type") == "revisit"
    if not revisit:
        found = hashlib.sha256(payload).hexdigest()
        if "warc-payload-digest" in header and header["warc-payload-digest"].startswith("sha256:") and digest != found:
            raise ValueError("wrong payload digest")
        digest, size = found, len(payload)
    return end + 4, {
        "record_type": header.get("warc-type"), "record_id": header.get("warc-record-id"),
        "target_uri": header.get("warc-target-uri"), "refers_to": header.get("warc-refers-to"),
        "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
    }


def salvage(data: bytes) -> Iterator[dict]:
    """All readable records of an archive, plain or with a gzip member each, and the gaps between them."""
    at, lost, why = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                member = zlib.decompressobj(31)
                try:
                    plain = member.decompress(memoryview(data)[at:])
                except zlib.error as error:
                    raise ValueError("damaged gzip member") from error
                if not member.eof:
                    raise ValueError("gzip member cut off")
                stop, found = len(data) - len(member.unused_data), []
                inner = 0
                while inner < len(plain):
                    inner, record = _record(plain, inner)
                    found.append(record)
            else:
                stop, record = _record(data, at)
                found = [record]
        except ValueError as error:
            if lost is None:
                lost, why = at, str(error)
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "problem": why}
            lost = None
        for record in found:
            yield {"offset": at, "length": stop - at, **record}
        at = stop
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "problem": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, and their gaps as rows with a ``problem``.

    ``offset`` and ``length`` are bytes of the file. A revisit has no payload; its
    payload_bytes and payload_digest are those of the payload it stands for. Without
    ``payloads`` these stay on the executors. An empty file has no rows. A file holds
    at most 2 GB, which is Spark's limit for one binary value."""
    schema = pa.schema(
        [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *((c, pa.string()) for c in
         ("problem", "record_type", "record_id", "target_uri", "refers_to")), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_buffer().to_pybytes()):
                    size += len(row.get("payload") or b"") if payloads else 0
                    rows.append({"file": file, **row, **({} if payloads else {"payload": None})})
                    if len(rows) == 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RECORD)
