"""Write pages as web archives (WARC 1.1) and assemble archived transactions.

A capture has three records: the request, the response (or a revisit record, if
another capture has the same payload) and metadata. The request and the metadata
name the response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURES_PER_FILE = 4096
SMALL_PAGE_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([
    ("id", pa.string()), ("concurrent_to", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])
RECORD_DDL = ("id string, concurrent_to string, type string, uri string, date string, payload_bytes long, payload_digest string, "
              "payload binary, fields map<string,string>")


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hexadecimal: every 5 hexadecimal digits are 4 base32 digits."""
    numbers = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda k: F.conv(
        F.substring(hexadecimal, F.floor(k / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("long") / F.pow(F.lit(32), 3 - k % 4) % 32)
    return F.array_join(F.transform(numbers, lambda n: F.substring(F.lit(BASE32), F.floor(n).cast("int") + 1, F.lit(1))), "")


def _record(kind: str | Column, record_id: Column, uri: Column, content_type: str, block: Column, *more: Column) -> Column:
    """A record without its closing empty lines; null header lines are left out."""
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")), F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *more,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(lines, F.lit("\r\n\r\n"), block)


def write_captures(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one capture per page into gzipped archives in ``folder`` (a new folder that the cluster shares).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is archived in full and the others as revisits of it. A null page is
    an empty payload, a null address leaves out that header, and white space in an
    address is dropped. Rows that repeat the largest id are all archived in full;
    null ids never stand for others.

    An archive holds up to ``CAPTURES_PER_FILE`` pages of up to ``SMALL_PAGE_BYTES``.
    Larger pages go to archives of their own, with a sixteenth as many captures for
    pages up to 16 times as large, and so on: no archive outgrows 256 MB, or one page.
    """
    read = pages.select(F.col(id_col).alias("page"), F.regexp_replace(url_col, r"\s", "").alias("uri"), F.coalesce(html_col, F.lit("")).alias("payload"))
    read = read.withColumn("digest", F.sha1("payload"))
    shared = (read.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n")).where("n > 1"))
    read = read.join(shared.select("digest", "original"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page").eqNullSafe(F.col("original")) & (F.octet_length("payload") >= least_bytes)
    named = read.withColumn("revisit", revisit).withColumn("number", F.monotonically_increasing_id())

    def name(role: str) -> Column:
        return F.regexp_replace(F.md5(F.concat_ws(" ", F.lit(role), "number", "digest")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")

    concurrent = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), name("response"), F.lit(">"))
    host = F.coalesce(F.regexp_extract("uri", "^[a-z]+://([^/]*)", 1), F.lit(""))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    records = F.array(
        _record("request", name("request"), F.col("uri"), "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")), concurrent),
        _record(F.when(F.col("revisit"), "revisit").otherwise("response"), name("response"), F.col("uri"), "application/http; msgtype=response",
                F.when(F.col("revisit"), head).otherwise(F.concat(head, "payload")), F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
                F.when(F.col("revisit"), F.lit(f"WARC-Profile: {PROFILE}"))),
        _record("metadata", name("metadata"), F.col("uri"), "application/warc-fields", F.concat(F.concat_ws(
            "\r\n", F.concat(F.lit("page-id: "), F.col("page").cast("string")),
            F.when(F.col("revisit"), F.concat(F.lit("refers-to-page: "), F.col("original").cast("string")))), F.lit("\r\n")), concurrent))
    size = F.coalesce(F.octet_length(html_col), F.lit(0))
    larger = [F.count_if(size > SMALL_PAGE_BYTES << 4 * k).alias(str(k)) for k in range(3)]
    bands = 1 + sum(n > 0 for n in pages.agg(*larger).first())
    for k in range(bands):
        least, most = SMALL_PAGE_BYTES << 4 * (k - 1) if k else -1, SMALL_PAGE_BYTES << 4 * k
        inside = (F.octet_length("payload") > least) & ((F.octet_length("payload") <= most) | (k == 3))
        (named.where(inside).select(F.explode(records).alias("value")).write.mode("append").option("lineSep", "\r\n\r\n")
         .option("compression", "gzip").option("maxRecordsPerFile", 3 * max(1, CAPTURES_PER_FILE >> 4 * k)).text(folder))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {key.strip().lower(): value.strip() for key, colon, value in pairs if colon}


def records(archive: io.BufferedIOBase, payloads: bool) -> Iterator[dict]:
    """The records of one archive, read one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        head = b""
        while (line := archive.readline()) not in (b"\r\n", b""):
            head += line
        header = _fields(head)
        block = archive.read(int(header.get("content-length", 0)))
        kind, fields, payload = header.get("warc-type"), {}, block
        if header.get("content-type", "").startswith("application/http"):
            start, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(start)
        elif header.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        absent = kind == "revisit"  # the payload is that of another record; the headers describe it
        yield {
            "id": header.get("warc-record-id"), "concurrent_to": header.get("warc-concurrent-to"), "type": kind,
            "uri": header.get("warc-target-uri"), "date": header.get("warc-date"), "fields": list(fields.items()),
            "payload_bytes": int(fields.get("content-length", 0)) if absent else len(payload),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") if absent else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload": payload if payloads and not absent else None}


def captures(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per capture in the archives of ``folder``: ``request``, ``response`` and ``metadata``.

    Request and metadata records are joined to the response or revisit that their
    concurrent-to identifier names. A capture without one of the records has null
    there, also if the response itself is missing. ``payload`` is filled only with
    ``payloads``; size and digest are always those of the full payload. Archives may
    be gzipped or plain; each is read by one task, record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = io.BytesIO(content.as_buffer())
                zipped = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows = []
                for row in records(gzip.open(raw) if zipped else raw, payloads):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    found = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_DDL)
    record = F.struct("id", "type", "uri", "date", "payload_bytes", "payload_digest", "payload", "fields")

    def of(*kinds: str) -> Column:
        return F.first(F.when(F.col("type").isin(*kinds), record), ignorenulls=True)

    return found.groupBy(F.coalesce("concurrent_to", "id").alias("capture")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata"))
