"""Web archives (WARC 1.1) in which a payload is stored once and later copies are revisit records.

Writing: headers (page, payload digest, length) are shuffled by digest, which
finds the smallest page of each payload. That page keeps its payload in a
`response` record; the others become `revisit` records that name it. Only the
headers move; the payloads are written by the tasks that read them, unless
there are too many revisits to broadcast.

Reading: records are parsed by their Content-Length, so payloads may hold any
text, record headers included. Revisits are then joined to their responses.

Files are gzip text written by Spark's own writer, so any file system that Spark
knows will do, and a lost executor's files are simply written again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import ensure_checkpoint_dir, ship_package

BASE32_OF_CONV = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
RECORD_END = "\r\n\r\n"
RECORDS = """
    page_id long, url string, record_type string, record_id string, refers_to_id string,
    payload_digest string, payload_bytes long, payload binary
"""


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column as upper-case base32 (32 characters)."""
    digest = F.sha1(payload)
    # 5 hex digits are 20 bits, which are 4 base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *BASE32_OF_CONV)


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest).cast("binary"))
    ends = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ends]), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write `pages` (page_id long, url string, html string) as WARC files into the new folder `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, those
    with the smallest page_id are responses and the others revisits. A null html
    is an empty payload; a null url leaves out the target header. Rows that
    repeat the smallest page_id are responses too. A null page_id counts as
    larger than any other. An empty table writes no record.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumns(
        {"digest": payload_digest(F.col("payload")), "n": F.octet_length("payload")}
    )
    headers = pages.filter(F.col("n") >= min_revisit_bytes).select("page_id", "digest").distinct().checkpoint()
    shared = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
    originals = shared.filter("pages > 1 AND original IS NOT NULL").select("digest", "original").checkpoint()
    revisits = headers.join(originals, "digest").filter(~F.col("page_id").eqNullSafe(F.col("original")))
    revisits = revisits.select(F.col("page_id").alias("r_page"), F.col("digest").alias("r_digest"), "original")
    resolved = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("r_page")) & (F.col("digest") == F.col("r_digest")), "left")

    is_revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(HTTP_HEAD), F.col("n").cast("string"), F.lit(RECORD_END))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.decode("payload", "UTF-8")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null, and so left out, where the value is null
    # White space and control characters can't stand in a header line.
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(is_revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        F.lit(f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("original"), F.col("digest")))),
        F.when(is_revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.concat(F.lit("\r\n"), block),
    )
    writer = resolved.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=RECORD_END)


def parse_records(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """The records of one gzip file, in the order of RECORDS."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content))
    while first := file.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {first[:40]!r}")
        head = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        _, _, payload = file.read(int(head["content-length"])).partition(b"\r\n\r\n")
        file.read(len(RECORD_END))
        kind, page = head["warc-type"], head.get("page-id")
        stored = kind == "response"
        yield (
            page and int(page),
            head.get("warc-target-uri"),
            kind,
            head["warc-record-id"],
            head.get("warc-refers-to"),
            base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else head["warc-payload-digest"][5:],
            len(payload) if stored else None,
            payload if stored and with_payload else None,
        )


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records below `path`, revisits with the payload (and its length) of the response they refer to.

    Columns: see RECORDS, and refers_to, the response's page_id for revisits. The
    digest of a response is worked out anew from the payload as read.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in parse_records(content.as_py(), with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > 8_000_000:
                        yield as_batch(rows)
                        rows, held = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], [f"c{i}" for i in range(8)]
        )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(parse, RECORDS)
    stored = records.filter("record_type = 'response'")
    wanted = records.filter("record_type = 'revisit'").drop("payload_bytes", "payload")
    # A page that is repeated in the input has several equal responses; one will do.
    sources = stored.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"), F.first("payload").alias("payload")
    )
    revisits = wanted.join(sources, "refers_to_id")
    return stored.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
