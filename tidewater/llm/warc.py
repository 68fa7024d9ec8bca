"""Web archives in which a repeated payload is stored once.

Headers are shuffled by payload digest to find, for every payload captured more than once, the record that
keeps it; the other captures become revisit records that name it. Archives are written with fresh headers
by Spark's text writer (a WARC record ends in two line breaks, which serve as the row separator) and read
back by their declared lengths.
"""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import text_or_empty
from tidewater.session import new_folder
from tidewater.sources.tables import read_table

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record_id(page_id: Column) -> Column:
    """A URN that depends on the page alone, so a task that runs again writes the same one."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("none"))))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def resolve_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """page_id, payload, payload_digest and refers_to: null for a record that keeps its payload.

    Among equal payloads of at least ``min_bytes``, the smallest page_id keeps it. A null html is an empty
    payload; rows that repeat the keeping page_id all keep theirs; a null page_id never keeps one that another
    page can keep.
    """
    payload = text_or_empty("html")
    captures = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("payload_digest"))
    headers = captures.where(F.octet_length("payload") >= min_bytes).select("page_id", "payload_digest")
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 AND refers_to IS NOT NULL").drop("n")
    revisits = headers.join(originals, "payload_digest").where("NOT page_id <=> refers_to").distinct()
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), F.col("payload_digest").alias("revisit_digest"), "refers_to")
    match = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("payload_digest") == F.col("revisit_digest"))
    return captures.join(revisits, match, "left").drop("revisit_id", "revisit_digest")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100, records_per_file: int = 5000) -> None:
    """Write one WARC 1.1 record per row of ``pages`` (page_id, url, html) as gzip files under ``path``.

    A block is the HTTP header and, unless the record is a revisit, the payload. White space and control
    characters of a URL are percent-encoded, since they would break a header line.
    """
    url = text_or_empty("url")
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    kept = F.col("refers_to").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(kept, F.col("payload")).otherwise(""))
    revisit = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        _record_id(F.col("refers_to")), F.lit("\r\nRefers-To-Page: "), F.col("refers_to"), F.lit("\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(kept, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.lit("\r\nPage-Id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"),
        F.when(kept, "").otherwise(revisit),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"), F.col("block"),
    )
    writer = resolve_revisits(pages, min_bytes).withColumn("block", block).select(record.alias("record")).write
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def parse_archive(data: bytes):
    """Yield (WARC fields, HTTP fields, payload) of each record, found by its declared length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        stop = end + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", end + 4) + 4
        yield fields, _fields(data[end + 4 : body - 4]), data[body:stop]
        at = stop + 4


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``. Digests of stored payloads are computed anew."""

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, http, payload in parse_archive(zlib.decompress(content, 31)):
                    kept = fields["WARC-Type"] == "response"
                    digest = hashlib.sha256(payload).hexdigest() if kept else fields["WARC-Payload-Digest"].split(":")[1]
                    size = len(payload) if kept else int(http["Content-Length"])
                    rows.append((int(fields["Page-Id"]) if fields["Page-Id"] else None, size, digest, fields["WARC-Type"], int(fields["Refers-To-Page"]) if not kept else None, payload if with_payload else None))
                frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path, with_payload=False).drop("payload")
