"""Web archives without repeated payloads.

Headers (digest, size, page) are shuffled by payload digest to find each repeated
payload's original; the pages then join the written list of originals and become
``response`` records, or ``revisit`` records that refer to one.  As the list is a
table of its own, Spark broadcasts it if its size allows and else can split the
copies of a very common payload over many tasks.  Spark's text writer makes the
files: its line separator is the end of a WARC record.  Reading follows each
record's length and joins revisits to their responses again.

A NULL page counts as an empty payload.  Of equal payloads the one with the
largest page id is the original; rows that repeat this id are responses too, and
so is everything if no row has an id.  Payloads below ``revisit_from`` bytes are
always stored in full.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.session import materialize, run_dir

REVISIT_FROM = 1000
#: Payload bytes in one file, unless a single payload is larger; a file is read by one task.
FILE_BYTES = 1 << 30
#: Pages are written in up to three groups by size, each with so many records to a file.
FILE_RECORDS = (4096, 64, 1)
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"


def _record_id(page: Column, digest: Column) -> Column:
    """A UUID that depends on the page and its payload only, so a repeated task writes the same."""
    return F.regexp_replace(F.md5(F.concat_ws(":", page.cast("string"), digest).cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})",
                            "<urn:uuid:$1-$2-$3-$4-$5>")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value; line breaks cannot leave the field."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), CRLF, ""), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` to a new ``folder`` as compressed WARC files of at most ``file_bytes``."""
    run = run_dir(pages.sparkSession, "archive-headers")
    payload = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = payload.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    headers = materialize(payload.drop("html"), f"{run}/headers")
    originals = headers.where(F.col("size") >= revisit_from).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    originals = materialize(originals, f"{run}/originals")
    resolved = payload.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original.page_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.lit(False))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Profile", F.lit(PROFILE)), _field("WARC-Refers-To-Target-URI", F.col("original.url")),
                                 _field("WARC-Refers-To", _record_id(F.col("original.page_id"), F.col("digest"))))).otherwise(""),
        _field("Content-Type", F.lit("application/http;msgtype=response")), _field("Page-ID", F.col("page_id")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")) + len(HTTP_HEAD)),
        F.lit(CRLF + HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    group = sum(((F.col("size") > file_bytes // records).cast("int") for records in FILE_RECORDS[:-1]), F.lit(0))
    used = {row[0] for row in headers.select(group).distinct().collect()} or {0}  # three at most
    for k in sorted(used):
        resolved.where(group == k).select(record.alias("value")).write.mode("error" if k == min(used) else "append").option(
            "lineSep", CRLF + CRLF).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS[k]).text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an uncompressed archive."""
    while line := stream.readline():
        if line.rstrip(b"\r\n") != b"WARC/1.1":
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip(CRLF).partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where its length says")
        yield fields, block.partition(b"\r\n\r\n")[2]


RECORD_DDL = "page_id bigint, url string, record_type string, record_id string, refers_to_record string, payload_digest string, payload_bytes bigint"


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all archives in ``folder``; with ``payloads`` also the bytes of each response.

    Digests and sizes of responses are taken from the bytes read, and a payload
    that does not match its header raises an error.
    """
    ddl = RECORD_DDL + (", payload binary" if payloads else "")
    names = [part.split()[0] for part in ddl.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, payload in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(memoryview(content.as_buffer()))))):
                    digest, full = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                    if full and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                    page = fields.get("Page-ID")
                    rows.append((None if page is None else int(page), fields.get("WARC-Target-URI"), fields["WARC-Type"], fields["WARC-Record-ID"],
                                 fields.get("WARC-Refers-To"), digest, len(payload) if full else None, *([payload if full else None] if payloads else [])))
                for start in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows[start:start + 500]), kinds, strict=True)], names=names)

    kinds = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[part.split()[1]] for part in ddl.split(", ")]
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content").mapInArrow(read, ddl)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to`` (page id) and ``payload_bytes`` of each revisit's response.

    Only responses that are revisited are written out and joined.  The records are
    read more than once: pass a written table.
    """
    revisited = records.where("refers_to_record is not null").select(F.col("refers_to_record").alias("record_id")).distinct()
    responses = records.where("record_type = 'response'").join(revisited, "record_id", "left_semi").groupBy("record_id").agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("original_bytes"))
    responses = materialize(responses, f"{run_dir(records.sparkSession, 'revisited')}/responses")
    joined = records.join(responses.withColumnRenamed("record_id", "refers_to_record"), "refers_to_record", "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
