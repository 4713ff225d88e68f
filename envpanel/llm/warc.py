"""Write web pages into WARC archives and read archives back, record by record.

Each record is a gzip member of its own, so a reader needs no more than one record in memory.
Archives are files in a shared folder, one per task that wrote, and a table lists those of the
tasks that ended well; what a lost or repeated task left behind isn't in the list.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus
from envpanel.session import checkpoint_root, ensure_package_on_workers

CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, valid boolean"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add digest and refers_to to page_id, url and html (null: empty).

    Of the pages with equal payloads of ``least_bytes`` or more, all but those with the smallest
    page_id refer to that one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = (
        pages.filter(F.octet_length("html") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    return pages.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")


def record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP head of its page and leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is None:
        block += html
    else:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Write the pages of :func:`mark_revisits` to ``*.warc.gz`` files in ``folder``; return the table of path and records."""
    ensure_package_on_workers(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, n = None, f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    fs, place = FileSystem.from_uri(folder)
                    fs.create_dir(place, recursive=True)
                    out = fs.open_output_stream(f"{place}/{path.rpartition('/')[2]}", compression=None)
                page_id, url, html, digest, refers_to = row
                member = zlib.compressobj(level, wbits=31)
                out.write(member.compress(record(page_id, url, html.encode(), digest, refers_to, date)) + member.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    written = pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, records long")
    return corpus.written(written, "archives")


def members(stream) -> Iterator[bytes]:
    """The contents of each gzip member of a stream, decompressed as it is read."""
    unzip, parts, inside = zlib.decompressobj(wbits=31), [], False
    while data := stream.read(CHUNK):
        while data:
            parts.append(unzip.decompress(data))
            data, inside = unzip.unused_data, not unzip.eof
            if unzip.eof:
                yield b"".join(parts)
                unzip, parts = zlib.decompressobj(wbits=31), []
    if inside:
        raise EOFError("the archive ends inside a record")


def parse(member: bytes) -> dict:
    """The fields of one record. ``valid`` tells whether its length and its payload's digest are as stated."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields["content-length"])
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    revisit, stated = fields["warc-type"] == "revisit", fields["warc-payload-digest"].rpartition(":")[2]
    size = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    digest = stated if revisit else hashlib.sha256(payload).hexdigest()
    return {
        "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size if revisit else len(payload),
        "valid": rest[length:] == b"\r\n\r\n" and digest == stated and (revisit or size == len(payload)),
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives of a table of path and records, one task per file; a row per record (see ``RECORDS``).

    An archive that ends inside a record, has fewer or more records than the table states, or
    holds anything but WARC records fails the job. A null in ``records`` states nothing.
    """
    ensure_package_on_workers(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for path, stated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, place = FileSystem.from_uri(path)
                with fs.open_input_stream(place, compression=None) as stream:
                    rows, n = [], 0
                    for n, member in enumerate(members(stream), 1):
                        rows.append(parse(member))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if stated not in (None, n):
                        raise EOFError(f"{path} has {n} records instead of {stated}")
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "records").repartitionByRange(max(1, archives.count()), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing repeated payloads once, and return what the archives hold of each page.

    Fails if a record doesn't read back as it was written.
    """
    pages = mark_revisits(corpus.table(spark, data_dir, "pages"))
    records = read_archives(write_archives(pages, f"{checkpoint_root(spark)}/envpanel/llm/warc-{uuid.uuid4().hex}"))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.when(F.col("valid"), F.col("record_type")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), "record_id"))).alias("record_type"),
        number("refers_to").alias("refers_to"), "target_uri",
    )
