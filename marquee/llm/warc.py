"""Web archives: WARC files with an index, and ranged reads through the index.

``write_archives`` stores pages as gzip-per-record WARC files and returns one
index row per record: archive, byte offset, length, URL and payload digest.
``read_records`` takes any selection of index rows, sorts it by archive and
offset, joins neighbouring byte ranges into one read each, and returns the
payloads. Both sides stream, so a task holds one range (or one record) at a
time, whatever the size of an archive.

Payloads that occur more than once are stored once: the record with the
smallest page id is a ``response``, later ones are ``revisit`` records that
name it. Payloads under ``MIN_REVISIT_BYTES`` are always stored in full.

Edge cases: a null payload is an empty one; a null URL is written as
``urn:x-page:<id>``; rows that repeat a page id are each archived, and those
equal to the first copy are responses too, since a record cannot revisit
itself. Other columns of the input are ignored. An empty table gives an
empty index.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import cut

MIN_REVISIT_BYTES = 100
RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_SCHEMA = (
    "page_id long, archive string, offset long, length long, url string, payload_digest string"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary"


def plan_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages' payloads that an earlier page already holds."""
    digests = pages.select(
        "page_id",
        F.sha2(F.col("html").cast("binary"), 256).alias("digest"),
        F.octet_length("html").alias("bytes"),
    ).where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    first = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "refers_to")
    )
    return (
        digests.join(first, "digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def _record(page_id, url, payload: bytes, refers_to, date: str) -> tuple[bytes, str]:
    digest = hashlib.sha256(payload).hexdigest()
    target = quote(url, safe="/:?#[]@!$&'()*+,;=%-._~") if url else f"urn:x-page:{page_id}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}",
        f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL_PAYLOAD}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head += [f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; Hadoop's names for S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``page_id, url, html`` under the folder ``path``; the index, as a lazy DataFrame.

    Each task writes one archive under a name no other attempt uses, and the
    index rows name the archive of the attempt that succeeded, so a lost
    executor leaves at most an unreferenced file. Write the index to a table
    before using it twice. ``path`` may be a folder of any file system that
    pyarrow opens by URI.
    """
    revisits = plan_revisits(pages)
    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    rows = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(path)
        store.create_dir(folder, recursive=True)
        name = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        offset, out = 0, None
        try:
            for batch in batches:
                index = {k: [] for k in ("page_id", "archive", "offset", "length", "url", "payload_digest")}
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out = out or store.open_output_stream(name, compression=None)
                    record, digest = _record(page_id, url, html or b"", refers_to, date)
                    out.write(record)
                    for key, value in zip(index, (page_id, name, offset, len(record), url, digest), strict=True):
                        index[key].append(value)
                    offset += len(record)
                yield pa.RecordBatch.from_pydict(index, _arrow(INDEX_SCHEMA))
        finally:
            if out:
                out.close()

    return rows.mapInArrow(write, INDEX_SCHEMA)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def _parse(record: bytes) -> tuple[str, str, int | None, bytes | None]:
    """Record type, payload digest, page referred to and payload (null for a revisit)."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == REVISIT:
        return REVISIT, digest, int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2]), None
    return RESPONSE, digest, None, body


def read_records(index: DataFrame, path: str, max_gap: int = 64 << 10, max_range: int = 4 << 20) -> DataFrame:
    """The records that ``index`` rows name, from the archives under ``path``.

    Ranges at most ``max_gap`` bytes apart are read together, up to
    ``max_range`` bytes at once. A revisit has a null payload; see
    ``resolve_revisits``. The column set is ``RECORD_SCHEMA``.
    """
    ordered = index.select("archive", "offset", "length", "page_id", "url")
    ordered = ordered.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(path)
        source, opened = None, None

        def fetch(ranges):
            nonlocal source, opened
            archive, start = ranges[0][:2]
            if archive != opened:
                source and source.close()
                source, opened = store.open_input_file(archive), archive
            end = ranges[-1][1] + ranges[-1][2]
            data = source.read_at(end - start, start)
            found = {k: [] for k in ("page_id", "url", "record_type", "payload_digest", "refers_to", "payload")}
            for _, offset, length, page_id, url in ranges:
                kind, digest, refers_to, payload = _parse(data[offset - start : offset - start + length])
                for key, value in zip(found, (page_id, url, kind, digest, refers_to, payload), strict=True):
                    found[key].append(value)
            return pa.RecordBatch.from_pydict(found, _arrow(RECORD_SCHEMA))

        ranges = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ranges:
                    archive, last, length = ranges[-1][:3]
                    far = row[1] - last - length > max_gap or row[1] + row[2] - ranges[0][1] > max_range
                    if row[0] != archive or far:
                        yield fetch(ranges)
                        ranges = []
                ranges.append(row)
        if ranges:
            yield fetch(ranges)
        source and source.close()

    return ordered.mapInArrow(read, RECORD_SCHEMA)


def payload_report(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload; revisits take them from the record they name.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    one row per record. The payloads are read once.
    """
    measured = cut(
        records.select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
            "record_type",
            "refers_to",
        ),
        "payloads",
    )
    stored = measured.where(F.col("record_type") == RESPONSE)
    named = stored.groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes")
    )
    revisits = measured.where(F.col("record_type") == REVISIT).drop("payload_bytes")
    return stored.unionByName(revisits.join(named, ["refers_to", "payload_digest"], "left").select(stored.columns))
