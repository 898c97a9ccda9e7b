"""Writes web pages to WARC archives and reads them back through an index.

Each record is a gzip member of its own.  Writing returns an index: archive, offset, length,
URL and digest of every record.  Reading starts from index rows, sorts them by place, joins
neighbouring ranges into one read and cuts the records out of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.tables import Scratch
from tripwise.session import fresh_work_dir
from tripwise.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
# Ranges closer than GAP_BYTES are read together, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
OUTPUT_ROWS = 256
# Archives are dealt to read tasks in blocks, with about TASK_BYTES for each task.
BLOCK_BYTES = 8 << 20
TASK_BYTES = 128 << 20

INDEX = ("archive string, offset long, length long, url string, digest string, record_type string, "
         "page_id long, refers_to long")
RECORDS = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an earlier one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {captured}", f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _write(folder: str, captured: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out = None
        try:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        # A repeated task writes archives of new names; the index knows one set.
                        archive, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(archive, compression=None)
                    payload = (html or "").encode()
                    record = gzip.compress(format_record(page_id, url, payload, refers_to, captured), 1, mtime=0)
                    out.write(record)
                    index.append((archive, offset, len(record), url, payload_digest(payload),
                                  "response" if refers_to is None else "revisit", page_id, refers_to))
                    offset += len(record)
                if index:
                    yield _batch(index, _INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()
    return run


_INDEX_SCHEMA = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
    ("digest", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64())])
_RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("digest", pa.string()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the index, one row per page.

    Pages with equal payloads are stored once: the one with the smallest ``page_id`` is the
    response and the others revisit it.  NULL html is an empty payload.  Rows that repeat the
    smallest id are responses too; a NULL ``page_id`` is never referred to.  ``captured`` is the
    date that records state.
    """
    own = pages.select("page_id", "url", "html").withColumn("sha", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    firsts = (own.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    marked = own.join(firsts, "sha", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    index = marked.mapInArrow(_write(folder, captured), INDEX)
    return Scratch(pages.sparkSession, "warc-index").store(index, "index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, name, source = [], None, None
        for archive, start, wanted in _joined_ranges(batches):
            if archive != name:
                name, source = archive, store.open_input_file(archive)
            data = source.read_at(wanted[-1][0] + wanted[-1][1] - start, start)
            for offset, length, page_id, refers_to in wanted:
                fields, payload = parse_record(gzip.decompress(data[offset - start:offset - start + length]))
                rows.append((page_id, fields["warc-target-uri"], fields["warc-type"], refers_to,
                             fields["warc-payload-digest"].removeprefix("sha1:"), payload))
                if len(rows) >= OUTPUT_ROWS:
                    yield _batch(rows, _RECORD_SCHEMA)
                    rows = []
        if rows:
            yield _batch(rows, _RECORD_SCHEMA)
    return run


def _joined_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[tuple]]]:
    """(archive, start, records) for each read; the records come sorted by place."""
    name, start, end, wanted = None, 0, 0, []
    for batch in batches:
        for archive, offset, length, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            if wanted and (archive != name or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
                yield name, start, wanted
                wanted = []
            if not wanted:
                name, start = archive, offset
            wanted.append((offset, length, *rest))
            end = offset + length
    if wanted:
        yield name, start, wanted


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to; ``folder`` is where they were written.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest`` (as the record states
    it) and ``payload``, which is empty for a revisit.  The number of tasks follows the bytes to read,
    since the index itself is too small to tell.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    places = (index.select("archive", "offset", "length", "page_id", "refers_to")
              .repartition(tasks, "archive", F.floor(F.col("offset") / BLOCK_BYTES)).sortWithinPartitions("archive", "offset"))
    return places.mapInArrow(_read(folder), RECORDS)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table written to archives, then described from what is read back."""
    folder = fresh_work_dir(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    records = Scratch(spark, "warc-records").store(
        read_records(index, folder).select(
            "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes"),
            F.sha1("payload").alias("sha")), "records")
    stored = records.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("stored_bytes"))
    return records.join(stored, "digest", "left").select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")
