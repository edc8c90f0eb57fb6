"""WARC archives: a writer with revisit records, and a sequential reader.

Each record is one gzip member.  The reader decompresses a file piece by piece,
frames records by their Content-Length and checks payload digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import read_table, stage
from viewpulse.session import run_folder

CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, digest_ok boolean, payload binary"


def _urn(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & 0xFFFFFFFFFFFFFFFF)}>"


def _page_id(urn: str) -> int:
    value = uuid.UUID(urn.strip("<>").rpartition(":")[2]).int
    return value - (1 << 64) if value >> 63 else value


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_urn(refers_to)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _members(source: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, read in chunks."""
    waiting = source.read(CHUNK)
    while waiting:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting and not (waiting := source.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data
        yield b"".join(parts)
        waiting = waiting or source.read(CHUNK)


def _headers(block: bytes, end: int) -> dict[str, str]:
    lines = block[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source: BinaryIO) -> Iterator[tuple]:
    """Records of an archive in order, as (page_id, type, refers_to, payload bytes, digest, digest holds, payload).

    Length and digest are those of the full payload, also for a revisit, whose payload is None.
    Raises ValueError where a record is cut short or its length is wrong.
    """
    for record in _members(source):
        end = record.find(b"\r\n\r\n")
        head = _headers(record, end)
        block = record[end + 4 : end + 4 + int(head["content-length"])]
        if not record.startswith(b"WARC/") or record[end + 4 + int(head["content-length"]) :] != b"\r\n\r\n":
            raise ValueError(f"wrong framing of record {head.get('warc-record-id')}")
        split = block.find(b"\r\n\r\n")
        size, digest = int(_headers(block, split)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        payload = block[split + 4 :] if response else None
        refers_to = None if response else _page_id(head["warc-refers-to"])
        holds = not response or (len(payload) == size and _digest(payload) == digest)
        yield _page_id(head["warc-record-id"]), head["warc-type"], refers_to, size, digest, holds, payload


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every page (page_id, url, html) below ``folder``; returns ``path`` and ``records`` per archive.

    Of pages with equal html of at least ``min_bytes``, the one with the smallest
    page_id is a response and the others are revisits of it.  Null html is an
    empty payload.  Each task writes one archive under a name of its own and
    moves it into place when complete, so a repeated task replaces its archive.
    ``folder`` is a URI or path that every executor can reach.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    # Only digests that occur more than once are joined; a hot one is split by the adaptive join.
    repeated = (
        rows.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when((F.length("payload") >= min_bytes) & (F.col("first_id") != F.col("page_id")), F.col("first_id"))
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name, n = f"{root}/part-{task.partitionId():06d}.warc.gz", 0
        attempt = f"{name}.{task.taskAttemptId()}"
        out = None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column for column in batch.columns), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(attempt, compression=None)
                out.write(encode_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                n += 1
        if out is not None:
            out.close()
            store.move(attempt, name)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name.rpartition('/')[2]}"], "records": [n]})

    return stage(records.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives named in column ``path``, one task per archive where possible."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        names = [part.split()[0] for part in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, local = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(local, compression=None) as source:
                    for record in read_records(source):
                        rows.append(record)
                        held += len(record[-1] or b"") + 100
                        if held > 8 * CHUNK:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    n = max(1, archives.count())
    return archives.select("path").repartition(n, "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    archives = write_archives(read_table(spark, folder, "pages"), run_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")
