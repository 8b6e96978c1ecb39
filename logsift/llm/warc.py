"""WARC archives written from and read into a chunked record table.

A record is never held whole while archives are read: its payload arrives as rows of (record_id,
chunk_no) with the SHA-1 of the payload so far. Each task writes one gzip archive, a member per record.
Payloads seen before become `revisit` records that point to the record holding the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import texts
from logsift.session import work_path

CHUNK = 1 << 20
CHUNKS = "record_id string, record_type string, refers_to string, chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, last boolean"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _record(page_id, url: str | None, payload: memoryview, digest: str, revisits, date: str) -> Iterator[bytes | memoryview]:
    """The parts of one record, payload chunk by chunk."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = revisits is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if again else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '', url or '') or _name(page_id)[1:-1]}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Refers-To: {_name(revisits)}", f"WARC-Profile: {_PROFILE}"] if again else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if again else len(payload))}",
    ]
    yield "\r\n".join(lines).encode() + b"\r\n\r\n" + http
    if not again:
        for start in range(0, len(payload), CHUNK):
            yield payload[start : start + CHUNK]
    yield b"\r\n\r\n"


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add `_digest` and `_refers_to`: of equal payloads of at least `least` bytes, the one with the largest
    page_id stays a response. Only ids and digests are grouped; page_id then carries the decision back."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("_digest"))
    light = pages.where(F.octet_length(F.col("html")) >= least).select("page_id", "_digest")
    keepers = light.groupBy("_digest").agg(F.max("page_id").alias("_refers_to"), F.count("*").alias("_n")).where("_n > 1")
    repeats = light.join(keepers, "_digest").where("NOT page_id <=> _refers_to")
    repeats = repeats.select(F.col("page_id").alias("_id"), F.col("_digest").alias("_same"), "_refers_to").distinct()
    matched = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_same"))
    return pages.join(repeats, matched, "left").drop("_id", "_same")


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) into archives under `folder`, a URI that
    executors reach, and return the written `path`s.

    A NULL html has an empty payload. A repeated row has a record of its own. A task that is tried again
    writes a new file; only files of finished tasks are in the returned list, which is itself stored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            for page_id, url, html, digest, revisits in zip(*(batch.column(i) for i in range(5)), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = zlib.compressobj(3, wbits=31)
                payload = memoryview(html.as_buffer() if html.is_valid else b"")
                for part in _record(page_id.as_py(), url.as_py(), payload, digest.as_py(), revisits.as_py(), date):
                    out.write(member.compress(part))
                out.write(member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    with_revisits(pages, least).mapInArrow(write, "path string").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/written")


def _headers(stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(stream, with_chunks: bool = True) -> Iterator[tuple]:
    """The rows of CHUNKS for each record in a stream of uncompressed WARC data."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        warc = _headers(stream)
        begin = stream.tell()
        http = _headers(stream) if "application/http" in warc.get("content-type", "") else {}
        left = int(warc["content-length"]) - (stream.tell() - begin)
        common = (warc["warc-record-id"], warc["warc-type"], warc.get("warc-refers-to"))
        if common[1] == "revisit":  # its payload is in another record, its size and digest are here
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield *common, 0, None, int(http.get("content-length", 0)), digest, True
            continue
        state, number, done = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(CHUNK, left - done))
            if not chunk and done < left:
                raise EOFError(f"{common[0]} ends after {done} of {left} bytes")
            state.update(chunk)
            done += len(chunk)
            yield *common, number, chunk if with_chunks else None, done, state.hexdigest(), done == left
            number += 1
            if done == left:
                break


def read_archives(files: DataFrame, store_uri: str, with_chunks: bool = True) -> DataFrame:
    """The chunked record table of all archives named in `files.path`, one task for each archive.

    `store_uri` is any URI of the store that holds them. Without `with_chunks` the payload bytes stay behind.
    """
    schema = texts.arrow_schema(CHUNKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(store_uri)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                rows, held = [], 0
                for row in read_records(stream, with_chunks):
                    rows.append(row)
                    held += len(row[4] or b"") + 200
                    if held > 4 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return files.repartition(max(1, files.count())).select("path").mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stored page and report what the archives hold."""
    folder = work_path(spark, "warc")
    files = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(files, folder, with_chunks=False).where("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", number(F.coalesce("refers_to", F.lit(""))).alias("refers_to"),
    )
