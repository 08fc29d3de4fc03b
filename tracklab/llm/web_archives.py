"""WARC archives of web payloads, written and read as tables of chunks.

A record of any size travels as rows of (record_id, chunk_no, data), at most
CHUNK_BYTES each, with the number of bytes and the SHA-1 digest of the payload so
far and in total.  Neither the writer nor the reader holds a whole record.  Files go through
Arrow's file systems, so the folder may be on HDFS or an object store.
"""

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.session import materialize, run_dir
from tracklab.sources.tables import read_table

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
NAME = "urn:record:"
CHUNKS = ("record_id long, chunk_no int, data binary, bytes_so_far long, digest_so_far string, last boolean, "
          "record_type string, refers_to long, url string, total_bytes long, total_digest string")
FIELDS = [c.split()[0] for c in CHUNKS.split(", ")]
ARROW = pa.schema(list(zip(FIELDS, [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(),
                                    pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()])))


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def batched(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Chunk rows in batches of about BATCH_BYTES."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2]) + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), ARROW.types)), schema=ARROW)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), ARROW.types)), schema=ARROW)


def record_roles(payloads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record_id, n_bytes, digest, record_type, refers_to): which records hold a payload.

    Of records with equal payloads of `least_bytes` or more, the one with the
    largest record_id is the response, and the others revisit it.
    """
    sums = payloads.select("record_id", F.length("payload").cast("long").alias("n_bytes"), F.unhex(F.sha1("payload")).alias("digest"))
    responses = sums.where(F.col("n_bytes") >= least_bytes).groupBy("digest", "n_bytes").agg(F.max("record_id").alias("response"))
    other = F.col("response") != F.col("record_id")
    return sums.join(responses, ["digest", "n_bytes"], "left").select(
        "record_id", "n_bytes", "digest", F.when(other, "revisit").otherwise("response").alias("record_type"),
        F.when(other, F.col("response")).alias("refers_to"))


def payload_chunks(records: DataFrame) -> DataFrame:
    """Chunk rows of records (record_id, payload, n_bytes, digest, record_type, refers_to, url).

    A revisit has one row without data, with the size and digest of what it refers to.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, payload, size, digest, kind, other, url = (batch[c][i] for c in range(7))
                about = kind.as_py(), other.as_py(), url.as_py(), size.as_py(), base32(digest.as_py())
                if about[0] == "revisit":
                    yield key.as_py(), 0, b"", *about[3:], True, *about
                    continue
                data, sha, n = payload.as_buffer(), hashlib.sha1(), 0
                while True:
                    part = data.slice(n * CHUNK_BYTES, min(CHUNK_BYTES, data.size - n * CHUNK_BYTES)).to_pybytes()
                    sha.update(part)
                    so_far = n * CHUNK_BYTES + len(part)
                    yield key.as_py(), n, part, so_far, base32(sha.digest()), so_far == data.size, *about
                    n += 1
                    if so_far == data.size:
                        break

    return records.select("record_id", "payload", "n_bytes", "digest", "record_type", "refers_to", "url") \
        .mapInArrow(lambda batches: batched(rows(batches)), CHUNKS)


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write records to gzipped WARC files in `folder`; returns (path, n_records) of each.

    A record's chunks must follow each other in order, as `payload_chunks` and
    `read_archives` give them; `in_order` brings those of another table together.
    Each task writes its own new files, so a repeated task does no harm: only
    files named in the result count.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return chunks.mapInArrow(archive_writer(folder, date), "path string, n_records long")


# Most tasks that read archives back.
READERS = 20_000


def in_order(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def archive_writer(folder: str, date: str):
    """A function for tasks that writes chunk rows, in order, to new files in `folder`."""
    def headers(row: dict) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['total_bytes']}\r\n\r\n"
        revisit = row["record_type"] == "revisit"
        lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{NAME}{row['record_id']}>", f"WARC-Date: {date}",
                 f"WARC-Target-URI: {quote(row['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
                 f"WARC-Payload-Digest: sha1:{row['total_digest']}",
                 *([f"WARC-Refers-To: <{NAME}{row['refers_to']}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
                 "Content-Type: application/http; msgtype=response",
                 f"Content-Length: {len(http) + (0 if revisit else row['total_bytes'])}"]
        return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        out, name, n = None, "", 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([n], pa.int64())})
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                if row["chunk_no"] == 0:
                    if out and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield done()
                        out = None
                    if not out:
                        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(posixpath.join(base, name), compression=None)
                    # One gzip member for each record, so that readers can seek.
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(headers(row)))
                    n += 1
                out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield done()

    return write


def read_archives(archives: DataFrame) -> DataFrame:
    """Chunk rows of all records in the files named by `path`; digests come from what was read.

    Raises ValueError where a payload doesn't match its record's digest.
    """
    def records(path: str) -> Iterator[tuple]:
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
            while line := file.readline():
                if not line.strip():
                    continue
                head = fields(file)
                start = file.tell()
                file.readline()
                http = fields(file)
                left = int(head["content-length"]) - (file.tell() - start)
                number = lambda field: int(head[field].strip("<>").removeprefix(NAME)) if field in head else None
                digest = head["warc-payload-digest"].removeprefix("sha1:")
                about = (head["warc-type"], number("warc-refers-to"), head["warc-target-uri"],
                         int(http["content-length"]), digest)
                key = number("warc-record-id")
                if about[0] == "revisit":
                    yield key, 0, b"", *about[3:], True, *about
                    continue
                sha, n, so_far = hashlib.sha1(), 0, 0
                while True:
                    part = file.read(min(CHUNK_BYTES, left))
                    if left and not part:
                        raise ValueError(f"{path} ends within record {key}")
                    left -= len(part)
                    so_far += len(part)
                    sha.update(part)
                    yield key, n, part, so_far, base32(sha.digest()), not left, *about
                    n += 1
                    if not left:
                        break
                if base32(sha.digest()) != digest:
                    raise ValueError(f"record {key} in {path} doesn't match its digest")

    def fields(file: gzip.GzipFile) -> dict[str, str]:
        found = {}
        while line := file.readline().strip():
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(row for batch in batches for path in batch["path"].to_pylist() for row in records(path))

    # A fixed number of tasks: left to itself, Spark joins them all, as paths are short.
    return archives.select("path").repartition(min(max(1, archives.count()), READERS)).mapInArrow(read, CHUNKS)


def archive_payloads(pages: DataFrame, folder: str, record_id: str = "page_id", payload: str = "html",
                     url: str = "url") -> DataFrame:
    """Write a WARC record for each row, and return the files' (path, n_records).

    `record_id` is long and unique; rows without it are left out.  A null
    payload counts as empty, a null address as about:blank.  Equal payloads are
    stored once.
    """
    rows = pages.where(F.col(record_id).isNotNull()).select(
        F.col(record_id).alias("record_id"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"), F.col(url).alias("url"))
    roles = materialize(record_roles(rows), "record-roles")
    chunks = payload_chunks(rows.join(roles, "record_id"))
    return materialize(write_archives(chunks, folder), "archives")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list what each record holds."""
    archives = archive_payloads(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc"))
    return read_archives(archives).where("last").select(
        F.col("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")
