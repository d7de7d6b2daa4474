"""Web archives as Zstandard-compressed WARC files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary for all frames after it. Each
record is a frame of its own, so a damaged record does not spoil the rest of the file and a reader
needs the memory of one record. Payloads that occur more than once are stored once: the other
records are revisits that name the response they repeat.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import scratch, table, written

SKIPPABLE, VERSION = 0x184D2A5D, b"WARC/1.1"
#: Bytes of payloads from which an archive's dictionary is made, and the dictionary's own size.
SAMPLE, DICTIONARY = 1 << 21, 1 << 15
FIELDS = ["id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
READ = "id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, which WARC headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id_: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One WARC record; a revisit of `first`, without its payload, unless that is None."""
    kind = "response" if first is None else "revisit"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if first is None else b"")
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if id_ is None else id_}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return VERSION + b"\r\n" + "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[int | None, str, int, str, int | None, bytes]:
    """The fields of READ from one record; raises ValueError where headers or lengths are wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = dict(line.decode().lower().split(": ", 1) if line.lower().startswith(b"content-") else line.decode().split(": ", 1)
                  for line in lines if b": " in line)
    if version != VERSION or not found or len(fields) != len(lines):
        raise ValueError("damaged WARC header")
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"WARC record without {', '.join(sorted(missing))}")
    if int(fields["content-length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"WARC record of {len(rest) - 4} bytes says {fields['content-length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(next(line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name][len("<urn:page:"):-1] or -1) if name in fields else None
    if fields["WARC-Type"] == "response" and (size != len(payload) or digest != digest_of(payload)):
        raise ValueError("WARC payload does not match its length or digest")
    id_ = None if fields["WARC-Record-ID"] == "<urn:page:>" else number("WARC-Record-ID")
    return id_, fields["WARC-Type"], size, digest, number("WARC-Refers-To"), payload


def write_archive(file, records: Iterator[bytes], limit: int) -> bool:
    """Writes records until `limit` compressed bytes; returns whether some may be left."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size > min(SAMPLE, limit):
            break
    pieces = [r[i : i + 4096] for r in sample for i in range(0, min(len(r), 1 << 16), 4096)]
    try:
        shared = zstandard.train_dictionary(DICTIONARY, pieces, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short samples
        shared = zstandard.ZstdCompressionDict(b"".join(pieces)[:DICTIONARY].ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = shared.as_bytes()
    done = file.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
    pack = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True, write_checksum=True)
    for r in sample:
        done += file.write(pack.compress(r))
    while done <= limit:
        r = next(records, None)
        if r is None:
            return False
        done += file.write(pack.compress(r))
    return True


def read_archive(file, step: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one frame after the other."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != SKIPPABLE:
        raise ValueError("archive without a leading dictionary frame")
    content = file.read(size)
    if content[:4] == b"\x28\xb5\x2f\xfd":  # dictionaries may be compressed themselves
        content = zstandard.ZstdDecompressor().decompress(content)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    left = file.read(step)
    while left:
        frame, parts = unpack.decompressobj(), []
        while True:
            parts.append(frame.decompress(left))
            if frame.eof:
                break
            left = file.read(step)
            if not left:
                raise ValueError("archive ends inside a record")
        yield b"".join(parts)
        left = frame.unused_data or file.read(step)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   limit: int = 1 << 30) -> DataFrame:
    """Writes every row as a record below `folder`, and returns the archives' `path` and number of `records`.

    `folder` is a path or address that all executors share. Of records with equal payloads the one
    with the largest id is the response. Null payloads are empty ones. Rows that repeat both the id
    and the payload of a response are responses too.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.max("id").alias("first"))
    planned = rows.join(first, "digest").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        context, count, more, number = TaskContext.get(), 0, True, 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for row in zip(*batch.columns):
                    count += 1
                    yield record(*(value.as_py() for value in row))

        source = records()
        ahead = next(source, None)
        while ahead is not None:
            before = count - 1
            name = f"{root}/part-{context.partitionId():05}-{number:03}.warc.zst"
            attempt = f"{name}.{context.taskAttemptId()}"
            store.create_dir(root)
            with store.open_output_stream(attempt, compression=None) as file:
                more = write_archive(file, chain([ahead], source), limit)
            store.move(attempt, name)
            ahead = next(source, None) if more else None
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name.rpartition('/')[2]}"],
                                              "records": [count - before - (ahead is not None)]})

    return written(planned.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives in column `path`, checked against their headers, in the columns of READ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as file:
                    held, size = [], 0
                    for data in read_archive(file):
                        *fields, payload = parse(data)
                        held.append(dict(zip(FIELDS, [*fields, payload if payloads and fields[1] == "response" else None])))
                        size += len(payload) * payloads + 200
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    paths = archives.select("path").repartition(max(1, archives.count()), "path")
    return paths.mapInArrow(run, READ)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every page to archives, reads them back and returns what the records say."""
    archives = write_archives(table(spark, sf_dir, "pages"), scratch(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
