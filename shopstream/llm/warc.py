"""Web archives (WARC 1.1): write pages, make archives seekable, and read them.

Some crawlers compress a whole archive as one gzip stream, so that reading
one record means inflating everything before it. ``normalise`` inflates
such a stream once, writes every record again as a gzip member of its own, and keeps the
members' places in an index beside the archive (``.idx``: place and length of each, 8 bytes each).
Records are copied in pieces, so neither long records nor long archives need memory.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import file_system, new_file, stored

PIECE = 1 << 20
_ID = b"<urn:page:%s>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record that holds an HTTP response; a revisit leaves the payload to the record it refers to."""
    named = lambda x: _ID % (b"" if x is None else str(x).encode())
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"), b"WARC-Record-ID: " + named(page_id), b"WARC-Date: " + date.encode()]
    if url:
        head.append(b"WARC-Target-URI: " + re.sub(rb"[\x00-\x20\x7f]", lambda c: b"%%%02X" % c[0][0], url.encode()))
    head.append(b"WARC-Payload-Digest: sha256:" + digest.encode())
    if refers_to is not None:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", b"WARC-Refers-To: " + named(refers_to)]
        payload = b""
    head.append(b"Content-Type: application/http;msgtype=response\r\nContent-Length: %d\r\n\r\n" % (len(http) + len(payload)))
    return b"".join((b"\r\n".join(head), http, payload, b"\r\n\r\n"))


def read_head(stream) -> tuple[bytes, dict[bytes, bytes]] | None:
    """The lines up to the next blank one, as they are and by lower-case name; None at the end of the archive."""
    lines = [stream.readline()]
    while lines[-1] in (b"\r\n", b"\n"):  # blank lines between records
        lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    if len(lines) == 1:
        return None
    fields = (x.split(b":", 1) for x in lines[1:] if b":" in x)
    return b"".join(lines), {k.strip().lower(): v.strip() for k, v in fields}


def normalise(source: str, target: str) -> int:
    """Rewrite a gzip archive with one member per record and an index; returns the number of records.

    Accepts one stream for the whole file as well as many members. A cut-off archive raises EOFError.
    """
    system, path = file_system(source)
    places, place = [], 0
    with system.open_input_stream(path, compression=None, buffer_size=PIECE) as packed, gzip.GzipFile(fileobj=packed) as stream, new_file(target) as out:
        while (head := read_head(stream)) is not None:
            member = zlib.compressobj(4, zlib.DEFLATED, 31)
            pieces, left = [member.compress(head[0])], int(head[1][b"content-length"])
            size = 0
            while left or pieces:
                for piece in pieces:
                    out.write(piece)
                    size += len(piece)
                pieces = []
                if left:
                    data = stream.read(min(left, PIECE))
                    if not data:
                        raise EOFError(f"{source} ends within a record")
                    left -= len(data)
                    pieces.append(member.compress(data))
            end = member.compress(b"\r\n\r\n") + member.flush()
            out.write(end)
            size += len(end)
            places.append((place, size))
            place += size
    with new_file(f"{target}.idx") as index:
        index.write(np.array(places, "<u8").tobytes())
    return len(places)


def read_records(archive: str) -> Iterator[tuple]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record, through the index.

    The payload of a response is checked against its length and digest.
    """
    number = lambda x: int(x) if (x := x.removeprefix(b"<urn:page:").removesuffix(b">")) else None
    system, path = file_system(archive)
    with system.open_input_stream(f"{path}.idx", compression=None) as index:
        places = np.frombuffer(index.read(), "<u8").reshape(-1, 2).tolist()
    with system.open_input_file(path) as file:
        for place, size in places:
            file.seek(place)
            with gzip.GzipFile(fileobj=pa.BufferReader(file.read(size))) as record:
                _, fields = read_head(record)
                _, http = read_head(record)
                kind, digest, length = fields[b"warc-type"].decode(), fields[b"warc-payload-digest"].decode().removeprefix("sha256:"), int(http[b"content-length"])
                if kind == "response" and hashlib.sha256(record.read(length)).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {archive} at {place}")
                refers_to = number(fields[b"warc-refers-to"]) if kind == "revisit" else None
                yield number(fields[b"warc-record-id"]), length, digest, kind, refers_to


def write_crawl(pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages as archives of one gzip stream each, the way a crawler streams them.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. A null ``html`` is an empty payload. Of pages with equal payloads of
    at least ``least_bytes``, the one with the smallest ``page_id`` is a response and the others revisit it (rows that repeat this
    ``page_id`` are responses too, and so are rows without one if no equal page has an id). Returns one row per archive: ``archive, records``.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("shared", F.when(F.octet_length("payload") >= least_bytes, F.col("digest")))
    first = rows.where("shared is not null").groupBy("shared").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("shared", "first")
    # As a table of its own it leaves Spark free to broadcast it while small, and to split a payload with very many copies over several tasks.
    first = stored(first, "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first, "shared", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, count = f"{folder}/crawl-{TaskContext.get().partitionId():05d}.warc.gz", 0
        batches = (x for x in batches if x.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        with new_file(uri) as file:
            packer = zlib.compressobj(1, zlib.DEFLATED, 31)
            while batch is not None:
                for row in zip(*batch.columns):
                    file.write(packer.compress(record_bytes(*(x.as_py() for x in row), date)))
                count += batch.num_rows
                batch = next(batches, None)
            file.write(packer.flush())
        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([count])], ["archive", "records"])

    return stored(rows.mapInArrow(written, "archive string, records bigint"), "crawl-archives")


def _by_archive(archives: DataFrame) -> DataFrame:
    """One task per archive."""
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each ``archive`` of a table into ``folder`` under its own file name; returns ``archive, records``."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/{source.rpartition('/')[2]}"
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([normalise(source, target)])], ["archive", "records"])

    return stored(_by_archive(archives.select("archive")).mapInArrow(rewritten, "archive string, records bigint"), "normalised-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the normalised archives; see ``read_records`` for the columns."""
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = list(read_records(archive))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return _by_archive(archives.select("archive")).mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
