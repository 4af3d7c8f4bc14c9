"""Write pages to WARC archives and read such archives back, record by record.

An archive is a row of gzip members, one for each record. Repeated payloads
are stored once: a revisit record names the record that holds the payload.
Reading decompresses a member bit by bit, takes as many bytes as the record's
header announces, and checks them against the digests that the header gives.

Archives lie in a shared folder, which tasks open through pyarrow's file
systems (local and shared paths, HDFS and object stores).
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID = "urn:page:"
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISITED = 1000
#: An archive is closed once it is this long, so that reading spreads over tasks.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Read records come in batches of about this many bytes.
BATCH_BYTES = 1 << 24
READ_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
               "payload_bytes long, payload_digest string, payload binary")


class ArchiveError(ValueError):
    """An archive is cut short, framed wrongly or does not match its digests."""


class Record(NamedTuple):
    """A record's header fields, by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


def labelled_sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def sha1_hex(labelled: str) -> str | None:
    """The SHA-1 of a digest field in lower-case hexadecimal; None for other algorithms."""
    algorithm, _, value = labelled.partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record in WARC format, uncompressed; with ``refers_to`` it holds the payload's length and digest only.

    Characters that would break a header line are written as in addresses (``%0A``).
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    printable = "".join(map(chr, range(0x21, 0x7F)))
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(uri or record_id, safe=printable), "WARC-Payload-Digest": labelled_sha1(payload),
        "WARC-Block-Digest": labelled_sha1(block), "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class MemberReader:
    """Reads one gzip member of a stream, decompressing no further than needed.

    ``rest`` holds what was read of the stream but not used; the next member begins with it.
    """

    def __init__(self, stream: BinaryIO, rest: bytes) -> None:
        self.stream, self.rest = stream, rest
        self.inflate = zlib.decompressobj(wbits=31)
        self.held = bytearray()

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.rest or self.stream.read(READ_BYTES)
        if not data:
            raise ArchiveError("the archive ends within a record")
        self.held += self.inflate.decompress(data)
        self.rest = self.inflate.unused_data
        return True

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes; fewer only where the member ends."""
        while len(self.held) < size and self._more():
            pass
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken

    def take_until(self, mark: bytes) -> bytes:
        """All bytes before ``mark``, which is skipped."""
        searched = 0
        while (at := self.held.find(mark, searched)) < 0:
            searched = max(0, len(self.held) - len(mark) + 1)
            if not self._more():
                raise ArchiveError("a record's header has no end")
        taken = bytes(self.held[:at])
        del self.held[:at + len(mark)]
        return taken


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Every record of an archive in order, checked against its length and block digest."""
    rest = b""
    while rest := rest or stream.read(READ_BYTES):
        member = MemberReader(stream, rest)
        version, *lines = member.take_until(b"\r\n\r\n").decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ArchiveError(f"a record begins with {version[:20]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        block = member.take(size)
        # Asking for a byte more than the record's end has makes sure that the member ends there.
        if len(block) < size or member.take(5) != b"\r\n\r\n":
            raise ArchiveError(f"the length of record {fields.get('warc-record-id')} is not the announced one")
        check_digest(fields, "warc-block-digest", block)
        yield Record(fields, block)
        rest = member.rest


def check_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    """Fail if the header gives another SHA-1 than that of ``data``."""
    announced = sha1_hex(fields[name]) if name in fields else None
    if announced and announced != hashlib.sha1(data).hexdigest():
        raise ArchiveError(f"{name} of record {fields.get('warc-record-id')} does not match")


def payload_of(record: Record) -> tuple[bytes | None, int | None, str | None]:
    """A record's payload with its length and SHA-1; for a revisit, those of the payload it refers to."""
    payload, fields = record.block, record.fields
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = record.block.partition(b"\r\n\r\n")
        lengths = [line.partition(b":")[2] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = int(lengths[0]) if lengths else None
    if fields.get("warc-type") == REVISIT:
        return None, length, sha1_hex(fields.get("warc-payload-digest", ""))
    check_digest(fields, "warc-payload-digest", payload)
    return payload, len(payload), hashlib.sha1(payload).hexdigest()


def page_records(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html",
                 least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """Rows for :func:`write_archives`, with each repeated payload kept by the page with the largest key.

    Payloads are repeated if they have ``least_bytes`` and are equal. They are counted before anything is joined,
    and only repeated ones are, so copies of one payload need not meet in a task. Rows that repeat the largest key
    all keep the payload, as do rows without a key.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    own = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.col(payload).cast("binary").alias("payload")) \
        .withColumn("digest", digest)
    last = (own.where(F.col("digest").isNotNull()).groupBy("digest")
            .agg(F.max("key").alias("last"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return own.join(last, "digest", "left").select(
        record_id("key").alias("record_id"), "uri", "payload",
        F.when(F.col("last") != F.col("key"), record_id("last")).alias("refers_to"))


def record_id(key: str) -> Column:
    return F.concat(F.lit(PAGE_ID), F.coalesce(F.col(key).cast("string"), F.lit("")))


def key_of(record_id: str) -> Column:
    """The page's key as text, from a record id made here."""
    return F.nullif(F.substring(record_id, len(PAGE_ID) + 1, 1 << 20), F.lit(""))


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id``, ``uri``, ``payload`` (binary) and ``refers_to`` of every row to archives in ``folder``.

    Every task writes archives of its own under new names. Returns their paths and numbers of records. The
    archives are written when this is evaluated, so keep its result: only archives listed there are whole, others
    are left by tasks that were lost. A null payload counts as empty, a null address is replaced by the record's id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        stream, path, count = None, "", 0

        def closed() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["archive", "records"])

        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    files.create_dir(base)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, count = f"{folder}/{name}", 0
                    stream = files.open_output_stream(f"{base}/{name}", compression=None)
                stream.write(gzip.compress(record_bytes(record_id, uri, payload or b"", refers_to, date), mtime=0))
                count += 1
                if stream.tell() >= archive_bytes:
                    yield closed()
                    stream = None
        if stream is not None:
            yield closed()

    return records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that the column ``archive`` names, each archive read by one task from start to end.

    ``payload`` is null for revisits; their length and SHA-1 are those of the payload they refer to. An archive that
    is cut short, or does not match its lengths or digests, fails the job.
    """

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(name, compression=None) as stream:
                for record in read_records(stream):
                    payload, length, digest = payload_of(record)
                    ids = [record.fields.get(f, "").strip("<>") or None for f in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
                    rows.append((path, *ids, length, digest, payload))
                    size += len(record.block)
                    if size >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
            if rows:
                yield as_batch(rows)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, READ_SCHEMA)
