"""WARC archives in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames, each holding some
whole records, closed by the seek table of the public seekable format, so any
Zstandard tool reads it and a single record needs one frame only.  An index
table maps each page to its bundle, frame, and offset within the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import shared_path
from shelfcast.sources.tables import read_table

#: Uncompressed bytes after which a frame, and a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

_TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id bigint, bundle string, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
_RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HTTP + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def decode_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The headers and payload of the record at ``at``, and where it ends."""
    body = data.index(b"\r\n\r\n", at) + 4
    lines = data[at : body - 4].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at offset {at}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(headers["Content-Length"])
    return headers, data[body + len(_HTTP) : end], end + 4


class _Bundle:
    """Writes one bundle; ``places`` collects what the index needs."""

    def __init__(self, folder: str, compressor: zstandard.ZstdCompressor):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        self.file, self.compressor = store.open_output_stream(path, compression=None), compressor
        self.frames, self.start, self.size, self.records, self.held, self.places = [], 0, 0, [], 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, self.held, record))
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.records:
            frame = self.compressor.compress(b"".join(x[2] for x in self.records))
            self.file.write(frame)
            self.places += [(page_id, self.path, self.start, len(frame), at, len(x)) for page_id, at, x in self.records]
            self.frames.append((len(frame), self.held))
            self.start, self.size, self.records, self.held = self.start + len(frame), self.size + self.held, [], 0

    def close(self) -> pa.RecordBatch:
        self.close_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, _FOOTER_MAGIC)
        self.file.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)
        self.file.close()
        names = [x.split()[0] for x in _INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i == 1 else pa.int64()) for i, x in enumerate(zip(*self.places))], names=names)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) below the new ``folder``, which all
    executors reach, and return the index.

    The payload is the html in UTF-8, null counting as empty.  Of pages with
    equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is stored and the others refer to it.  Repeated rows become
    repeated records; a null page_id is never referred to unless alone.
    An executor lost midway leaves a bundle that no index row names.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "digest").select("page_id", "url", "payload", F.when(again, F.col("first")).alias("refers_to"))

    def write(batches):
        compressor, bundle = zstandard.ZstdCompressor(level=6, write_content_size=True), None
        for batch in batches:
            for page_id, url, body, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or _Bundle(f"{folder}/bundles", compressor)
                bundle.add(page_id, encode_record(page_id, url, body, refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/bundles", recursive=True)
    rows.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_frames(path: str) -> Iterator[bytes]:
    """The frames of a bundle, found by its seek table and read one by one."""
    store, path = fs.FileSystem.from_uri(path)
    with store.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table, at = file.read_at(8 * count, size - 9 - 8 * count), 0
        for packed, _ in struct.iter_unpack("<II", table):
            yield zstandard.ZstdDecompressor().decompress(file.read_at(packed, at))
            at += packed


def read_record(place) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, from its index row."""
    store, path = fs.FileSystem.from_uri(place["bundle"])
    with store.open_input_file(path) as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(place["frame_bytes"], place["frame_start"]))
    return decode_record(frame, place["offset"])[:2]


def read_archive(index: DataFrame) -> DataFrame:
    """One row per record of the bundles that ``index`` names.  Stored payloads
    must match their digests."""

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for frame in read_frames(path):
                    rows, at = [], 0
                    while at < len(frame):
                        headers, payload, at = decode_record(frame, at)
                        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"a payload in {path} does not match its digest")
                        rows.append((_page(headers["WARC-Record-ID"]), int(headers["X-Payload-Length"]), digest, kind, _page(headers.get("WARC-Refers-To"))))
                    columns = [pa.array(x, pa.string() if i in (2, 3) else pa.int64()) for i, x in enumerate(zip(*rows))]
                    yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _RECORD.split(", ")])

    return index.select("bundle").distinct().repartition("bundle").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to an archive and list its records as read back."""
    return read_archive(write_archive(read_table(spark, base_dir, "pages"), shared_path(spark, "warc", unique=True)))
