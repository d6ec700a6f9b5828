"""Write web pages to WARC archives and read them back.

Each record is a gzip member of its own, so archives can be read from any record
on. A page whose content equals that of another is stored as a revisit of the one
with the smallest id, without its content.

Spark's text writer stores the archives, so that they may lie anywhere Spark can
write and a lost executor leaves no half-written file. It ends each row with a
separator: a gzip member's own last byte serves as that. It is zero for records
under 16 MB, being the highest byte of their size; a larger record is followed by
a small metadata record in the same row.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.batches import map_batches
from segmentflow.sources.shared import stored

#: An archive is held in memory when it is read back, so a new one begins at this size.
ARCHIVE_BYTES = 64 << 20
DATE = "2024-01-01T00:00:00Z"
ID = "urn:page:"
CHUNK = 1 << 16


def digest_of(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page, url: str | None, payload: str | None, first, is_revisit: bool) -> bytes:
    """The record of one page, ending in a zero byte."""
    data = (payload or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n".encode()
    block = http if is_revisit else http + data
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page is None else page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "WARC-Payload-Digest": f"sha1:{digest_of(data)}",
    }
    if is_revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{ID}{first}>"
    record = member(headers, block)
    if record[-1]:
        record += member({"WARC-Type": "metadata", "WARC-Record-ID": f"<{ID}more>", "WARC-Date": DATE}, b"")
    return record


def pack_records(archive_bytes: int):
    """Function that turns the pages of a partition into records, numbering the archives they fill."""

    def packed(volume: int, records: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"volume": pa.array([volume] * len(records), pa.int32()), "record": records})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = filled = 0
        for batch in batches:
            waiting: list[bytes] = []
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                record = page_record(*page)
                if filled and filled + len(record) > archive_bytes:
                    if waiting:
                        yield packed(volume, waiting)
                    volume, filled, waiting = volume + 1, 0, []
                filled += len(record)
                waiting.append(record[:-1])
            if waiting:
                yield packed(volume, waiting)

    return run


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for every page into new archives in the folder ``path``.

    No archive is larger than ``archive_bytes``, unless a single record is.

    Of pages with equal contents of at least ``min_revisit_bytes`` the one with
    the smallest id is stored whole and the others as its revisits. A null
    content is an empty one. Rows that repeat the smallest id are all stored
    whole; a page without an id is only referred to by none. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    own = pages.select(
        F.col(id_column).alias("page"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
    )
    # written, so that the join below knows its size, and can split a content that many pages share
    firsts = stored(
        own.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("found"))
        .where("found > 1").drop("found"),
        "warc_firsts",
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    rows = own.join(firsts, "digest", "left").select("page", "url", "payload", "first", is_revisit.alias("is_revisit"))
    rows.mapInArrow(pack_records(archive_bytes), "volume int, record binary").select(
        "volume", F.col("record").cast("string").alias("value")
    ).write.partitionBy("volume").option("lineSep", "\0").text(path)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record, read in order.

    Only one record is unpacked at a time. Raises ValueError where a record is
    cut off, longer than it says, or doesn't have the digest it names.
    """
    data = stream.read(CHUNK)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(CHUNK)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        block = rest[:length]
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record doesn't have the length it names")
        named = headers.get("warc-block-digest")
        if named and named != f"sha1:{digest_of(block)}":
            raise ValueError(f"the content of {headers.get('warc-record-id')} has changed")
        yield headers, block
        data = data or stream.read(CHUNK)


def read_page(headers: dict[str, str], block: bytes) -> tuple | None:
    """(page, url, type, payload, its full size and digest, the page referred to); None for other records."""
    kind = headers["warc-type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), digest_of(payload)) != (size, digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} has changed")
    page, first = (headers.get(k, "")[len(ID) + 1 : -1] or None for k in ("warc-record-id", "warc-refers-to"))
    return page, headers["warc-target-uri"], kind, payload if kind == "response" else None, size, digest, first


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page: page and refers_to (as strings), url, record_type, payload (null for revisits),
    and payload_bytes and payload_digest of the full content."""

    def unpack(files):
        return filter(None, (read_page(*record) for file in files for record in records(io.BytesIO(file))))

    return map_batches(
        spark.read.format("binaryFile").load(path),
        {"content": F.col("content")},
        unpack,
        "page string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string",
    )
