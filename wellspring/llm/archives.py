"""Web archives: WARC records as Zstandard frames with a shared dictionary.

An archive file starts with a skippable frame that holds the dictionary, and
has one frame for each record. Spark's text writer stores the frames, so
archives go to any file system that Spark writes to and a retried task leaves no
half-written file. What it puts between frames is an empty skippable frame, which
readers of the format pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.batches import bounded
from wellspring.session import checkpoint_dir, ship_package

# First bytes of frames: skippable ones have the low four bits free.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAME = 0x184D2A50
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_FRAME, 0)

# Pages and characters of each from which the dictionary is trained, and its size in bytes.
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 32_768

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_PAGE = uuid.UUID(int=1 << 127)
RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


class ArchiveError(ValueError):
    """An archive whose records break the format."""


def record_id(page_id: int | None) -> str:
    return f"<{(NO_PAGE if page_id is None else uuid.UUID(int=page_id % (1 << 64))).urn}>"


def page_of(record: str | None) -> int | None:
    """The page of a record id, null for a record without one."""
    if record is None or uuid.UUID(record.strip("<>")) == NO_PAGE:
        return None
    number = uuid.UUID(record.strip("<>")).int
    return number - (1 << 64) if number >> 63 else number


def sha1_base32(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``response`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = response is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": record_id(response)}
    fields |= {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([head.encode(), b"\r\n", block, b"\r\n\r\n"])


def fields_of(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes) -> dict[str, object]:
    """The fields of one record; an error unless its headers and lengths hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = fields_of(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if not version.startswith("WARC/1.") or missing:
        raise ArchiveError(f"no WARC record, or one without {sorted(missing)}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"a record's block isn't {length} bytes long")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(fields_of(http.decode("latin-1").split("\r\n")[1:]).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload), sha1_base32(payload)) != (size, digest or sha1_base32(payload)):
        raise ArchiveError("a payload doesn't fit its length or digest")
    return {"page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": page_of(fields.get("warc-refers-to")),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, by the dictionary in its leading frame."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ArchiveError("an archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & ~0xF == SKIPPABLE_FRAME:
            if magic == DICTIONARY_FRAME and at == 0:
                dictionary = bytes(view[8:8 + size])
                if dictionary.startswith(ZSTD_FRAME):
                    dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ArchiveError("an archive ends within a frame")
            parts.append(frame.decompress(view[at:at + 16384]))
            at = min(len(view), at + 16384) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the beginnings of a bounded number of pages; empty if they are too few to learn from."""
    sample = [r[0].encode() for r in pages.select(F.substring("html", 1, SAMPLE_CHARS)).na.drop().limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archive files in a new folder.

    The payload is the html in UTF-8, empty for a null. Of equal payloads of
    at least ``revisit_from`` bytes, the page with the largest id keeps it and
    the others refer to that page. Repeated rows are all written; rows
    without an id are always responses. A partition makes a file.
    """
    ship_package(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= revisit_from, F.sha1(F.encode("html", "UTF-8"))))
    shared = (rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
              .filter("digest IS NOT NULL AND copies > 1").drop("copies"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("response"), F.col("response")).alias("response"))

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda out: pa.record_batch({"frame": pa.array(out, pa.binary())})
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, first = zstandard.ZstdCompressor(dict_data=known), True
        for batch in bounded(batches, "html"):
            if first and dictionary:
                yield batch_of([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary])
            first = False
            yield batch_of([writer.compress(record(r["page_id"], r["url"], r["html"].encode(), r["response"], date))
                            for r in batch.to_pylist()])

    (rows.mapInArrow(written, "frame binary").select(F.col("frame").cast("string"))
     .write.text(path, lineSep=EMPTY_FRAME.decode("ascii")))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder; their payloads only on request.

    A file that breaks the format stops the job with the file's name. A
    revisit has the length and digest of the payload it refers to, and no payload.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    schema = RECORD_FIELDS if payload else RECORD_FIELDS.removesuffix(", payload binary")
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if payload else {})

    def some(rows: list[dict[str, object]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                try:
                    for frame in frames(content.as_buffer()):
                        rows.append({k: v for k, v in parse(frame).items() if k in types})
                        held += len(frame)
                        if held > 4 << 20:
                            yield some(rows)
                            rows, held = [], 0
                except (ArchiveError, zstandard.ZstdError) as error:
                    raise ArchiveError(f"{name}: {error}") from error
                yield some(rows)

    return files.mapInArrow(records, schema)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
