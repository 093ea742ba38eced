"""Web archives (WARC 1.1) compressed with a shared Zstandard dictionary.

An archive is a folder of files that Spark writes and commits, so it works on any
file system and survives lost executors.  Every file starts with a skippable frame
that holds the dictionary; each record is a frame of its own.  An empty skippable
frame follows every frame: readers of the format pass over it, and Spark uses it to
read large files in splits.
"""

from __future__ import annotations

import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

# Skippable frames by their numbers: that of the dictionary, and the empty one between frames.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
# The dictionary is trained on about so many records of at most so many bytes.
SAMPLE_RECORDS = 256
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
# Equal payloads are stored once from this size on.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, when: str) -> bytes:
    """One record: a whole HTTP response, or for a revisit its head only.

    ``digest`` is the payload's SHA-1 in hexadecimal.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "urn:page:")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": when,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one record written by :func:`record`; a response's payload is held against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload if kind == "response" else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number("WARC-Refers-To"),
    }


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like ``samples``; the samples' own text if they are too few to train on."""
    if not samples:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def compress(data: bytes, dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """One frame without the separator in it."""
    for level in range(LEVEL, zstandard.MAX_COMPRESSION_LEVEL + 1):
        frame = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True).compress(data)
        if SEPARATOR not in frame:
            return frame
    raise ValueError("no level keeps the separator out of a record")


def write_archive(pages: DataFrame, path: str, when: datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) into the new folder ``path``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest ``page_id`` is stored in full and the others refer to it.  Null pages
    have an empty payload; other columns are ignored.  An empty table gives an
    archive without records.
    """
    stamp = (when or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    short = rows.where(F.octet_length("payload").between(1, SAMPLE_BYTES))
    draw = F.shiftrightunsigned(F.xxhash64("page_id", "digest"), 11) / float(1 << 53)
    sample = short.where(draw * pages.count() <= SAMPLE_RECORDS).collect()
    trained = build_dictionary([record(r.page_id, r.url, bytes(r.payload), r.digest, None, stamp) for r in sample])
    repeated = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where("least < original")
    )
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = zstandard.ZstdCompressionDict(trained)
        compressor = None
        for batch in batches:
            out = []
            if compressor is None:
                compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
                out.append(DICTIONARY_MAGIC + struct.pack("<I", len(trained)) + trained)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                data = record(*row, stamp)
                frame = compressor.compress(data)
                out.append(frame if SEPARATOR not in frame else compress(data, dictionary))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    written = with_code(records).mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", SEPARATOR.decode()).option("compression", "none").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive folder: ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(is_dictionary).first()
    trained = bytes(first.frame)[8:] if first else b""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
        for batch in batches:
            yield pa.RecordBatch.from_pylist([parse(reader.decompress(f.as_py())) for f in batch.column(0)], RECORD)

    return with_code(frames).where(~is_dictionary).mapInArrow(
        records,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)
