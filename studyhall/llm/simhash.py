"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the document's word shingles.  Fingerprints that differ in at most two bits are
found without comparing all pairs.  Each fingerprint is cut into segments and stands in
one table per segment, under the values of the other segments.  If two fingerprints
differ in one segment only, they stand under the same key of that segment's table.  If
they differ in one bit each of two segments, the table of the first has the one under a
value in the small Hamming ball around the other's second segment.  Every match's
complete distance is verified.  A key holds three of four segments, so fingerprints
that merely agree in one segment, as thousands of near copies do, never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code
from studyhall.operators.components import components
from studyhall.sources.tables import written

BITS = 64
SEGMENT_BITS = 16
HASH_SEED = 42
# Shingles hashed at a time; bounds the memory that a very long text needs.
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of ``text`` (UTF-8) over shingles of ``words`` words, as an unsigned int.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    starts, ends = starts[:count], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in range(0, len(bits), 255):  # sums of 255 bits fit in a byte
            ones += bits[part : part + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Key and ``fingerprint`` (signed 64-bit integer) of every row; null texts count as empty."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            values = [fingerprint(t.as_py() or b"", words) for t in batch.column(1)]
            prints = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    narrow = with_code(docs).select(key, F.col(text).cast("binary"))
    return narrow.mapInArrow(batches, f"`{key}` {kind}, fingerprint long")


def _signed(bits: int) -> int:
    """64 bits as Spark's signed integer."""
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def _segments() -> list[int]:
    """The bits of each segment."""
    return [((1 << SEGMENT_BITS) - 1) << at for at in range(0, BITS, SEGMENT_BITS)]


def _lookups(max_bits: int) -> list[tuple[int, int, int]]:
    """Table, bits of the key, and flipped bit (0: none) of every lookup for a fingerprint.

    Of two fingerprints that differ in a bit of the key, only the one without it looks
    the other up; of two segments with a difference, the first one's table is asked.
    """
    segments = _segments()
    full = (1 << BITS) - 1
    found = [(i, full ^ own, 0) for i, own in enumerate(segments)]
    if max_bits == 2:
        found += [(i, full ^ own, 1 << bit) for i, own in enumerate(segments) for bit in range((i + 1) * SEGMENT_BITS, BITS)]
    return found


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (``a``, ``b``) of different fingerprints within ``max_bits`` of each other; some come twice."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    lookups = _lookups(max_bits)
    row = lambda i, key, flip: F.struct(F.lit(i).alias("table"), F.lit(_signed(key)).alias("bits"), F.lit(_signed(flip)).alias("flip"))
    a, b = F.col("a"), F.col("b")
    held = F.array(*[row(*lookup) for lookup in lookups if not lookup[2]])
    stored = distinct.select(
        F.col("fingerprint").alias("b"),
        F.explode(F.transform(held, lambda t: F.struct(t["table"], F.col("fingerprint").bitwiseAND(t["bits"]).alias("key")))).alias("at"),
    ).select("b", "at.*")
    missing = F.filter(F.array(*[row(*lookup) for lookup in lookups]), lambda t: F.col("fingerprint").bitwiseAND(t["flip"]) == 0)
    key = lambda t: F.col("fingerprint").bitwiseAND(t["bits"]).bitwiseOR(t["flip"]).alias("key")
    asked = distinct.select(
        F.col("fingerprint").alias("a"),
        F.explode(F.transform(missing, lambda t: F.struct(t["table"], key(t), (t["flip"] == 0).alias("same")))).alias("at"),
    ).select("a", "at.*")
    close = (F.bit_count(a.bitwiseXOR(b)) <= max_bits) & (~F.col("same") | (a < b))
    return asked.join(stored, ["table", "key"]).where(close).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Near-duplicate group of every document.

    Returns the key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest key among all documents reachable through fingerprints that
    differ in at most ``max_bits`` bits.  Null and blank texts have fingerprint 0
    and are linked like any other.  Repeated rows come back as often as they are
    given; other columns are ignored; an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, key, text, words), "fingerprints")
    roots = components(near_pairs(prints, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).join(roots, "fingerprint", "left")
    classes = firsts.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` whose key is the smallest of its near-duplicate group.

    ``key`` must identify rows; rows that share the smallest key all stay.
    """
    groups = near_duplicates(docs, key, text, words, max_bits)
    others = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(others, key, "left_anti")
