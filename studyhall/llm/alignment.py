"""Tokens of two tokenizers laid over each other, byte by byte.

Each tokenizer's tokens form a sparse token-byte incidence matrix: row i has a one
for every byte of token i.  The product of one with the other's transpose holds, for
each pair of tokens, the bytes that they share: the overlap links.  Where tokens of
both end at the same byte, the text is cut into groups; the product of the two
token-group matrices links the tokens that share a group.  Products are formed row by
row (Gustavson's algorithm) in blocks of bounded size.

How often two vocabulary entries are linked is counted over the whole corpus.  Those
counts come back to the documents in blocks: each block of documents asks once for
every pair that it holds, so frequent pairs don't pile up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.llm.bpe import SPLIT, _byte_letters
from studyhall.llm.shared import with_code
from studyhall.sources.tables import written

# Bytes of text laid into one pair of matrices, and products formed at a time.
CHUNK_BYTES = 1 << 20
# Bytes of pairs that a block of documents holds, about.
BLOCK_BYTES = 1 << 21
# White space so long that the fast encoder's pattern runs out of stack.
LONG_SPACE = re.compile(r"\s{1000}")


class Csr(NamedTuple):
    """Sparse matrix: row i has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(starts: np.ndarray, columns: np.ndarray, width: int) -> Csr:
    return Csr(starts, columns, np.ones(len(columns), np.int64), width)


def transposed(m: Csr) -> Csr:
    order = np.argsort(m.columns, kind="stable")
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    starts = np.concatenate(([0], np.cumsum(np.bincount(m.columns, minlength=m.width))))
    return Csr(starts, rows[order], m.values[order], len(m.starts) - 1)


def row_products(a: Csr, b: Csr) -> np.ndarray:
    """Products that each row of ``a`` takes part in; its entries in ``a b`` if none of them meet."""
    sums = np.concatenate(([0], np.cumsum(np.diff(b.starts)[a.columns])))
    return np.diff(sums[a.starts])


def product(a: Csr, b: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of ``a b``, ordered, in blocks of whole rows.

    Each row of the result is the sum of the rows of ``b`` that the row of ``a`` names.
    """
    done = np.concatenate(([0], np.cumsum(row_products(a, b))))
    first, rows = 0, len(a.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(done, done[first] + CHUNK_BYTES, "right")) - 1)
        own = slice(a.starts[first], a.starts[last])
        named = a.columns[own]
        sizes = b.starts[named + 1] - b.starts[named]
        before = np.cumsum(sizes) - sizes
        taken = np.arange(sizes.sum()) + np.repeat(b.starts[named] - before, sizes)
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1])), sizes)
        places = row * b.width + b.columns[taken]
        values = np.repeat(a.values[own], sizes) * b.values[taken]
        if len(places):
            order = np.argsort(places, kind="stable")
            places, values = places[order], values[order]
            heads = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
            yield *np.divmod(places[heads], b.width), np.add.reduceat(values, heads)
        first = last


class Overlay:
    """Tokens of consecutive texts in both tokenizers; a token's end is counted in bytes from the first text."""

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        total = int(a_ends[-1]) if len(a_ends) else 0
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.a_group, self.b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        covers = lambda ends: incidence(np.concatenate(([0], ends)), np.arange(total), total)
        belongs = lambda group: incidence(np.arange(len(group) + 1), group, len(cuts))
        self.a_bytes, self.b_bytes = covers(a_ends), covers(b_ends)
        self.a_groups, self.b_groups = belongs(self.a_group), belongs(self.b_group)

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens of both whose bytes overlap, and how many bytes they share."""
        return product(self.a_bytes, transposed(self.b_bytes))

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens of both that stand in the same group."""
        return product(self.a_groups, transposed(self.b_groups))

    def group_links(self) -> np.ndarray:
        """For each token of the first: how many of the second stand in its group."""
        return row_products(self.a_groups, transposed(self.b_groups))


class TokenizerPair:
    """A byte-level BPE tokenizer (JSON) and a piece model, with the bytes of their tokens.

    Strings of special tokens are plain text.  Both see the text after a space; the
    piece model adds that itself.  The vocabulary file's merges are applied by
    ``tiktoken``, which gives the same tokens as ``tokenizers`` several times faster if
    tokens are numbered in the order of merges; ``tokenizers`` does the rest.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.byte_level = Tokenizer.from_str(definition)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        self.a_bytes = [b""] * self.byte_level.get_vocab_size()
        for token, i in self.byte_level.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        model_part = json.loads(definition)["model"]
        vocabulary, merges = model_part["vocab"], (m if isinstance(m, list) else m.split(" ") for m in model_part["merges"])
        ranks = {self.a_bytes[i]: i for i in vocabulary.values()}
        in_order = all(vocabulary[a + b] == 256 + i for i, (a, b) in enumerate(merges))
        self.fast = Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={}) if in_order else None
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode() for name in names
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by what can come after it: "," within a group, "|" or ";" at its end.
        self.a_texts = [f"{i}{mark}".encode() for mark in ",|" for i in range(len(self.a_bytes))]
        self.b_texts = [f"{i}{mark}".encode() for mark in ",;" for i in range(len(self.b_bytes))]
        self.pair_type = np.dtype("<u4" if len(self.a_bytes) * len(self.b_bytes) < 1 << 32 else "<u8")

    def _byte_tokens(self, text: str) -> list[int]:
        if self.fast and not LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        return self.byte_level.encode(text, add_special_tokens=False).ids

    def tokens(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of both for each text; none if the text is missing or empty or a tokenizer changes it."""
        full = [t for t in texts if t]
        found = iter(zip(full, [self._byte_tokens(f" {t}") for t in full], self.pieces.encode(full, num_threads=1)))
        out = []
        for text in texts:
            ids = ([], [])
            if text:
                text, *ids = next(found)
                if any(b"".join(map(t.__getitem__, i)) != f" {text}".encode() for t, i in zip((self.a_bytes, self.b_bytes), ids)):
                    ids = ([], [])
            out.append(tuple(ids))
        return out

    def overlay(self, tokens: list[tuple[list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, Overlay]:
        a, b = (np.array([i for ids in tokens for i in ids[side]], np.int64) for side in (0, 1))
        return a, b, Overlay(self.a_sizes[a], self.b_sizes[b])

    def group_texts(self, a: np.ndarray, b: np.ndarray, laid: Overlay) -> list[bytes]:
        """All tokens as text in the order of groups, the first tokenizer's before the second's."""
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        a_place = np.arange(len(a)) + np.searchsorted(laid.b_group, laid.a_group)
        b_place = np.arange(len(b)) + np.searchsorted(laid.a_group, laid.b_group, "right")
        texts = np.empty(len(a) + len(b), object)
        texts[a_place] = list(map(self.a_texts.__getitem__, (a + len(self.a_bytes) * last(laid.a_group)).tolist()))
        texts[b_place] = list(map(self.b_texts.__getitem__, (b + len(self.b_bytes) * last(laid.b_group)).tolist()))
        return texts.tolist()


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts of a batch, in parts of about ``CHUNK_BYTES``; a longer text is a part of its own."""
    start, size = 0, 0
    texts = batch.column(1).to_pylist()
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK_BYTES:
            yield batch.column(0)[start:i], texts[start:i]
            start, size = i, 0
        size += len(text or "")
    if len(texts) > start:
        yield batch.column(0)[start:], texts[start:]


def token_links(
    docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text", same_group: bool = False
) -> DataFrame:
    """One row per overlap link of every document: the key, ``a_index``, ``b_index``, ``a_id``, ``b_id`` and ``shared_bytes``.

    With ``same_group``, tokens that share a group are linked instead, without
    ``shared_bytes`` (null).  Documents without tokens have no links.
    """
    definition, model = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    names = ["a_index", "b_index", "a_id", "b_id", "shared_bytes"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(definition, model)
        for batch in rows:
            for keys, texts in _chunks(batch):
                tokens = pair.tokens(texts)
                a, b, laid = pair.overlay(tokens)
                a_first, b_first = (np.cumsum([0, *(len(ids[side]) for ids in tokens)]) for side in (0, 1))
                for row, column, shared in laid.shared_groups() if same_group else laid.overlaps():
                    doc = np.searchsorted(a_first, row, "right") - 1
                    values = [row - a_first[doc], column - b_first[doc], a[row], b[column]]
                    size = pa.nulls(len(row), pa.int64()) if same_group else pa.array(shared)
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *map(pa.array, values), size], names=[key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return with_code(docs).select(key, text).mapInArrow(batches, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names))


def _aligned(docs: DataFrame, definition: str, model: bytes, key: str, text: str) -> DataFrame:
    """Counts and groups of every document, and its linked pairs of ids with how often each is linked."""
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(definition, model)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in rows:
            for keys, texts in _chunks(batch):
                tokens = pair.tokens(texts)
                a, b, laid = pair.overlay(tokens)
                n_a, n_b = (np.array([len(ids[side]) for ids in tokens], np.int64) for side in (0, 1))
                doc = np.repeat(np.arange(len(tokens)), n_a)
                per_doc = lambda weights: np.bincount(doc, weights, len(tokens)).astype(np.int64)
                links = [(doc[row], a[row] * len(pair.b_bytes) + b[column]) for row, column, _ in laid.overlaps()]
                link_doc, link_pair = map(np.concatenate, zip(*links)) if links else (doc, a)
                order = np.lexsort((link_pair, link_doc))
                link_doc, link_pair = link_doc[order], link_pair[order]
                heads = np.flatnonzero(np.append(True, (np.diff(link_doc) != 0) | (np.diff(link_pair) != 0))[: len(link_doc)])
                times = np.diff(np.append(heads, len(link_doc))).astype("<u4")
                ids = link_pair[heads].astype(pair.pair_type)
                ends = np.searchsorted(link_doc[heads], np.arange(len(tokens) + 1))
                n_groups = per_doc(np.append(True, np.diff(laid.a_group) != 0)[: len(a)])
                texts_in_order = pair.group_texts(a, b, laid)
                at = np.concatenate(([0], np.cumsum(n_a + n_b)))
                digests = [sha256(b"".join(texts_in_order[s:e])[:-1]).hexdigest() if e > s else "" for s, e in zip(at[:-1], at[1:])]
                held += ids.nbytes + times.nbytes
                columns = [n_a, n_b, n_groups, np.bincount(link_doc, minlength=len(tokens)), per_doc(laid.group_links())]
                cut = lambda values: pa.array([values[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(c, pa.int64()) for c in columns), pa.array(digests), cut(ids), cut(times), pa.array(np.full(len(tokens), block))],
                    names=["id", *counts, "groups_sha256", "pairs", "times", "block"],
                )
                if held > BLOCK_BYTES:
                    block, held = block + 1, 0

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{n} long' for n in counts)}, groups_sha256 string, pairs binary, times binary, block long"
    return with_code(docs).select(F.col(key).alias("id"), text).mapInArrow(batches, schema)


def _pair_documents(aligned: DataFrame, pair_type: str) -> DataFrame:
    """How many documents of a block hold each pair; a block may have several rows of a pair."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                own = batch.column(1).filter(pa.array(blocks == block))
                pairs, docs = np.unique(np.frombuffer(b"".join(own.to_pylist()), pair_type), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(docs)], names=["block", "pair", "docs"]
                )

    return aligned.select("block", "pairs").mapInArrow(batches, "block long, pair long, docs long")


def alignments(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document.

    ``byte_file`` is a byte-level BPE file in the ``tokenizers`` JSON format,
    ``piece_file`` a ``sentencepiece`` model; the driver alone reads them.  Returns
    the key and

    * ``n_a``, ``n_b``: tokens of each;
    * ``n_groups``, ``groups_sha256``: groups, and the digest of their ids written as ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``, ``n_group_links``: pairs of tokens that overlap, and that share a group;
    * ``count_sum``: over all links, the documents that hold the link's pair of ids;
    * ``n_best``: links whose pair is in as many documents as any pair with the same first id.

    Null and empty texts, and those that a tokenizer changes, have no tokens: all
    numbers are 0 and ``groups_sha256`` is empty.  Repeated rows count and come back
    each; other columns are ignored; an empty table gives an empty result.  Memory
    grows with the longest text.
    """
    definition, model = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    pair = _tokenizers(definition, model)
    pair_type, width = pair.pair_type.str, len(pair.b_bytes)
    aligned = written(_aligned(docs, definition, model, key, text), "aligned")
    asked = written(_pair_documents(aligned, pair_type), "pairs")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", F.floor(F.col("pair") / width))
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    known = counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    found = asked.select("block", "pair").distinct().join(known, "pair")

    def total(documents: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(counted.column("pair").to_numpy())
        ids = counted.column("pair").to_numpy()[order]
        docs_with, best = counted.column("docs").to_numpy()[order], counted.column("best").to_numpy()[order]
        sums = []
        for pairs, times in zip(documents.column("pairs").to_pylist(), documents.column("times").to_pylist()):
            at = np.searchsorted(ids, np.frombuffer(pairs, pair_type).astype(np.int64))
            often = np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(often[best[at]].sum()), int(often @ docs_with[at])) if len(at) else (0, 0))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        kept = documents.drop_columns(["pairs", "times", "block"])
        return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("pairs", "times", "block")]
    result = aligned.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(total, ", ".join([*kept, "n_best long", "count_sum long"]))
    return result.select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )
