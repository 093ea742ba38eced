"""Byte-level BPE encoding and decoding with bounded lookahead.

The encoder is a streaming transducer.  From the merge list it computes how far
text to the right can still change a token (the sufficient lookahead).  It merges
a window, emits the tokens that end at least that far before the window's end,
and goes on from there, so memory doesn't grow with the text.  The decoder turns
token bytes into text with an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

# Words are merged apart from each other: contractions, letters, digits, signs, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters split into words at a time, and words kept with their tokens in each worker.
SLICE = 1 << 18
KNOWN_WORDS = 400_000
KNOWN_LENGTH = 64


def _byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token that can decide whether it stands.

    A token gives way if its right neighbour merges with it first, and that
    neighbour in turn depends on what follows.  One pass over the merges, first
    to last, adds up the longest such chain for each token.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        beyond = reach.get(right, 0)
        reach[left + right] = max(reach.get(left + right, 0), beyond)
        reach[left] = max(reach.get(left, 0), len(right) + beyond)
    return max(reach.values(), default=0)


class _Words(dict):
    """Tokens of words seen so far; unknown words are encoded when asked for."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        tokens = self.encode(word.encode())
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class ByteBpe:
    """Encoder and decoder for one tokenizer file's content (JSON).

    Tokens are held as little-endian unsigned 32-bit integers in bytes.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = _byte_letters()
        vocabulary = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]
        self.first = [vocabulary[bytes([b])] for b in range(256)]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        longest = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * longest
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + 1024
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.words = _Words(self._stream)

    def _merge(self, data: bytes) -> list[int]:
        """Tokens of a byte string: always the first merge of the list that applies, leftmost first."""
        tokens = [self.first[b] for b in data]
        merges, end = self.merges, len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(found[0], i, found[1]) for i in range(end - 1) if (found := merges.get((tokens[i], tokens[i + 1])))]
        heapify(queue)
        while queue:
            rank, at, merged = heappop(queue)
            right = after[at]
            if tokens[at] < 0 or right >= end or merges.get((tokens[at], tokens[right]), (-1,))[0] != rank:
                continue  # one of the two has been merged meanwhile
            tokens[at], tokens[right] = merged, -1
            after[at] = follower = after[right]
            if follower < end:
                before[follower] = at
                if found := merges.get((merged, tokens[follower])):
                    heappush(queue, (found[0], at, found[1]))
            if (previous := before[at]) >= 0 and (found := merges.get((tokens[previous], merged))):
                heappush(queue, (found[0], previous, found[1]))
        return [t for t in tokens if t >= 0]

    def _stream(self, data: bytes) -> bytes:
        """Tokens of one word of any length, window by window."""
        out, at = [], 0
        while len(data) - at > self.window:
            sure = at + self.window - self.lookahead
            for token in self._merge(data[at : at + self.window]):
                if at + len(self.bytes_of[token]) > sure:
                    break
                at += len(self.bytes_of[token])
                out.append(token)
        return np.array([*out, *self._merge(data[at:])], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Tokens of a text; strings of special tokens become those tokens."""
        parts = self.marks.split(text) if self.marks else [text]
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if i % 2 else tokens
            for i, part in enumerate(parts)
            for tokens in ([b""] if i % 2 else map(self._encode_slice, slices(part)))
        )

    def _encode_slice(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))

    def decode(self, tokens: bytes) -> str:
        """Text of tokens; bytes that aren't UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(tokens, "<u4")
        steps = range(0, len(ids), SLICE)
        text = [machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + SLICE].tolist()))) for at in steps]
        return "".join(text) + machine.decode(b"", final=True)


def slices(text: str) -> Iterator[str]:
    """Parts of ``text`` that can be split into words apart: cuts lie between a letter and a space."""
    start = 0
    while len(text) - start > SLICE:
        cut = text.find(" ", start + SLICE)
        while cut > 0 and not text[cut - 1].isalpha():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _mapped(df: DataFrame, source: str, target: str, kind: str, change) -> DataFrame:
    """``df`` with column ``target`` computed from ``source`` in Arrow batches; a ``target`` that exists is replaced."""
    kept = df.drop(target) if target != source and target in df.columns else df
    at = kept.columns.index(source)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, `{target}` {kind}"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            new = pa.array([change(value.as_py()) for value in batch.column(at)], pa.binary() if kind == "binary" else pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, target])

    return with_code(kept).mapInArrow(batches, schema)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with a binary column ``tokens``: each token as a little-endian unsigned 32-bit integer.

    ``tokenizer_file`` is a byte-level BPE file in the ``tokenizers`` JSON
    format; it is read by the driver only.  Null and empty texts have no tokens
    (an empty value); all other columns are kept.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return _mapped(docs, text, tokens, "binary", lambda value: _tokenizer(definition).encode(value or ""))


def decode(encoded: DataFrame, tokenizer_file: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``encoded`` with a column ``text`` holding the text of its tokens (null: empty)."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return _mapped(encoded, tokens, text, "string", lambda value: _tokenizer(definition).decode(value or b""))


def token_digests(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Round trip of every document: its number of tokens and SHA-256 digests of tokens and decoded text."""
    encoded = encode(docs.select(key, text), tokenizer_file, text).drop(text)
    return decode(encoded, tokenizer_file).select(
        key,
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
