"""Licence notices in texts, found through a positional index of their rarest words.

A template is the word sequence of a notice with one or more key phrases that it can't
do without.  Document frequencies over the whole corpus tell how rare each word of the
key phrases is.  The rarest ones of each template are its anchors: the index maps them
to their places in the template.  In a file, the anchors' places are looked up, rarest
first, and those that put a template's start at the same word are intersected.  The
starts left are verified: every key phrase must stand at its place, word for word.

All words of a key phrase are in the text wherever the phrase is, so no place is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

# Digits, a-z and everything beyond ASCII, in UTF-8 after lower-casing.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Anchors that must agree on a template's start.
ANCHORS = 2
# Bytes of text split into words at a time.
SLICE = 1 << 20

# Short phrases, each of which names a licence by itself.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices with their key phrases in brackets, by licence.
NOTICES = [
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 the license [you may not use this file except in compliance with the license]"),
    ("gpl", "this work is [licensed under the gnu general public license]"),
    ("gpl", "you can redistribute it and or modify it [under the terms of the gnu general public license] as published by the free software foundation"),
    ("lgpl", "under the terms of the [gnu lesser general public license] as published by the free software foundation"),
    ("agpl", "under the terms of the [gnu affero general public license] as published by the free software foundation"),
    ("bsd", "[redistribution and use in source and binary forms with or without modification are permitted] provided that the following conditions are met"),
    ("mpl-2", "this source code form is [subject to the terms of the mozilla public license] v 2 0"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose] with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software [released into the public domain]"),
    ("cc0", "to the extent possible under law the author has [waived all copyright and related or neighboring rights]"),
    ("cc-by-sa", "licensed under [cc by sa]"),
    ("cc-by-sa", "this work is licensed under a [creative commons attribution sharealike]"),
    ("cc-by-nc", "this work is licensed under a [creative commons attribution noncommercial]"),
    ("all-rights-reserved", "[all rights reserved]"),
]


class Template(NamedTuple):
    """A notice: its licence, words, and where its key phrases begin and end; ``named`` if the phrase alone names the licence."""

    label: str
    words: tuple[bytes, ...]
    keys: tuple[tuple[int, int], ...]
    named: bool


def template(label: str, text: str, named: bool = False) -> Template:
    """Template from a text whose key phrases stand in brackets; without brackets, all of it is one."""
    words, keys = [], []
    for i, part in enumerate(re.split(r"[\[\]]", text if "[" in text else f"[{text}]")):
        found = WORD.findall(part.encode().lower())
        if i % 2:
            keys.append((len(words), len(words) + len(found)))
        words += found
    if not any(end > start for start, end in keys):
        raise ValueError(f"a template needs a key phrase, got {text!r}")
    return Template(label, tuple(words), tuple(keys), named)


TEMPLATES = [*(template(label, phrase, True) for phrase, label in PHRASES.items()), *(template(*notice) for notice in NOTICES)]


def sliced_words(text: bytes, carried: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Words of a text part by part: the number of the first one, how many are repeated from the part before, and the words."""
    text = text.lower()
    words: list[bytes] = []
    start = first = 0
    while start < len(text):
        end = start + SLICE
        if cut := WORD.match(text, end):
            end = cut.end()
        tail = words[max(0, len(words) - carried) :]
        first += len(words) - len(tail)
        words = tail + WORD.findall(text, start, end)
        yield first, len(tail), words
        start = end


def document_frequencies(docs: DataFrame, text: str, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``words``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(words, 0)
        for batch in rows:
            for value in batch.column(0):
                held = set()
                for _, _, part in sliced_words(value.as_py() or b"", 0):
                    held |= words.intersection(part)
                for word in held:
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "docs"])

    counted = with_code(docs).select(F.col(text).cast("binary")).mapInArrow(batches, "word binary, docs long")
    return {bytes(word): n for word, n in counted.groupBy("word").agg(F.sum("docs")).collect()}


class PositionalIndex:
    """Anchors of all templates: rare word -> templates and its place in each."""

    def __init__(self, templates: list[Template], frequencies: dict[bytes, int]) -> None:
        self.templates = templates
        self.longest = max(len(t.words) for t in templates)
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.anchors = []
        for number, t in enumerate(templates):
            places = [i for start, end in t.keys for i in range(start, end)]
            rarest = sorted(places, key=lambda i: (frequencies.get(t.words[i], 0), i))[:ANCHORS]
            self.anchors.append(len(rarest))
            for place in rarest:
                self.postings.setdefault(t.words[place], []).append((number, place))
        self.rarity = {word: rank for rank, word in enumerate(sorted(self.postings, key=lambda w: (frequencies.get(w, 0), w)))}

    def starts(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Templates and starts on which all anchors agree."""
        places: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.postings:
                places.setdefault(word, []).append(i)
        agreed: dict[int, tuple[int, set[int]]] = {}
        for word in sorted(places, key=self.rarity.__getitem__):
            for number, place in self.postings[word]:
                found = {i - place for i in places[word]}
                seen, before = agreed.get(number, (0, found))
                agreed[number] = seen + 1, before & found
        for number, (seen, starts) in agreed.items():
            if seen == self.anchors[number]:
                yield from ((number, start) for start in starts)

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and each verified place: template, first word of its first key phrase, share of its words in place."""
        total, found = 0, []
        for first, repeated, words in sliced_words(text, 2 * self.longest):
            total = first + len(words)
            for number, start in self.starts(words):
                t = self.templates[number]
                if start + t.keys[-1][1] <= repeated - self.longest:
                    continue  # found in the part before
                if any(start + a < 0 or tuple(words[start + a : start + b]) != t.words[a:b] for a, b in t.keys):
                    continue
                inside = [i for i in range(len(t.words)) if 0 <= start + i < len(words)]
                share = sum(words[start + i] == t.words[i] for i in inside) / len(t.words)
                found.append((number, first + start + t.keys[0][0], share))
        return total, sorted({(n, at): share for n, at, share in found}.items())


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[Template] = TEMPLATES) -> DataFrame:
    """Licence notices of every document.

    Returns the key, ``n_words`` and ``notices``, a list of ``label``, ``word``
    (where the notice's first key phrase starts, from 0), ``share`` (of the
    template's words that stand in place) and ``named`` (a phrase that names the
    licence by itself), ordered by place.  A-Z are lower-cased; words are made of
    digits, a-z and characters beyond ASCII.  Null and empty texts have no words;
    repeated rows come back each; other columns are ignored.
    """
    vocabulary = frozenset(w for t in templates for start, end in t.keys for w in t.words[start:end])
    frequencies = document_frequencies(docs, text, vocabulary)
    notice = pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64()), ("named", pa.bool_())])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PositionalIndex(templates, frequencies)
        for batch in rows:
            counts, notices = [], []
            for value in batch.column(1):
                n, found = index.find(value.as_py() or b"")
                counts.append(n)
                notices.append([(templates[i].label, at, share, templates[i].named) for (i, at), share in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(notices, pa.list_(notice))], names=["id", "n_words", "notices"]
            )

    kind = docs.schema[key].dataType.simpleString()
    found = with_code(docs).select(F.col(key).alias("id"), F.col(text).cast("binary")).mapInArrow(
        batches, f"id {kind}, n_words long, notices array<struct<label: string, word: long, share: double, named: boolean>>"
    )
    return found.select(F.col("id").alias(key), "n_words", "notices")


def licence_labels(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document.

    Returns the key, ``n_words``, and

    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: places of phrases that name a licence by
      themselves, the smallest and largest of them (null if there is none), and their licences;
    * ``labels``: licences of all notices; both lists are distinct, sorted and joined by commas;
    * ``score``: the largest share of a notice's words that stand in place, 0 without notices.
    """
    named = F.filter("notices", lambda n: n["named"])
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return find_licences(docs, key, text).select(
        key,
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda n: n["word"])).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
