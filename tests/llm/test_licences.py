"""Licence notices against a search word by word; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from studyhall.llm import licences

ODD = [None, "", "...", "MIT", "Under the MIT License, under  the-mit license", "CC-BY-NC 4.0; cc by nc", "under the mit licenseé", "under the  the mit license"]


def places(text):
    """Places of the base phrases, tried at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    found = []
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), found


def test_base_phrases_equal_a_search_at_every_word(spark):
    draw = random.Random(2)
    vocabulary = "under the mit license apache version 2 cc by nc word É".split()
    texts = ODD + [" ".join(draw.choices(vocabulary, k=400)) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + ["again"])] + [(0, None, "x")], "doc_id long, text string, labels string")
    found = licences.licence_labels(rows).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        n, expected = places((texts + ["again"])[r.doc_id])
        starts = [i for i, _ in expected]
        assert (r.n_words, r.n_base) == (n, len(expected))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in expected}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licences.licence_labels(rows.limit(0)).count() == 0


def test_long_notices_need_their_key_phrases(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [mit, mit.replace("charge", "cost"), mit.replace("software", "program"), "licensed under the GNU General Public License, version 3", "gnu license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.licence_labels(rows).collect()}
    assert [found[i].labels for i in range(5)] == ["mit", "", "mit", "gpl", ""]
    assert found[0].score == 1 > found[2].score > 0.9 and found[1].score == 0


def test_long_texts_in_parts_give_the_same_places(monkeypatch):
    index = licences.PositionalIndex(licences.TEMPLATES, {})
    draw = random.Random(4)
    notice = "this work is licensed under the gnu general public license".split()
    words = [w for _ in range(300) for w in (notice if draw.random() < 0.1 else [draw.choice("under the mit license cc by nc".split())])]
    text = " ".join(words).upper().encode()
    whole = index.find(text)
    for size in (1, 50, 997):
        monkeypatch.setattr(licences, "SLICE", size)
        assert index.find(text) == whole
    assert whole[0] == len(words) and whole[1]
