"""Token alignment against a brute-force version; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from studyhall.llm import alignment

TEXTS = [
    None, "", " ", "a", "plain words here", "plain words here", "the <s> and <|endoftext|> marks", "two  spaces", "tab\tand\nline",
    "naïve café 漢字 🙂 ﬁne", "it's 1,234.50 e-mail", "▁ mark", "x" * 3000, "lorem ipsum dolor " * 400, "\x00 nul", " leading",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(pair, ids, side):
    sizes = [len((pair.a_bytes, pair.b_bytes)[side][i]) for i in ids]
    ends = np.cumsum(sizes).tolist()
    return [(e - s, e) for s, e in zip(sizes, ends)]


def plain(pair, texts):
    """Every pair of tokens compared byte range by byte range."""
    docs = []
    for a, b in pair.tokens(texts):
        sa, sb = spans(pair, a, 0), spans(pair, b, 1)
        links = [(i, j) for i, (s, e) in enumerate(sa) for j, (t, f) in enumerate(sb) if s < f and t < e]
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        groups, before = [], 0
        for cut in cuts:
            inside = lambda all_: [i for i, (s, _) in enumerate(all_) if before <= s < cut]
            groups.append((inside(sa), inside(sb)))
            before = cut
        docs.append((a, b, links, groups))
    held = Counter(p for a, b, links, _ in docs for p in {(a[i], b[j]) for i, j in links})
    most = {}
    for (first, _), n in held.items():
        most[first] = max(n, most.get(first, 0))
    for a, b, links, groups in docs:
        counts = [(held[a[i], b[j]], most[a[i]]) for i, j in links]
        text = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        digest = sha256(text.encode()).hexdigest() if text else ""
        yield (len(a), len(b), len(groups), len(links), sum(n == m for n, m in counts), sum(n for n, _ in counts), digest, sum(len(x) * len(y) for x, y in groups))


def test_alignments_equal_brute_force(spark, files):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices("abe thing's 12.,\n漢é  ", k=150)) for _ in range(30)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r[0]: tuple(r[1:]) for r in alignment.alignments(rows, *files).collect()}
    pair = alignment._tokenizers(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    assert [found[i] for i in range(len(texts))] == list(plain(pair, texts))
    assert found[0] == found[1] == (0, 0, 0, 0, 0, 0, "", 0)
    assert alignment.alignments(rows.limit(0), *files).count() == 0


def test_fast_tokens_equal_the_tokenizers_library(files):
    pair = alignment._tokenizers(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    draw = random.Random(8)
    texts = [f" {t}" for t in TEXTS if t] + [" " * 1_200_000 + "a", "\n" * 5000]
    texts += ["".join(draw.choices("abet's 12.\n\t\x0b\x1c\x85\u2028\u3000\xa0漢é̈🙂", k=200)) for _ in range(500)]
    assert pair.fast
    for text in texts:
        assert pair._byte_tokens(text) == pair.byte_level.encode(text, add_special_tokens=False).ids


def test_links_of_both_kinds(spark, files):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS[:12])], "doc_id long, text string")
    pair = alignment._tokenizers(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    expected, grouped = set(), set()
    for doc, (a, b) in enumerate(pair.tokens(TEXTS[:12])):
        for i, (s, e) in enumerate(spans(pair, a, 0)):
            expected |= {(doc, i, j, a[i], b[j], min(e, f) - max(s, t)) for j, (t, f) in enumerate(spans(pair, b, 1)) if s < f and t < e}
        laid = pair.overlay([(a, b)])[2]
        grouped |= {(doc, i, j) for i, g in enumerate(laid.a_group) for j, h in enumerate(laid.b_group) if g == h}
    assert {tuple(r) for r in alignment.token_links(rows, *files).collect()} == expected
    assert {tuple(r)[:3] for r in alignment.token_links(rows, *files, same_group=True).collect()} == grouped


def test_products_in_blocks_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 7)
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 3, (9, 12)), draw.integers(0, 3, (12, 5))

    def sparse(m):
        rows, columns = np.nonzero(m)
        return alignment.Csr(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    dense = np.zeros((9, 5), int)
    for row, column, value in alignment.product(sparse(a), sparse(b)):
        dense[row, column] += value
    assert (dense == a @ b).all()
    turned = alignment.transposed(sparse(b))
    assert (np.diff(turned.starts) == (b.T > 0).sum(1)).all() and turned.width == 12
