"""Text operators against brute force, round trips and planted cases; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studyhall.llm import bpe, decontamination, html_text, language, neighbours, pseudonyms, quality, sharding, simhash, warc

WORDS = "river stone cloud maple amber violet copper harbor meadow falcon lantern orchid pepper quartz saddle timber".split()


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts, start=0):
    """Documents with a column whose name clashes with results."""
    rows = [(i, t, "en", "x") for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string")


ODD_TEXTS = [None, "", " \n", "one", "é", "a b", "same text here", "same text here", "x" * 50_000, "w " * 20_000]


# ------------------------------------------------------------------ shards


def test_shards_are_even_gapless_and_grow_by_the_new_one_only(spark):
    docs = documents(spark, [f"t{i}" for i in range(3000)])
    rows = sharding.shard_documents(docs, 7).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(7)]
    assert min(sizes) > 330 and len(rows) == 3000
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s]))
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    assert 280 < sum(r.grown_shard == 7 for r in rows) < 480


def test_shards_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).union(documents(spark, ["again"]))
    rows = sharding.shard_documents(docs, 1).collect()
    assert sorted(r.slot for r in rows) == list(range(len(ODD_TEXTS) + 1))
    assert {r["size"] for r in rows if r.doc_id == 1} == {1}
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


# --------------------------------------------------------- near duplicates


def test_near_duplicates_equal_brute_force(spark):
    texts = [sentence(i, 120) for i in range(40)]
    texts += [f"{t} {w}" for t in texts[:20] for w in ("end", "stop", "last")] + ODD_TEXTS
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in group:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_all_fingerprints_within_the_distance(spark, bits):
    draw = random.Random(bits)
    values = {draw.getrandbits(64) for _ in range(20)}
    values |= {v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values for _ in range(3)}
    values |= {v ^ (1 << draw.randrange(64)) for v in values}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits).collect()
    joined = {v: v for v in signed}
    expected = dict(joined)

    def merge(groups, a, b):
        old, new = groups[a], groups[b]
        groups.update({k: new for k, g in groups.items() if g == old})

    for a, b in pairs:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= bits
        merge(joined, a, b)
    for a, b in combinations(signed, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
            merge(expected, a, b)
    together = lambda groups: {frozenset(k for k in groups if groups[k] == g) for g in groups.values()}
    assert together(joined) == together(expected)


def test_every_pair_among_thousands_of_near_copies(spark):
    draw = random.Random(9)
    base = draw.getrandbits(64)
    values = sorted({base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(2500)})
    signed = np.array(values, np.uint64).view(np.int64)
    found = {frozenset(p) for p in simhash.near_pairs(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long")).collect()}
    expected = 0
    for i, v in enumerate(np.array(values, np.uint64)):
        expected += int((np.bitwise_count(np.array(values[i + 1 :], np.uint64) ^ v) <= 2).sum())
    assert len(found) == expected and all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in found)


# ------------------------------------------------------------------ tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_reference_tokenizer(spark, tokenizer_file):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(5)
    mixed = ["".join(draw.choices("aeth  \n\t's09.,!é漢🙂<|endoftext|> 　", k=300)) for _ in range(60)]
    long_words = ["".join(draw.choices("aehinorst", k=20_000)), "ab" * 9_000, "a" * 9_001]
    texts = [*ODD_TEXTS, *mixed, *long_words, "x <|endoftext|>  y", "word " * 90_000]
    rows = {r.doc_id: r for r in bpe.token_digests(documents(spark, texts), tokenizer_file).collect()}
    for i, text in enumerate(texts):
        ids = other.encode(text or "", add_special_tokens=False).ids
        decoded = other.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids), text[:60]
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


# -------------------------------------------------------------- pseudonyms


def test_permutation_is_one_to_one():
    permute = pseudonyms.Permutation(b"made-up secret")
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, "x") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111, not one: 4111111111111112",
        "mail Bob.7@example.com or bob.7@example.com; host 10.20.30.40, 999.1.1.1; born 1990-02-28, 1990-02-30",
        "call +1 (415) 555-0134. iban GB82 WEST 1234 5698 7654 32; ssn 123-45-6789",
        None,
        "nothing personal, version 4.0.",
    ]
    out = [r.text for r in pseudonyms.pseudonymize(documents(spark, texts), b"made-up secret").orderBy("doc_id").collect()]
    spaced, plain = out[0][5:24], out[0][32:48]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and pseudonyms.luhn_digit(plain[:-1]) == plain[-1]
    assert "4111111111111112" in out[0]
    assert "ob.7@" not in out[1] and out[1].split()[1] == out[1].split()[3].rstrip(";")
    assert "10.20.30.40" not in out[1] and "999.1.1.1" in out[1]
    assert "1990-02-28" not in out[1] and "1990-02-30" in out[1]
    assert "415" not in out[2][:25] and "123-45-6789" not in out[2] and "1234 5698" not in out[2]
    assert out[3:] == texts[3:]


def test_different_dates_and_names_stay_apart():
    # Made-up days and mail addresses.
    change = pseudonyms.Pseudonymizer(b"made-up secret")
    texts = {f"{d}/{m}/{y}" for y in range(1985, 2000) for m in range(1, 32) for d in range(1, 32) if min(m, d) <= 12}
    texts |= {f"{d:02}/{m:02}/{y}" for y in range(1985, 2000) for m in range(1, 32) for d in range(1, 32) if min(m, d) <= 12}
    new = {t: change.date(t) for t in texts}
    new = {t: n for t, n in new.items() if n}
    assert len(new) > 15_000 and len(set(new.values())) == len(new)
    assert all(list(map(len, t.split("/"))) == list(map(len, n.split("/"))) for t, n in new.items())
    assert change.date("1990-02-01").split("-") == change.date("01/02/1990").split("/")[::-1]
    names = [change.text(f"{a}{b}b.M{a}ller@example.com") for a in "üéöñ" for b in "oab"]
    assert len(set(names)) == 12 and all(n.endswith("@example.com") for n in names)
    assert not any("M" in n or n.endswith("ller@example.com") for n in names)


def test_numbers_next_to_other_numbers_get_pseudonyms():
    # Made-up personal data; the cards and accounts are well-known examples.
    change = pseudonyms.Pseudonymizer(b"made-up secret").text
    card, spaced, short, phone = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", "555-123-4567"
    account = "ES91 2100 0418 4502 0005 1332"
    rows = [(card, " ", card), (card, "-", card), (card, " 12/27"), (card, " 123"), (spaced, " ", spaced), (spaced, " 12/27"), (spaced, " 123")]
    rows += [("12 ", card), ("12 ", spaced), (short, " ", card), (phone, " 2024"), (phone, " ", card), ("1234567890123456 ", card), (account, " EUR 20")]
    for parts in rows:
        assert change("".join(parts)) == "".join(map(change, parts)) != "".join(parts)
    assert change("4111-1111 1111-1111").replace("-", "").replace(" ", "") == change(card)
    for text in ("4111 1111 1111 1112", "41111111111111111111", "12 34 56"):
        assert change(text) == text


# --------------------------------------------------------- decontamination


def test_masks_hit_every_window_with_two_replaced_words():
    for replaced in combinations(range(decontamination.WINDOW), 2):
        starts = range(decontamination.WINDOW - decontamination.SPAN + 1)
        assert any(not {s + o for o in mask} & set(replaced) for mask in decontamination.MASKS for s in starts)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = [f"word{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    scattered = [w if i % 3 else "other" for i, w in enumerate(item)]
    text = lambda words: f"{sentence(1, 50)}. {' '.join(words).upper()}! {sentence(2, 50)}"
    docs = documents(spark, [text(item), text(changed), text(scattered), text(item[5:18]), sentence(3, 400), *ODD_TEXTS])
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7), (3, 7)]
    assert decontamination.decontaminate(docs, tests).count() == docs.count() - 3
    assert decontamination.contaminated(docs, tests.limit(0)).count() == 0


def test_short_items_are_found_with_every_allowed_replacement(spark):
    texts, expected = [], set()
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 4, 5, 9, 10, 11, 12)}
    for n, words in items.items():
        allowed = n - -(-4 * n // 5)
        for count in range(min(n, allowed + 1) + 1):
            for replaced in combinations(range(n), count):
                if count <= allowed:
                    expected.add((len(texts), n, n - count))
                passage = " ".join("other" if i in replaced else w for i, w in enumerate(words))
                texts.append(passage if len(texts) % 2 else f"before it {passage} after it")
        if allowed:
            expected |= {(len(texts), n, n - allowed), (len(texts) + 1, n, n - allowed)}
            texts += [" ".join(words[allowed:]), " ".join(words[:-allowed])]
    tests = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), tests).collect()
    assert {(r.doc_id, r.item_id, r.same_words) for r in found} == expected


# --------------------------------------------------------------- page text


def test_main_text_leaves_out_everything_around_the_article(spark):
    body = "This is the first paragraph of the article, and it says that all of this is to be kept by the reader."
    page = f"""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy the best of all of the things that you have ever seen in the world, for you and for me.</div>
    <article><h1>Title &amp; more</h1><p>{body}<p>Short&nbsp; one.</p><!-- no --><aside>no</aside><p>{body}</article>
    <form>no</form><div class="comments"><p>{body}</div><footer>&copy; no</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain"), (5, "<p" * 10)], "page_id int, html string")
    texts = [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert texts[0].split("\n") == ["Title & more", body, "Short one.", body]
    assert texts[1:4] == ["", "", "plain"]


# ---------------------------------------------------------------- language


def test_languages_of_held_out_texts(spark):
    common = {"en": "the of and that with this from", "de": "der die und nicht mit ein auch", "fr": "le des que pour dans est une"}
    rows = [(lang, " ".join(random.Random(i).choices(w.split(), k=12))) for i in range(60) for lang, w in common.items()]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    asked = [" ".join(random.Random(-i - 1).choices(common[lang].split(), k=8)) for i, lang in enumerate(common)]
    out = language.identify(documents(spark, [*asked, None, "", "123 !"]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in out)


def test_copies_of_a_text_do_not_change_the_profiles(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 50)
    rows = [("en", sentence(i, 6)) for i in range(200)]
    learned = [language.learn_profiles(spark.createDataFrame(r, "lang string, text string")) for r in (rows, rows + rows[:40] * 30)]
    assert np.array_equal(learned[0].grams, learned[1].grams) and np.array_equal(learned[0].ranks, learned[1].ranks)


# ----------------------------------------------------------------- quality


def test_quality_rejects_noise_only(spark):
    clean = [sentence(i, 60) for i in range(80)]
    noise = ["#%&$ §§§ ]]]{{ ~~~ ^^^ " * 20, "ZZQX!! KKJW!! " * 30]
    docs = documents(spark, [*clean, *noise, None, "", "river"])
    out = quality.quality(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    assert len(out) == 85
    assert {r.doc_id for r in out if not r.kept} == {80, 81}


def test_probabilities_of_a_context_sum_to_one(spark):
    grams = [g for i in range(30) for g in quality.grams(sentence(i, 30)).tolist()]
    counts = spark.createDataFrame([("en", g) for g in grams], "lang string, gram long").groupBy("lang", "gram").agg(F.count("*").alias("n"))
    context = int(quality.grams("river")[2]) & ((1 << 2 * quality.CODE_BITS) - 1)
    asked = [("en", context << quality.CODE_BITS | c) for c in range(1, 400)]
    scores = quality.gram_scores(spark.createDataFrame(asked, "lang string, gram long"), quality.language_model(counts))
    assert 0.98 < scores.agg(F.sum(F.exp("score"))).first()[0] <= 1.0001


# ----------------------------------------------------------------- archive


def test_archive_round_trip(spark, scratch):
    long = "<p>" + sentence(1, 400)
    pages = [(1, "http://a b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None), (9, "v", long), (10, "w", "é" * 70_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table.repartition(3), f"{scratch}/archive")
    rows = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        assert rows[key].payload_bytes == len(data) and rows[key].payload_digest == hashlib.sha1(data).hexdigest()
        if key in (1, 2):
            assert (rows[key].record_type, rows[key].refers_to, rows[key].payload) == ("revisit", 9, None)
        else:
            assert (rows[key].record_type, rows[key].refers_to, bytes(rows[key].payload)) == ("response", None, data)
    warc.write_archive(table.limit(0), f"{scratch}/empty")
    assert warc.read_archive(spark, f"{scratch}/empty").count() == 0


# -------------------------------------------------------------- neighbours


def test_neighbours_reach_the_recall_of_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, size=(3000, 1))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (5080, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    queries = range(0, 3000, 20)
    assert len(found) == 20 * len(queries) and {r.query_id for r in found} == set(queries)
    hits = 0
    for q in queries:
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits / (20 * len(queries)) >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_nearest_in_a_leaf_whose_queries_are_compared_in_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "PAIRS_AT_ONCE", 250)
    draw = np.random.default_rng(5)
    table = lambda ids, vectors: pa.table({"id": ids, "vector": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
    asked, ids = np.arange(100, 133), draw.permutation(60)
    queries, vectors = (draw.integers(-2, 3, size=(n, 3)).astype(float) for n in (33, 60))  # many ties
    for held in (60, 5, 3, 0):
        found = neighbours._nearest_in_leaf(5)(table(asked, queries), table(ids[:held], vectors[:held]))
        expected = set()
        for query, vector in zip(asked, queries):
            scores = vectors[:held] @ vector
            expected |= {(query, ids[i], scores[i]) for i in np.lexsort((ids[:held], -scores))[:5]}
        assert found.num_rows == len(expected) and set(zip(*found.to_pydict().values())) == expected
    assert neighbours._nearest_in_leaf(5)(table(asked[:0], queries[:0]), table(ids, vectors)).num_rows == 0


def test_hits_are_ranked_before_they_are_shuffled(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    plan = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("FlatMapCoGroupsInArrow")]
    assert "WindowGroupLimit" in above[above.rindex("Exchange") :]


def test_neighbours_keep_their_recall_with_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_SIZE", 8)
    vectors = np.random.default_rng(2).normal(size=(8000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 200 == 0).collect()
    best = {q: set(np.argsort(-np.where(np.arange(8000) == q, -np.inf, vectors @ vectors[q]))[:20].tolist()) for q in range(0, 8000, 200)}
    assert sum(r.vec_id in best[r.query_id] for r in found) / (20 * len(best)) >= 0.9


def test_vectors_with_many_leaves_are_copied_some_at_a_time():
    vectors = pa.array(np.random.default_rng(3).normal(size=(500, 8)).tolist(), pa.list_(pa.float64()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(500), pa.int64()), vectors], names=["id", "vector"])
    leaves = lambda some: (range(i, i + 1000) for i in range(len(some)))
    parts = list(neighbours._spread(iter([batch]), leaves))
    assert max(len(p) for p in parts) < neighbours.COPIES_AT_ONCE + 1000
    copies = pa.Table.from_batches(parts)
    assert copies.column("leaf").to_pylist() == [leaf for i in range(500) for leaf in range(i, i + 1000)]
    assert copies.column("id").to_pylist() == [i for i in range(500) for _ in range(1000)]
    assert copies.column("vector")[499_999] == vectors[499]
