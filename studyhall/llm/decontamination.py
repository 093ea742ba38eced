"""Benchmark passages in documents, found by spaced-seed hashing.

A mask hashes six of ten neighbouring words and ignores the others, so a hit
survives replaced words.  The two masks together hit every window of 13 words of
which at most two were replaced.  Test items of fewer words have masks of their own
length.  Hits between test items and documents are joined, and the words around each
hit are compared one by one.  Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyhall.sources.tables import written

MASKS = ((0, 1, 2, 4, 7, 9), (0, 3, 4, 5, 8, 9))
SPAN = 10
WINDOW = 13
SHARE = 0.8
AROUND = WINDOW - SPAN
# Seeds of test items broadcast at a time (under 30 MB); a larger benchmark takes several passes.
SEEDS_PER_PASS = 100_000


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks for a test item of ``length`` words, fewer than ``WINDOW``.

    The words are dealt into two groups more than words may be replaced, and each
    mask holds two groups.  So one mask always holds no replaced word; where none
    may be replaced, the only mask holds all words.
    """
    groups = length - ceil(SHARE * length) + 2
    return [tuple(i for i in range(length) if i % groups in pair) for pair in combinations(range(groups), 2)]


def word_hashes(text: Column, edge: int) -> Column:
    """Hashes of a text's words in lower case, with ``AROUND`` times ``edge`` before and after.

    Signs and white space separate words.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    edges = F.array(*[F.lit(edge).cast("long")] * AROUND)
    return F.concat(edges, F.transform(words, lambda w: F.xxhash64(w)), edges)


def _length() -> Column:
    return F.size("words") - 2 * AROUND


def _seeds(rows: DataFrame) -> DataFrame:
    """``rows`` with ``seeds``: hashes of all windows of ``SPAN`` words, under the first mask and then under the second."""
    last = _length() - SPAN
    masked = [
        F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(F.lit(i), *[F.get("words", at + (AROUND + o)) for o in mask]))
        for i, mask in enumerate(MASKS)
    ]
    return rows.withColumn("seeds", F.when(last >= 0, F.concat(*masked))).withColumn("windows", last + 1)


def _located(rows: DataFrame, *columns: str) -> DataFrame:
    """A row per seed, with ``at``, the index of its first word."""
    # The outer form keeps the optimizer from computing the seeds a second time as a filter.
    spread = _seeds(rows).select(*columns, "windows", F.posexplode_outer("seeds").alias("place", "seed"))
    return spread.select(*columns, "seed", (F.col("place") % F.col("windows")).alias("at"))


def _short_located(rows: DataFrame, length: int, first: Column, last: Column, *columns: str) -> DataFrame:
    """A row per seed for test items of ``length`` words that starts from ``first`` to ``last`` in ``words``, with its start ``at``."""
    masks = short_masks(length)
    hashed = lambda at: F.array(
        *[F.xxhash64(F.lit(f"{length} {i}"), *[F.get("words", at + o) for o in mask]) for i, mask in enumerate(masks)]
    )
    starts = F.when(last >= first, F.transform(F.sequence(first, last), lambda at: F.struct(at.alias("at"), hashed(at).alias("seeds"))))
    spread = rows.select(*columns, F.explode_outer(starts).alias("start"))
    return spread.select(*columns, F.explode_outer("start.seeds").alias("seed"), F.col("start.at").alias("at"))


def _near(at: Column) -> Column:
    """The words under a seed and ``AROUND`` more on either side."""
    return F.slice("words", at + 1, SPAN + 2 * AROUND)


def _same_words(hit: Column) -> Column:
    """Most equal words, document against test item, in a window of ``WINDOW`` words that holds the hit."""
    same = F.zip_with(_near(hit["at"]), hit["near"], lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(1), F.lit(2 * AROUND + SPAN - WINDOW + 1))
    within = lambda start: F.aggregate(F.slice(same, start, WINDOW), F.lit(0), lambda total, one: total + one)
    return F.array_max(F.transform(starts, within))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents that hold passages of test items: the two keys and ``same_words``.

    A passage counts if at least 80 % of 13 neighbouring words (of the whole item,
    if it is shorter) agree in their places; so of items under five words, all words
    must.  Null texts have no words; repeated rows give one result per pair of keys;
    other columns are ignored.
    """
    items = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text), 1).alias("words"))
    needed = F.ceil(SHARE * F.least(_length(), F.lit(WINDOW))).cast("int").alias("needed")
    short = [row.n for row in items.select(_length().alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct().collect()]
    long = _located(items.where(_length() >= WINDOW), "item", "words")
    seeds = long.select("seed", F.struct("item", _near(F.col("at")).alias("near"), needed).alias("of"))
    for n in short:
        whole = _short_located(items.where(_length() == n), n, F.lit(AROUND), F.lit(AROUND), "item", "words")
        near = F.slice("words", AROUND + 1, n).alias("near")
        seeds = seeds.union(whole.select("seed", F.struct("item", near, needed).alias("of")))
    seeds = written(seeds.where("seed is not null").distinct(), "benchmark-seeds")
    passes = max(1, -(-seeds.count() // SEEDS_PER_PASS))
    hashed = docs.select(F.col(key).alias("id"), word_hashes(F.col(text), 0).alias("words"))
    # Short items can also lie partly before or after a document's words.
    by_length = [_short_located(hashed, n, F.lit(0), F.size("words") - n, "id") for n in short]
    places = reduce(DataFrame.union, by_length, _located(hashed, "id"))
    hits = None
    for i in range(passes):
        part = seeds.where(F.pmod(F.xxhash64("seed"), F.lit(passes)) == i)
        found = places.join(F.broadcast(part), "seed").select("id", F.struct("at", "of.*").alias("hit"))
        hits = found if hits is None else hits.union(found)
    # A document's hits are no more than its words, times the test items that share them.
    by_document = written(hits.groupBy("id").agg(F.collect_set("hit").alias("hits")), "benchmark-hits")
    judged = F.transform("hits", lambda h: F.struct(h["item"].alias("item"), _same_words(h).alias("same"), h["needed"].alias("needed")))
    # Asking for the words twice keeps their hashing a step of its own, done once a document.
    verified = hashed.join(by_document, "id").select("id", F.when(F.size("words") > 0, judged).alias("hits"))
    found = verified.select("id", F.explode_outer("hits").alias("hit")).select("id", "hit.*").where("same >= needed")
    return found.groupBy(F.col("id").alias(key), F.col("item").alias(item)).agg(F.max("same").alias("same_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` without passages of the benchmark's ``text``."""
    bad = contaminated(docs, benchmark, key, text).select(key).distinct()
    return docs.join(bad, key, "left_anti")
