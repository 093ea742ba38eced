"""Document quality by an interpolated modified Kneser-Ney language model.

The model covers character n-grams of trusted texts, apart for each language.
Counts, contexts and probabilities are tables sharded by n-gram.  Documents are
dealt into blocks; the distinct n-grams of a block are joined with the model
once, and the block's documents are scored from what that join returns.  A
document is rejected when its perplexity lies above a quantile of the trusted
documents' perplexities in its language.

Tables with one row a language are broadcast: joined by shuffles, most rows would
go to the few tasks of the most frequent languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code
from studyhall.sources.tables import written

ORDER = 3
CODE_BITS = 21  # three characters fit in one signed 64-bit integer
CHUNK = 1 << 19  # characters whose n-grams are held at a time
# Bytes of text in a block, about: a worker holds one block at a time.
BLOCK_BYTES = 16 << 20
# Trusted documents' quantile and the margin above it (in nats a character) at which others are rejected.
QUANTILE = 0.99
MARGIN = 0.5
# A text's mean is drawn towards its language's by as many characters, as short texts vary more.
PRIOR_CHARACTERS = 64
NO_LANGUAGE = "und"


def grams(text: str) -> np.ndarray:
    """The n-gram that ends at each character of ``text``, as integers; zeros stand before the start."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
    padded = np.concatenate((np.zeros(ORDER - 1, np.int64), codes))
    out = np.zeros(len(codes), np.int64)
    for i in range(ORDER):
        out = out << CODE_BITS | padded[i : i + len(codes)]
    return out


def _chunks(text: str) -> Iterator[np.ndarray]:
    """N-grams of a text of any length, some at a time."""
    for at in range(0, len(text), CHUNK):
        start = max(0, at - ORDER + 1)
        yield grams(text[start : at + CHUNK])[at - start :]


class _Tally:
    """Counts of n-grams of one group, merged whenever a chunk's worth has been gathered."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.grams, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, text: str) -> None:
        for part in _chunks(text):
            self.parts.append(part)
            self.held += len(part)
            if self.held >= CHUNK:
                self.merge()

    def merge(self) -> None:
        found, counts = np.unique(np.concatenate([self.grams[:0], *self.parts]), return_counts=True)
        merged, places = np.unique(np.concatenate((self.grams, found)), return_inverse=True)
        self.counts = np.bincount(places, np.concatenate((self.counts, counts)), len(merged)).astype(np.int64)
        self.grams, self.parts, self.held = merged, [], 0


def _tally_block(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """The n-grams of a block's documents by language, with their counts in trusted documents."""
    ids = set(trusted.column("id").to_pylist())
    tallies: dict[str, tuple[_Tally, _Tally]] = {}
    for key, lang, text in zip(docs.column("id").to_pylist(), docs.column("lang").to_pylist(), docs.column("text")):
        others, own = tallies.setdefault(lang, (_Tally(), _Tally()))
        (own if key in ids else others).add(text.as_py())
    parts = []
    for lang, (others, own) in tallies.items():
        others.merge()
        own.merge()
        found = np.union1d(others.grams, own.grams)
        counts = np.zeros(len(found), np.int64)
        counts[np.searchsorted(found, own.grams)] = own.counts
        parts.append(pa.table([pa.repeat(pa.scalar(lang), len(found)), found, counts], names=["lang", "gram", "n"]))
    block = (docs if len(docs) else trusted).column("block")[0]
    empty = pa.table({"lang": pa.array([], pa.string()), "gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    return (whole := pa.concat_tables([empty, *parts])).add_column(0, "block", pa.repeat(block, len(whole)))


def _suffix(gram: Column, length: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << CODE_BITS * length) - 1))


def language_model(counts: DataFrame) -> list[DataFrame]:
    """Model tables for n-grams of length 1, 2, ... ``ORDER``, from counts ``n`` by ``lang`` and ``gram``.

    The longest n-grams keep their counts, shorter ones count the different
    characters before them.  Each table has ``lang``, ``gram``, ``direct`` (the
    discounted share of the context's count), ``context`` and ``spare`` (what the
    context leaves to shorter n-grams).
    """
    levels = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            counts = counts.groupBy("lang", _suffix(F.col("gram"), length).alias("gram")).agg(F.count("*").alias("n"))
        times = [F.count(F.when(F.col("n") == i, 1)).alias(f"t{i}") for i in (1, 2, 3, 4)]
        base = F.expr("t1 / nullif(t1 + 2 * t2, 0)")
        discounts = counts.groupBy("lang").agg(*times).select(
            F.col("lang"),
            *[
                F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), F.coalesce(i - (i + 1) * base * F.expr(f"t{i + 1} / nullif(t{i}, 0)"), F.lit(0.5)))).alias(f"d{i}")
                for i in (1, 2, 3)
            ],
        )
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        each = counts.join(F.broadcast(discounts), "lang").select(
            "lang", "gram", "n", cut.alias("cut"), F.shiftright("gram", CODE_BITS).alias("context")
        )
        contexts = each.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("spare"))
        level = each.join(contexts, ["lang", "context"]).select(
            "lang", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("direct"), "context", "spare"
        )
        levels.append(written(level, f"grams-{length}"))
    return levels[::-1]


def gram_scores(asked: DataFrame, model: list[DataFrame]) -> DataFrame:
    """Natural logarithm ``score`` of each asked n-gram's probability (``lang``, ``gram``).

    An unseen n-gram gets what its context spares times the probability of the
    next shorter one; an unseen context spares everything.
    """
    shorter = None
    for length, table in enumerate(model, 1):
        here = asked.select("lang", _suffix(F.col("gram"), length).alias("gram")).distinct()
        here = here.withColumn("context", F.shiftright("gram", CODE_BITS)).withColumn("rest", _suffix(F.col("gram"), length - 1))
        seen = table.select("lang", "gram", "direct")
        spare = table.select("lang", "context", "spare").distinct()
        here = here.join(seen, ["lang", "gram"], "left").join(spare, ["lang", "context"], "left")
        if shorter is None:
            below = F.lit(1.0 / (1 << CODE_BITS))
        else:
            here, below = here.join(shorter, ["lang", "rest"]), F.col("below")
        chance = F.coalesce("direct", F.lit(0.0)) + F.coalesce("spare", F.lit(1.0)) * below
        shorter = here.select("lang", F.col("gram").alias("rest"), chance.alias("below"))
    return shorter.select("lang", F.col("rest").alias("gram"), F.log("below").cast("float").alias("score"))


def _score_block(docs: pa.Table, model: pa.Table) -> pa.Table:
    """Characters and summed scores of a block's documents, from the block's part of the model."""
    langs = model.column("lang").to_numpy(zero_copy_only=False)
    known = {}
    for lang in set(langs):
        own = langs == lang
        grams_, scores = model.column("gram").to_numpy()[own], model.column("score").to_numpy()[own]
        order = np.argsort(grams_)
        known[lang] = grams_[order], scores[order]
    sums = []
    for lang, text in zip(docs.column("lang").to_pylist(), docs.column("text")):
        total = 0.0
        for part in _chunks(text.as_py()):
            found, scores = known[lang]
            total += float(scores[np.searchsorted(found, part)].sum(dtype=np.float64))
        sums.append(total)
    return pa.table([docs.column("id"), docs.column("lang"), pa.array([len(t.as_py()) for t in docs.column("text")], pa.int64()), pa.array(sums, pa.float64())], names=["id", "lang", "characters", "score"])


def perplexities(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: the key, ``lang``, ``characters`` and ``score``, the summed log probability of its characters."""
    rows = with_code(docs).select(
        F.col(key).alias("id"), F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    dealt = rows.select("id", "lang", "text", block).groupBy("block")
    trusted = trusted_ids.select(F.col(key).alias("id")).distinct().select("id", block).groupBy("block")
    asked = written(dealt.cogroup(trusted).applyInArrow(_tally_block, "block long, lang string, gram long, n long"), "grams")
    model = language_model(asked.where("n > 0").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    scored = asked.select("block", "lang", "gram").join(gram_scores(asked, model), ["lang", "gram"])
    kind = docs.schema[key].dataType.simpleString()
    return (
        dealt.cogroup(scored.groupBy("block"))
        .applyInArrow(_score_block, f"id {kind}, lang string, characters long, score double")
        .withColumnRenamed("id", key)
    )


def quality(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Perplexity and verdict of every document.

    ``trusted_ids`` lists the keys of trusted documents in ``docs``.  Returns the
    key, ``lang`` (null: ``und``), ``perplexity`` (a character), ``threshold`` of
    the language and ``kept``.  Documents without text, and those in languages
    without trusted text, are kept, as nothing speaks against them.  Repeated
    rows come back as often as given; other columns are ignored.
    """
    scores = written(perplexities(docs, trusted_ids, key, text, lang), "perplexities")
    usual = scores.groupBy("lang").agg((-F.sum("score") / F.sum("characters")).alias("usual"))
    loss = (-F.col("score") + PRIOR_CHARACTERS * F.col("usual")) / (F.col("characters") + PRIOR_CHARACTERS)
    drawn = scores.join(F.broadcast(usual), "lang").select(key, "lang", "characters", loss.alias("loss"))
    own = trusted_ids.select(key).distinct()
    limits = drawn.join(own, key, "left_semi").groupBy("lang").agg(
        (F.percentile_approx("loss", QUANTILE, 10_000) + MARGIN).alias("limit")
    )
    judged = drawn.join(F.broadcast(limits), "lang", "left")
    return judged.select(
        key,
        "lang",
        F.exp("loss").alias("perplexity"),
        F.exp("limit").alias("threshold"),
        F.coalesce((F.col("loss") <= F.col("limit")) | (F.col("characters") == 0), F.lit(True)).alias("kept"),
    )
