"""Language identification by rank-order n-gram profiles.

Each language's profile ranks its most frequent character n-grams.  A document's
own ranking is compared with every profile by out-of-place distance: the sum, over
its n-grams, of how far their ranks lie apart.  The nearest language wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

LENGTHS = (1, 2, 3)
PROFILE_SIZE = 400
# Distinct labelled texts learned from, about, per language.
SAMPLE_PER_LANGUAGE = 4_000
CHUNK = 1 << 20
UNKNOWN = "und"
CODE_BITS = 21
OTHER = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the letters of a text, as integers, and their counts.

    Letters are lower-cased; everything else separates words and counts as one blank.
    """
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(text), CHUNK):
        words = f" {' '.join(OTHER.sub(' ', text[at : at + CHUNK].lower()).split())} "
        if len(words) < 3:
            continue
        codes = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        found, gram = [codes[codes != 32]], codes
        for length in LENGTHS[1:]:
            gram = gram[:-1] << CODE_BITS | codes[length - 1 :]
            found.append(gram)
        new, n = np.unique(np.concatenate(found), return_counts=True)
        merged, places = np.unique(np.concatenate((grams, new)), return_inverse=True)
        grams, counts = merged, np.bincount(places, np.concatenate((counts, n)), len(merged)).astype(np.int64)
    return grams, counts


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, first to last; ties in the order of their characters."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


class Profiles:
    """Ranks of n-grams in every language's profile."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for i, lang in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 (as far as can be) to 1 (the same ranking)."""
        own = ranked(*gram_counts(text or ""))
        if not self.languages or not any(chr(g).isalpha() for g in own if g < 1 << CODE_BITS):
            return UNKNOWN, 0.0
        places = np.searchsorted(self.grams, own)
        found = self.grams[np.minimum(places, len(self.grams) - 1)] == own
        ranks = self.ranks[:, np.where(found, places, len(self.grams))]
        apart = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own))))
        distance = apart.sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of all languages of ``labelled``; rows without text or language are left out.

    Learns from about ``SAMPLE_PER_LANGUAGE`` distinct texts of each language,
    chosen by their hash; copies of a text count once.  The profiles, a few hundred
    n-grams a language, are gathered by the driver.
    """
    rows = with_code(labelled).select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    # One row a language; broadcast, so that only the drawn texts are shuffled, to leave out copies.
    drawn = rows.join(F.broadcast(sizes), "lang").where(draw * F.col("texts") <= SAMPLE_PER_LANGUAGE)
    sample = drawn.select("lang", "text").distinct()

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                parts = [gram_counts(t) for t in texts]
                grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([n for _, n in parts]), len(grams))
                yield pd.DataFrame({"lang": name, "gram": grams, "n": counts.astype(np.int64)})

    counts = sample.mapInPandas(tally, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(profiles)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text only.

    Texts that are null or have no letter get ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang", "score"])

    return with_code(docs).withColumn("_guess", classify(F.col(text))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")],
        F.col("_guess.lang").alias("lang_pred"),
        F.col("_guess.score").alias("score"),
    )
