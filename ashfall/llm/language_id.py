"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams in order of rank
(Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).  A document's own
ranking is compared with every profile: each of its n-grams adds the number of
places it is out of place, or the full profile length where the profile lacks it.
The profile at the least distance names the language.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.llm.common import read_documents

PROFILE = 300
UNKNOWN = "und"
CHAR_BITS = 20
SHORT = 20
# Texts whose n-grams are counted at once, which bounds a task's memory.
TOGETHER = 500


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.int64, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams (one to three letters) of a whole text and their counts.

    Words are lower-cased and parted by single blanks, which belong to the
    n-grams; everything that is not a letter counts as a blank.  An n-gram is one
    number: its length, then its letters.
    """
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))] & ((1 << CHAR_BITS) - 1)
    pairs = (codes[:-1] << CHAR_BITS) | codes[1:]
    triples = (pairs[:-1] << CHAR_BITS) | codes[2:]
    grams = np.concatenate((codes[codes != 0] | (1 << 60), pairs | (2 << 60), triples | (3 << 60)))
    return np.unique(grams, return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, in order; ties by the n-gram's number."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def labelled(docs: DataFrame, text: str, lang: str, max_languages: int) -> DataFrame:
    """``lang`` and ``text`` of every document in one of the most frequent languages."""
    known = docs.where(F.col(lang).isNotNull())
    frequent = (known.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
                .orderBy(F.desc("_n"), "_lang").limit(max_languages))
    return (known.join(F.broadcast(frequent), F.col(lang) == F.col("_lang"))
            .select(F.col(lang).alias("lang"), F.col(text).alias("text")))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   max_languages: int = 1000) -> dict[str, list[int]]:
    """The profile of every language in ``lang``.

    Profiles are learnt from all documents of the ``max_languages`` most frequent
    languages; the driver receives only the finished profiles.  Rows without a
    language are not used.
    """

    def count(batches):
        for rows in batches:
            for name, texts in rows.groupby("lang")["text"]:
                for first in range(0, len(texts), TOGETHER):
                    found = [ngram_counts(t) for t in texts.iloc[first:first + TOGETHER]]
                    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                    totals = np.bincount(place, np.concatenate([c for _, c in found]), len(grams))
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": totals.astype(np.int64)})

    totals = labelled(docs, text, lang, max_languages).mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """``lang`` and ``score`` (1: same ranking, 0: nothing in common) of a text.

    A NULL text, a text without letters, or an empty set of profiles gives
    ``und`` with score 0.  Equal distances go to the first language by name.
    """
    names = sorted(profiles)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        ranks = []
        for name in names:
            grams = np.array(profiles[name], dtype=np.int64)
            order = np.argsort(grams)
            ranks.append((grams[order], order))
        found = []
        for t in texts:
            own = ranked(*ngram_counts(t))
            best = (UNKNOWN, 0.0)
            if len(own):
                here = np.arange(len(own))
                for name, (grams, rank) in zip(names, ranks):
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    apart = np.where(grams[at] == own, np.abs(rank[at] - here), PROFILE)
                    score = 1.0 - float(apart.sum()) / (PROFILE * len(own))
                    if best[0] == UNKNOWN or score > best[1]:
                        best = (name, score)
            found.append(best)
        return pd.DataFrame(found, columns=["lang", "score"])

    return nearest(text)


def least_score(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", lang: str = "lang",
                max_languages: int = 1000) -> float:
    """The score below which a text is in none of the languages of ``profiles``.

    Short texts score lower than long ones, so it is half of what 99% of the first
    ``SHORT`` characters of all labelled documents reach.  0 without labelled documents.
    """
    starts = labelled(docs.withColumn(text, F.left(text, F.lit(SHORT))), text, lang, max_languages)
    found = starts.select(identify(F.col("text"), profiles).alias("found")).where(F.col("found.lang") != UNKNOWN)
    (low,) = found.agg(F.percentile_approx("found.score", 0.01)).first()
    return (low or 0.0) / 2


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out of
    the learning.
    """
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
