"""Quality rules whose limits follow each language and source.

Every document is measured (repeated lines and word windows, symbols, word
length).  Two fixed base rules drop fragments and texts that mostly repeat
themselves.  The other limits adapt: KLL quantile sketches of each measure are
built per language and source, merged per language and over everything, and a
document is dropped when a measure lies far outside the usual range of its own
group.  A group of fewer than ``min_rows`` documents uses the sketch of its
language, and a small language the sketch of all documents.

Everything is built from DataFrame functions.  The sketches are partially
aggregated before the shuffle, so a source that holds a third of all documents
costs a few kilobytes per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.llm.common import WHITE, let, read_documents, whole, words
from ashfall.operators.materialize import materialized

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ("word_chars", "n_words", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Measure -> least distance between the median and a limit, so that groups of
# nearly identical documents do not drop harmless deviations.  That of repeated
# words is below the base rule's 20%, or the group's own limit would never count.
MEASURES: Mapping[str, float] = {
    "chars_per_word": 3.0,
    "symbols_per_char": 0.1,
    "repeated_lines": 0.3,
    "repeated_words": 0.1,
}


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more.

    ``hashes`` holds one hash per word.  Windows are compared by a 64-bit hash
    of their word hashes.  Only texts with a repeated window are sorted.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

        positions = F.sort_array(F.transform(let(order, repeats), lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            positions, start,
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
            lambda a: a["n"])

    found = let(windows(hashes),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(hashes) < WINDOW, F.lit(0)).otherwise(found)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts of each whole text.

    Adds word_chars, n_words, n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier line) and n_repeat_words.  A NULL
    text counts as empty.  Columns of these names in ``docs`` are replaced.
    """
    t = whole(text)
    lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    by_word = let(F.transform(words(t), lambda w: F.xxhash64(w)),
                  lambda h: F.struct(F.size(h).alias("n"), repeated_words(h).alias("repeats")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    kept = [c for c in docs.columns if c != text and c.lower() not in COUNTS]
    counted = docs.select(
        *kept,
        F.length(F.translate(t, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        by_word.alias("_words"), by_line.alias("_lines"))
    return counted.select(
        *kept, "word_chars", "n_symbols",
        F.col("_words.n").cast("long").alias("n_words"),
        F.col("_words.repeats").cast("long").alias("n_repeat_words"),
        F.col("_lines.n").cast("long").alias("n_lines"),
        (F.col("_lines.n") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"))


def _measures() -> dict[str, Column]:
    return {
        "chars_per_word": F.try_divide(F.col("word_chars"), F.col("n_words")),
        "symbols_per_char": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
        "repeated_lines": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": F.try_divide(F.col("n_repeat_words"), F.col("n_words")),
    }


def group_limits(measured: DataFrame, lang: str = "lang", source: str = "source", min_rows: int = 100,
                 spread: float = 4.0) -> DataFrame:
    """The accepted range of every measure per (lang, source).

    A range reaches ``spread`` times as far from the median as the 5% and 95%
    quantiles do, and at least by the measure's own slack.
    """
    sketches = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        *[F.kll_sketch_agg_double(m).alias(name) for name, m in _measures().items()],
        F.count(F.lit(1)).alias("_n"))
    sketches = materialized(sketches)
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES] + [F.sum("_n").alias("_n")]
    by_lang, overall = sketches.groupBy("_lang").agg(*merged), sketches.agg(*merged)
    by_lang = by_lang.select(F.col("_lang").alias("_l"), *[F.col(c).alias(f"lang_{c}") for c in [*MEASURES, "_n"]])
    overall = overall.select(*[F.col(c).alias(f"all_{c}") for c in [*MEASURES, "_n"]])
    # One row of overall sketches beside every group.
    groups = (sketches.join(by_lang, F.col("_lang").eqNullSafe(F.col("_l")))
              .join(F.broadcast(overall), F.lit(True)))

    def limits(name: str) -> list[Column]:
        best = (F.when(F.col("_n") >= min_rows, F.col(name))
                .when(F.col("lang__n") >= min_rows, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}")))
        low, mid, high = (F.kll_sketch_get_quantile_double(best, F.lit(q)) for q in (0.05, 0.5, 0.95))
        slack = F.lit(MEASURES[name])
        return [(mid - F.greatest(slack, spread * (mid - low))).alias(f"{name}_low"),
                (mid + F.greatest(slack, spread * (high - mid))).alias(f"{name}_high")]

    return groups.select("_lang", "_source", *[c for name in MEASURES for c in limits(name)])


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_rows: int = 100) -> DataFrame:
    """``docs`` without the text, with its counts, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ten words or more than 20%
    repeated words; otherwise it is kept when every measure lies within the
    limits of its language and source.  NULL languages and sources form groups
    of their own.  An empty table gives an empty result.
    """
    measured = materialized(measure(docs.drop("base_failed", "kept"), text))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    sound = measured.where(~failed)
    limits = group_limits(sound, lang, source, min_rows)
    within = F.lit(True)
    for name, value in _measures().items():
        within &= F.coalesce(value.between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    joined = measured.join(
        limits, measured[lang].eqNullSafe(limits["_lang"]) & measured[source].eqNullSafe(limits["_source"]), "left")
    return joined.select(*measured.columns, failed.alias("base_failed"), (~failed & within).alias("kept"))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict and the counts of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    return quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
