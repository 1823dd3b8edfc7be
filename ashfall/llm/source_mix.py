"""Mixing sources to target weights.

Each source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own size; what a capped source cannot take goes to
the others by weight, until every source fits (water-filling).  A source's
target is then taken as whole repetitions of all its documents plus a seeded
sample for the fraction left over.

The sample draws documents in a seeded random order until the words add up, and the
last one drawn is chosen by its size to come nearest to the target.  Every document in
the mix is there whole, repetitions too.  A source is divided into parts of about
``part_rows`` documents by a hash of the document id and every part gives its
own share, so no task holds a whole source.  Everything is a DataFrame
function, and a rerun takes the same words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.llm.common import WORD, read_documents, whole
from ashfall.operators.materialize import materialized


def water_fill(sources: DataFrame, total: Column, size: str, weight: str, max_epochs: float) -> DataFrame:
    """``sources`` with ``target``: its share of ``total``, capped at ``max_epochs`` times its size.

    Sources fill up in the order of cap / weight.  While the k first ones are
    full, the rest share what is left by weight, so a source is full exactly
    when its share at its turn would exceed its cap.  Works on one row per
    source, in one task; the targets add up to ``total`` or to all caps.
    """
    cap = F.lit(float(max_epochs)) * F.col(size)
    order = Window.orderBy(cap / F.col(weight), F.col(weight), F.col(size))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shared = (sources
              .withColumn("_cap", cap)
              .withColumn("_level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                          / F.sum(weight).over(onward)))
    full = F.col("_level") * F.col(weight) >= F.col("_cap")
    # The level of the first source that is not full holds for all after it.
    level = F.first(F.when(~full, F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.least(F.col("_cap"), F.coalesce(level, F.col("_level")) * F.col(weight))
    return shared.withColumn("target", F.when(full, F.col("_cap")).otherwise(share)).drop("_cap", "_level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7, part_rows: int = 5_000,
                doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``docs``, which has a ``size`` column.

    Sources in code-point order, NULL last, get the repeating ``weights``; the
    mix holds ``share`` times all words.  ``taken`` is the number of words the
    mix takes from a document, repetitions counted: a whole multiple of its size.  A source without words has target 0.  An empty table gives an empty result.
    Columns of the three added names in ``docs`` are replaced.
    """
    docs = materialized(docs.drop("source_size", "target", "taken"))
    sizes = materialized(docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(size).cast("long").alias("source_size"), F.count(F.lit(1)).alias("_rows")))
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    weighed = sizes.withColumn("_weight", weight)
    total = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    targets = water_fill(weighed.withColumn("_total", total), F.col("_total"), "source_size", "_weight", max_epochs)
    targets = materialized(targets.drop("_weight", "_total"))

    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    drawn = F.xxhash64(F.lit(seed), F.col(doc_id))
    parts = F.ceil(F.col("_rows") / F.lit(part_rows))
    dealt = (docs.join(targets, docs[source].eqNullSafe(targets["_source"]))
             .withColumn("_whole", F.floor(epochs))
             .withColumn("_rest", epochs - F.floor(epochs))
             .withColumn("_drawn", drawn)
             .withColumn("_part", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), parts)))
    part = Window.partitionBy("_source", "_part")
    order = part.orderBy("_drawn", doc_id, size)
    until = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quota = F.round(F.col("_rest") * F.sum(size).over(part))
    # Sizes are never negative, so the documents that fit are the first ones of a part.
    fits = F.col("_until") <= F.col("_quota")
    sums = F.struct(F.count(F.when(fits, 1)).over(part).alias("n"),
                    (F.col("_quota") - F.coalesce(F.max(F.when(fits, F.col("_until"))).over(part), F.lit(0))).alias("missing"),
                    (F.min(F.when(~fits, F.col("_until"))).over(part) - F.col("_quota")).alias("over"))
    # One more document is taken, or the next one in exchange for one of the first.
    gap = F.abs(F.col(size) - F.when(fits, F.col("_sums.over")).otherwise(F.col("_sums.missing")))
    best = F.min(F.when(gap < F.col("_sums.missing"), F.struct(gap.alias("gap"), "_place"))).over(part)["_place"]
    first = F.col("_place") <= F.col("_sums.n") + F.coalesce(F.col("_best") <= F.col("_sums.n"), F.lit(False)).cast("int")
    chosen = first != F.coalesce(F.col("_place") == F.col("_best"), F.lit(False))
    extra = F.when(chosen, F.col(size)).otherwise(0)
    return (dealt.withColumn("_until", until).withColumn("_place", F.row_number().over(order))
            .withColumn("_quota", quota).withColumn("_sums", sums).withColumn("_best", best)
            .withColumn("taken", (F.col("_whole") * F.col(size) + extra).cast("long"))
            .select(*docs.columns, "source_size", "target", "taken"))


def take_mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` as the mix takes them, with the options of ``mix_sources``.

    A document taken k times gives k equal rows, one not taken gives none.  Every row
    counts for itself, also where ids are NULL or repeated; NULL and empty texts have no
    words and are never taken.
    """
    # The rows travel as one column, so their names cannot clash with the mix's own.
    sized = docs.select(
        F.xxhash64("doc_id", text).alias("key"), "source", F.struct(*docs.columns).alias("doc"),
        F.regexp_count(whole(text), F.lit(WORD)).cast("long").alias("size"))
    taken = mix_sources(sized, doc_id="key", **options).where(F.col("taken") > 0)
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return taken.select("doc", F.explode(times)).select("doc.*")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_documents(spark, folder).select(
        "doc_id", "source", F.regexp_count(whole("text"), F.lit(WORD)).cast("long").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
