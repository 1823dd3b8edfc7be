"""Exact deduplication against a lasting index of text digests.

The index is a table in a shared folder, bucketed and sorted by digest, with the id
that stands for each text.  A delivery of documents is reduced to one row per digest,
a sort-merge anti-join finds the digests that the index lacks, and these are appended.
The index is read bucket by bucket, so only the delivery is shuffled.

A delivery that is repeated after a failure finds its own digests in the index and
gives the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.llm.common import lower_ascii, read_documents, whole
from ashfall.operators.materialize import materialized
from ashfall.session import scratch_dir

# Digests of more than this share of all rows are joined by broadcast; there can be no more than its inverse.
HOT_SHARE = 1 / 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; NULL counts as empty."""
    return F.unhex(F.sha2(lower_ascii(whole(text)), 256))


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> str:
    """The name of the index table stored in ``path``, which is created if it's missing.

    ``buckets`` is fixed when an index is created and must be the same ever after; by
    default it is the session's number of shuffle partitions.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {count} BUCKETS LOCATION '{path}'")
    return name


def add_texts(texts: DataFrame, index: str) -> None:
    """Append to the index those of ``texts`` (digest, keep_id), one row per digest, that it lacks."""
    known = texts.sparkSession.table(index).select("digest").hint("merge")
    texts.join(known, "digest", "left_anti").select("digest", "keep_id").write.insertInto(index)


def _digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return materialized(docs.select(
        F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "digests")


def _by_text(rows: DataFrame) -> DataFrame:
    """One row per digest: the last row by id and its number of copies."""
    last = F.max(F.struct("id", "row"))
    return rows.groupBy("digest").agg(last.alias("last"), F.count(F.lit(1)).alias("copies"))


def _verdicts(rows: DataFrame, index: str) -> DataFrame:
    """Every row with the id that stays, the copies among ``rows``, and whether the row itself stays.

    A third of all rows may share one text, so the few texts with very many copies are
    joined by broadcast and only the others by digest.
    """
    kept = rows.sparkSession.table(index)
    texts = materialized(_by_text(rows).join(kept.hint("merge"), "digest").select(
        "digest", "keep_id", "copies", F.col("last.row").alias("last_row"),
        F.col("last.id").eqNullSafe(F.col("keep_id")).alias("own")), "digests")
    limit = rows.count() * HOT_SHARE
    hot = F.broadcast(texts.where(F.col("copies") > limit))
    found = rows.join(hot, "digest").unionByName(
        rows.join(hot, "digest", "left_anti").join(texts.where(F.col("copies") <= limit), "digest"))
    return found.withColumn("kept", F.col("own") & (F.col("row") == F.col("last_row")))


def deduplicate(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                buckets: int | None = None) -> DataFrame:
    """What the index in ``path`` says about a delivery of documents, after adding its new texts.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id that stands for
    the text: of the first delivery that held it, the largest), ``group_size`` (rows of
    this delivery with the text), ``kept`` and ``text_sha256``.  Texts are equal if they
    are identical after lower-casing A-Z; NULL is the empty text.  Of repeated rows one
    is kept; rows without an id stand behind all others.  Other columns are not looked
    at.  An empty delivery gives an empty result.
    """
    index = open_index(docs.sparkSession, path, docs.schema[doc_id].dataType.simpleString(), buckets)
    rows = _digests(docs, doc_id, text)
    add_texts(_by_text(rows).select("digest", F.col("last.id").alias("keep_id")), index)
    return _result(_verdicts(rows, index), doc_id)


def _result(verdicts: DataFrame, doc_id: str) -> DataFrame:
    return verdicts.select(F.col("id").alias(doc_id), "keep_id", F.col("copies").alias("group_size"), "kept",
                           F.lower(F.hex("digest")).alias("text_sha256"))


def exact_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, judged with a new index.

    The document with the largest id stays.  The half with the larger ids is therefore
    delivered first, and the texts of the other half are then checked against it.
    """
    rows = _digests(read_documents(spark, folder), "doc_id", "text")
    index = open_index(spark, scratch_dir(spark, "digest-index"))
    middle = rows.agg(F.percentile_approx("id", 0.5).alias("middle")).first()["middle"]
    later = F.coalesce(F.col("id") >= F.lit(middle), F.lit(False))
    for delivery in (rows.where(later), rows.where(~later)):
        add_texts(_by_text(delivery).select("digest", F.col("last.id").alias("keep_id")), index)
    return _result(_verdicts(rows, index), "doc_id")
