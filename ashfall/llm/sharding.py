"""Sharding by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone
(Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014),
with no table of ring positions.  Adding a shard moves only the rows that the new
shard takes; no row moves between old shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.llm.common import read_documents, whole
from ashfall.operators.materialize import materialized


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key, from 0 to ``shards`` - 1.

    Every key jumps ahead to the next shard count at which it would move, and
    stays at the last one below ``shards``.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = ahead < shards
        moving = moving[inside]
        shard[moving] = ahead[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a row with this key (any type; equal keys share a shard)."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    return _jump(shards)(F.xxhash64(key))


def _jump(shards: int) -> Callable[[Column], Column]:
    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))
    return jump


def assign_shards(docs: DataFrame, key: str, shards: int, part_rows: int = 100_000) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, from 0 without gaps)
    and ``grown_shard`` (its shard if there were one more).

    Slots are numbered within parts of about ``part_rows`` rows, dealt by a hash
    of the key, and shifted by the rows of the earlier parts, so no task sorts a
    whole shard.  Rows with equal or NULL keys share a shard and get slots of
    their own.  ``docs`` should hold only the columns to keep per row; columns of the
    three added names are replaced.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    placed = materialized(docs.select(
        "*", shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard")))
    parts = placed.count() // (part_rows * shards) + 1
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(parts))
    dealt = placed.withColumn("_part", part)
    # At most shards x parts rows, one per part_rows documents beyond the first of each shard.
    counts = dealt.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_part").orderBy(*[F.col(c) for c in docs.columns])
    return (dealt.withColumn("_place", F.row_number().over(within) - 1).join(offsets, ["shard", "_part"])
            .withColumn("slot", (F.col("_place") + F.col("_before")).cast("long"))
            .select(*docs.columns, "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``docs`` as Parquet below ``path``, one folder ``shard=N`` per shard."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def sharding_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25.

    A NULL text has no bytes: size 8 and checksum 0.
    """
    text = whole("text")
    docs = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
