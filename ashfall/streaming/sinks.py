"""Stored tables that streaming queries update batch by batch."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ashfall.sources import fs
from ashfall.sources.publish import complete, write_dataframe


class BatchVersions:
    """Versions of a table, one per micro-batch id; the newest complete one is current.

    A batch replayed after a restart finds its version already complete and
    skips the write, so each batch id yields exactly one version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self, batch_id: int) -> str | None:
        folder = f"{self.root}/batch-{batch_id:012d}"
        for attempt in fs.list_names(self.spark, folder):
            if attempt.startswith("attempt-") and complete(self.spark, f"{folder}/{attempt}"):
                return f"{folder}/{attempt}"
        return None

    def write(self, df: DataFrame, batch_id: int) -> str:
        found = self._version(batch_id)
        if found is not None:
            return found
        path = f"{self.root}/batch-{batch_id:012d}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return write_dataframe(df, path)

    def latest(self) -> str | None:
        for name in reversed(fs.list_names(self.spark, self.root)):
            if name.startswith("batch-"):
                found = self._version(int(name.split("-")[1]))
                if found is not None:
                    return found
        return None

    def read(self, schema=None) -> DataFrame:
        path = self.latest()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no complete version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)


class KeyedDeltas:
    """A keyed table stored as the changed rows of each micro-batch.

    Each batch writes only its own rows, once per batch id (a replayed batch
    finds its rows already complete and skips them).  Reading takes, for every
    key, the row of the latest batch, over an optional base table that ranks
    below all batches: the merge happens in one grouped aggregation at read
    time instead of a rewrite of the whole table per batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.versions = BatchVersions(spark, root)
        self.spark = spark
        self.keys = keys

    def write(self, df: DataFrame, batch_id: int) -> str:
        return self.versions.write(df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    def batches(self) -> list[str]:
        found = []
        for name in fs.list_names(self.spark, self.versions.root):
            if name.startswith("batch-"):
                path = self.versions._version(int(name.split("-")[1]))
                if path is not None:
                    found.append(path)
        return found

    def read(self, schema: T.StructType, base: DataFrame | None = None) -> DataFrame:
        cols = [f.name for f in schema.fields]
        parts = [] if base is None else [base.select(*cols).withColumn("_batch", F.lit(-1).cast("long"))]
        paths = self.batches()
        if paths:
            parts.append(self.spark.read.schema(T.StructType([*schema.fields, T.StructField("_batch", T.LongType())]))
                         .parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_batch")).alias("_row")
        return rows.groupBy(*self.keys).agg(latest).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
