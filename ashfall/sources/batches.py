"""An append-only table that takes each batch exactly once.

Layout under the table's folder:

    batches/<batch id>/attempt-<n>/   Parquet written by Spark, ``_SUCCESS`` last
    _log/<batch id>.json               commit record, written atomically after it

A batch counts once its commit record exists.  A rerun with the same batch id
finds the record and adds nothing; a run stopped part way leaves an attempt
without a record, which readers ignore and the next run replaces with a new
attempt.  Nothing is deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ashfall.sources import fs
from ashfall.sources.publish import write_dataframe


class AppendOnceTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[dict]:
        """Commit records, in commit order."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/_log")
                 if n.endswith(".json") and not n.startswith("_")]
        records = [json.loads(fs.read_text(self.spark, f"{self.root}/_log/{n}")) for n in names]
        return sorted(records, key=lambda r: (r["committed_ns"], r["batch"]))

    def has(self, batch: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/_log/{batch}.json")

    def append(self, df: DataFrame, batch: str) -> bool:
        """Add ``df`` as batch ``batch`` unless it was added before; True when added."""
        if self.has(batch):
            return False
        path = f"{self.root}/batches/{batch}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_dataframe(df, path)
        record = {"batch": batch, "path": path, "committed_ns": time.time_ns()}
        try:
            fs.write_text_once(self.spark, f"{self.root}/_log", f"{batch}.json", json.dumps(record))
        except FileExistsError:
            return False
        return True

    def read(self, schema) -> DataFrame:
        """All committed batches as one table."""
        records = self.committed()
        if not records:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[r["path"] for r in records])
