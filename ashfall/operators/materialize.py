"""Cutting lineage with a written table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ashfall.session import PARQUET_OPTIONS, scratch_dir


def materialized(df: DataFrame, label: str = "materialized") -> DataFrame:
    """``df`` written once as Parquet to a new folder below the shared folder and
    read back from there.

    One job computes and writes it; later reads, and tasks retried after an
    executor is lost, read the files instead of recomputing the input.  Unlike
    a cached result it survives the loss of executors.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.parquet(path)
