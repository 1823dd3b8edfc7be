"""Helpers shared by the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ashfall.config import StudyConfig
from ashfall.session import shared_dir
from ashfall.sources.tables import read_table

DEFAULT = StudyConfig()


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def output_root(spark: SparkSession, area: str) -> str:
    """Folder for the stored tables of one area of work, below the shared folder."""
    return f"{shared_dir(spark)}/ashfall/{area}"

