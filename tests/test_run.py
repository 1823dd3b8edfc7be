"""The whole study: publication, reruns, restarts and failures."""

from __future__ import annotations

import pytest
from ashfall.plans.study import DAILY_PEAKS_SQL, EXPOSURE_PAIRS_SQL
from ashfall.session import scratch_dir
from ashfall.sources import fs


def _counts(df):
    return {r.result: r.rows for r in df.collect()}


def _paths(folder):
    return f"{folder}/fires.parquet", f"{folder}/readings.parquet"


def test_csv_results_are_compressed(spark):
    from ashfall.sources import fs
    from ashfall.sources.publish import read_output, write_dataframe

    df = spark.range(1000).selectExpr("id % 3 AS fire", "'the same words in every row' AS text")
    path = write_dataframe(df, scratch_dir(spark, "csv-size"), "csv")
    parts = [n for n in fs.list_names(spark, path) if n.startswith("part-")]
    assert parts and all(n.endswith(".csv.gz") for n in parts)
    assert read_output(spark, path, "csv", df.schema).count() == 1000


def test_csv_results_keep_empty_missing_and_broken_lines(spark):
    from ashfall.sources.publish import read_output, write_dataframe

    rows = [(1, ""), (2, None), (3, "two\nlines"), (4, 'a "quoted", name ')]
    df = spark.createDataFrame(rows, "id long, name string")
    path = write_dataframe(df, scratch_dir(spark, "csv-values"), "csv")
    assert sorted(map(tuple, read_output(spark, path, "csv", df.schema).collect())) == rows
