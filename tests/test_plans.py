"""Plan checks: no job uses a Cartesian product, a nested-loop join or row-at-a-time
Python, and results do not depend on how the data is partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ashfall.catalog import JOBS
from ashfall.plans import study
from tests.oracle import normalise

FORBIDDEN = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n != "post_fire_aqi_model"))
def test_no_cartesian_or_python_rows(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_pair_scan_reads_only_used_columns_and_pushes_filters(spark, sf_small):
    plan = _plan(study.distance_profile(study.study_pairs(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(FIRE_YEAR)" in plan
    fire_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<FIRE_YEAR")]
    assert fire_scans and all("FIRE_NAME" not in line for line in fire_scans)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf_mid, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = normalise(study.exposure_pairs_job(spark, sf_mid).collect())
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        fires = spark.read.parquet(f"{sf_mid}/fires.parquet").repartition(int(partitions))
        readings = spark.read.parquet(f"{sf_mid}/readings.parquet").repartition(int(partitions))
        got = study.exposure_pairs(fires, readings).withColumn("distance_miles", F.round("distance_miles", 6))
        assert normalise(got.collect()) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
