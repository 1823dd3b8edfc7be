"""The study's core reports against their result SQL, at two scales."""

from __future__ import annotations

import pytest

from ashfall.plans import study
from tests.oracle import assert_same

CASES = [
    (study.exposure_pairs_job, study.EXPOSURE_PAIRS_SQL),
    (study.exposure_pairs_all_dates_job, study.EXPOSURE_PAIRS_ALL_DATES_SQL),
    (study.distance_profile_job, study.DISTANCE_PROFILE_SQL),
    (study.daily_peaks_job, study.DAILY_PEAKS_SQL),
    (study.ranked_pairs_job, study.RANKED_PAIRS_SQL),
    (study.before_after_job, study.BEFORE_AFTER_SQL),
    (study.size_correlations_job, study.SIZE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_distance_profile_sorted_by_label(spark, sf_mid):
    labels = [r.distance_category for r in study.distance_profile_job(spark, sf_mid).collect()]
    assert labels == sorted(labels)


def test_pairs_from_date_partitioned_store(spark, sf_mid):
    from ashfall.session import scratch_dir
    from tests.oracle import normalise

    fires = spark.read.parquet(f"{sf_mid}/fires.parquet")
    readings = spark.read.parquet(f"{sf_mid}/readings.parquet")
    path = study.store_clean_readings(readings, f"{scratch_dir(spark, 'store-test')}/readings")
    stored = spark.read.parquet(path)
    pairs = study.exposure_pairs_from_store(fires, stored)
    assert normalise(pairs.collect()) == normalise(study.exposure_pairs(fires, readings).collect())
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date_Local" in plan
