"""Reports over the pair table against their result SQL; estimates against exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ashfall.plans import pair_reports as pr
from ashfall.plans import study
from tests.oracle import assert_same

CASES = [
    (pr.offset_profile_job, pr.OFFSET_PROFILE_SQL),
    (pr.distance_offset_profile_job, pr.DISTANCE_OFFSET_PROFILE_SQL),
    (pr.distance_profile_by_state_job, pr.DISTANCE_PROFILE_BY_STATE_SQL),
    (pr.pairs_by_start_date_job, pr.PAIRS_BY_START_DATE_SQL),
    (pr.month_profile_job, pr.MONTH_PROFILE_SQL),
    (pr.size_class_distance_profile_job, pr.SIZE_CLASS_DISTANCE_PROFILE_SQL),
    (pr.county_exposure_job, pr.COUNTY_EXPOSURE_SQL),
    (pr.per_fire_exposure_job, pr.PER_FIRE_EXPOSURE_SQL),
    (pr.per_fire_before_after_job, pr.PER_FIRE_BEFORE_AFTER_SQL),
    (pr.size_class_change_job, pr.SIZE_CLASS_CHANGE_SQL),
    (pr.cause_change_job, pr.CAUSE_CHANGE_SQL),
    (pr.top_fires_by_no2_change_job, pr.TOP_FIRES_BY_NO2_CHANGE_SQL),
    (pr.readings_shared_by_fires_job, pr.READINGS_SHARED_BY_FIRES_SQL),
    (pr.nearest_reading_per_fire_job, pr.NEAREST_READING_PER_FIRE_SQL),
    (pr.fires_without_readings_job, pr.FIRES_WITHOUT_READINGS_SQL),
    (pr.daily_peaks_per_fire_job, pr.DAILY_PEAKS_PER_FIRE_SQL),
    (pr.size_correlations_per_fire_job, pr.SIZE_CORRELATIONS_PER_FIRE_SQL),
    (pr.size_correlations_by_state_job, pr.SIZE_CORRELATIONS_BY_STATE_SQL),
    (pr.size_change_regression_job, pr.SIZE_CHANGE_REGRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_top_fires_order(spark, sf_mid):
    rows = pr.top_fires_by_no2_change_job(spark, sf_mid).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    changes = [r.change for r in rows]
    assert changes == sorted(changes, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, scale):
    pairs = pr._pairs(spark, f"{data_root}/{scale}")
    est = {r.distance_category: r for r in pr.approx_no2_quantiles(pairs).collect()}
    banded = pairs.where(F.col("no2_aqi").isNotNull() & ~F.isnan("no2_aqi")).select(
        pr._band(pr.DEFAULT), "no2_aqi")
    for band, group in _groups(banded).items():
        values = sorted(group)
        n = len(values)
        for q, got in ((0.5, est[band].no2_p50), (0.9, est[band].no2_p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def _groups(df):
    out = {}
    for r in df.collect():
        out.setdefault(r[0], []).append(r[1])
    return out


def test_distinct_sites_estimate(spark, sf_mid):
    pairs = pr._pairs(spark, sf_mid)
    exact = pairs.groupBy("Fire_ID").agg(F.countDistinct("Final_Latitude", "Final_Longitude").alias("n"))
    joined = pr.approx_distinct_sites_per_fire(pairs).join(exact, "Fire_ID").collect()
    assert joined
    for r in joined:
        assert abs(r.sites_estimate - r.n) <= max(1, 0.05 * r.n)


def test_sums_per_site_and_day_stand_for_all_pairs(spark, sf_small):
    fires, readings = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("fires", "readings"))
    key = ["Fire_ID", "date_diff_fire_pollution"]
    pairs = study.exposure_pairs(fires, readings).groupBy(*key).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("no2_aqi"), F.count("co_aqi"))
    sums = study.exposure_sums(fires, readings).groupBy(*key).agg(F.sum("pairs"), F.sum("no2_sum"), F.sum("co_n"))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, pairs.collect()))
