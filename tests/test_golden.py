"""A small made-up study with answers worked out by hand.

Every longitude is -120, so a tenth of a degree of latitude is 6.9094 miles.
"""

from __future__ import annotations

import pytest

from ashfall.plans import pair_reports, study
from ashfall.sources.tables import FIRES_SCHEMA, READINGS_SCHEMA

# Made-up fire reports: (id, state, latitude, start, year, size).
FIRES = [
    (1, "CA", 36.0, "2014-05-02", 2014, 10.0),   # first study day
    (2, "CA", 36.3, "2014-05-02", 2014, 30.0),   # shares its start date and readings with 1
    (3, "AZ", 33.0, "2014-06-02", 2014, 100.0),  # last study day
    (4, "CA", 40.0, "2014-05-20", 2008, 50.0),   # lowest year kept
    (5, "AZ", 33.0, "2014-06-03", 2014, 5.0),    # a day after the period
    (6, "NV", 36.0, "2014-05-02", 2014, 5.0),    # state without a code mapping
    (7, "CA", 36.0, "2014-05-02", 2015, 5.0),    # year after the range
]
# Made-up readings: (id, state, latitude, date text, AQI of every pollutant, pollutant left NULL).
READINGS = [
    (1, "California", 36.1, "4/25/14", 10.0, None),   # day -7
    (2, "California", 36.1, "5/2/14", 99.0, None),    # day 0, in neither mean
    (3, "California", 36.1, "5/9/14", 30.0, None),    # day +7
    (4, "California", 35.8, "5/9/14", 60.0, "no2"),   # near fire 1 only; ranks last
    (5, "Arizona", 33.1, "6/1/14", 20.0, None),       # day -1
    (6, "Arizona", 33.1, "6/3/14", 80.0, None),       # day +1
    (7, "California", 40.1, "5/18/14", 50.0, None),   # before fire 4
    (8, "California", 40.1, "5/22/14", 45.0, None),   # after fire 4
    (9, "California", 36.1, "5/10/14", 500.0, None),  # day +8
    (10, "California", 36.1, "5/3/14", 500.0, "co"),  # required measure missing
    (11, "Arizona", 36.1, "5/3/14", 500.0, None),     # near fire 1 but another state
    (12, "Nevada", 36.1, "5/3/14", 500.0, None),      # state not studied
    (13, "California", None, "5/3/14", 500.0, None),  # no coordinate
]


@pytest.fixture(scope="module")
def inputs(spark):
    import datetime as dt

    fires = spark.createDataFrame(
        [(i, 100 + i, "Unit", f"FIRE {i}", d, 1, y, 1, "Lightning", None, None, size, "B", lat, -120.0, st, "C",
          "C", dt.date.fromisoformat(d)) for i, st, lat, d, y, size in FIRES], FIRES_SCHEMA)
    rows = []
    for i, st, lat, d, aqi, missing in READINGS:
        vals = {p: (None if p == missing else aqi) for p in ("co", "so2", "o3", "no2")}
        rows.append((i, d, vals["co"], 0.1, vals["so2"], 0.1, vals["o3"], 0.1, vals["no2"], 0.1, lat,
                     None if lat is None else -120.0, st, "C"))
    return fires, spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def pairs(inputs):
    return study.exposure_pairs(*inputs).cache()


def test_pairs(pairs):
    got = sorted((r.Fire_ID, r._c0, round(r.distance_miles, 4)) for r in pairs.collect())
    near, far = 6.9094, 13.8188
    assert got == sorted([(1, 1, near), (1, 2, near), (1, 3, near), (3, 5, near), (3, 6, near), (4, 7, near),
                          (4, 8, near), (1, 4, far), (2, 1, far), (2, 2, far), (2, 3, far)])


def test_distance_profile(pairs):
    rows = study.distance_profile(pairs).collect()
    assert [r.distance_category for r in rows] == ["10-50 miles", "Under 10 miles"]
    assert rows[0].avg_co_aqi == pytest.approx(49.75) and rows[0].avg_no2_aqi == pytest.approx(46.333333, abs=1e-6)
    assert rows[1].avg_co_aqi == pytest.approx(47.714286, abs=1e-6)


def test_daily_peaks(pairs):
    got = sorted((r.Fire_ID, r._c0, r.rn) for r in study.daily_peaks(pairs).collect())
    assert got == [(1, 1, 1), (1, 2, 1), (1, 3, 1), (3, 5, 1), (3, 6, 1), (4, 7, 1), (4, 8, 1)]


def test_before_after(pairs):
    rows = study.before_after(pairs).collect()
    assert len(rows) == 11
    means = {r.Fire_ID: (r.avg_CO_pre, r.avg_CO_post, r.avg_NO2_pre, r.avg_NO2_post) for r in rows}
    assert means[1] == means[2] == (10.0, 40.0, 10.0, 30.0)
    assert means[3] == (20.0, 80.0, 20.0, 80.0)
    assert means[4] == (50.0, 45.0, 50.0, 45.0)


def test_size_correlations(pairs):
    r = study.size_correlations(study.before_after(pairs)).first()
    assert r.corr_fire_size_co == pytest.approx(0.935130, abs=1e-6)
    assert r.corr_fire_size_co_diff == pytest.approx(0.417773, abs=1e-6)
    assert r.corr_fire_size_no2 == pytest.approx(0.965511, abs=1e-6)
    assert r.corr_fire_size_no2_diff == pytest.approx(0.616168, abs=1e-6)


def test_ranked_pairs_puts_null_last(pairs):
    ranks = {(r.Fire_ID, r._c0): r.rn for r in study.ranked_pairs(pairs).collect()}
    assert ranks[(1, 4)] == 3 and ranks[(1, 3)] == 1 and ranks[(2, 3)] == 2


def test_per_fire_exposure_counts_copies_as_pairs_but_not_as_readings(inputs):
    fires, readings = inputs
    got = {r.Fire_ID: r for r in pair_reports.per_fire_exposure(fires, readings.union(readings)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one = got[1]
    assert (one.pairs, one.readings, one.sites, one.max_no2_aqi) == (8, 4, 2, 99.0)
    assert one.min_distance == pytest.approx(6.9094, abs=1e-4) and one.avg_no2_aqi == pytest.approx(139 / 3)


def test_shared_readings_count_their_copies(inputs):
    fires, readings = inputs
    got = sorted(map(tuple, pair_reports.readings_shared_by_fires(fires, readings.union(readings)).collect()))
    assert got == [(1, 2, 4), (2, 2, 4), (3, 2, 4)]
