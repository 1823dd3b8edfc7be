"""Fire and reading reports against their result SQL, and fire complexes
against a brute-force union-find."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ashfall.plans import fire_reports as fr
from ashfall.plans import reading_reports as rr
from tests.oracle import assert_same

CASES = [
    (fr.clean_fires_job, fr.CLEAN_FIRES_SQL),
    (fr.fire_quarantine_job, fr.FIRE_QUARANTINE_SQL),
    (fr.monthly_fire_counts_job, fr.MONTHLY_FIRE_COUNTS_SQL),
    (fr.fire_duration_by_class_job, fr.FIRE_DURATION_BY_CLASS_SQL),
    (fr.duplicate_fire_reports_job, fr.DUPLICATE_FIRE_REPORTS_SQL),
    (rr.clean_readings_job, rr.CLEAN_READINGS_SQL),
    (rr.reading_quarantine_job, rr.READING_QUARANTINE_SQL),
    (rr.dedup_readings_job, rr.DEDUP_READINGS_SQL),
    (rr.duplicate_reading_report_job, rr.DUPLICATE_READING_REPORT_SQL),
    (rr.state_daily_aqi_job, rr.STATE_DAILY_AQI_SQL),
    (rr.site_daily_peaks_job, rr.SITE_DAILY_PEAKS_SQL),
    (rr.site_rolling_mean_job, rr.SITE_ROLLING_MEAN_SQL),
    (rr.site_day_over_day_job, rr.SITE_DAY_OVER_DAY_SQL),
    (rr.site_coverage_job, rr.SITE_COVERAGE_SQL),
    (rr.peak_site_per_day_job, rr.PEAK_SITE_PER_DAY_SQL),
    (rr.late_readings_report_job, rr.LATE_READINGS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_quarantine_and_accepted_cover_every_row(spark, sf_mid):
    readings = rr._readings(spark, sf_mid)
    assert rr.reading_quarantine(readings).count() + rr.accepted_readings(readings).count() == readings.count()


def _miles(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 7917.6 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fire_complexes_match_union_find(spark, data_root, scale):
    clean = fr._clean(spark, f"{data_root}/{scale}")
    rows = fr._located(clean).select("Fire_ID", "start_date", "LATITUDE", "LONGITUDE").collect()
    ids = np.array([r.Fire_ID for r in rows])
    day = np.array([r.start_date.toordinal() for r in rows])
    lat = np.array([r.LATITUDE for r in rows], dtype=float)
    lon = np.array([r.LONGITUDE for r in rows], dtype=float)
    parent = {int(i): int(i) for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(rows)):
        d = _miles(lat[i], lon[i], lat[i + 1:], lon[i + 1:])
        close = np.nonzero((d <= 5.0) & (np.abs(day[i + 1:] - day[i]) <= 3))[0]
        for j in close:
            a, b = find(int(ids[i])), find(int(ids[i + 1 + j]))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.Fire_ID: (r.complex_id, r.fires_in_complex) for r in fr.fire_complexes_job(spark, f"{data_root}/{scale}").collect()}
    assert got == expected
    assert any(size > 1 for _, size in expected.values())


def test_links_of_dense_fires_grow_with_places(spark):
    """Made-up fires: 300 within two miles on two days, one three miles off, one far away and one twice in the table."""
    rows = [(i, dt.date(2014, 5, 1 + i % 2), 36.01 + i * 1e-4, -120.01) for i in range(300)]
    rows += [(300, dt.date(2014, 5, 4), 36.08, -120.01), (301, dt.date(2014, 5, 1), 40.0, -120.0),
             (302, dt.date(2014, 5, 1), 36.01, -120.01), (302, dt.date(2014, 5, 1), 45.0, -120.0)]
    fires = spark.createDataFrame(rows, "Fire_ID long, start_date date, LATITUDE double, LONGITUDE double")
    assert fr.place_links(fr.fire_places(fires)).count() < 20
    got = {(r.Fire_ID, r.complex_id, r.fires_in_complex) for r in fr.fire_complexes(fires).collect()}
    assert got == {(i, 0, 303) for i in (*range(301), 302)} | {(301, 301, 1)}
