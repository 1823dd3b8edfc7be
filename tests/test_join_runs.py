"""Pairs come out in runs that repeat, which stored pairs are compressed by."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from ashfall.operators.proximity import grid_pairs


def test_a_fire_meets_the_readings_of_a_site_in_one_run_by_day(spark):
    """Made-up fires and readings: three sites near the fires, their readings mixed in the table."""
    fires = spark.sql("SELECT id AS fire, 36.0D AS lat, -120.0D AS lon, 'A' AS state, DATE'2014-05-08' AS start "
                      "FROM range(4)")
    readings = spark.sql("SELECT id AS reading, 36.01D + (id % 3) / 100D AS site_lat, -120.01D AS site_lon, "
                         "'A' AS site_state, date_add(DATE'2014-05-01', int(id * 7 % 15)) AS day FROM range(300)")
    pairs = grid_pairs(fires, readings, event_point=("lat", "lon"), site_point=("site_lat", "site_lon"),
                       event_day="start", reading_day="day", days_before=7, days_after=7, radius=20.0,
                       earth_radius=3958.8, states=("state", "site_state"))
    rows = pairs.collect()
    assert sorted((r.fire, r.reading) for r in rows) == [(f, r) for f in range(4) for r in range(300)]
    runs = [(key, [r.day for r in run]) for key, run in
            groupby(rows, lambda r: (r.fire, r.site_lat, (r.day - dt.date(1970, 1, 1)).days // 15))]
    assert len(runs) == len({key for key, _ in runs})
    assert all(days == sorted(days) for _, days in runs)
