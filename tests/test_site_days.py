"""Daily site series against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ashfall.plans import site_days

POLLUTANTS = ("co", "no2", "o3", "so2")
DAY = dt.timedelta(days=1)


def miles(a, b):
    (p1, l1), (p2, l2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(min(h, 1.0)))


def short_date(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
        return None
    month, day, year = map(int, text.split("/"))
    try:
        return dt.date(2000 + year, month, day)
    except ValueError:
        return None


def as_date(value):
    return None if pd.isna(value) else dt.date.fromisoformat(str(value)[:10])


@pytest.fixture(scope="module")
def days(sf_small):
    """The values of each site and day, by pollutant."""
    found = defaultdict(lambda: [0, *([] for _ in POLLUTANTS)])
    for r in pd.read_parquet(f"{sf_small}/readings.parquet").to_dict("records"):
        site, day = (r["Final_Latitude"], r["Final_Longitude"]), short_date(r["local_date"])
        if day and not any(map(math.isnan, site)):
            found[site, day][0] += 1
            for k, p in enumerate(POLLUTANTS):
                if not math.isnan(r[f"{p}_aqi"]):
                    found[site, day][k + 1].append(r[f"{p}_aqi"])
    return {key: (n, *[sum(v) / len(v) if v else None for v in values]) for key, (n, *values) in found.items()}


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    """Fires and readings; every second fire burns for 90 days, so that many overlap."""
    fires, readings = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("fires", "readings"))
    long = F.date_format(F.date_add("start_date", 90), "yyyy-MM-dd")
    return fires.withColumn("CONT_DATE", F.when(F.col("_c0") % 2 == 0, long).otherwise(F.col("CONT_DATE"))), readings


@pytest.fixture(scope="module")
def panel(tables, days):
    fires = []
    for r in tables[0].toPandas().to_dict("records"):
        start, point = as_date(r["start_date"]), (r["LATITUDE"], r["LONGITUDE"])
        if start and not any(map(math.isnan, point)):
            iso = re.fullmatch(r"\d{4}-\d\d-\d\d", r["CONT_DATE"] or "")
            fires.append((point, start, max(start, as_date(r["CONT_DATE"])) if iso else start, r["FIRE_SIZE"]))
    out = {}
    for site in {s for s, _ in days}:
        near = [f[1:] for f in fires if miles(site, f[0]) < 20]
        own = [d for s, d in days if s == site]
        day = min(own)
        while day <= max(own):
            burning = [acres for start, end, acres in near if start <= day <= end]
            out[site, day] = (*days.get((site, day), (0, None, None, None, None)), len(burning), sum(burning))
            day += DAY
    return out


def same(got, want):
    return all(a == b if None in (a, b) or isinstance(b, dt.date) else a == pytest.approx(b, rel=1e-9, abs=1e-7)
               for a, b in zip(got, want, strict=True))


def test_panel(tables, panel):
    got = {((r[0], r[1]), r[2]): tuple(r[3:]) for r in site_days.site_day_panel(*tables).collect()}
    assert got.keys() == panel.keys()
    assert all(same(got[k], panel[k]) for k in panel)
    assert any(v[5] > 1 for v in panel.values())


def test_control_days(tables, panel):
    want = {}
    for (site, day), (n, *means, fires, _) in panel.items():
        if n and fires:
            control = day - 7 * DAY
            while (site, control) in panel and not (panel[site, control][0] and panel[site, control][5] == 0):
                control -= 7 * DAY
            known = panel.get((site, control))
            want[site, day] = (fires, control if known else None, *[
                a - b if known and None not in (a, b) else None for a, b in zip(means, known[1:5] if known else means)])
    found = site_days.matched_control_days(site_days.site_day_panel(*tables))
    got = {((r[0], r[1]), r[2]): tuple(r[3:]) for r in found.collect()}
    assert got.keys() == want.keys() and want
    assert all(same(got[k], want[k]) for k in want)


def test_autocorrelation_equals_a_dense_matrix(spark, sf_small, days):
    got = {(r[0], r[1]): tuple(r[2:]) for r in site_days.spatial_autocorrelation_job(spark, sf_small).collect()}
    seen = 0
    for k, p in enumerate(POLLUTANTS, 1):
        by_day = defaultdict(dict)
        for (site, day), values in days.items():
            if values[k] is not None:
                by_day[day][site] = values[k]
        for day, values in by_day.items():
            sites, x = list(values), np.array(list(values.values()))
            near = np.array([[a != b and miles(a, b) < 100 for a in sites] for b in sites], dtype=float)
            e, links = x - x.mean(), near.sum() / 2
            index = len(x) / near.sum() * (e @ near @ e) / (e @ e) if links and x.min() < x.max() else None
            assert same(got[day, p.upper()], (len(x), links, index))
            seen += 1
    assert seen == len(got)


def test_autocorrelation_of_odd_rows(spark):
    """Adding a constant changes nothing; repeats, missing values and sites without a place don't disturb the rest."""
    def index(more):
        rows = [(36.0, -120.0, 1.0, 5.0), (36.1, -120.1, 2.0, None), (37.0, -121.0, 4.0, 5.0), (50.0, -90.0, 9.0, math.nan)]
        rows = [("5/1/14", more + x, y, lat, lon) for lat, lon, x, y in [*rows, rows[0], (None, 1.0, 7.0, 7.0)]]
        readings = spark.createDataFrame([*rows, (None, 1.0, 1.0, 36.0, -120.0)], "local_date string, co_aqi double, "
                                         "no2_aqi double, Final_Latitude double, Final_Longitude double")
        readings = readings.withColumns({c: F.lit(None).cast("double") for c in ("o3_aqi", "so2_aqi")})
        return {r.pollutant: tuple(r[2:]) for r in site_days.spatial_autocorrelation(readings).collect()}
    # Differences from the mean of 4: -3, -2, 0 and, without neighbours, 5.
    want = {"CO": (4, 3, 4 / 3 * 6 / 38), "NO2": (2, 1, None)}
    for more in (0.0, 1e6):
        found = index(more)
        assert found.keys() == want.keys() and all(same(found[p], want[p]) for p in want)


def test_shifts_are_found_to_the_day(spark):
    rng = np.random.default_rng(4)
    levels = np.concatenate([np.full(40, 20.0), np.full(7, 60.0), np.full(100, 35.0)]) + rng.normal(0, 2, 147)
    first = dt.date(2014, 1, 1)
    rows = [(f"{d:%-m/%-d/%y}", float(x + more), 1.0, float(site)) for site, more in ((1, 0), (2, 500))
            for d, x in ((first + k * DAY, x) for k, x in enumerate(levels))]
    rows += [(f"{first + k * DAY:%-m/%-d/%y}", 5.0, 2.0, 3.0) for k in range(50)] + [("1/1/14", None, 2.0, 3.0)]
    readings = spark.createDataFrame(rows, "local_date string, no2_aqi double, Final_Latitude double, Final_Longitude double")
    found = sorted(site_days.no2_change_points(readings).collect())
    assert [(r[1], r["shift_date"]) for r in found] == [
        (site, first + k * DAY) for site in (1.0, 2.0) for k in (40, 47)]
    assert found[0]["avg_no2_before"] == pytest.approx(levels[:40].mean())


def test_shifts_equal_trying_all_cuts():
    rng = np.random.default_rng(7)
    for _ in range(30):
        x = np.repeat(rng.integers(0, 4, 3) * rng.choice([1, 5]), [8, 9, 7]).astype(float) + rng.integers(0, 2, 24)
        penalty = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(24)

        def cost(cuts):
            return sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + penalty * len(cuts)
        options = [[]] + [[a] for a in range(7, 18)] + [[a, b] for a in range(7, 11) for b in range(a + 7, 18)]
        found = site_days.shifts(x)
        assert cost(found) == pytest.approx(min(map(cost, options)))
