"""Reports join fires to sites and days, not to every single reading."""

from __future__ import annotations

import datetime as dt

import pytest

from ashfall.operators import proximity
from ashfall.plans import comparisons, pair_reports, site_days, study
from ashfall.sources.tables import FIRES_SCHEMA, READINGS_SCHEMA

COPIES = 40


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One made-up fire and many made-up readings of one site and day, NO2 rising with the id."""
    at = str(tmp_path_factory.mktemp("tables"))
    fire = (1, 101, "Unit", "FIRE 1", "2014-05-10", 1, 2014, 1, "Lightning", None, None, 10.0, "B", 36.0, -120.0, "CA",
            "C", "C", dt.date(2014, 5, 10))
    readings = [(i, "5/12/14", 1.0, 0.1, 2.0, 0.1, 3.0, 0.1, float(i), 0.1, 36.1, -120.0, "California", "C")
                for i in range(COPIES)]
    for name, rows, schema in (("fires", [fire], FIRES_SCHEMA), ("fire_updates", [fire], FIRES_SCHEMA),
                               ("readings", readings, READINGS_SCHEMA), ("reading_updates", readings[:1], READINGS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{at}/{name}.parquet")
    return at


@pytest.mark.parametrize("job,want", [
    (comparisons.restated_findings_job, {"pairs_before": COPIES, "pairs_after": COPIES, "added": 0, "removed": 0}),
    (comparisons.fire_complex_exposure_job, {"readings": COPIES, "avg_no2_aqi": (COPIES - 1) / 2}),
    (study.daily_peaks_job, {"_c0": COPIES - 1, "no2_aqi": COPIES - 1.0, "rn": 1}),
    (pair_reports.daily_peaks_per_fire_job, {"_c0": COPIES - 1, "date_diff_fire_pollution": 2}),
    (pair_reports.nearest_reading_per_fire_job, {"_c0": 0, "Date_Local": dt.date(2014, 5, 12)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_readings_of_a_site_and_day_join_fires_once(spark, folder, monkeypatch, job, want):
    joined, join = [], proximity.parted_join

    def counted(*args, **kwargs):
        found = join(*args, **kwargs)
        joined.append(found.count())
        return found

    monkeypatch.setattr(proximity, "parted_join", counted)
    (row,) = job(spark, folder).collect()
    assert {name: row[name] for name in want} == want
    assert joined and max(joined) == 1


def test_placebo_study_joins_each_site_once_per_start(spark, monkeypatch, folder):
    joined, join = [], proximity.parted_join

    def counted(*args, **kwargs):
        found = join(*args, **kwargs)
        joined.append(found.count())
        return found

    monkeypatch.setattr(proximity, "parted_join", counted)
    found = {r.shift_days: (r.pairs, r.fires) for r in comparisons.placebo_study_job(spark, folder).collect()}
    assert found == {s: (COPIES, 1) if s == 0 else (0, 0) for s in comparisons.SHIFTS}
    assert joined == [1]


def test_near_far_change_joins_no_site_far_from_the_fire(spark, monkeypatch):
    """A made-up fire, repeated without a usable place: then all sites count as far, or none if the place is missing."""
    joined, join = [], proximity.parted_join

    def counted(*args, **kwargs):
        found = join(*args, **kwargs)
        joined.append(found.count())
        return found

    monkeypatch.setattr(proximity, "parted_join", counted)
    fires = [(1, 101, "Unit", "FIRE 1", "2014-05-10", 1, 2014, 1, "Lightning", None, None, 10.0, "B", lat, -120.0, "CA",
              "C", "C", dt.date(2014, 5, 10)) for lat in (36.0, float("nan"), None)]
    readings = [(i, day, 1.0, 0.1, 2.0, 0.1, 3.0, 0.1, float(i * i if after else i), 0.1, 36.1 + i, -120.0, "California", "C")
                for i in range(5) for day, after in (("5/8/14", False), ("5/12/14", True))]
    tables = spark.createDataFrame(fires, FIRES_SCHEMA), spark.createDataFrame(readings, READINGS_SCHEMA)
    found = {r.pollutant: tuple(r[2:]) for r in comparisons.near_far_change(*tables).collect()}
    far = [*range(1, 5), *range(5)]
    change = sum(i * i - i for i in far) / len(far)
    assert found.pop("NO2") == pytest.approx((0.0, change, -change))
    assert found == dict.fromkeys(("CO", "O3", "SO2"), (0.0, 0.0, 0.0))
    assert joined == [2]


def test_sites_without_a_day_in_common_are_not_paired(spark, monkeypatch):
    found, near = [], site_days.near_points

    def counted(*args, **kwargs):
        pairs = near(*args, **kwargs)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(site_days, "near_points", counted)
    rows = [("5/1/14", 1.0, 1.0, 1.0, 1.0, 36.0, -120.0), ("5/2/14", 2.0, 2.0, 2.0, 2.0, 36.1, -120.0)]
    readings = spark.createDataFrame(rows, "local_date string, co_aqi double, no2_aqi double, o3_aqi double, "
                                           "so2_aqi double, Final_Latitude double, Final_Longitude double")
    assert {r.links for r in site_days.spatial_autocorrelation(readings).collect()} == {0}
    assert found == [0]
