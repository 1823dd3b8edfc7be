"""Estimated indexes by their error and independence, and nearest sites against all distances."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ashfall.plans import estimates
from tests.test_site_days import miles


def test_estimates_are_near_the_known_values(spark, sf_mid):
    found = estimates.estimate_missing_aqi_job(spark, sf_mid).toPandas()
    given = pd.read_parquet(f"{sf_mid}/readings.parquet").drop_duplicates("_c0")
    assert sorted(found["_c0"]) == sorted(given["_c0"])
    for p in ("co", "so2"):
        known, guess = found[f"{p}_aqi"], found[f"{p}_estimate"]
        assert guess.map(math.isfinite).all() and (guess >= 0).all()
        assert (known - guess).abs().mean() <= (known - known.median()).abs().mean() / 2


def test_an_index_does_not_enter_its_own_estimate(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/readings.parquet")
    before = {r["_c0"]: r for r in estimates.estimate_missing_aqi(readings).collect()}
    some = [i for i, r in before.items() if r["co_aqi"] is not None][:20:7]
    for i in some:
        changed = readings.withColumn("co_aqi", F.when(F.col("_c0") == i, 499.0).otherwise(F.col("co_aqi")))
        after = {r["_c0"]: r for r in estimates.estimate_missing_aqi(changed).collect()}
        assert after[i]["co_estimate"] == before[i]["co_estimate"] and after[i]["co_aqi"] == 499
        assert any(after[k]["co_estimate"] != r["co_estimate"] for k, r in before.items())


def test_estimates_without_anything_to_learn_from(spark):
    schema = "_c0 long, co_aqi double, co_mean double, so2_aqi double, so2_mean double"
    rows = [(1, 3.0, 0.2, None, None), (1, 3.0, 0.2, None, None), (2, None, float("nan"), float("nan"), -1.0)]
    found = {r["_c0"]: r for r in estimates.estimate_missing_aqi(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 2 and found[1]["co_estimate"] == 0 and found[2]["so2_estimate"] == 0


@pytest.mark.parametrize("sites", [0, 3, 60])
def test_nearest_sites_equal_all_distances(spark, sites):
    rng = random.Random(sites)

    def place():
        return rng.choice([rng.uniform(-90, 90), rng.gauss(40, 0.02)]), rng.choice(
            [rng.uniform(-180, 180), rng.gauss(-120, 0.02), 179.99, -179.99])

    fires = [(i, *place()) for i in range(80)] + [(90, None, 1.0), (91, 5.0, float("nan")), (92, 90.0, 0.0)]
    points = [place() for _ in range(sites)]
    readings = points * 2 + [(None, 1.0), (float("nan"), 2.0)]
    found = estimates.nearest_sites_per_fire(
        spark.createDataFrame(fires, "_c0 long, LATITUDE double, LONGITUDE double"),
        spark.createDataFrame(readings, "Final_Latitude double, Final_Longitude double")).collect()
    by_fire = {}
    for r in sorted(found):
        by_fire.setdefault(r["Fire_ID"], []).append(r)
    for i, *at in fires:
        rows = by_fire.pop(i, [])
        known = None not in at and not any(map(math.isnan, at))
        want = sorted(miles(at, p) for p in points)[:5] if known else []
        assert [r["distance_miles"] for r in rows] == pytest.approx(want, abs=1e-6)
        assert [r["site_rank"] for r in rows] == list(range(1, len(want) + 1))
        assert len({r[2:4] for r in rows}) == len(rows)
        assert all(miles(at, r[2:4]) == pytest.approx(r["distance_miles"], abs=1e-6) for r in rows)
    assert not by_fire
