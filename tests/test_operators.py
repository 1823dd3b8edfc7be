"""Operators against brute-force versions on small rows the tests build,
including awkward places (poles, the antimeridian), NULLs, NaN, copies and a
group holding most of the rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ashfall.functions import distance_band, great_circle_miles, parse_iso_date, parse_short_date
from ashfall.operators.components import connected_components
from ashfall.operators.proximity import band_pairs, grid_pairs, near_points, row_part, site_pairs

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def miles(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 7917.6 * math.asin(math.sqrt(min(h, 1.0)))


def test_distance_edges(spark):
    rows = spark.createDataFrame(
        [(36.0, -120.0, 36.0, -120.0), (36.0, -120.0, None, -120.0), (0.0, 179.9, 0.0, -179.9)],
        "a double, b double, c double, d double",
    ).select(great_circle_miles("a", "b", "c", "d").alias("m")).collect()
    assert rows[0].m == 0.0 and rows[1].m is None
    assert abs(rows[2].m - miles(0.0, 179.9, 0.0, -179.9)) < 1e-9 and rows[2].m < 14


def test_distance_bands(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (50.0,), (50.01,), (None,), (float("nan"),)], "d double")
    got = [r.b for r in df.select(distance_band("d").alias("b")).collect()]
    assert got == ["Under 10 miles", "10-50 miles", "10-50 miles", "Over 50 miles", "Over 50 miles", "Over 50 miles"]


def test_date_parsing(spark):
    df = spark.createDataFrame([(s,) for s in ["03/09/11", "12/31/99", "2/30/11", "3/9/2011", "", None, "003/9/11",
                                               "2014-03-09"]], "s string")
    got = [r.d for r in df.select(parse_short_date("s").alias("d")).collect()]
    assert got == [dt.date(2011, 3, 9), dt.date(2099, 12, 31), None, None, None, None, None, None]
    iso = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert iso[-1] == dt.date(2014, 3, 9) and iso[:-1] == [None] * 7


points = st.tuples(st.floats(-89.99, 89.99), st.floats(-180.0, 179.999))
hot_places = st.sampled_from([(89.95, 10.0), (-89.97, -100.0), (10.0, 179.95), (10.0, -179.95), (36.0, -120.0)])


def _jitter(rng, base, spread):
    lat = max(-89.999, min(89.999, base[0] + rng.uniform(-spread, spread)))
    lon = ((base[1] + rng.uniform(-spread, spread) + 180.0) % 360.0) - 180.0
    return lat, lon


@SETTINGS
@given(seed=st.integers(0, 10_000), place=hot_places, radius=st.sampled_from([0.25, 5.0, 20.0, 150.0]))
def test_near_points_equals_brute_force(spark, seed, place, radius):
    rng = random.Random(seed)
    spread = radius / 30.0
    left = [(i, *_jitter(rng, place, spread)) for i in range(25)] + [(99, None, 1.0), (98, float("nan"), 2.0)]
    right = [(100 + j, *_jitter(rng, place, spread)) for j in range(25)]
    ldf = spark.createDataFrame(left, "a long, alat double, alon double")
    rdf = spark.createDataFrame(right, "b long, blat double, blon double")
    got = sorted((r.a, r.b) for r in near_points(ldf, rdf, left_point=("alat", "alon"), right_point=("blat", "blon"),
                                                 radius=radius, earth_radius=3958.8).collect())
    want = sorted((a, b) for a, la, lo in left for b, lb, lob in right
                  if la is not None and not math.isnan(la) and miles(la, lo, lb, lob) < radius)
    close = [(a, b) for a, la, lo in left for b, lb, lob in right
             if la is not None and not math.isnan(la) and abs(miles(la, lo, lb, lob) - radius) < 1e-9]
    assert not close
    assert got == want


@SETTINGS
@given(seed=st.integers(0, 10_000), place=hot_places, radius=st.sampled_from([5.0, 150.0]))
def test_near_points_finds_each_pair_once(spark, seed, place, radius):
    rng = random.Random(seed)
    rows = [(i, *_jitter(rng, place, radius / 30.0)) for i in range(40)]
    df = spark.createDataFrame([*rows, (99, None, 1.0), (98, float("nan"), 2.0)], "a long, alat double, alon double")
    got = near_points(df, df.toDF("b", "blat", "blon"), left_point=("alat", "alon"), right_point=("blat", "blon"),
                      radius=radius, earth_radius=3958.8, once=True).collect()
    want = [(a, b) for a, *p in rows for b, *q in rows if a < b and miles(*p, *q) < radius]
    assert sorted((min(r.a, r.b), max(r.a, r.b)) for r in got) == want


@SETTINGS
@given(seed=st.integers(0, 10_000), place=hot_places)
def test_grid_and_site_pairs_equal_plain_join(spark, seed, place):
    rng = random.Random(seed)
    start = dt.date(2014, 5, 10)
    events = [(i, "S" if i % 3 else "T", start + dt.timedelta(days=rng.randint(-3, 3)), *_jitter(rng, place, 0.4))
              for i in range(12)]
    sites = [_jitter(rng, place, 0.4) for _ in range(6)]
    readings = []
    for k in range(80):
        s = sites[k % len(sites)]
        readings.append((k, "S" if k % 4 else "T", start + dt.timedelta(days=rng.randint(-12, 12)), *s))
    readings += readings[:5]  # repeated deliveries give repeated pairs
    ev = spark.createDataFrame(events, "e long, es string, ed date, elat double, elon double")
    rd = spark.createDataFrame(readings, "r long, rs string, rd date, rlat double, rlon double")
    kw = dict(event_point=("elat", "elon"), site_point=("rlat", "rlon"), event_day="ed", reading_day="rd",
              days_before=7, days_after=7, radius=20.0, earth_radius=3958.8, states=("es", "rs"))
    want = sorted((e, r, (rday - eday).days) for e, es, eday, la, lo in events for r, rs, rday, lb, lob in readings
                  if es == rs and abs((rday - eday).days) <= 7 and miles(la, lo, lb, lob) < 20.0)
    joins = [grid_pairs, site_pairs, lambda *a, **k: site_pairs(*a, max_rows_per_key=2, **k)]
    for join in joins:
        got = sorted((x.e, x.r, x.date_diff_fire_pollution) for x in join(ev, rd, **kw).collect())
        assert got == want


def test_hot_site_day_is_split_without_changing_pairs(spark):
    # One site-day holds most readings, many of them exact copies.
    start = dt.date(2014, 5, 10)
    readings = [(k % 7, "S", start, 36.0, -120.0) for k in range(400)] + [(900, "S", start, 36.1, -120.0)]
    events = [(i, "S", start, 36.0 + i / 100, -120.0) for i in range(5)]
    ev = spark.createDataFrame(events, "e long, es string, ed date, elat double, elon double")
    rd = spark.createDataFrame(readings, "r long, rs string, rd date, rlat double, rlon double")
    kw = dict(event_point=("elat", "elon"), site_point=("rlat", "rlon"), event_day="ed", reading_day="rd",
              days_before=7, days_after=7, radius=20.0, earth_radius=3958.8, states=("es", "rs"))
    whole = sorted(tuple(r) for r in site_pairs(ev, rd, **kw).collect())
    split = sorted(tuple(r) for r in site_pairs(ev, rd, max_rows_per_key=50, **kw).collect())
    assert split == whole and len(whole) == 5 * 401


def test_busy_cells_are_shared_between_tasks_and_nothing_is_broadcast_whole(spark):
    start = dt.date(2014, 5, 10)
    readings = [(k % 90, "S", start + dt.timedelta(days=k % 20), 36.0, -120.0) for k in range(400)]
    events = [(i, "S", start, 36.0 + i / 100, -120.0) for i in range(5)] + [(9, "S", None, 36.0, -120.0)]
    ev = spark.createDataFrame(events, "e long, es string, ed date, elat double, elon double")
    rd = spark.createDataFrame(readings, "r long, rs string, rd date, rlat double, rlon double")
    kw = dict(event_point=("elat", "elon"), site_point=("rlat", "rlon"), event_day="ed", reading_day="rd",
              days_before=7, days_after=7, radius=20.0, earth_radius=3958.8, states=("es", "rs"))
    split = grid_pairs(ev, rd, max_rows_per_key=50, **kw)
    assert "SortMergeJoin" in split._jdf.queryExecution().executedPlan().toString()
    got = sorted((x.e, x.r, x.date_diff_fire_pollution) for x in split.collect())
    assert got == sorted((e, r, (d - start).days) for e, _, ed, _, _ in events if ed for r, _, d, _, _ in readings
                         if (d - start).days <= 7)


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_equal_union_find(spark, edges):
    nodes = list(range(41))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    ndf = spark.createDataFrame([(n,) for n in nodes], "n long")
    edf = spark.createDataFrame(edges or [(0, 0)], "s long, d long")
    got = {r.n: r.component for r in connected_components(ndf, edf, "n", "s", "d").collect()}
    assert got == want


def test_components_of_a_chain_in_mixed_order(spark):
    edges = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    found = connected_components(nodes, edges, "id", "a", "b")
    assert {r["component"] for r in found.collect()} == {1}


def test_components_of_many_sparse_graphs_match_union_find(spark):
    rng = random.Random(5)
    parent: dict[int, int] = {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    edges = []
    for graph in range(120):
        ids = rng.sample(range(1000 * graph, 1000 * (graph + 1)), 12)
        parent.update({i: i for i in ids})
        for _ in range(11):
            a, b = rng.sample(ids, 2)
            edges.append((a, b))
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = spark.createDataFrame([(i,) for i in parent], "id long")
    found = connected_components(nodes, spark.createDataFrame(edges, "a long, b long"), "id", "a", "b")
    assert {r["id"]: r["component"] for r in found.collect()} == {i: root(i) for i in parent}


def test_row_part_follows_contents_not_order(spark):
    rows = [(i, f"r{i}") for i in range(200)]
    parts = []
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "a long, b string").repartition(3)
        parts.append({r["a"]: r["p"] for r in df.withColumn("p", row_part(["a", "b"], F.lit(7))).collect()})
    assert parts[0] == parts[1] and len(set(parts[0].values())) == 7


def test_band_pairs_split_a_dominant_state_and_day(spark):
    day = dt.date(2014, 5, 10)
    fires = spark.createDataFrame([(i, "California", day) for i in range(4)], "f long, fs string, start date")
    readings = spark.createDataFrame(
        [(i, "California", day) for i in range(90)] + [(90, "Arizona", day)], "r long, rs string, day date")

    def pairs(most):
        return band_pairs(fires, readings, event_day="start", reading_day="day", days_before=7, days_after=7,
                          state_keys=("fs", "rs"), max_rows_per_key=most)
    split = sorted((r["f"], r["r"]) for r in pairs(10).collect())
    assert split == sorted((r["f"], r["r"]) for r in pairs(1000).collect()) == [
        (f, r) for f in range(4) for r in range(90)]
