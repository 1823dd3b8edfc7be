"""Range and proximity joins of events to readings.

Spark has no spatial or range join, and a plain equi-join on state compares every
fire with every reading of that state.  Two rewrites keep the work proportional
to the output instead:

* ``site_pairs`` first matches each event to the distinct sites around it
  (``near_points``, a grid-cell equi-join plus the exact distance test), so
  distances are computed per (event, site) and only true matches are copied
  to the days of the band; it then equi-joins the readings on (site, day), so
  every joined row is an output row.  Listing the sites costs a second, narrow
  pass over the readings (a partial aggregation).  It is the default.
* ``grid_pairs`` copies each event to every (grid cell, day) key its search
  box and date band reach and equi-joins the readings on (state, cell, day),
  then applies the exact distance test.  It needs no site list, so it serves
  streams, where the sites are not known up front.

Both give exactly the pairs of the plain join, repeats included, and neither
ever forms a Cartesian product.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashfall.functions import great_circle_miles, present
from ashfall.functions.geo import Grid
from ashfall.operators.materialize import materialized


def _with_search_cells(points: DataFrame, grid: Grid, lat: str, lon: str, prefix: str) -> DataFrame:
    """One copy of each point per grid cell its search circle touches.

    Two chained explodes of integer ranges (latitude cells, then longitude
    cells), which stay inside generated code.
    """
    lat_lo, lat_hi, lon_lo, lon_hi = grid.search_ranges(lat, lon)
    return (
        points.where(present(lat) & present(lon))
        .withColumn(f"{prefix}lat_cell", F.explode(F.sequence(lat_lo, lat_hi)))
        .withColumn(f"{prefix}lon_raw", F.explode(F.sequence(lon_lo, lon_hi)))
        .withColumn(f"{prefix}lon_cell", grid.wrap(F.col(f"{prefix}lon_raw")))
        .drop(f"{prefix}lon_raw")
    )


def _with_home_cell(points: DataFrame, grid: Grid, lat: str, lon: str, prefix: str) -> DataFrame:
    la, lo = grid.home_cell(lat, lon)
    return points.withColumn(f"{prefix}lat_cell", la).withColumn(f"{prefix}lon_cell", lo)


def near_points(
    left: DataFrame,
    right: DataFrame,
    *,
    left_point: tuple[str, str],
    right_point: tuple[str, str],
    radius: float,
    earth_radius: float,
    keys: Sequence[tuple[str, str]] = (),
    condition: Column | None = None,
    inclusive: bool = False,
    distance: str = "distance_miles",
    cell_degrees: float | None = None,
    once: bool = False,
) -> DataFrame:
    """Every (left, right) row pair closer than ``radius`` miles (at most, with ``inclusive``).

    ``keys`` are extra equality conditions (left column, right column), and
    ``condition`` any further test over both sides.  Column names of the two
    sides must not overlap.  Rows with a NULL or NaN coordinate match nothing.

    ``once`` is for two sides that hold the same points: each pair of different points is
    found from one end only.  Rows are then copied to their own cell and those that come
    after it, about half of the cells around them.
    """
    grid = Grid(radius, earth_radius, cell_degrees)
    lp = _with_search_cells(left, grid, left_point[0], left_point[1], "_l_")
    if once:
        home = grid.home_cell(*left_point)
        lp = lp.where(F.struct("_l_lat_cell", "_l_lon_cell") >= F.struct(*home))
    rp = _with_home_cell(right.where(present(right_point[0]) & present(right_point[1])),
                         grid, right_point[0], right_point[1], "_r_")
    cond = (F.col("_l_lat_cell") == F.col("_r_lat_cell")) & (F.col("_l_lon_cell") == F.col("_r_lon_cell"))
    for lk, rk in keys:
        cond &= F.col(lk) == F.col(rk)
    if condition is not None:
        cond &= condition
    if once:
        cond &= F.struct(*home, *left_point) < F.struct("_r_lat_cell", "_r_lon_cell", *right_point)
    d = great_circle_miles(left_point[0], left_point[1], right_point[0], right_point[1], earth_radius)
    joined = lp.join(rp, cond, "inner").withColumn(distance, d)
    keep = (F.col(distance) <= radius) if inclusive else (F.col(distance) < radius)
    return joined.where(keep).drop("_l_lat_cell", "_l_lon_cell", "_r_lat_cell", "_r_lon_cell")


def distinct_sites(readings: DataFrame, lat: str, lon: str, *keys: str) -> DataFrame:
    """Distinct site locations (with any label columns) among readings; a partial
    aggregation, so a busy site costs one row per task before the shuffle."""
    return readings.select(lat, lon, *keys).distinct()


def hot_keys(counts: DataFrame, count: str, max_rows: int) -> DataFrame:
    """Keys holding more than ``max_rows`` rows, each with ``_split``, the number
    of parts that brings every part under ``max_rows``.

    There are at most (total rows / ``max_rows``) such keys, so the table is
    small by construction and safe to broadcast.
    """
    return (counts.where(F.col(count) > max_rows)
            .withColumn("_split", F.ceil(F.col(count) / F.lit(max_rows)).cast("int")).drop(count))


def row_part(columns: Sequence[str], parts: Column) -> Column:
    """The part a row belongs to, from its contents alone, so a task that is run
    again puts every row where it was before."""
    return F.pmod(F.xxhash64(*columns), parts)


def site_pairs(
    events: DataFrame,
    readings: DataFrame,
    *,
    event_point: tuple[str, str],
    site_point: tuple[str, str],
    event_day: str,
    reading_day: str,
    days_before: int,
    days_after: int,
    radius: float,
    earth_radius: float,
    states: tuple[str, str],
    state_test: Callable[[Column, Column], Column] | None = None,
    distance: str = "distance_miles",
    offset: str = "date_diff_fire_pollution",
    cell_degrees: float | None = None,
    max_rows_per_key: int = 2_000_000,
) -> DataFrame:
    """Every (event, reading) pair within the radius and the date band.

    ``states`` names the event's and the reading's state columns; they must be
    equal, unless ``state_test(event_state, site_state)`` is given to decide.
    A site is a (point, state label) combination.  Returns the event columns,
    the reading columns, ``distance`` and ``offset`` (reading day minus event day).

    Readings are counted per site and day in one narrow pass, which runs when
    this function is called and is written to the shared folder; the distinct sites and the
    hot keys come from those counts.  A site-day holding more than
    ``max_rows_per_key`` readings is split: its readings are spread over
    several salt values and its matched events are copied to each, so no join
    task receives more than about ``max_rows_per_key`` readings of one key.
    When no site-day is that large, the readings are joined on (site, day)
    directly.
    """
    site_cols = [site_point[0], site_point[1], states[1]]
    renamed = {c: f"_s_{c}" for c in site_cols}
    day_counts = materialized(readings.groupBy(*site_cols, reading_day).agg(F.count(F.lit(1)).alias("_n")))
    sites = distinct_sites(day_counts, *site_cols)
    for c, n in renamed.items():
        sites = sites.withColumnRenamed(c, n)
    if state_test is None:
        keys, cond = [(states[0], renamed[states[1]])], None
    else:
        keys, cond = [], state_test(F.col(states[0]), F.col(renamed[states[1]]))
    matches = near_points(
        events, sites,
        left_point=event_point, right_point=(renamed[site_point[0]], renamed[site_point[1]]),
        radius=radius, earth_radius=earth_radius, keys=keys, condition=cond,
        distance=distance, cell_degrees=cell_degrees,
    )
    days = (
        matches.withColumn(offset, F.explode(F.sequence(F.lit(-days_before), F.lit(days_after))))
        .withColumn("_s_day", F.date_add(F.col(event_day), F.col(offset)))
    )
    cols = [*events.columns, distance, offset, *readings.columns]
    join_cond = F.col(reading_day) == F.col("_s_day")
    for c in site_cols:
        join_cond &= F.col(c) == F.col(renamed[c])
    hot_rows = hot_keys(day_counts, "_n", max_rows_per_key)
    if hot_rows.limit(1).count() == 0:
        return days.join(readings, join_cond, "inner").select(*cols)
    hot = F.broadcast(hot_rows.select(
        *[F.col(c).alias(f"_h_{c}") for c in site_cols], F.col(reading_day).alias("_h_day"), "_split"))

    def hot_cond(key_cols: list[str], day: str) -> Column:
        tests = [F.col(c) == F.col(f"_h_{k}") for c, k in zip(key_cols, site_cols)]
        return reduce(lambda a, b: a & b, tests, F.col(day) == F.col("_h_day"))

    hot_cols = [f"_h_{c}" for c in site_cols] + ["_h_day", "_split"]
    days = (days.join(hot, hot_cond(list(renamed.values()), "_s_day"), "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_split"), F.lit(1)) - 1)))
            .drop(*hot_cols))
    salt = row_part(readings.columns, F.coalesce(F.col("_split"), F.lit(1)))
    salted = (readings.join(hot, hot_cond(site_cols, reading_day), "left")
              .withColumn("_r_salt", salt.cast("int")).drop(*hot_cols))
    join_cond &= F.col("_r_salt") == F.col("_salt")
    return days.join(salted, join_cond, "inner").select(*cols)


def parted_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], condition: Column | None = None,
                max_rows_per_key: int = 2_000, together: Sequence[str] = (), first: str | None = None) -> DataFrame:
    """Inner join on ``keys`` (left column, right column) whose busy keys are shared between tasks.

    The rows that a key joins to grow with the product of its two sides, so the right
    rows of a key with more than ``max_rows_per_key`` are spread over several parts, and
    its left rows are copied to each.  Neither side is ever sent whole to every task.
    A streaming ``right`` is joined without parts, since its rows are not known up front.

    Right rows equal in the columns ``together`` are joined as one, so ``condition``, which
    may read no other right columns, is tested once for all of them.  They come out one
    after the other, sorted by ``first``: the next left row repeats the whole run, and
    stored pairs are compressed by such repeats.
    """
    cond = reduce(lambda a, b: a & b, [F.col(lk) == F.col(rk) for lk, rk in keys])
    if condition is not None:
        cond &= condition
    if right.isStreaming:
        return left.hint("merge").join(right, cond, "inner")
    names = [f"_h_{i}" for i in range(len(keys))]
    counts = (right.groupBy(*[F.col(rk).alias(n) for n, (_, rk) in zip(names, keys)])
              .agg(F.count(F.lit(1)).alias("_n")))
    hot = F.broadcast(materialized(hot_keys(counts, "_n", max_rows_per_key)))
    split = F.coalesce(F.col("_split"), F.lit(1))

    def is_hot(side: int) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k[side]) == F.col(n) for n, k in zip(names, keys)])

    parted = (right.join(hot, is_hot(1), "left")
              .withColumn("_r_part", row_part(right.columns, split).cast("int")).drop(*hot.columns))
    copied = (left.join(hot, is_hot(0), "left")
              .withColumn("_l_part", F.explode(F.sequence(F.lit(0), split - 1))).drop(*hot.columns))
    cond &= F.col("_l_part") == F.col("_r_part")
    if not together:
        return copied.hint("merge").join(parted, cond, "inner").drop("_l_part", "_r_part")
    right_keys = [*[rk for _, rk in keys], "_r_part"]
    row = F.struct(*sorted(right.columns, key=lambda c: c != first))
    runs = (parted.repartition(*right_keys).groupBy(*dict.fromkeys([*right_keys, *together]))
            .agg(F.sort_array(F.collect_list(row)).alias("_rows")))
    return (copied.hint("merge").join(runs, cond, "inner").select(*left.columns, F.explode("_rows").alias("_row"))
            .select(*left.columns, *[F.col("_row")[c].alias(c) for c in right.columns]))


def grid_pairs(
    events: DataFrame,
    readings: DataFrame,
    *,
    event_point: tuple[str, str],
    site_point: tuple[str, str],
    event_day: str,
    reading_day: str,
    days_before: int,
    days_after: int,
    radius: float,
    earth_radius: float,
    states: tuple[str, str],
    state_test: Callable[[Column, Column], Column] | None = None,
    distance: str = "distance_miles",
    offset: str = "date_diff_fire_pollution",
    cell_degrees: float | None = None,
    max_rows_per_key: int = 2_000,
) -> DataFrame:
    """The pairs of ``site_pairs``, by one equi-join on (state, cell, period).

    A period is as long as the date band.  Events are copied to every (cell,
    period) their search box and date band reach, a handful each, so what is
    shuffled grows with the two inputs and not with the pairs.  Each reading has
    one key, so no pair is produced twice.  Readings need no site list, so
    ``readings`` may also be a streaming DataFrame (the events are then the
    static side of a stream-static join).  With ``state_test`` the states are
    compared by it instead of by equality.
    """
    grid = Grid(radius, earth_radius, cell_degrees)
    length = days_before + days_after + 1

    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / length)

    first, last = F.date_add(event_day, -days_before), F.date_add(event_day, days_after)
    ev = (_with_search_cells(events, grid, event_point[0], event_point[1], "_l_")
          .where(F.col(event_day).isNotNull())
          .withColumn("_l_period", F.explode(F.sequence(period(first), period(last)))))
    rd = (_with_home_cell(readings.where(present(site_point[0]) & present(site_point[1])),
                          grid, site_point[0], site_point[1], "_r_")
          .withColumn("_r_period", period(F.col(reading_day))))
    keys = [("_l_lat_cell", "_r_lat_cell"), ("_l_lon_cell", "_r_lon_cell"), ("_l_period", "_r_period")]
    d = great_circle_miles(event_point[0], event_point[1], site_point[0], site_point[1], earth_radius)
    near = d < radius
    if state_test is None:
        keys.append(states)
    else:
        near &= state_test(F.col(states[0]), F.col(states[1]))
    apart = F.datediff(reading_day, event_day)
    return (parted_join(ev, rd, keys, near, max_rows_per_key, together=[*site_point, states[1]], first=reading_day)
            .where(apart.between(-days_before, days_after))
            .withColumn(distance, d).withColumn(offset, apart)
            .select(*events.columns, distance, offset, *readings.columns))


def band_pairs(
    events: DataFrame,
    readings: DataFrame,
    *,
    event_day: str,
    reading_day: str,
    days_before: int,
    days_after: int,
    state_keys: tuple[str, str],
    offset: str = "date_diff_fire_pollution",
    max_rows_per_key: int = 100_000,
) -> DataFrame:
    """Every (event, reading) pair of equal state whose reading day lies in the date band,
    at any distance: an equi-join on (state, day) after copying each event to its band days.

    There are few such keys, so they grow with the data; busy ones are shared between tasks.
    """
    ev = (
        events.withColumn(offset, F.explode(F.sequence(F.lit(-days_before), F.lit(days_after))))
        .withColumn("_l_day", F.date_add(F.col(event_day), F.col(offset)))
    )
    return parted_join(ev, readings, [("_l_day", reading_day), state_keys],
                       max_rows_per_key=max_rows_per_key).drop("_l_day")
