"""Comparisons that put the study's before/after changes to the test.

placebo_study          moves all fire dates: does the change stand out at the true ones?
near_far_change        sets the change near a fire against that in the rest of its state
restated_findings      shows what later deliveries of both files do to each fire's result
fire_complex_exposure  treats fires that burn together as one
pollution_episodes     starts from stretches of unhealthy air and looks for fires
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import distance_band, great_circle_miles, parse_short_date, present
from ashfall.operators.clean import clean_fires, clean_readings, study_fires, study_readings
from ashfall.operators.materialize import materialized
from ashfall.operators.proximity import band_pairs, distinct_sites, near_points
from ashfall.plans import deliveries
from ashfall.plans import result_sql as _sql
from ashfall.plans.common import DEFAULT, tables
from ashfall.plans.fire_reports import fire_complexes
from ashfall.plans.study import match_pairs, summed_means

POLLUTANTS = ("co", "no2", "o3", "so2")
SHIFTS = (-60, -45, -30, -15, 0, 15, 30, 45, 60)
SITE = ("Final_Latitude", "Final_Longitude")


def _number(value: Column | str) -> Column:
    """``value`` with NaN as NULL, so that means skip it."""
    return F.when(~F.isnan(value), F.col(value) if isinstance(value, str) else value)


def _start_sums(readings: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Clean readings added up per site and start date (``_start``) that they can pair with.

    ``pairs`` is their number, ``<pollutant>_<before or after>_sum`` and ``_n`` the sum and
    number of their AQI values before and after that date.
    """
    offset = F.explode(F.sequence(F.lit(-cfg.days_before), F.lit(cfg.days_after)))
    spans = {"before": cfg.pre_span, "after": cfg.post_span}
    by_day = readings.groupBy(*SITE, "site_state", "Date_Local").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[agg(_number(f"{p}_aqi")).alias(f"{p}_{name}") for p in POLLUTANTS for name, agg in (("sum", F.sum), ("n", F.count))])
    return (by_day.withColumn("_offset", offset)
            .groupBy(*SITE, "site_state", F.date_sub("Date_Local", F.col("_offset")).alias("_start"))
            .agg(F.sum("pairs").alias("pairs"),
                 *[F.sum(F.when(F.col("_offset").between(*span), F.col(f"{p}_{name}"))).alias(f"{p}_{when}_{name}")
                   for p in POLLUTANTS for when, span in spans.items() for name in ("sum", "n")]))


def placebo_study(fires: DataFrame, readings: DataFrame, shifts: Sequence[int] = SHIFTS,
                  cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs, fires and mean change per fire with all start dates moved by each of ``shifts`` days.

    The fires are those of the study, chosen by their true dates.  A shift without
    pairs has counts of 0.  Readings are summed per site and start date before fires
    join them; no row per pair is built.
    """
    shift = F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift_days")
    moved = (study_fires(clean_fires(fires, cfg), cfg)
             .select("Fire_ID", "Fire_State", "LATITUDE", "LONGITUDE", "start_date", shift)
             .withColumn("start_date", F.date_add("start_date", F.col("shift_days"))))
    sums = _start_sums(study_readings(clean_readings(readings, cfg), cfg, window=False), cfg)
    starts = materialized(moved.select(F.col("start_date").alias("_start")).distinct(), "starts")
    near = match_pairs(moved, materialized(sums.join(starts, "_start", "left_semi"), "site-starts"),
                       replace(cfg, days_before=0, days_after=0), reading_day="_start")

    def mean(p: str, when: str) -> Column:
        return F.try_divide(F.sum(f"{p}_{when}_sum"), F.sum(f"{p}_{when}_n"))

    per_fire = near.groupBy("shift_days", "Fire_ID").agg(
        F.sum("pairs").alias("pairs"), *[(mean(p, "after") - mean(p, "before")).alias(p) for p in POLLUTANTS])
    found = per_fire.groupBy("shift_days").agg(
        F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("fires"),
        *[F.avg(p).alias(f"avg_{p}_change") for p in POLLUTANTS])
    every = fires.sparkSession.range(1).select(shift)
    return every.join(found, "shift_days", "left").fillna(0, ["pairs", "fires"])


def near_far_change(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per fire and pollutant: the change within the radius, that beyond it, and their difference.

    Readings are summed per site and possible start date.  Fires join the sites within the
    radius and one row with the sums of their whole state; the rest of the state is the
    difference, so no row is built for a site far from a fire.  Index values are whole
    numbers, whose sums and differences are exact.
    """
    # Without coordinates a fire has no distance to any site.
    f = (study_fires(clean_fires(fires, cfg), cfg).select("Fire_ID", "Fire_State", "start_date", "LATITUDE", "LONGITUDE")
         .where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()))
    sums = materialized(_start_sums(study_readings(clean_readings(readings, cfg), cfg), cfg).drop("pairs"), "site-starts")
    measures = [f"{p}_{when}_{name}" for p in POLLUTANTS for when in ("before", "after") for name in ("sum", "n")]
    whole = sums.groupBy("site_state", "_start").agg(*[F.sum(m).alias(m) for m in measures])
    in_state = band_pairs(f, whole, event_day="start_date", reading_day="_start", days_before=0, days_after=0,
                          state_keys=("Fire_State", "site_state"))
    around = near_points(f, sums, left_point=("LATITUDE", "LONGITUDE"), right_point=SITE, radius=cfg.radius_miles,
                         earth_radius=cfg.earth_radius_miles, keys=[("Fire_State", "site_state"), ("start_date", "_start")],
                         cell_degrees=cfg.cell_degrees)
    joined = (around.select("Fire_ID", F.lit(True).alias("near"), *measures)
              .unionByName(in_state.select("Fire_ID", F.lit(False).alias("near"), *measures)))

    def total(measure: str, near: bool) -> Column:
        inside, everywhere = (F.coalesce(F.sum(F.when(F.col("near") == n, F.col(measure))), F.lit(0)) for n in (True, False))
        return inside if near else everywhere - inside

    def change(p: str, near: bool) -> Column:
        after, before = (F.try_divide(total(f"{p}_{when}_sum", near), total(f"{p}_{when}_n", near))
                         for when in ("after", "before"))
        return after - before

    per_fire = joined.groupBy("Fire_ID").agg(F.max("near").alias("near"), *[
        F.struct(F.lit(p.upper()).alias("pollutant"), change(p, True).alias("near_change"),
                 change(p, False).alias("far_change")).alias(p) for p in POLLUTANTS])
    return (per_fire.where("near").select("Fire_ID", F.inline(F.array(*POLLUTANTS)))
            .withColumn("net_change", F.col("near_change") - F.col("far_change")))


def _versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, its columns in the two tables ending in ``_before`` and ``_after``.

    Repeats count once, and what a table lacks is NULL.
    """
    names = [c for c in before.columns if c != key]
    both = before.select(key, *[F.col(c).alias(f"{c}_before") for c in names]).unionByName(
        after.select(key, *[F.col(c).alias(f"{c}_after") for c in names]), allowMissingColumns=True)
    return both.groupBy(key).agg(*[F.max(c).alias(c) for c in both.columns if c != key])


def restated_findings(fires: tuple[DataFrame, DataFrame], readings: tuple[DataFrame, DataFrame],
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per fire: its pairs and changes in two versions (before, after) of both tables, repeats counted once.

    Readings with the same site and day in both versions pair with the same fires, so
    they are summed before fires join them.  Each side carries its place and date in
    the other version along, which tells whether a pair exists there too.
    """
    fire, site = ("Fire_State", "start_date", "LATITUDE", "LONGITUDE"), ("site_state", "Date_Local", *SITE)
    values = [f"{p}_aqi" for p in POLLUTANTS]
    f = materialized(_versions(*[study_fires(clean_fires(x, cfg), cfg).select("Fire_ID", *fire) for x in fires],
                               "Fire_ID"), "fires")
    r = _versions(*[study_readings(clean_readings(x, cfg), cfg).select("_c0", *site, *values) for x in readings], "_c0")
    places = [f"{c}_{v}" for c in site for v in ("before", "after")]
    sums = materialized(r.groupBy(*places).agg(F.count(F.lit(1)).alias("pairs"), *[
        agg(_number(f"{p}_aqi_{v}")).alias(f"{p}_{name}_{v}") for v in ("before", "after") for p in POLLUTANTS
        for name, agg in (("sum", F.sum), ("n", F.count))]), "site-days")

    def per_fire(version: str, other: str) -> DataFrame:
        here = {f"{c}_{version}": c for c in (*fire, *site)}
        measured = [f"{p}_{name}_{version}" for p in POLLUTANTS for name in ("sum", "n")]
        near = match_pairs(
            f.withColumnsRenamed(here),
            sums.where(F.col(f"Date_Local_{version}").isNotNull())
            .select("pairs", *places, *measured).withColumnsRenamed(here), cfg)
        there = [F.col(f"{c}_{other}") for c in ("LATITUDE", "LONGITUDE", *SITE)]
        apart = F.datediff(f"Date_Local_{other}", f"start_date_{other}")
        lasting = ((F.col(f"Fire_State_{other}") == F.col(f"site_state_{other}"))
                   & apart.between(-cfg.days_before, cfg.days_after)
                   & (great_circle_miles(*there, cfg.earth_radius_miles) < cfg.radius_miles))

        def mean(p: str, span: tuple[int, int]) -> Column:
            inside = F.col("date_diff_fire_pollution").between(*span)
            return F.try_divide(*[F.sum(F.when(inside, F.col(f"{p}_{name}_{version}"))) for name in ("sum", "n")])

        return near.groupBy("Fire_ID").agg(
            F.sum("pairs").alias(f"pairs_{version}"), F.sum(F.when(lasting, F.col("pairs"))).alias(f"lasting_{version}"),
            *[(mean(p, cfg.post_span) - mean(p, cfg.pre_span)).alias(f"{p}_change_{version}") for p in POLLUTANTS])

    found = (per_fire("before", "after").join(per_fire("after", "before"), "Fire_ID", "full")
             .fillna(0, [f"{c}_{v}" for c in ("pairs", "lasting") for v in ("before", "after")]))
    return found.select("Fire_ID", "pairs_before", "pairs_after",
                        (F.col("pairs_after") - F.col("lasting_after")).alias("added"),
                        (F.col("pairs_before") - F.col("lasting_before")).alias("removed"),
                        *[f"{p}_change_{v}" for p in POLLUTANTS for v in ("before", "after")])


def fire_complex_exposure(fires: DataFrame, readings: DataFrame, complexes: DataFrame,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distance profile and before/after change per complex of fires, each reading once.

    ``complexes`` is the result of ``fire_complexes``.  A reading counts at its smallest
    distance to any fire of the complex, and its offset from the earliest start.  Both
    are the same for all readings of a site and day, so these are summed before fires
    join them.
    """
    clean = clean_fires(fires, cfg)
    members = complexes.select("Fire_ID", "complex_id")
    starts = members.join(clean.select("Fire_ID", "start_date"), "Fire_ID").groupBy("complex_id").agg(
        F.min("start_date").alias("start_date"))
    site_day = [*SITE, "site_state", "Date_Local"]
    values = [f"{p}_aqi" for p in POLLUTANTS]
    sums = [f"{p}_{name}" for p in POLLUTANTS for name in ("sum", "n")]
    by_day = (study_readings(clean_readings(readings, cfg), cfg).groupBy("_c0", *site_day)
              .agg(*[F.max(c).alias(c) for c in values]).groupBy(*site_day)
              .agg(F.count(F.lit(1)).alias("readings"), *[
                  agg(_number(f"{p}_aqi")).alias(f"{p}_{name}") for p in POLLUTANTS
                  for name, agg in (("sum", F.sum), ("n", F.count))]))
    burning = (study_fires(clean, cfg).select("Fire_ID", "Fire_State", "start_date", "LATITUDE", "LONGITUDE")
               .join(members, "Fire_ID"))
    near = (match_pairs(burning, materialized(by_day, "site-days"), cfg).groupBy("complex_id", *site_day)
            .agg(F.min("distance_miles").alias("distance_miles"), *[F.max(c).alias(c) for c in ("readings", *sums)])
            .join(starts, "complex_id"))
    offset = F.datediff("Date_Local", "start_date")
    spans = {"pre": cfg.pre_span, "post": cfg.post_span}
    inside = [F.sum(F.when(offset.between(*span), F.col(f"{p}_{kind}"))).alias(f"{p}_{name}_{kind}")
              for p in POLLUTANTS for name, span in spans.items() for kind in ("sum", "n")]
    bands = near.groupBy(
        "complex_id", distance_band("distance_miles", cfg.near_edge, cfg.far_edge).alias("distance_category"),
        "start_date").agg(F.sum("readings").alias("readings"), *summed_means(*POLLUTANTS), *inside)
    whole = Window.partitionBy("complex_id")  # at most one row per distance band

    def mean(p: str, name: str) -> Column:
        return F.try_divide(F.sum(f"{p}_{name}_sum").over(whole), F.sum(f"{p}_{name}_n").over(whole))

    return bands.select("complex_id", "distance_category", "start_date", "readings", *[f"avg_{c}" for c in values],
                        *[(mean(p, "post") - mean(p, "pre")).alias(f"{p}_change") for p in POLLUTANTS])


def pollution_episodes(fires: DataFrame, readings: DataFrame, unhealthy: float = 100.0,
                       cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Unbroken runs of days with an AQI above ``unhealthy`` per site, with the fires near in place and time.

    A fire counts when it starts within the radius, from ``days_before`` days before the
    first day to the last.  Sites and fires of any state take part.
    """
    worst = F.greatest(*[_number(f"{p}_aqi") for p in POLLUTANTS])
    by_day = (readings.where(present(SITE[0]) & present(SITE[1]))
              .select(*SITE, parse_short_date("local_date").alias("day"), worst.alias("aqi"))
              .where(F.col("day").isNotNull() & (F.col("aqi") > unhealthy))
              .groupBy(*SITE, "day").agg(F.max("aqi").alias("aqi")))
    # One row per site and calendar day; days in a row lie equally far from their row numbers.
    place = F.row_number().over(Window.partitionBy(*SITE).orderBy("day"))
    episodes = materialized(
        by_day.withColumn("_run", F.date_sub("day", place)).groupBy(*SITE, "_run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
             F.count(F.lit(1)).cast("int").alias("days"), F.max("aqi").alias("peak_aqi")).drop("_run"))
    started = clean_fires(fires, cfg).where(F.col("start_date").isNotNull()).select("LATITUDE", "LONGITUDE", "start_date")
    near = near_points(started, distinct_sites(episodes, *SITE), left_point=("LATITUDE", "LONGITUDE"), right_point=SITE,
                       radius=cfg.radius_miles, earth_radius=cfg.earth_radius_miles, cell_degrees=cfg.cell_degrees)
    starts = near.groupBy(*SITE, "start_date").agg(
        F.count(F.lit(1)).alias("fires"), F.min("distance_miles").alias("nearest_miles"))
    days = F.sequence(F.date_sub("first_day", cfg.days_before), F.col("last_day"))
    causes = (episodes.select(*SITE, "first_day", F.explode(days).alias("start_date"))
              .join(starts, [*SITE, "start_date"]).groupBy(*SITE, "first_day")
              .agg(F.sum("fires").alias("fires"), F.min("nearest_miles").alias("nearest_miles")))
    return (episodes.join(causes, [*SITE, "first_day"], "left").fillna(0, ["fires"])
            .select(*SITE, "first_day", "last_day", "days", "peak_aqi", "fires", "nearest_miles"))


# Job functions.

def pollution_episodes_job(spark, folder):
    return pollution_episodes(*tables(spark, folder, "fires", "readings"))


def placebo_study_job(spark, folder):
    return placebo_study(*tables(spark, folder, "fires", "readings"))


def near_far_change_job(spark, folder):
    return near_far_change(*tables(spark, folder, "fires", "readings"))


def restated_findings_job(spark, folder):
    fires, fire_delivery, readings, reading_delivery = tables(
        spark, folder, "fires", "fire_updates", "readings", "reading_updates")
    return restated_findings((fires, deliveries.upsert_fires(fires, fire_delivery)),
                             (readings, deliveries.upsert_readings(readings, reading_delivery)))


def fire_complex_exposure_job(spark, folder):
    fires, readings = tables(spark, folder, "fires", "readings")
    return fire_complex_exposure(fires, readings, materialized(fire_complexes(clean_fires(fires))))


# Result SQL (DuckDB).

def _change_sql(p: str, offset: str = "o", where: str = "true") -> str:
    value = f"CASE WHEN NOT isnan({p}_aqi) THEN {p}_aqi END"
    return (f"avg({value}) FILTER ({offset} BETWEEN 1 AND 7 AND {where}) - "
            f"avg({value}) FILTER ({offset} BETWEEN -7 AND -1 AND {where})")


_FIRES = f"f AS (SELECT * FROM ({_sql.CLEAN_FIRES.replace('{table}', 'fires')}) WHERE {_sql.STUDY_FIRE_FILTER})"
_READINGS = f"r AS (SELECT * FROM ({_sql.CLEAN_READINGS.replace('{table}', 'readings')}) WHERE {_sql.MEASURE_FILTER})"
_MILES = _sql.distance("f.LATITUDE", "f.LONGITUDE", "r.Final_Latitude", "r.Final_Longitude")

PLACEBO_STUDY_SQL = f"""WITH {_FIRES}, {_READINGS},
s AS (SELECT CAST(unnest([{', '.join(map(str, SHIFTS))}]) AS INTEGER) AS shift_days),
p AS (SELECT shift_days, Fire_ID, r.*, r.Date_Local - (f.start_date + shift_days) AS o FROM f CROSS JOIN s JOIN r
  ON f.Fire_State = r.site_state AND r.Date_Local BETWEEN f.start_date + shift_days - 7 AND f.start_date + shift_days + 7
  WHERE {_MILES} < 20),
c AS (SELECT shift_days, Fire_ID, count(*) AS n, {', '.join(f'{_change_sql(p)} AS {p}' for p in POLLUTANTS)}
  FROM p GROUP BY 1, 2)
SELECT shift_days, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs, count(Fire_ID) AS fires,
  {', '.join(f'avg({p}) AS avg_{p}_change' for p in POLLUTANTS)}
FROM s LEFT JOIN c USING (shift_days) GROUP BY 1"""

NEAR_FAR_CHANGE_SQL = f"""WITH {_FIRES}, {_READINGS},
p AS (SELECT Fire_ID, r.*, r.Date_Local - f.start_date AS o, {_MILES} AS d FROM f JOIN r
  ON f.Fire_State = r.site_state AND r.Date_Local BETWEEN f.start_date - 7 AND f.start_date + 7),
c AS ({' UNION ALL '.join(
    f"SELECT Fire_ID, '{p.upper()}' AS pollutant, {_change_sql(p, where='d < 20')} AS near_change, "
    f"{_change_sql(p, where='d >= 20')} AS far_change FROM p GROUP BY Fire_ID HAVING min(d) < 20" for p in POLLUTANTS)})
SELECT *, near_change - far_change AS net_change FROM c"""

_ANY_MILES = _sql.distance("c.LATITUDE", "c.LONGITUDE", "e.Final_Latitude", "e.Final_Longitude")
POLLUTION_EPISODES_SQL = f"""WITH c AS ({_sql.CLEAN_FIRES.replace('{table}', 'fires')}),
d AS (SELECT Final_Latitude, Final_Longitude, Date_Local AS day, max(greatest(
    {', '.join(f'CASE WHEN NOT isnan({p}_aqi) THEN {p}_aqi END' for p in POLLUTANTS)})) AS aqi
  FROM ({_sql.PARSED_READINGS.replace('{table}', 'readings')})
  WHERE {_sql.present('Final_Latitude')} AND {_sql.present('Final_Longitude')} AND Date_Local IS NOT NULL
  GROUP BY ALL HAVING aqi > 100),
n AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY Final_Latitude, Final_Longitude ORDER BY day) AS INTEGER) AS run
  FROM d),
e AS (SELECT Final_Latitude, Final_Longitude, min(day) AS first_day, max(day) AS last_day,
  CAST(count(*) AS INTEGER) AS days, max(aqi) AS peak_aqi FROM n GROUP BY Final_Latitude, Final_Longitude, run)
SELECT e.*, count(c.Fire_ID) AS fires, min(CASE WHEN c.Fire_ID IS NOT NULL THEN {_ANY_MILES} END) AS nearest_miles
FROM e LEFT JOIN c ON c.start_date BETWEEN e.first_day - 7 AND e.last_day AND {_ANY_MILES} < 20 GROUP BY ALL"""

_PAIR = "SELECT DISTINCT Fire_ID, _c0, date_diff_fire_pollution AS o, co_aqi, no2_aqi, o3_aqi, so2_aqi"


def _side_sql(name: str) -> str:
    return (f"{name}_fires AS (SELECT Fire_ID, count(*) AS n, "
            f"{', '.join(f'{_change_sql(p)} AS {p}' for p in POLLUTANTS)} FROM {name} GROUP BY 1)")


RESTATED_FINDINGS_SQL = f"""WITH mf AS ({deliveries.UPSERT_FIRES_SQL}), mr AS ({deliveries.UPSERT_READINGS_SQL}),
old AS ({_PAIR} FROM ({_sql.pairs_sql()})), new AS ({_PAIR} FROM ({_sql.pairs_sql(True, 'mf', 'mr')})),
{_side_sql('old')}, {_side_sql('new')},
added AS (SELECT Fire_ID, count(*) AS n FROM new ANTI JOIN old USING (Fire_ID, _c0) GROUP BY 1),
removed AS (SELECT Fire_ID, count(*) AS n FROM old ANTI JOIN new USING (Fire_ID, _c0) GROUP BY 1)
SELECT Fire_ID, coalesce(o.n, 0) AS pairs_before, coalesce(n.n, 0) AS pairs_after, coalesce(added.n, 0) AS added,
  coalesce(removed.n, 0) AS removed,
  {', '.join(f'o.{p} AS {p}_change_before, n.{p} AS {p}_change_after' for p in POLLUTANTS)}
FROM old_fires o FULL JOIN new_fires n USING (Fire_ID) LEFT JOIN added USING (Fire_ID) LEFT JOIN removed USING (Fire_ID)"""
