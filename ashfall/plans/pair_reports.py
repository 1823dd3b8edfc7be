"""Reports over the pair table: profiles by offset, band, state, county and start
date; per-fire summaries and before/after changes; rankings and estimates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import distance_band, present
from ashfall.operators.clean import clean_fires, clean_readings, study_fires, study_readings
from ashfall.operators.materialize import materialized
from ashfall.operators.ranking import top_one
from ashfall.operators.stats import line_fit
from ashfall.plans import result_sql as _sql
from ashfall.plans.common import DEFAULT, tables
from ashfall.plans.study import (
    CORR_NAMES,
    MEAN_NAMES,
    exposure_pairs,
    exposure_sums,
    fires_with_means,
    match_pairs,
    peak_readings,
    size_correlation_columns,
    summed_means,
    window_means,
)

AQI_MEANS = ("co", "no2", "o3", "so2")
SITE = ("Final_Latitude", "Final_Longitude")
FIRE_FACTS = ("start_date", "Fire_State", "FIRE_SIZE", "FIRE_SIZE_CLASS", "STAT_CAUSE_DESCR")


def _band(cfg: StudyConfig) -> F.Column:
    return distance_band("distance_miles", cfg.near_edge, cfg.far_edge).alias("distance_category")


def _aqi_means(*pollutants: str) -> list:
    return [F.avg(f"{p}_aqi").alias(f"avg_{p}_aqi") for p in pollutants]


def offset_profile(sums: DataFrame) -> DataFrame:
    """Pairs and mean AQI per day offset from fire start, sorted by offset."""
    return (sums.groupBy(F.col("date_diff_fire_pollution").alias("offset"))
            .agg(F.sum("pairs").alias("pairs"), *summed_means(*AQI_MEANS)).orderBy("offset"))


def distance_offset_profile(sums: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs and mean NO2 AQI per distance band and day offset."""
    return (sums.groupBy(_band(cfg), F.col("date_diff_fire_pollution").alias("offset"))
            .agg(F.sum("pairs").alias("pairs"), *summed_means("no2")))


def distance_profile_by_state(sums: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The distance profile per fire state."""
    return sums.groupBy("Fire_State", _band(cfg)).agg(*summed_means(*AQI_MEANS))


def month_profile(pairs: DataFrame) -> DataFrame:
    """Pairs, fires and mean AQI per month of fire start, sorted by month."""
    return (pairs.groupBy("FIRE_MONTH").agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("Fire_ID").alias("fires"),
                                            *_aqi_means(*AQI_MEANS)).orderBy("FIRE_MONTH"))


def size_class_distance_profile(sums: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs and mean AQI per fire size class and distance band: whether larger
    fires raise air quality indices further away."""
    return sums.groupBy("FIRE_SIZE_CLASS", _band(cfg)).agg(F.sum("pairs").alias("pairs"), *summed_means(*AQI_MEANS))


def pairs_by_start_date(pairs: DataFrame) -> DataFrame:
    """Pairs, distinct fires, readings and sites per fire start date."""
    return pairs.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("Fire_ID").alias("fires"),
        F.countDistinct("_c0").alias("readings"),
        F.countDistinct("Final_Latitude", "Final_Longitude").alias("sites"),
    )


def county_exposure(pairs: DataFrame) -> DataFrame:
    """Pairs, distinct fires and mean NO2 AQI per site county."""
    return pairs.groupBy("site_state", "site_county").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("Fire_ID").alias("fires"),
        F.avg("no2_aqi").alias("avg_no2_aqi"))


def _distinct_fires(fires: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Id, place and start of each study fire once, with the number of its reports as ``reports``."""
    return (study_fires(clean_fires(fires, cfg), cfg).groupBy("Fire_ID", "Fire_State", "start_date", "LATITUDE", "LONGITUDE")
            .agg(F.count(F.lit(1)).alias("reports")))


def per_fire_exposure(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per fire: pairs, distinct readings and sites, nearest distance, NO2 peak and mean.

    Readings are summed per site and day before fires join them; copies of a
    reading share both, so distinct readings add up.
    """
    by_day = study_readings(clean_readings(readings, cfg), cfg).groupBy(*SITE, "site_state", "Date_Local").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_c0").alias("readings"), F.max("no2_aqi").alias("no2_max"),
        F.sum("no2_aqi").alias("no2_sum"), F.count("no2_aqi").alias("no2_n"))
    near = match_pairs(_distinct_fires(fires, cfg), materialized(by_day, "site-days"), cfg)
    return near.groupBy("Fire_ID").agg(
        F.sum(F.col("rows") * F.col("reports")).alias("pairs"),
        F.sum("readings").alias("readings"),
        F.countDistinct(*SITE).alias("sites"),
        F.min("distance_miles").alias("min_distance"),
        F.max("no2_max").alias("max_no2_aqi"),
        F.try_divide(F.sum("no2_sum"), F.sum("no2_n")).alias("avg_no2_aqi"),
    )


def per_fire_before_after(pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per fire: its facts and before/after means over its own pairs only.

    The fire's facts are fixed by its id, so grouping by them too costs nothing
    and keeps the result deterministic.
    """
    return window_means(pairs, ["Fire_ID", *FIRE_FACTS], cfg)


def _change_summary(per_fire: DataFrame, key: str) -> DataFrame:
    no2 = F.col("avg_NO2_post") - F.col("avg_NO2_pre")
    co = F.col("avg_CO_post") - F.col("avg_CO_pre")
    return per_fire.groupBy(key).agg(
        F.count(F.lit(1)).alias("fires"),
        F.count(no2).alias("no2_fires"), F.avg(no2).alias("avg_no2_change"),
        F.count(co).alias("co_fires"), F.avg(co).alias("avg_co_change"),
    )


def size_class_change(per_fire: DataFrame) -> DataFrame:
    """Mean NO2 and CO change per fire size class, each fire once."""
    return _change_summary(per_fire, "FIRE_SIZE_CLASS")


def cause_change(per_fire: DataFrame) -> DataFrame:
    """Mean NO2 and CO change per fire cause text, each fire once."""
    return _change_summary(per_fire, "STAT_CAUSE_DESCR")


def top_fires_by_no2_change(per_fire: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fires whose own NO2 mean rose most, ranked 1..k.

    ``orderBy().limit()`` plans as a per-task top-k and a merge of k rows per
    task, never a full sort.
    """
    change = F.col("avg_NO2_post") - F.col("avg_NO2_pre")
    top = (per_fire.where(F.col("avg_NO2_pre").isNotNull() & F.col("avg_NO2_post").isNotNull())
           .select("Fire_ID", "start_date", "FIRE_SIZE", change.alias("change"))
           .orderBy(F.col("change").desc(), F.col("Fire_ID").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("change").desc(), F.col("Fire_ID").asc()))
    return top.select(rank.cast("int").alias("rank"), "Fire_ID", "start_date", "FIRE_SIZE", "change")


def readings_shared_by_fires(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Readings paired with two or more distinct fires.

    All readings of a site and day pair with the same fires, so fires are counted
    per site and day and the readings look their number up.
    """
    site_day = [*SITE, "site_state", "Date_Local"]
    distinct = materialized(study_readings(clean_readings(readings, cfg), cfg).groupBy("_c0", *site_day)
                            .agg(F.count(F.lit(1)).alias("copies")), "readings")
    near = match_pairs(_distinct_fires(fires, cfg), distinct.select(*site_day).distinct(), cfg)
    found = near.groupBy(*site_day).agg(F.count(F.lit(1)).alias("fires"), F.sum("reports").alias("reports"))
    return (distinct.join(found.where(F.col("fires") >= 2), site_day)
            .select("_c0", "fires", (F.col("copies") * F.col("reports")).alias("pairs")))


def nearest_reading_per_fire(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The closest pair of each fire; ties go to the lowest reading id.

    All readings of a site are equally far from a fire, so only the lowest id per site
    and start date it can pair with joins the fires.
    """
    offset = F.explode(F.sequence(F.lit(-cfg.days_before), F.lit(cfg.days_after)))
    first = (study_readings(clean_readings(readings, cfg), cfg)
             .select("_c0", *SITE, "site_state", "Date_Local", offset.alias("_offset"))
             .groupBy(*SITE, "site_state", F.date_sub("Date_Local", F.col("_offset")).alias("_start"))
             .agg(F.min("_c0").alias("_c0"), F.min_by("Date_Local", "_c0").alias("Date_Local")))
    near = match_pairs(_distinct_fires(fires, cfg), materialized(first, "site-starts"),
                       replace(cfg, days_before=0, days_after=0), reading_day="_start")
    return top_one(near.select("Fire_ID", "_c0", "Date_Local", "distance_miles"), ["Fire_ID"],
                   [("distance_miles", False), ("_c0", False)])


def fires_without_readings(fires: DataFrame, pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Study fires with a location that no reading pairs with."""
    located = study_fires(clean_fires(fires, cfg), cfg).where(present("LATITUDE") & present("LONGITUDE"))
    return (located.join(pairs.select("Fire_ID"), "Fire_ID", "left_anti")
            .select("Fire_ID", "Fire_State", "start_date", "FIRE_SIZE"))


def daily_peaks_per_fire(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The highest-NO2 pair of each fire and reading date; ties go to the lowest reading id."""
    cols = ["Fire_ID", "Date_Local", "date_diff_fire_pollution", "_c0", "no2_aqi", "distance_miles"]
    peaks = materialized(peak_readings(readings, cfg).select("_c0", *SITE, "site_state", "Date_Local", "no2_aqi"),
                         "site-peaks")
    pairs = match_pairs(_distinct_fires(fires, cfg), peaks, cfg).select(*cols)
    return top_one(pairs, ["Fire_ID", "Date_Local"], [("no2_aqi", True), ("_c0", False)]).select(*cols)


def size_correlations_per_fire(fires: DataFrame) -> DataFrame:
    """The size correlations with each fire counted once, with its start date's means."""
    return fires.agg(*size_correlation_columns())


def size_correlations_by_state(fires: DataFrame) -> DataFrame:
    """The size correlations per fire state, each fire counted once per pair."""
    return fires.groupBy("Fire_State").agg(*size_correlation_columns("pairs"))


def size_change_regression(per_fire: DataFrame) -> DataFrame:
    """Least-squares line of each fire's NO2 change against its size."""
    y = F.col("avg_NO2_post") - F.col("avg_NO2_pre")
    used = per_fire.where(F.col("avg_NO2_pre").isNotNull() & F.col("avg_NO2_post").isNotNull())
    fit = line_fit(y, "FIRE_SIZE")
    return used.agg(*[c.alias(n) for n, c in fit.items()])


def approx_no2_quantiles(pairs: DataFrame, cfg: StudyConfig = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of NO2 AQI per distance band.

    ``percentile_approx`` keeps a mergeable sketch per task, so the rank error
    is at most 1/accuracy of the rows whatever the band's size.
    """
    q = F.percentile_approx("no2_aqi", [0.5, 0.9], accuracy)
    return (pairs.where(present("no2_aqi")).groupBy(_band(cfg)).agg(q.alias("_q"))
            .select("distance_category", F.col("_q")[0].alias("no2_p50"), F.col("_q")[1].alias("no2_p90")))


def approx_distinct_sites_per_fire(pairs: DataFrame) -> DataFrame:
    """The number of distinct sites each fire pairs with.

    A fire has a handful of sites, so counting its distinct (fire, site) rows is
    exact and takes less memory than a sketch per fire.
    """
    sites = pairs.select("Fire_ID", "Final_Latitude", "Final_Longitude").distinct()
    return sites.groupBy("Fire_ID").agg(F.count(F.lit(1)).cast("double").alias("sites_estimate"))


def pairs_by_site_month(pairs: DataFrame) -> DataFrame:
    """Pairs, distinct fires and mean NO2 AQI per monitoring site and month of fire start."""
    return pairs.groupBy("Final_Latitude", "Final_Longitude", "FIRE_MONTH").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("Fire_ID").alias("fires"),
        F.avg("no2_aqi").alias("avg_no2_aqi"))


# Job functions.

def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    fires, readings = tables(spark, folder, "fires", "readings")
    return exposure_pairs(fires, readings)


def _sums(spark: SparkSession, folder: str) -> DataFrame:
    return exposure_sums(*tables(spark, folder, "fires", "readings"))


def _fires_with_means(spark: SparkSession, folder: str) -> DataFrame:
    return fires_with_means(*tables(spark, folder, "fires", "readings"))


def offset_profile_job(spark, folder):
    return offset_profile(_sums(spark, folder))


def distance_offset_profile_job(spark, folder):
    return distance_offset_profile(_sums(spark, folder))


def distance_profile_by_state_job(spark, folder):
    return distance_profile_by_state(_sums(spark, folder))


def pairs_by_site_month_job(spark, folder):
    return pairs_by_site_month(_pairs(spark, folder))


def month_profile_job(spark, folder):
    return month_profile(_pairs(spark, folder))


def size_class_distance_profile_job(spark, folder):
    return size_class_distance_profile(_sums(spark, folder))


def pairs_by_start_date_job(spark, folder):
    return pairs_by_start_date(_pairs(spark, folder))


def county_exposure_job(spark, folder):
    return county_exposure(_pairs(spark, folder))


def per_fire_exposure_job(spark, folder):
    return per_fire_exposure(*tables(spark, folder, "fires", "readings"))


def per_fire_before_after_job(spark, folder):
    return per_fire_before_after(_pairs(spark, folder))


def size_class_change_job(spark, folder):
    return size_class_change(per_fire_before_after(_pairs(spark, folder)))


def cause_change_job(spark, folder):
    return cause_change(per_fire_before_after(_pairs(spark, folder)))


def top_fires_by_no2_change_job(spark, folder):
    return top_fires_by_no2_change(per_fire_before_after(_pairs(spark, folder)))


def readings_shared_by_fires_job(spark, folder):
    return readings_shared_by_fires(*tables(spark, folder, "fires", "readings"))


def nearest_reading_per_fire_job(spark, folder):
    return nearest_reading_per_fire(*tables(spark, folder, "fires", "readings"))


def fires_without_readings_job(spark, folder):
    fires, readings = tables(spark, folder, "fires", "readings")
    return fires_without_readings(fires, exposure_pairs(fires, readings))


def daily_peaks_per_fire_job(spark, folder):
    return daily_peaks_per_fire(*tables(spark, folder, "fires", "readings"))


def size_correlations_per_fire_job(spark, folder):
    return size_correlations_per_fire(_fires_with_means(spark, folder))


def size_correlations_by_state_job(spark, folder):
    return size_correlations_by_state(_fires_with_means(spark, folder))


def size_change_regression_job(spark, folder):
    return size_change_regression(per_fire_before_after(_pairs(spark, folder)))


def approx_no2_quantiles_job(spark, folder):
    return approx_no2_quantiles(_pairs(spark, folder))


def approx_distinct_sites_per_fire_job(spark, folder):
    return approx_distinct_sites_per_fire(_pairs(spark, folder))


# Result SQL (DuckDB).

_BAND = ("CASE WHEN distance_miles < 10 THEN 'Under 10 miles' "
         "WHEN distance_miles BETWEEN 10 AND 50 THEN '10-50 miles' ELSE 'Over 50 miles' END")
_AVGS = ", ".join(f"avg({p}_aqi) AS avg_{p}_aqi" for p in AQI_MEANS)

OFFSET_PROFILE_SQL = _sql.with_pairs(
    f"SELECT date_diff_fire_pollution AS offset, count(*) AS pairs, {_AVGS} FROM pairs GROUP BY 1 ORDER BY 1")
DISTANCE_OFFSET_PROFILE_SQL = _sql.with_pairs(
    f"SELECT {_BAND} AS distance_category, date_diff_fire_pollution AS offset, count(*) AS pairs, "
    "avg(no2_aqi) AS avg_no2_aqi FROM pairs GROUP BY 1, 2")
DISTANCE_PROFILE_BY_STATE_SQL = _sql.with_pairs(
    f"SELECT Fire_State, {_BAND} AS distance_category, {_AVGS} FROM pairs GROUP BY 1, 2")
MONTH_PROFILE_SQL = _sql.with_pairs(
    f"SELECT FIRE_MONTH, count(*) AS pairs, count(DISTINCT Fire_ID) AS fires, {_AVGS} FROM pairs GROUP BY 1 ORDER BY 1")
SIZE_CLASS_DISTANCE_PROFILE_SQL = _sql.with_pairs(
    f"SELECT FIRE_SIZE_CLASS, {_BAND} AS distance_category, count(*) AS pairs, {_AVGS} FROM pairs GROUP BY 1, 2")
PAIRS_BY_START_DATE_SQL = _sql.with_pairs(
    "SELECT start_date, count(*) AS pairs, count(DISTINCT Fire_ID) AS fires, count(DISTINCT _c0) AS readings, "
    "count(DISTINCT (Final_Latitude, Final_Longitude)) AS sites FROM pairs GROUP BY 1")
COUNTY_EXPOSURE_SQL = _sql.with_pairs(
    "SELECT site_state, site_county, count(*) AS pairs, count(DISTINCT Fire_ID) AS fires, "
    "avg(no2_aqi) AS avg_no2_aqi FROM pairs GROUP BY 1, 2")
PER_FIRE_EXPOSURE_SQL = _sql.with_pairs(
    "SELECT Fire_ID, count(*) AS pairs, count(DISTINCT _c0) AS readings, "
    "count(DISTINCT (Final_Latitude, Final_Longitude)) AS sites, min(distance_miles) AS min_distance, "
    "max(no2_aqi) AS max_no2_aqi, avg(no2_aqi) AS avg_no2_aqi FROM pairs GROUP BY 1")

_FIRE_MEANS = ", ".join(
    f"avg(CASE WHEN date_diff_fire_pollution BETWEEN {lo} AND {hi} THEN {p.lower()}_aqi END) AS avg_{p}_{label}"
    for label, lo, hi in (("pre", -7, -1), ("post", 1, 7)) for p in ("SO2", "NO2", "CO", "O3"))
_PER_FIRE = (f"per_fire AS (SELECT Fire_ID, {', '.join(FIRE_FACTS)}, {_FIRE_MEANS} FROM pairs "
             f"GROUP BY Fire_ID, {', '.join(FIRE_FACTS)})")
PER_FIRE_BEFORE_AFTER_SQL = _sql.with_pairs(
    f", {_PER_FIRE}\nSELECT Fire_ID, {', '.join(FIRE_FACTS)}, "
    + ", ".join(f"{n} AS {n}" for n in MEAN_NAMES) + " FROM per_fire")


def _change_sql(key: str) -> str:
    return _sql.with_pairs(
        f", {_PER_FIRE}\nSELECT {key}, count(*) AS fires, "
        "count(avg_NO2_post - avg_NO2_pre) AS no2_fires, avg(avg_NO2_post - avg_NO2_pre) AS avg_no2_change, "
        "count(avg_CO_post - avg_CO_pre) AS co_fires, avg(avg_CO_post - avg_CO_pre) AS avg_co_change "
        f"FROM per_fire GROUP BY 1")


SIZE_CLASS_CHANGE_SQL = _change_sql("FIRE_SIZE_CLASS")
CAUSE_CHANGE_SQL = _change_sql("STAT_CAUSE_DESCR")
TOP_FIRES_BY_NO2_CHANGE_SQL = _sql.with_pairs(
    f", {_PER_FIRE}\nSELECT CAST(row_number() OVER (ORDER BY avg_NO2_post - avg_NO2_pre DESC, Fire_ID) AS INTEGER) "
    "AS rank, Fire_ID, start_date, FIRE_SIZE, avg_NO2_post - avg_NO2_pre AS change FROM per_fire "
    "WHERE avg_NO2_pre IS NOT NULL AND avg_NO2_post IS NOT NULL "
    "ORDER BY avg_NO2_post - avg_NO2_pre DESC, Fire_ID LIMIT 10")
READINGS_SHARED_BY_FIRES_SQL = _sql.with_pairs(
    "SELECT _c0, count(DISTINCT Fire_ID) AS fires, count(*) AS pairs FROM pairs GROUP BY 1 "
    "HAVING count(DISTINCT Fire_ID) >= 2")
NEAREST_READING_PER_FIRE_SQL = _sql.with_pairs(
    "SELECT Fire_ID, _c0, Date_Local, distance_miles AS distance_miles FROM (SELECT *, row_number() "
    "OVER (PARTITION BY Fire_ID ORDER BY distance_miles, _c0) AS rn FROM pairs) WHERE rn = 1")
FIRES_WITHOUT_READINGS_SQL = _sql.with_pairs(
    "SELECT Fire_ID, Fire_State, start_date, FIRE_SIZE FROM (" + _sql.CLEAN_FIRES.replace("{table}", "fires")
    + f") WHERE {_sql.STUDY_FIRE_FILTER} AND {_sql.present('LATITUDE')} AND {_sql.present('LONGITUDE')} "
    "AND Fire_ID NOT IN (SELECT Fire_ID FROM pairs)")
DAILY_PEAKS_PER_FIRE_SQL = _sql.with_pairs(
    "SELECT Fire_ID, Date_Local, date_diff_fire_pollution, _c0, no2_aqi, distance_miles AS distance_miles "
    "FROM (SELECT *, row_number() OVER (PARTITION BY Fire_ID, Date_Local ORDER BY no2_aqi DESC NULLS LAST, _c0) "
    "AS rn FROM pairs) WHERE rn = 1")

_ENRICHED = ", ".join(
    f"avg(CASE WHEN date_diff_fire_pollution BETWEEN {lo} AND {hi} THEN {p.lower()}_aqi END) "
    f"OVER (PARTITION BY start_date) AS avg_{p}_{label}"
    for label, lo, hi in (("pre", -7, -1), ("post", 1, 7)) for p in ("SO2", "NO2", "CO", "O3"))


def _corr(y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, FIRE_SIZE) * regr_syy({y}, FIRE_SIZE) > 0 THEN "
            f"regr_sxy({y}, FIRE_SIZE) / sqrt(regr_sxx({y}, FIRE_SIZE) * regr_syy({y}, FIRE_SIZE)) END")


_CORRS = ", ".join(
    [f"{_corr(f'avg_{p.upper()}_post')} AS corr_fire_size_{p}" for p in ("co", "no2", "o3", "so2")]
    + [f"{_corr(f'(avg_{p.upper()}_post - avg_{p.upper()}_pre)')} AS corr_fire_size_{p}_diff"
       for p in ("co", "no2", "o3", "so2")])
SIZE_CORRELATIONS_PER_FIRE_SQL = _sql.with_pairs(
    f", enriched AS (SELECT *, {_ENRICHED} FROM pairs), per_fire AS (SELECT DISTINCT Fire_ID, FIRE_SIZE, "
    + ", ".join(MEAN_NAMES) + f" FROM enriched)\nSELECT {_CORRS} FROM per_fire")
SIZE_CORRELATIONS_BY_STATE_SQL = _sql.with_pairs(
    f", enriched AS (SELECT *, {_ENRICHED} FROM pairs)\nSELECT Fire_State, {_CORRS} FROM enriched GROUP BY 1")
SIZE_CHANGE_REGRESSION_SQL = _sql.with_pairs(
    f", {_PER_FIRE}, used AS (SELECT avg_NO2_post - avg_NO2_pre AS y, FIRE_SIZE AS x FROM per_fire "
    "WHERE avg_NO2_pre IS NOT NULL AND avg_NO2_post IS NOT NULL)\n"
    "SELECT CAST(regr_count(y, x) AS BIGINT) AS fires, "
    "CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope, "
    "CASE WHEN regr_sxx(y, x) > 0 THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END"
    " AS intercept, "
    "CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN pow(regr_sxy(y, x), 2) / (regr_sxx(y, x) * regr_syy(y, x))"
    " END AS r_squared FROM used")

PAIRS_BY_SITE_MONTH_SQL = _sql.with_pairs("""
SELECT Final_Latitude, Final_Longitude, FIRE_MONTH, count(*) AS pairs, count(DISTINCT Fire_ID) AS fires,
  avg(no2_aqi) AS avg_no2_aqi
FROM pairs GROUP BY ALL""")
