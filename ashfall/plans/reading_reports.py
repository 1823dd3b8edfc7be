"""Reports over readings alone: cleaning, quarantine, copies, daily state and
site summaries, rolling means, coverage and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import parse_short_date, present
from ashfall.operators.clean import clean_readings, reading_rejections
from ashfall.operators.ranking import top_one
from ashfall.operators.running import max_before
from ashfall.plans import result_sql as _sql
from ashfall.plans.common import DEFAULT, output_root, tables
from ashfall.sources.publish import replace_output

SITE = ("Final_Latitude", "Final_Longitude")


def reading_quarantine(readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rejected readings, repeats kept, with the first failed test."""
    return reading_rejections(readings, cfg).where(F.col("reason").isNotNull()).select("_c0", "reason")


def accepted_readings(readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The readings that pass every test, cleaned: the quarantine's complement."""
    passed = reading_rejections(readings, cfg).where(F.col("reason").isNull()).drop("reason")
    return clean_readings(passed, cfg)


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading row (NULL equals NULL, NaN equals NaN)."""
    return readings.distinct()


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Reading ids delivered more than once, with their number of copies."""
    return readings.groupBy("_c0").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dated(readings: DataFrame) -> DataFrame:
    """Readings with a valid date, as Date_Local."""
    return readings.withColumn("Date_Local", parse_short_date("local_date")).where(F.col("Date_Local").isNotNull())


def sited(readings: DataFrame) -> DataFrame:
    """Readings with a site: both coordinates neither NULL nor NaN."""
    return readings.where(present(SITE[0]) & present(SITE[1]))


def _valid(c: str) -> F.Column:
    return F.when(present(c), F.col(c))


def state_daily_aqi(readings: DataFrame) -> DataFrame:
    """Readings and mean AQI per state label and day, skipping NULL and NaN values."""
    return dated(readings).groupBy("site_state", "Date_Local").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(_valid(f"{p}_aqi")).alias(f"avg_{p}_aqi") for p in ("co", "no2", "o3", "so2")])


def site_daily_peaks(readings: DataFrame) -> DataFrame:
    """Readings and highest NO2 AQI per site and day."""
    return sited(dated(readings)).groupBy(*SITE, "Date_Local").agg(
        F.count(F.lit(1)).alias("readings"), F.max(_valid("no2_aqi")).alias("max_no2_aqi"))


def _site_days(readings: DataFrame) -> DataFrame:
    """Per site and day: rows, and sum and count of valid NO2 values."""
    no2 = _valid("no2_aqi")
    return sited(dated(readings)).groupBy(*SITE, "Date_Local").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(no2).alias("_sum"), F.count(no2).alias("_n"))


def site_rolling_mean(readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean NO2 AQI per site, for each day it reported.

    Readings are first summed per site and day, so the window runs over at
    most one row per calendar day of a site, however many readings it has.
    """
    day_no = F.datediff("Date_Local", F.lit("1970-01-01"))
    w = Window.partitionBy(*SITE).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return _site_days(readings).select(
        *SITE, "Date_Local",
        F.sum("_rows").over(w).alias("readings_7d"),
        F.try_divide(F.sum("_sum").over(w), F.sum("_n").over(w)).alias("avg_no2_7d"))


def site_day_over_day(readings: DataFrame) -> DataFrame:
    """Each site's daily mean NO2 AQI and its change from the site's previous reporting day."""
    daily = _site_days(readings).select(*SITE, "Date_Local", F.try_divide("_sum", "_n").alias("avg_no2"))
    w = Window.partitionBy(*SITE).orderBy("Date_Local")
    return (daily.withColumn("prev_date", F.lag("Date_Local").over(w))
            .withColumn("prev_avg_no2", F.lag("avg_no2").over(w))
            .withColumn("change", F.col("avg_no2") - F.col("prev_avg_no2")))


def site_coverage(readings: DataFrame) -> DataFrame:
    """Per site: rows, first and last valid day, distinct days, rows with a bad date or no NO2."""
    d = parse_short_date("local_date")
    return sited(readings).withColumn("_d", d).groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("readings"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
        F.countDistinct("_d").alias("days"), F.count_if(F.col("_d").isNull()).alias("bad_dates"),
        F.count_if(~present("no2_aqi")).alias("null_no2"))


def peak_site_per_day(readings: DataFrame) -> DataFrame:
    """Per state label and day: the highest NO2 AQI and a site that reached it
    (ties to the lowest latitude, then longitude)."""
    rows = sited(dated(readings)).where(present("no2_aqi")).select("site_state", "Date_Local", *SITE, "no2_aqi")
    best = top_one(rows, ["site_state", "Date_Local"], [("no2_aqi", True), (SITE[0], False), (SITE[1], False)])
    return best.select("site_state", "Date_Local", *SITE, F.col("no2_aqi").alias("max_no2_aqi"))


def late_readings(readings: DataFrame, max_days: int = 7) -> DataFrame:
    """Readings dated more than ``max_days`` before the latest date among readings
    with a smaller id (earlier in the file), copies included."""
    d = dated(readings).select("_c0", "Date_Local")
    seen = max_before(d, "_c0", "Date_Local", "max_seen_date").select(F.col("_c0").alias("_k"), "max_seen_date")
    late = seen.where(F.col("max_seen_date").isNotNull())
    out = d.join(late, F.col("_c0") == F.col("_k")).withColumn(
        "days_late", F.datediff("max_seen_date", "Date_Local"))
    return out.where(F.col("days_late") > max_days).select("_c0", "Date_Local", "max_seen_date", "days_late")


# Job functions.

def _readings(spark: SparkSession, folder: str) -> DataFrame:
    (readings,) = tables(spark, folder, "readings")
    return readings


def clean_readings_job(spark, folder):
    return clean_readings(_readings(spark, folder))


def reading_quarantine_job(spark, folder):
    """Rejected readings stored as the quarantine table; accepted ones as clean readings."""
    readings = _readings(spark, folder)
    root = output_root(spark, "tables")
    replace_output(spark, accepted_readings(readings), root, "accepted_readings")
    return replace_output(spark, reading_quarantine(readings), root, "reading_quarantine")


def dedup_readings_job(spark, folder):
    """Readings without repeated deliveries, stored as a table."""
    return replace_output(spark, dedup_readings(_readings(spark, folder)), output_root(spark, "tables"),
                          "dedup_readings")


def duplicate_reading_report_job(spark, folder):
    return duplicate_reading_report(_readings(spark, folder))


def state_daily_aqi_job(spark, folder):
    return state_daily_aqi(_readings(spark, folder))


def site_daily_peaks_job(spark, folder):
    return site_daily_peaks(_readings(spark, folder))


def site_rolling_mean_job(spark, folder):
    return site_rolling_mean(_readings(spark, folder))


def site_day_over_day_job(spark, folder):
    return site_day_over_day(_readings(spark, folder))


def site_coverage_job(spark, folder):
    return site_coverage(_readings(spark, folder))


def peak_site_per_day_job(spark, folder):
    return peak_site_per_day(_readings(spark, folder))


def late_readings_report_job(spark, folder):
    return late_readings(_readings(spark, folder))


# Result SQL (DuckDB).

_DATE = _sql.short_date("local_date")
_V = "CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN {c} END"
_SITED = f"{_sql.present('Final_Latitude')} AND {_sql.present('Final_Longitude')}"
_DATED = f"dated AS (SELECT *, {_DATE} AS Date_Local FROM readings WHERE {_DATE} IS NOT NULL)"

CLEAN_READINGS_SQL = _sql.CLEAN_READINGS.replace("{table}", "readings")
READING_QUARANTINE_SQL = f"""
SELECT _c0, CASE
  WHEN NOT ({_SITED}) THEN 'coordinates'
  WHEN NOT coalesce(site_state IN ('Arizona', 'California'), false) THEN 'state'
  WHEN {_DATE} IS NULL THEN 'date'
  WHEN NOT ({_sql.present('co_aqi')} AND {_sql.present('so2_aqi')}) THEN 'measure' END AS reason
FROM readings WHERE reason IS NOT NULL"""
DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM readings"
DUPLICATE_READING_REPORT_SQL = "SELECT _c0, count(*) AS copies FROM readings GROUP BY 1 HAVING count(*) >= 2"
STATE_DAILY_AQI_SQL = f"""WITH {_DATED}
SELECT site_state, Date_Local, count(*) AS readings, """ + ", ".join(
    f"avg({_V.format(c=p + '_aqi')}) AS avg_{p}_aqi" for p in ("co", "no2", "o3", "so2")) + """
FROM dated GROUP BY 1, 2"""
SITE_DAILY_PEAKS_SQL = f"""WITH {_DATED}
SELECT Final_Latitude, Final_Longitude, Date_Local, count(*) AS readings,
  max({_V.format(c='no2_aqi')}) AS max_no2_aqi
FROM dated WHERE {_SITED} GROUP BY 1, 2, 3"""
SITE_ROLLING_MEAN_SQL = f"""WITH {_DATED}, s AS (SELECT * FROM dated WHERE {_SITED}),
days AS (SELECT DISTINCT Final_Latitude, Final_Longitude, Date_Local FROM s)
SELECT d.Final_Latitude, d.Final_Longitude, d.Date_Local, count(*) AS readings_7d,
  avg({_V.format(c='s.no2_aqi')}) AS avg_no2_7d
FROM days d JOIN s ON s.Final_Latitude = d.Final_Latitude AND s.Final_Longitude = d.Final_Longitude
  AND s.Date_Local BETWEEN d.Date_Local - 6 AND d.Date_Local
GROUP BY 1, 2, 3"""
SITE_DAY_OVER_DAY_SQL = f"""WITH {_DATED},
daily AS (SELECT Final_Latitude, Final_Longitude, Date_Local, avg({_V.format(c='no2_aqi')}) AS avg_no2
          FROM dated WHERE {_SITED} GROUP BY 1, 2, 3),
lagged AS (SELECT *, lag(Date_Local) OVER w AS prev_date, lag(avg_no2) OVER w AS prev_avg_no2 FROM daily
           WINDOW w AS (PARTITION BY Final_Latitude, Final_Longitude ORDER BY Date_Local))
SELECT Final_Latitude, Final_Longitude, Date_Local, avg_no2 AS avg_no2, prev_date,
  prev_avg_no2 AS prev_avg_no2, avg_no2 - prev_avg_no2 AS change FROM lagged"""
SITE_COVERAGE_SQL = f"""WITH s AS (SELECT *, {_DATE} AS d FROM readings WHERE {_SITED})
SELECT Final_Latitude, Final_Longitude, count(*) AS readings, min(d) AS first_date, max(d) AS last_date,
  count(DISTINCT d) AS days, count(*) FILTER (WHERE d IS NULL) AS bad_dates,
  count(*) FILTER (WHERE NOT {_sql.present('no2_aqi')}) AS null_no2
FROM s GROUP BY 1, 2"""
PEAK_SITE_PER_DAY_SQL = f"""WITH {_DATED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_state, Date_Local
  ORDER BY no2_aqi DESC, Final_Latitude, Final_Longitude) AS rn
  FROM dated WHERE {_SITED} AND {_sql.present('no2_aqi')})
SELECT site_state, Date_Local, Final_Latitude, Final_Longitude, no2_aqi AS max_no2_aqi FROM ranked WHERE rn = 1"""
LATE_READINGS_REPORT_SQL = f"""WITH {_DATED},
keys AS (SELECT _c0, max(Date_Local) AS d FROM dated GROUP BY 1),
seen AS (SELECT _c0, max(d) OVER (ORDER BY _c0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_date
         FROM keys)
SELECT r._c0, r.Date_Local, s.max_seen_date, CAST(s.max_seen_date - r.Date_Local AS INTEGER) AS days_late
FROM dated r JOIN seen s ON r._c0 = s._c0 WHERE s.max_seen_date - r.Date_Local > 7"""
