"""The fire / air-quality study.

exposure_pairs  -> every (fire, reading) pair in the same state, within the
                   date band and closer than the radius
distance_profile, daily_peaks, ranked_pairs, before_after, size_correlations
                -> the analyses of those pairs
run_study       -> all of it, published together (see ``ashfall.plans.run``)
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import hashlib

from ashfall import __version__
from ashfall.config import StudyConfig
from ashfall.functions import distance_band
from ashfall.operators.clean import clean_fires, clean_readings, study_fires, study_readings
from ashfall.operators.proximity import distinct_sites, grid_pairs, near_points, site_pairs
from ashfall.operators.ranking import number_rows, sums_before, top_one
from ashfall.operators.stats import mean_where, pearson
from ashfall.plans import result_sql as _sql
from ashfall.operators.materialize import materialized
from ashfall.plans.common import DEFAULT, output_root, tables
from ashfall.sources import fs
from ashfall.sources.publish import replace_output
from ashfall.sources.tables import CLEAN_READING_NAMES, MEASURE_NAMES, PAIR_NAMES

PEAK_KEYS = ("start_date", "Date_Local")
# Peak order: highest NO2 first (NULL last), ties to the lowest fire, then reading.
PEAK_ORDER = (("no2_aqi", True), ("Fire_ID", False), ("_c0", False))
# Pollutants in the order the before/after means are listed.
MEAN_ORDER = ("SO2", "NO2", "CO", "O3")
# Pollutants in the order the correlations are listed.
CORR_ORDER = ("co", "no2", "o3", "so2")
MEAN_NAMES = tuple(f"avg_{p}_{w}" for w in ("pre", "post") for p in MEAN_ORDER)
CORR_NAMES = tuple(f"corr_fire_size_{p}" for p in CORR_ORDER) + tuple(
    f"corr_fire_size_{p}_diff" for p in CORR_ORDER)


def pair_columns(df: DataFrame) -> DataFrame:
    """The 37 pair columns in order, deriving the fire's start month."""
    return df.withColumn("FIRE_MONTH", F.month("start_date")).select(*PAIR_NAMES)


def match_pairs(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT, state_test=None,
                strategy: str | None = None, reading_day: str = "Date_Local") -> DataFrame:
    """Pairs of cleaned fires and cleaned readings within the band and radius."""
    join = {"grid": grid_pairs, "sites": site_pairs}[strategy or cfg.join_strategy]
    return join(
        fires.where(F.col("start_date").isNotNull()), readings,
        event_point=("LATITUDE", "LONGITUDE"), site_point=("Final_Latitude", "Final_Longitude"),
        event_day="start_date", reading_day=reading_day,
        days_before=cfg.days_before, days_after=cfg.days_after,
        radius=cfg.radius_miles, earth_radius=cfg.earth_radius_miles,
        states=("Fire_State", "site_state"), state_test=state_test, cell_degrees=cfg.cell_degrees,
    )


def exposure_pairs(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every raw fire paired with every raw reading of its state, within
    ``days_before``/``days_after`` of its start and closer than ``radius_miles``.

    Cleaning, the state list, required measures, fire years and start period
    all come from ``cfg``.  Repeated readings give repeated pairs.
    """
    f = study_fires(clean_fires(fires, cfg), cfg)
    r = study_readings(clean_readings(readings, cfg), cfg)
    return pair_columns(match_pairs(f, r, cfg))


def store_clean_readings(readings: DataFrame, path: str, cfg: StudyConfig = DEFAULT) -> str:
    """Write cleaned readings to a new folder, partitioned by reading date.

    Raw reading dates are text, so every study run parses and filters all of
    them; from this store the study's date window selects whole partition
    folders instead (partition pruning), and a rerun reads only those days.
    Rows without a valid date are kept under the NULL partition.
    """
    clean_readings(readings, cfg).write.mode("errorifexists").partitionBy("Date_Local").parquet(path)
    return path


def exposure_pairs_from_store(fires: DataFrame, stored_readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``exposure_pairs`` over readings kept by ``store_clean_readings``."""
    f = study_fires(clean_fires(fires, cfg), cfg)
    r = study_readings(stored_readings.select(*CLEAN_READING_NAMES), cfg)
    return pair_columns(match_pairs(f, r, cfg))


def exposure_sums(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The pairs of ``exposure_pairs`` added up per fire, site and day.

    Readings are summed per site and day before fires join them, so means over pairs
    need no row per pair.  ``pairs`` is the number of pairs, ``<pollutant>_sum`` and
    ``<pollutant>_n`` are the sum and number of their AQI values.
    """
    aqi = [agg(f"{p}_aqi").alias(f"{p}_{name}") for p in CORR_ORDER for name, agg in (("sum", F.sum), ("n", F.count))]
    by_day = (study_readings(clean_readings(readings, cfg), cfg)
              .groupBy("Final_Latitude", "Final_Longitude", "site_state", "Date_Local")
              .agg(F.count(F.lit(1)).alias("pairs"), *aqi))
    return match_pairs(study_fires(clean_fires(fires, cfg), cfg), materialized(by_day, "site-days"), cfg)


def fire_sums(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The pairs of ``exposure_pairs`` added up per fire.

    Distance depends on the fire and the site only, so readings are summed per site
    and start date they can pair with before fires join them.  ``pairs`` is the number
    of pairs, ``<pollutant>_<pre or post>_sum`` and ``_n`` the sum and number of their
    AQI values before and after the start.
    """
    site = ("Final_Latitude", "Final_Longitude", "site_state")
    spans = {"pre": cfg.pre_span, "post": cfg.post_span}
    by_day = study_readings(clean_readings(readings, cfg), cfg).groupBy(*site, "Date_Local").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[agg(f"{p}_aqi").alias(f"{p}_{name}") for p in CORR_ORDER for name, agg in (("sum", F.sum), ("n", F.count))])
    offset = F.col("_offset")
    parts = {f"{p}_{when}_{name}": F.when(offset.between(*span), F.col(f"{p}_{name}"))
             for p in CORR_ORDER for when, span in spans.items() for name in ("sum", "n")}
    by_start = (by_day.withColumn("_offset", F.explode(F.sequence(F.lit(-cfg.days_before), F.lit(cfg.days_after))))
                .groupBy(*site, F.date_sub("Date_Local", offset).alias("_start"))
                .agg(F.sum("pairs").alias("pairs"), *[F.sum(c).alias(name) for name, c in parts.items()]))
    facts = ("Fire_ID", "Fire_State", "FIRE_SIZE", "start_date")
    f = study_fires(clean_fires(fires, cfg), cfg).select(*facts, "LATITUDE", "LONGITUDE")
    near = match_pairs(f, materialized(by_start, "site-starts"), replace(cfg, days_before=0, days_after=0),
                       reading_day="_start")
    return near.groupBy(*facts).agg(*[F.sum(c).alias(c) for c in ("pairs", *parts)])


def start_means(sums: DataFrame) -> DataFrame:
    """The means of ``window_means`` per start date, from the columns of ``fire_sums``."""
    return sums.groupBy("start_date").agg(*[
        F.try_divide(F.sum(f"{p.lower()}_{when}_sum"), F.sum(f"{p.lower()}_{when}_n")).alias(f"avg_{p}_{when}")
        for when in ("pre", "post") for p in MEAN_ORDER])


def fires_with_means(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per paired fire: its size and state, its number of ``pairs``, and its start date's means."""
    sums = materialized(fire_sums(fires, readings, cfg), "fire-sums")
    return sums.select("Fire_ID", "Fire_State", "FIRE_SIZE", "start_date", "pairs").join(start_means(sums), "start_date")


def summed_means(*pollutants: str) -> list:
    """Mean AQI over pairs, from the columns of ``exposure_sums``."""
    return [F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_n")).alias(f"avg_{p}_aqi") for p in pollutants]


def peak_readings(readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The clean reading with the highest NO2 of each site and day; ties go to the lowest reading id.

    All readings of a site and day pair with the same fires, so no other can be a
    peak of the pairs.
    """
    return top_one(study_readings(clean_readings(readings, cfg), cfg),
                   ("Final_Latitude", "Final_Longitude", "site_state", "Date_Local"), (PEAK_ORDER[0], PEAK_ORDER[2]))


def distance_profile(pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean AQI of each pollutant per distance band, sorted by band label."""
    band = distance_band("distance_miles", cfg.near_edge, cfg.far_edge).alias("distance_category")
    return (
        pairs.groupBy(band)
        .agg(*[F.avg(f"{p}_aqi").alias(f"avg_{p}_aqi") for p in ("co", "no2", "o3", "so2")])
        .orderBy("distance_category")
    )


def _start_and_reading_days(cfg: StudyConfig) -> int | None:
    """The most (start date, reading date) combinations the period allows, or None when unbounded."""
    days = cfg.start_days()
    return days * (cfg.days_before + cfg.days_after + 1) if days else None


def daily_peaks(pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The highest-NO2 pair of each (start date, reading date), with rn = 1."""
    return top_one(pairs, PEAK_KEYS, PEAK_ORDER, _start_and_reading_days(cfg)).withColumn("rn", F.lit(1).cast("long"))


def ranked_pairs(pairs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every pair with rn, its position by NO2 within its (start date, reading date)."""
    order = [F.col("no2_aqi").desc_nulls_last(), F.col("Fire_ID").asc(), F.col("_c0").asc()]
    return number_rows(pairs, PEAK_KEYS, order, "rn", max_groups=_start_and_reading_days(cfg))


def ranked_exposure_pairs(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``exposure_pairs`` with rn, as ``ranked_pairs`` gives it, except that equal NO2 is ordered by reading, then fire.

    All pairs of a reading have its NO2, so readings are sorted instead of pairs: a
    pair's number is the number of pairs of earlier readings with its start date, plus
    the fire's place among the fires of that date near the site.
    """
    site = ("Final_Latitude", "Final_Longitude", "site_state")
    length = cfg.days_before + cfg.days_after + 1
    f = study_fires(clean_fires(fires, cfg), cfg).where(F.col("start_date").isNotNull())
    r = materialized(study_readings(clean_readings(readings, cfg), cfg), "study-readings")
    sites = materialized(distinct_sites(r, *site).toDF("_lat", "_lon", "_state"), "sites")

    def near(events: DataFrame) -> DataFrame:
        return near_points(events, sites, left_point=("LATITUDE", "LONGITUDE"), right_point=("_lat", "_lon"),
                           radius=cfg.radius_miles, earth_radius=cfg.earth_radius_miles,
                           keys=[("Fire_State", "_state")], cell_degrees=cfg.cell_degrees)

    # Pairs of one reading of each site and day, by the days from the fire's start.
    apart = {f"_pairs_{i}": i - cfg.days_before for i in range(length)}
    counts = (near(f.select("Fire_State", "start_date", "LATITUDE", "LONGITUDE"))
              .groupBy("_lat", "_lon", "_state", "start_date").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_apart", F.explode(F.sequence(F.lit(-cfg.days_before), F.lit(cfg.days_after))))
              .groupBy("_lat", "_lon", "_state", F.date_add("start_date", F.col("_apart")).alias("_day"))
              .agg(*[F.coalesce(F.sum(F.when(F.col("_apart") == days, F.col("_n"))), F.lit(0)).alias(name)
                     for name, days in apart.items()]))
    same_site = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(site, ("_lat", "_lon", "_state"))])
    paired = r.join(counts, same_site & (F.col("Date_Local") == F.col("_day"))).select(*r.columns, *apart)
    groups = _start_and_reading_days(cfg)
    placed = sums_before(paired, ["Date_Local"], [F.col("no2_aqi").desc_nulls_last(), F.col("_c0").asc()], list(apart),
                         groups)

    # Fires have one period each and readings up to two, so a pair meets once.
    def period(day) -> Column:
        return F.floor(F.unix_date(day) / length)

    place = Window.partitionBy("_lat", "_lon", "_state", "_period", "start_date").orderBy("Fire_ID")
    around = (near(f).withColumn("_period", period(F.col("start_date")))
              .repartition("_lat", "_lon", "_state", "_period").withColumn("_place", F.row_number().over(place)))
    first, last = F.date_sub("Date_Local", cfg.days_after), F.date_add("Date_Local", cfg.days_before)
    reached = (placed.withColumn("_before", F.array(*apart)).drop(*apart)
               .withColumn("_r_period", F.explode(F.sequence(period(first), period(last)))))
    days = F.datediff("Date_Local", "start_date")
    pairs = around.hint("merge").join(reached, same_site & (F.col("_period") == F.col("_r_period"))
                                      & days.between(-cfg.days_before, cfg.days_after))
    rn = F.col("_place") + F.col("_before")[days + cfg.days_before]
    return (pairs.withColumn("date_diff_fire_pollution", days).withColumn("FIRE_MONTH", F.month("start_date"))
            .select(*PAIR_NAMES, rn.cast("long").alias("rn")))


def window_means(pairs: DataFrame, keys: list[str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per group of ``keys``: mean AQI of each pollutant over the pre and post day spans."""
    off = F.col("date_diff_fire_pollution")
    aggs = []
    for span, label in ((cfg.pre_span, "pre"), (cfg.post_span, "post")):
        inside = off.between(span[0], span[1])
        aggs += [mean_where(f"{p.lower()}_aqi", inside).alias(f"avg_{p}_{label}") for p in MEAN_ORDER]
    return pairs.groupBy(*keys).agg(*aggs)


def before_after(pairs: DataFrame, cfg: StudyConfig = DEFAULT, means: DataFrame | None = None) -> DataFrame:
    """Every pair, its eight raw measures replaced by the before/after means of
    all pairs sharing its start date.

    The means are a grouped aggregate joined back, rather than a window over
    start_date, which would put every pair of a day in one task.  There is at
    most one row per start date, so the means are broadcast when the start
    period bounds them.  Give ``means`` where they are known already.
    """
    means = window_means(pairs, ["start_date"], cfg) if means is None else means
    means = means.withColumnRenamed("start_date", "_m_start")
    days = cfg.start_days()
    if days is not None and days <= 100_000:
        means = F.broadcast(means)
    keep = [c for c in PAIR_NAMES if c not in MEASURE_NAMES]
    joined = pairs.join(means, F.col("start_date") == F.col("_m_start"), "inner")
    return joined.select(*keep, *MEAN_NAMES)


def size_correlation_columns(weight: str | None = None) -> list:
    cols = [pearson(f"avg_{p.upper()}_post", "FIRE_SIZE", weight).alias(f"corr_fire_size_{p}") for p in CORR_ORDER]
    cols += [
        pearson(F.col(f"avg_{p.upper()}_post") - F.col(f"avg_{p.upper()}_pre"), "FIRE_SIZE", weight)
        .alias(f"corr_fire_size_{p}_diff")
        for p in CORR_ORDER
    ]
    return cols


def size_correlations(enriched: DataFrame) -> DataFrame:
    """One row: correlation of fire size with each after-mean and each after-minus-before change."""
    return enriched.agg(*size_correlation_columns())


# Job functions: read the input tables from a folder and return the report.

def pairs_label(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> str:
    """Identity of the pair table of a folder's inputs: their files, the study
    parameters and the library version."""
    base = folder.rstrip("/")
    identity = "|".join([fs.input_fingerprint(spark, [f"{base}/fires.parquet", f"{base}/readings.parquet"]),
                         repr(cfg), __version__])
    return "pairs-" + hashlib.sha256(identity.encode()).hexdigest()[:16]


def exposure_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pair table, stored as Parquet (the new version replaces the old for readers)."""
    fires, readings = tables(spark, folder, "fires", "readings")
    stored = replace_output(spark, exposure_pairs(fires, readings), output_root(spark, "tables"), "exposure_pairs",
                            label=pairs_label(spark, folder))
    return stored


def exposure_pairs_all_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of every fire, of any year and start date, stored as Parquet."""
    fires, readings = tables(spark, folder, "fires", "readings")
    pairs = exposure_pairs(fires, readings, DEFAULT.without_period())
    stored = replace_output(spark, pairs, output_root(spark, "tables"), "exposure_pairs_all_dates")
    return stored


def study_pairs(spark: SparkSession, folder: str) -> DataFrame:
    fires, readings = tables(spark, folder, "fires", "readings")
    return exposure_pairs(fires, readings)


def distance_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    sums = exposure_sums(*tables(spark, folder, "fires", "readings"))
    band = distance_band("distance_miles", DEFAULT.near_edge, DEFAULT.far_edge).alias("distance_category")
    return sums.groupBy(band).agg(*summed_means(*CORR_ORDER)).orderBy("distance_category")


def exported(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    """``result``, stored as Parquet and also made the current CSV export ``name``."""
    result = materialized(result)
    replace_output(spark, result, output_root(spark, "tables"), name, fmt="csv")
    return result


def daily_peaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peaks, also exported as the CSV result ``all_data``."""
    fires, readings = tables(spark, folder, "fires", "readings")
    peaks = materialized(peak_readings(readings), "site-peaks")
    return exported(spark, daily_peaks(pair_columns(match_pairs(study_fires(clean_fires(fires)), peaks))), "all_data")


def ranked_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_exposure_pairs(*tables(spark, folder, "fires", "readings"))


def before_after_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with before/after means, also exported as the CSV result ``aggregated_data``."""
    fires, readings = tables(spark, folder, "fires", "readings")
    means = materialized(start_means(fire_sums(fires, readings)))
    return exported(spark, before_after(exposure_pairs(fires, readings), means=means), "aggregated_data")


def size_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size correlations, also exported as the CSV result ``corr``."""
    found = fires_with_means(*tables(spark, folder, "fires", "readings"))
    return exported(spark, found.agg(*size_correlation_columns("pairs")), "corr")


# Result SQL (DuckDB) for the study's reports.


EXPOSURE_PAIRS_SQL = _sql.with_pairs(_sql.select_pairs())
EXPOSURE_PAIRS_ALL_DATES_SQL = _sql.with_pairs(_sql.select_pairs(), period=False)

_BAND = ("CASE WHEN distance_miles < 10 THEN 'Under 10 miles' "
         "WHEN distance_miles BETWEEN 10 AND 50 THEN '10-50 miles' ELSE 'Over 50 miles' END")

DISTANCE_PROFILE_SQL = _sql.with_pairs(f"""
SELECT {_BAND} AS distance_category,
  avg(co_aqi) AS avg_co_aqi, avg(no2_aqi) AS avg_no2_aqi,
  avg(o3_aqi) AS avg_o3_aqi, avg(so2_aqi) AS avg_so2_aqi
FROM pairs GROUP BY 1 ORDER BY 1""")

_RANKED = """ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_date, Date_Local
  ORDER BY no2_aqi DESC NULLS LAST, Fire_ID, _c0) AS BIGINT) AS rn FROM pairs)"""

DAILY_PEAKS_SQL = _sql.with_pairs(f", {_RANKED}\n" + _sql.select_pairs(", rn", "ranked") + " WHERE rn = 1")
# Equal NO2 is ordered by reading, copies of a reading one after the other, then by fire.
RANKED_PAIRS_SQL = _sql.with_pairs(""", copies AS (
  SELECT *, row_number() OVER (PARTITION BY Fire_ID, _c0) AS copy FROM pairs),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_date, Date_Local
  ORDER BY no2_aqi DESC NULLS LAST, _c0, copy, Fire_ID) AS BIGINT) AS rn FROM copies)
""" + _sql.select_pairs(", rn", "ranked"))

_MEANS = ",\n".join(
    f"  avg(CASE WHEN date_diff_fire_pollution BETWEEN {lo} AND {hi} THEN {p.lower()}_aqi END) "
    f"OVER (PARTITION BY start_date) AS avg_{p}_{label}"
    for label, lo, hi in (("pre", -7, -1), ("post", 1, 7)) for p in MEAN_ORDER)
_KEEP = ", ".join(c for c in PAIR_NAMES if c not in MEASURE_NAMES)
BEFORE_AFTER_SQL = _sql.with_pairs(f"SELECT {_KEEP},\n{_MEANS}\nFROM pairs")

_ENRICHED = ",\n".join(
    f"  avg(CASE WHEN date_diff_fire_pollution BETWEEN {lo} AND {hi} THEN {p.lower()}_aqi END) "
    f"OVER (PARTITION BY start_date) AS avg_{p}_{label}"
    for label, lo, hi in (("pre", -7, -1), ("post", 1, 7)) for p in MEAN_ORDER)


def _corr_sql(y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, FIRE_SIZE) * regr_syy({y}, FIRE_SIZE) > 0 THEN "
            f"regr_sxy({y}, FIRE_SIZE) / sqrt(regr_sxx({y}, FIRE_SIZE) * regr_syy({y}, FIRE_SIZE)) END")


CORR_SELECT = ",\n".join(
    [f"  {_corr_sql(f'avg_{p.upper()}_post')} AS corr_fire_size_{p}" for p in CORR_ORDER]
    + [f"  {_corr_sql(f'(avg_{p.upper()}_post - avg_{p.upper()}_pre)')} AS corr_fire_size_{p}_diff"
       for p in CORR_ORDER])
SIZE_CORRELATIONS_SQL = _sql.with_pairs(
    f", enriched AS (SELECT *,\n{_ENRICHED}\nFROM pairs)\nSELECT\n{CORR_SELECT}\nFROM enriched")
