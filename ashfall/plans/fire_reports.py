"""Reports over fire reports alone: cleaning, quarantine, counts, durations,
duplicate reports and fire complexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import present
from ashfall.functions.geo import Grid
from ashfall.operators.clean import clean_fires, fire_rejections
from ashfall.operators.components import connected_components
from ashfall.operators.materialize import materialized
from ashfall.operators.proximity import near_points
from ashfall.plans import result_sql as _sql
from ashfall.plans.common import DEFAULT, output_root, tables
from ashfall.sources.publish import replace_output


def fire_quarantine(fires: DataFrame) -> DataFrame:
    """Fire reports with a broken value, and the first reason."""
    return fire_rejections(fires).where(F.col("reason").isNotNull()).select("_c0", "reason")


def monthly_fire_counts(clean: DataFrame) -> DataFrame:
    """Fires and burned acres per state and month of start."""
    return (clean.where(F.col("start_date").isNotNull())
            .groupBy("Fire_State", F.trunc("start_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("fires"), F.sum("FIRE_SIZE").alias("acres")))


def fire_duration_by_class(clean: DataFrame) -> DataFrame:
    """Fires, contained fires, and mean and longest days to containment per size class."""
    days = F.datediff("CONT_DATE", "DISCOVERY_DATE")
    return clean.groupBy("FIRE_SIZE_CLASS").agg(
        F.count(F.lit(1)).alias("fires"), F.count(days).alias("contained"),
        F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))


def _located(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("start_date").isNotNull() & F.col("LATITUDE").isNotNull()
                       & F.col("LONGITUDE").isNotNull())


def _other_side(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"b_{c}") for c in cols])


def duplicate_fire_reports(clean: DataFrame, max_miles: float = 0.25, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs of reports of one fire: same start, state and name (or both unnamed),
    at most ``max_miles`` apart; the later id points at the earlier one."""
    cols = ["Fire_ID", "start_date", "Fire_State", "FIRE_NAME", "LATITUDE", "LONGITUDE"]
    a = _located(clean).select(*cols)
    b = _other_side(a, cols)
    cond = F.col("FIRE_NAME").eqNullSafe(F.col("b_FIRE_NAME")) & (F.col("Fire_ID") > F.col("b_Fire_ID"))
    found = near_points(a, b, left_point=("LATITUDE", "LONGITUDE"), right_point=("b_LATITUDE", "b_LONGITUDE"),
                        radius=max_miles, earth_radius=cfg.earth_radius_miles, inclusive=True,
                        keys=[("start_date", "b_start_date"), ("Fire_State", "b_Fire_State")], condition=cond)
    return found.select("Fire_ID", F.col("b_Fire_ID").alias("duplicate_of"), "distance_miles")


def fire_places(clean: DataFrame, max_miles: float = 5.0, max_days: int = 3, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Located fires with ``place``, the smallest Fire_ID of their cell and period, which are so small
    that any two fires in them are at most ``max_miles`` and ``max_days`` apart."""
    across = 2 * math.sin(max_miles / cfg.earth_radius_miles / 2) / math.sqrt(2)
    cells = Grid(max_miles, cfg.earth_radius_miles, 0.999 * math.degrees(across)).home_cell("LATITUDE", "LONGITUDE")
    period = F.floor(F.unix_date("start_date") / (max_days + 1))
    first = F.min("Fire_ID").over(Window.partitionBy(*cells, period))
    placed = F.col("Fire_ID").isNotNull() & present("LATITUDE") & present("LONGITUDE")
    return (_located(clean).select("Fire_ID", "start_date", "LATITUDE", "LONGITUDE")
            .withColumn("place", F.when(placed, first).otherwise(F.col("Fire_ID"))))


def place_links(places: DataFrame, max_miles: float = 5.0, max_days: int = 3, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs of places with fires that started at most ``max_days`` and ``max_miles`` apart, or with the same fire.

    Such fires grow with their square where they are dense, but two places have one link
    however many of their fires are close.  Each fire is copied to the days from its start
    on that its partner may have, so the date test is an equality key next to the grid cell.
    """
    a = places.select("place", "LATITUDE", "LONGITUDE",
                      F.explode(F.sequence("start_date", F.date_add("start_date", max_days))).alias("_day"))
    b = _other_side(places, ["place", "start_date", "LATITUDE", "LONGITUDE"])
    near = near_points(a, b, left_point=("LATITUDE", "LONGITUDE"), right_point=("b_LATITUDE", "b_LONGITUDE"),
                       radius=max_miles, earth_radius=cfg.earth_radius_miles, inclusive=True,
                       keys=[("_day", "b_start_date")], condition=F.col("place") != F.col("b_place"))
    between = near.select(F.least("place", "b_place").alias("src"), F.greatest("place", "b_place").alias("dst"))
    repeated = places.select(F.min("place").over(Window.partitionBy("Fire_ID")).alias("src"), F.col("place").alias("dst"))
    return between.distinct().unionByName(repeated.where(F.col("src") != F.col("dst")))


def fire_complexes(clean: DataFrame, max_miles: float = 5.0, max_days: int = 3, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every located fire with its complex (smallest Fire_ID among fires linked to
    it directly or through others) and the complex's size.

    Fires of one place are all linked to each other, so only places are followed.
    """
    places = materialized(fire_places(clean, max_miles, max_days, cfg), "fire-places")
    labelled = connected_components(places.select("Fire_ID", "place"), place_links(places, max_miles, max_days, cfg),
                                    "place", "src", "dst", "complex_id")
    sizes = labelled.groupBy(F.col("complex_id").alias("_cid")).agg(F.count(F.lit(1)).alias("fires_in_complex"))
    return (labelled.join(sizes, F.col("complex_id") == F.col("_cid"))
            .select("Fire_ID", "complex_id", "fires_in_complex"))


# Job functions.

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    (fires,) = tables(spark, folder, "fires")
    return clean_fires(fires)


def clean_fires_job(spark, folder):
    return _clean(spark, folder)


def fire_quarantine_job(spark, folder):
    """Rejected fire reports, stored as the fire quarantine table."""
    (fires,) = tables(spark, folder, "fires")
    return replace_output(spark, fire_quarantine(fires), output_root(spark, "tables"), "fire_quarantine")


def monthly_fire_counts_job(spark, folder):
    return monthly_fire_counts(_clean(spark, folder))


def fire_duration_by_class_job(spark, folder):
    return fire_duration_by_class(_clean(spark, folder))


def duplicate_fire_reports_job(spark, folder):
    return duplicate_fire_reports(_clean(spark, folder))


def fire_complexes_job(spark, folder):
    return fire_complexes(_clean(spark, folder))


# Result SQL (DuckDB).

_CLEAN = f"clean AS ({_sql.CLEAN_FIRES.replace('{table}', 'fires')})"
CLEAN_FIRES_SQL = _sql.CLEAN_FIRES.replace("{table}", "fires")
FIRE_QUARANTINE_SQL = f"""
SELECT _c0, CASE
  WHEN NOT ({_sql.present('LATITUDE')} AND {_sql.present('LONGITUDE')}) THEN 'coordinates'
  WHEN start_date IS NULL THEN 'start_date'
  WHEN DISCOVERY_DATE IS NOT NULL AND NOT coalesce(regexp_full_match(DISCOVERY_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       AND try_cast(DISCOVERY_DATE AS DATE) IS NOT NULL, false) THEN 'discovery_date'
  WHEN NOT coalesce(regexp_full_match(STATE, '[A-Z]{{2}}'), false) THEN 'state' END AS reason
FROM fires WHERE reason IS NOT NULL"""
MONTHLY_FIRE_COUNTS_SQL = f"""WITH {_CLEAN}
SELECT Fire_State, CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS fires,
  sum(FIRE_SIZE) AS acres FROM clean WHERE start_date IS NOT NULL GROUP BY 1, 2"""
FIRE_DURATION_BY_CLASS_SQL = f"""WITH {_CLEAN}
SELECT FIRE_SIZE_CLASS, count(*) AS fires, count(CONT_DATE - DISCOVERY_DATE) AS contained,
  avg(CONT_DATE - DISCOVERY_DATE) AS avg_days, CAST(max(CONT_DATE - DISCOVERY_DATE) AS INTEGER) AS max_days
FROM clean GROUP BY 1"""
DUPLICATE_FIRE_REPORTS_SQL = f"""WITH {_CLEAN},
located AS (SELECT * FROM clean WHERE start_date IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)
SELECT a.Fire_ID, b.Fire_ID AS duplicate_of,
  {_sql.distance('a.LATITUDE', 'a.LONGITUDE', 'b.LATITUDE', 'b.LONGITUDE')} AS distance_miles
FROM located a JOIN located b ON a.start_date = b.start_date AND a.Fire_State = b.Fire_State
  AND a.FIRE_NAME IS NOT DISTINCT FROM b.FIRE_NAME AND a.Fire_ID > b.Fire_ID
WHERE {_sql.distance('a.LATITUDE', 'a.LONGITUDE', 'b.LATITUDE', 'b.LONGITUDE')} <= 0.25"""
