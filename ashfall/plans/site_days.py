"""Daily series per monitoring site: its air quality, the fires burning nearby, fire-free
days to compare with, likeness to neighbouring sites, and lasting shifts of its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import present
from ashfall.operators.clean import clean_fires
from ashfall.operators.materialize import materialized
from ashfall.operators.proximity import near_points
from ashfall.plans.common import DEFAULT, tables
from ashfall.plans.reading_reports import SITE, dated, site_day_over_day, sited

POLLUTANTS = ("co", "no2", "o3", "so2")
MEANS = tuple(f"avg_{p}_aqi" for p in POLLUTANTS)
ACRES = "decimal(28,8)"
NEIGHBOUR_MILES = 100.0
# A segment between two shifts has at least so many days, and a shift must lower the squared differences by this
# many times the variance and the logarithm of the number of days.
SEGMENT_DAYS, SHIFT_PENALTY = 7, 3.0


def site_days(readings: DataFrame) -> DataFrame:
    """Readings and mean AQIs per site and day with readings, skipping NULL and NaN values."""
    means = [F.avg(F.when(present(f"{p}_aqi"), F.col(f"{p}_aqi"))).alias(m) for p, m in zip(POLLUTANTS, MEANS)]
    return (sited(dated(readings)).groupBy(*SITE, F.col("Date_Local").alias("calendar_day"))
            .agg(F.count(F.lit(1)).alias("readings"), *means))


def burning_changes(fires: DataFrame, spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """By how much the number and size of the fires burning near a site change on a day.

    ``spans`` has the sites with their ``first_day`` and ``last_day``.  A fire counts from
    its start, or the site's first day if that is later, until the day after its end.
    """
    start = F.col("start_date")
    burning = clean_fires(fires, cfg).where(start.isNotNull()).select(
        "LATITUDE", "LONGITUDE", "start_date", F.greatest(start, "CONT_DATE").alias("end_date"),
        F.col("FIRE_SIZE").cast(ACRES).alias("acres"))
    near = near_points(burning, spans, left_point=("LATITUDE", "LONGITUDE"), right_point=SITE,
                       radius=cfg.radius_miles, earth_radius=cfg.earth_radius_miles,
                       condition=(F.col("start_date") <= F.col("last_day")) & (F.col("end_date") >= F.col("first_day")))
    begins = F.struct(F.greatest("start_date", "first_day").alias("day"), F.lit(1).alias("fires"), "acres")
    ends = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("fires"), (-F.col("acres")).alias("acres"))
    changes = near.select(*SITE, F.explode(F.array(begins, ends)).alias("change"))
    return changes.groupBy(*SITE, F.col("change.day").alias("calendar_day")).agg(
        F.sum("change.fires").alias("fires"), F.sum("change.acres").alias("acres"))


def site_day_panel(fires: DataFrame, readings: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every calendar day of every site from its first to its last reading, with the fires burning nearby.

    Fires in any state count from their start to their containment, or on their first
    day alone if that is unknown or earlier.  Instead of one row per fire and day, each
    fire adds itself on its first day and subtracts itself after its last; the running
    sum along a site's gapless calendar is what burns.  The acres are summed as decimals,
    so that nothing remains when all fires are out.
    """
    days = materialized(site_days(readings), "site-days")
    spans = days.groupBy(*SITE).agg(F.min("calendar_day").alias("first_day"), F.max("calendar_day").alias("last_day"))
    calendar = spans.select(*SITE, F.explode(F.sequence("first_day", "last_day")).alias("calendar_day"))
    keys = [*SITE, "calendar_day"]
    so_far = Window.partitionBy(*SITE).orderBy("calendar_day").rowsBetween(Window.unboundedPreceding, 0)
    burning = {"active_fires": F.coalesce(F.sum("fires").over(so_far), F.lit(0)).cast("long"),
               "active_acres": F.coalesce(F.sum("acres").over(so_far), F.lit(0)).cast("double")}
    return (calendar.join(days, keys, "left").join(burning_changes(fires, spans, cfg), keys, "left")
            .select(*keys, F.coalesce("readings", F.lit(0).cast("long")).alias("readings"), *MEANS,
                    *[c.alias(name) for name, c in burning.items()]))


def matched_control_days(panel: DataFrame) -> DataFrame:
    """Each site's days with fires nearby against its latest fire-free day of the same weekday.

    Only days with readings count.  A window per site and weekday carries the latest
    free day along, so every day is looked at once.
    """
    known = panel.where(F.col("readings") > 0)
    earlier = (Window.partitionBy(*SITE, F.weekday("calendar_day")).orderBy("calendar_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    free = F.when(F.col("active_fires") == 0, F.struct("calendar_day", *MEANS))
    matched = known.withColumn("control", F.last(free, ignorenulls=True).over(earlier)).where(F.col("active_fires") > 0)
    return matched.select(*SITE, "calendar_day", "active_fires", F.col("control.calendar_day").alias("control_day"),
                          *[(F.col(m) - F.col("control")[m]).alias(f"{p}_change") for p, m in zip(POLLUTANTS, MEANS)])


def spatial_autocorrelation(readings: DataFrame, miles: float = NEIGHBOUR_MILES, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Moran's I of each day's mean AQIs, with equal weights for all neighbouring sites.

    It is near 1 when neighbours have similar air, near 0 when they have nothing in
    common, and NULL without neighbours or if all values of the day are equal.
    """
    days = materialized(site_days(readings), "site-days")
    daily = days.groupBy("calendar_day").agg(*[F.avg(m).alias(f"mean_{m}") for m in MEANS])
    centred = days.join(daily, "calendar_day").select(
        "calendar_day", *SITE, *[(F.col(m) - F.col(f"mean_{m}")).alias(m) for m in MEANS])
    centred = materialized(centred, "site-days")
    second = centred.toDF(*[f"{c}_2" for c in centred.columns])
    # The days take part in the search for neighbours, so site-days are shuffled and not their pairs.
    linked = near_points(centred, second, left_point=SITE, right_point=tuple(f"{c}_2" for c in SITE), radius=miles,
                         earth_radius=cfg.earth_radius_miles, keys=[("calendar_day", "calendar_day_2")], once=True)

    def by_pollutant(df: DataFrame, *measures: tuple[str, str]) -> DataFrame:
        """One row per day and pollutant, each measure from the column named after the pollutant's."""
        rows = F.explode(F.array(*[F.struct(F.lit(p.upper()).alias("pollutant"), *[
            F.col(f"{prefix}{p}").alias(name) for prefix, name in measures]) for p in POLLUTANTS]))
        return df.select("calendar_day", rows.alias("of")).select("calendar_day", "of.*")

    def aggregates(named: dict[str, Column]) -> list[Column]:
        return [c.alias(name) for name, c in named.items()]

    own = days.groupBy("calendar_day").agg(*aggregates(
        {f"sites_{p}": F.count(m) for p, m in zip(POLLUTANTS, MEANS)}
        | {f"varied_{p}": F.min(m) < F.max(m) for p, m in zip(POLLUTANTS, MEANS)}))
    squares = centred.groupBy("calendar_day").agg(*aggregates(
        {f"squares_{p}": F.sum(F.col(m) * F.col(m)) for p, m in zip(POLLUTANTS, MEANS)}))
    products = linked.groupBy("calendar_day").agg(*aggregates(
        {f"links_{p}": F.count(F.col(m) * F.col(f"{m}_2")) for p, m in zip(POLLUTANTS, MEANS)}
        | {f"products_{p}": F.sum(F.col(m) * F.col(f"{m}_2")) for p, m in zip(POLLUTANTS, MEANS)}))
    sums = own.join(squares, "calendar_day").join(products, "calendar_day", "left")
    names = ("sites", "varied", "squares", "links", "products")
    result = by_pollutant(sums, *[(f"{n}_", n) for n in names]).where(F.col("sites") > 0)
    links = F.coalesce("links", F.lit(0).cast("long"))
    index = F.try_divide("sites", links) * F.try_divide("products", "squares")
    return result.select("calendar_day", "pollutant", "sites", links.alias("links"),
                         F.when(F.col("varied") & (links > 0), index).alias("morans_i"))


def shifts(values: np.ndarray) -> list[int]:
    """Where the level of a series changes: the first positions of all segments but the first.

    The segments minimise the squared differences from their means plus a penalty for
    each cut; of equally good divisions the one with fewest cuts is taken.
    """
    n = len(values)
    if n < 2 * SEGMENT_DAYS:
        return []
    penalty = SHIFT_PENALTY * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    total, square = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    least = 1e-9 * max(square[-1], 1e-300)
    # best[t], cuts[t], begin[t]: of the first t values, the lowest sum, its cuts and where its last segment begins.
    best, cuts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0], cuts[0] = -penalty, -1
    for end in range(SEGMENT_DAYS, n + 1):
        starts = np.arange(end - SEGMENT_DAYS + 1)
        within = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        sums = best[starts] + np.maximum(within, 0) + penalty
        good = np.flatnonzero(sums <= sums.min() + least)
        begin[end] = good[np.argmin(cuts[good])]
        best[end], cuts[end] = sums[begin[end]], cuts[begin[end]] + 1
    found, at = [], begin[n]
    while at > 0:
        found.append(int(at))
        at = begin[at]
    return found[::-1]


def no2_change_points(readings: DataFrame) -> DataFrame:
    """The days on which a site's daily mean NO2 index shifts to another level, with the levels before and after.

    A site has at most one value per calendar day, however many readings it sends, so
    its whole series fits in one task.
    """
    series = site_day_over_day(readings).where(F.col("avg_no2").isNotNull()).select(*SITE, "Date_Local", "avg_no2")

    def cut(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values("Date_Local")
        values = site["avg_no2"].to_numpy()
        at = shifts(values)
        levels = [part.mean() for part in np.split(values, at)]
        return pd.DataFrame({SITE[0]: site[SITE[0]].iloc[0], SITE[1]: site[SITE[1]].iloc[0],
                             "shift_date": site["Date_Local"].to_numpy()[at], "avg_no2_before": levels[:-1],
                             "avg_no2_after": levels[1:]})

    return series.groupBy(*SITE).applyInPandas(
        cut, f"{SITE[0]} double, {SITE[1]} double, shift_date date, avg_no2_before double, avg_no2_after double")


# Job functions.

def site_day_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return site_day_panel(*tables(spark, folder, "fires", "readings"))


def matched_control_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return matched_control_days(site_day_panel(*tables(spark, folder, "fires", "readings")))


def spatial_autocorrelation_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial_autocorrelation(*tables(spark, folder, "readings"))


def no2_change_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return no2_change_points(*tables(spark, folder, "readings"))
