"""Estimates of what the monitoring sites did not report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.functions import present
from ashfall.operators.materialize import materialized
from ashfall.operators.nearest import nearest_points
from ashfall.plans.common import tables
from ashfall.plans.reading_reports import SITE

FOLDS = 5
# Concentrations that differ by less than a tenth or so are taken together.
LEVELS_PER_E = 10


def concentration_level(mean: Column) -> Column:
    """A whole number for concentrations of about the same size; 0 and less are one level, a missing one is NULL."""
    return F.when(present(mean) & (mean > 0), F.round(F.ln(mean) * LEVELS_PER_E).cast("int")).when(
        present(mean), F.lit(-(1 << 20)))


def learned_elsewhere(readings: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The mean of ``value`` per ``keys`` and fold over the readings of all other folds."""
    known = readings.where(present(value))
    sums = known.groupBy(*keys, "fold").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold")))
    return (sums.select(*keys, others.alias("fold"), "total", "n").groupBy(*keys, "fold")
            .agg((F.sum("total") / F.sum("n")).alias(name)))


def estimate_missing_aqi(readings: DataFrame, pollutants: tuple[str, ...] = ("co", "so2")) -> DataFrame:
    """The index of each reading as given and as other readings of similar concentration suggest it.

    Readings are divided into folds by their id, so all copies of one share a fold.  The
    estimate is the mean index of the readings in the other folds whose concentration is
    about the same, or of all of them if the concentration is missing or met nowhere else;
    0 if there are none.  A reading's own index never enters its estimate, so the difference
    between the two shows how good the estimates of missing values are.

    The means per level are one row each for at most some 14,000 levels and every fold, so
    they are broadcast.
    """
    names = [f"{p}_{kind}" for p in pollutants for kind in ("aqi", "mean")]
    rows = readings.select("_c0", *names).dropDuplicates(["_c0"]).select(
        "_c0", *names, F.pmod(F.xxhash64("_c0"), F.lit(FOLDS)).cast("int").alias("fold"),
        *[concentration_level(F.col(f"{p}_mean")).alias(f"{p}_level") for p in pollutants])
    rows = out = materialized(rows, "readings")
    for p in pollutants:
        alike = learned_elsewhere(rows.where(F.col(f"{p}_level").isNotNull()), [f"{p}_level"], f"{p}_aqi", f"{p}_alike")
        overall = learned_elsewhere(rows, [], f"{p}_aqi", f"{p}_overall")
        out = out.join(F.broadcast(alike), [f"{p}_level", "fold"], "left").join(F.broadcast(overall), "fold", "left")
    estimates = [F.greatest(F.coalesce(f"{p}_alike", f"{p}_overall", F.lit(0.0)), F.lit(0.0)).alias(f"{p}_estimate")
                 for p in pollutants]
    return out.select("_c0", *[f"{p}_aqi" for p in pollutants], *estimates)


def nearest_sites_per_fire(fires: DataFrame, readings: DataFrame, count: int = 5) -> DataFrame:
    """The monitoring sites nearest to every fire report, in any state and however far away."""
    places = fires.select(F.col("_c0").alias("Fire_ID"), "LATITUDE", "LONGITUDE")
    return nearest_points(places, readings.select(*SITE), count, event_point=("LATITUDE", "LONGITUDE"),
                          point=SITE).drop("LATITUDE", "LONGITUDE")


# Job functions.

def estimate_missing_aqi_job(spark: SparkSession, folder: str) -> DataFrame:
    return estimate_missing_aqi(*tables(spark, folder, "readings"))


def nearest_sites_per_fire_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_sites_per_fire(*tables(spark, folder, "fires", "readings"))
