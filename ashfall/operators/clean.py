"""Cleaning of raw fire reports and readings, and the one-sided study filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashfall.config import StudyConfig
from ashfall.functions import parse_iso_date, parse_short_date, present
from ashfall.sources.tables import CLEAN_FIRE_NAMES, CLEAN_READING_NAMES, FIRE_COLUMNS, FIRE_RENAMES


def recode(c: Column, mapping: tuple[tuple[str, str], ...]) -> Column:
    """Replace exact matches of each code by its value; anything else, NULL included, passes."""
    out = None
    for code, value in mapping:
        out = (F.when(c == code, F.lit(value)) if out is None else out.when(c == code, F.lit(value)))
    return c if out is None else out.otherwise(c)


def clean_fires(fires: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Map state codes to names, rename clashing columns, and parse the two date texts.

    One row per input row; columns keep source order under their new names.
    """
    exprs = []
    for name, _ in FIRE_COLUMNS:
        c = F.col(name)
        if name == "STATE":
            c = recode(c, cfg.state_codes)
        elif name in ("DISCOVERY_DATE", "CONT_DATE"):
            c = parse_iso_date(c)
        exprs.append(c.alias(FIRE_RENAMES.get(name, name)))
    return fires.select(*exprs)


def clean_readings(readings: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Parse the reading date and keep readings with a site location in a study state.

    ``local_date`` is replaced by its date and repeated as ``Date_Local``; a row
    with an unreadable date stays, with NULL dates.
    """
    parsed = parse_short_date(F.col("local_date"))
    cols = [parsed.alias("local_date") if n == "local_date" else F.col(n)
            for n in CLEAN_READING_NAMES[:-1]]
    return (
        readings
        .where(present("Final_Latitude") & present("Final_Longitude")
               & F.col("site_state").isin(list(cfg.states)))
        .select(*cols, parsed.alias("Date_Local"))
    )


def study_fires(clean: DataFrame, cfg: StudyConfig = StudyConfig(), *, any_state: bool = False) -> DataFrame:
    """Clean fires in the study states (unless ``any_state``), years and start period."""
    cond = F.lit(True) if any_state else F.col("Fire_State").isin(list(cfg.states))
    if cfg.first_year is not None:
        cond &= F.col("FIRE_YEAR") >= cfg.first_year
    if cfg.last_year is not None:
        cond &= F.col("FIRE_YEAR") <= cfg.last_year
    if cfg.first_start is not None:
        cond &= F.col("start_date") >= F.lit(cfg.first_start)
    if cfg.last_start is not None:
        cond &= F.col("start_date") <= F.lit(cfg.last_start)
    return clean.where(cond)


def study_readings(clean: DataFrame, cfg: StudyConfig = StudyConfig(), *, window: bool = True) -> DataFrame:
    """Clean readings with every required measure present.

    With ``window``, readings dated where no fire of the start period can reach
    them are dropped too; this filter follows from the date band and the start
    period, so it never changes a result, and it reaches the Parquet scan.
    """
    cond = F.lit(True)
    for m in cfg.required_measures:
        cond &= present(m)
    lo, hi = cfg.reading_window()
    if window and lo is not None:
        cond &= F.col("Date_Local") >= F.lit(lo)
    if window and hi is not None:
        cond &= F.col("Date_Local") <= F.lit(hi)
    return clean.where(cond)


def reading_rejections(readings: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Every raw reading with ``reason``: the first failed test, or NULL when it passes.

    Tests, in order: 'coordinates', 'state', 'date', 'measure'.
    """
    measure_ok = F.lit(True)
    for m in cfg.required_measures:
        measure_ok &= present(m)
    reason = (
        F.when(~(present("Final_Latitude") & present("Final_Longitude")), F.lit("coordinates"))
        .when(~F.coalesce(F.col("site_state").isin(list(cfg.states)), F.lit(False)), F.lit("state"))
        .when(parse_short_date("local_date").isNull(), F.lit("date"))
        .when(~measure_ok, F.lit("measure"))
    )
    return readings.withColumn("reason", reason)


def fire_rejections(fires: DataFrame) -> DataFrame:
    """Every raw fire report with ``reason``: the first broken value, or NULL when sound.

    Tests, in order: 'coordinates', 'start_date', 'discovery_date', 'state'.
    """
    reason = (
        F.when(~(present("LATITUDE") & present("LONGITUDE")), F.lit("coordinates"))
        .when(F.col("start_date").isNull(), F.lit("start_date"))
        .when(F.col("DISCOVERY_DATE").isNotNull() & parse_iso_date("DISCOVERY_DATE").isNull(),
              F.lit("discovery_date"))
        .when(~F.coalesce(F.col("STATE").rlike(r"\A[A-Z]{2}\z"), F.lit(False)), F.lit("state"))
    )
    return fires.withColumn("reason", reason)


__all__ = [
    "CLEAN_FIRE_NAMES",
    "clean_fires",
    "clean_readings",
    "fire_rejections",
    "reading_rejections",
    "recode",
    "study_fires",
    "study_readings",
]
