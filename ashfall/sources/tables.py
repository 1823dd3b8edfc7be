"""Schemas of the raw inputs and of the pair table, and how to read the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw fire reports, in source-file order: (column, type).
FIRE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("_c0", T.LongType()),
    ("OBJECTID", T.LongType()),
    ("SOURCE_REPORTING_UNIT_NAME", T.StringType()),
    ("FIRE_NAME", T.StringType()),
    ("DISCOVERY_DATE", T.StringType()),
    ("DISCOVERY_DOY", T.IntegerType()),
    ("FIRE_YEAR", T.IntegerType()),
    ("STAT_CAUSE_CODE", T.IntegerType()),
    ("STAT_CAUSE_DESCR", T.StringType()),
    ("CONT_DOY", T.IntegerType()),
    ("CONT_DATE", T.StringType()),
    ("FIRE_SIZE", T.DoubleType()),
    ("FIRE_SIZE_CLASS", T.StringType()),
    ("LATITUDE", T.DoubleType()),
    ("LONGITUDE", T.DoubleType()),
    ("STATE", T.StringType()),
    ("COUNTY", T.StringType()),
    ("FIPS_NAME", T.StringType()),
    ("start_date", T.DateType()),
)

# Raw air-quality readings, in source-file order.
READING_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("_c0", T.LongType()),
    ("local_date", T.StringType()),
    ("co_aqi", T.DoubleType()),
    ("co_mean", T.DoubleType()),
    ("so2_aqi", T.DoubleType()),
    ("so2_mean", T.DoubleType()),
    ("o3_aqi", T.DoubleType()),
    ("o3_mean", T.DoubleType()),
    ("no2_aqi", T.DoubleType()),
    ("no2_mean", T.DoubleType()),
    ("Final_Latitude", T.DoubleType()),
    ("Final_Longitude", T.DoubleType()),
    ("site_state", T.StringType()),
    ("site_county", T.StringType()),
)

FIRES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FIRE_COLUMNS])
READINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_COLUMNS])

# Fire columns renamed by cleaning, so they cannot clash with reading columns.
FIRE_RENAMES = {"STATE": "Fire_State", "COUNTY": "Fire_County", "_c0": "Fire_ID"}

CLEAN_FIRE_NAMES = tuple(FIRE_RENAMES.get(n, n) for n, _ in FIRE_COLUMNS)
CLEAN_READING_NAMES = tuple(n for n, _ in READING_COLUMNS) + ("Date_Local",)
# The pair table: clean fire columns, clean reading columns, then three derived columns.
PAIR_NAMES = CLEAN_FIRE_NAMES + CLEAN_READING_NAMES + (
    "distance_miles", "date_diff_fire_pollution", "FIRE_MONTH")
# The eight raw measures of a reading.
MEASURE_NAMES = tuple(f"{p}_{k}" for p in ("co", "so2", "o3", "no2") for k in ("aqi", "mean"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the four study tables are checked against their schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    expected = {"fires": FIRE_COLUMNS, "fire_updates": FIRE_COLUMNS,
                "readings": READING_COLUMNS, "reading_updates": READING_COLUMNS}.get(name)
    if expected is not None:
        found = [(f.name, f.dataType) for f in df.schema.fields]
        if found != list(expected):
            raise ValueError(f"{name}: columns {found} differ from the expected {list(expected)}")
    return df
