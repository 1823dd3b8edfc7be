"""CSV shaped like the source files: a header row whose first name is blank,
read back by header names rather than by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quoting that keeps commas, quotes and edge spaces; empty text is written as "".
WRITE_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False}
# An unquoted empty field reads as NULL and a quoted one as empty text, so the
# reader's NULL marker is a character that never occurs in the files.
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": "\u0000", "multiLine": True, "mode": "FAILFAST"}

BLANK_HEADER_NAME = "_c0"

# What the pollution file's own headers call the readings' columns.
SOURCE_HEADERS = {
    "local_date": "Date Local", "site_state": "State", "site_county": "County",
    "co_aqi": "CO AQI", "co_mean": "CO Mean", "so2_aqi": "SO2 AQI", "so2_mean": "SO2 Mean",
    "o3_aqi": "O3 AQI", "o3_mean": "O3 Mean", "no2_aqi": "NO2 AQI", "no2_mean": "NO2 Mean",
}
PLAIN_NAMES = {header: name for name, header in SOURCE_HEADERS.items()}


def write_source_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files with a header; a ``_c0`` column gets a blank header."""
    names = ["" if c == BLANK_HEADER_NAME else c for c in df.columns]
    df.toDF(*names).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names in the files' header, a blank first name read as ``_c0``.

    The source's headers for readings stand for the plain names.
    """
    return [PLAIN_NAMES.get(c, c) for c in spark.read.options(**READ_OPTIONS).csv(path).columns]


def read_source_csv(spark: SparkSession, path: str, columns: tuple[tuple[str, T.DataType], ...]) -> DataFrame:
    """Read CSV written like the source files, binding columns by header name.

    The header decides which file column holds which field; the result has
    ``columns`` in their given order and types.  A missing or unknown header
    name is an error.
    """
    found = header_names(spark, path)
    types = dict(columns)
    missing = [n for n, _ in columns if n not in found]
    unknown = [n for n in found if n not in types]
    if missing or unknown:
        raise ValueError(f"{path}: missing columns {missing}, unexpected columns {unknown}")
    schema = T.StructType([T.StructField(n, types[n], True) for n in found])
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[n for n, _ in columns])
