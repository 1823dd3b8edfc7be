"""DuckDB SQL stating what each report returns, over the raw tables as views
named ``fires``, ``readings``, ``fire_updates`` and ``reading_updates``.

Each statement is the plainest form of its report: a direct join, a real
window, no rewrites.  The test suite runs them on DuckDB and compares the
rows with the Spark jobs, so the Spark rewrites (grid joins, aggregate-and-
join-back, distributed row numbering) are checked against an independent
formulation.
"""

from __future__ import annotations

# Fire reports with state codes mapped and date texts parsed.
CLEAN_FIRES = """
SELECT _c0 AS Fire_ID, OBJECTID, SOURCE_REPORTING_UNIT_NAME, FIRE_NAME,
  CASE WHEN regexp_full_match(DISCOVERY_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(DISCOVERY_DATE AS DATE) END AS DISCOVERY_DATE,
  DISCOVERY_DOY, FIRE_YEAR, STAT_CAUSE_CODE, STAT_CAUSE_DESCR, CONT_DOY,
  CASE WHEN regexp_full_match(CONT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(CONT_DATE AS DATE) END AS CONT_DATE,
  FIRE_SIZE, FIRE_SIZE_CLASS, LATITUDE, LONGITUDE,
  CASE STATE WHEN 'CA' THEN 'California' WHEN 'AZ' THEN 'Arizona' ELSE STATE END AS Fire_State,
  COUNTY AS Fire_County, FIPS_NAME, start_date
FROM {table}
"""


def short_date(col: str) -> str:
    """DuckDB expression: M/d/yy text to a 20yy date, anything else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN "
        f"try_cast(printf('20%s-%02d-%02d', split_part({col}, '/', 3), "
        f"CAST(split_part({col}, '/', 1) AS INTEGER), CAST(split_part({col}, '/', 2) AS INTEGER)) AS DATE) END"
    )


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


def distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB haversine distance in miles on a 3958.8-mile sphere."""
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(7917.6 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


READING_COLS = ("_c0", "local_date", "co_aqi", "co_mean", "so2_aqi", "so2_mean", "o3_aqi", "o3_mean",
                "no2_aqi", "no2_mean", "Final_Latitude", "Final_Longitude", "site_state", "site_county")

# Readings with the date parsed, before the location and state filters.
PARSED_READINGS = (
    "SELECT " + ", ".join(short_date("local_date") + " AS local_date" if c == "local_date" else c
                         for c in READING_COLS)
    + ", " + short_date("local_date") + " AS Date_Local FROM {table}"
)

CLEAN_READINGS = (
    "SELECT * FROM (" + PARSED_READINGS + ") WHERE " + present("Final_Latitude") + " AND "
    + present("Final_Longitude") + " AND site_state IN ('Arizona', 'California')"
)

FIRE_PAIR_COLS = ("Fire_ID", "OBJECTID", "SOURCE_REPORTING_UNIT_NAME", "FIRE_NAME", "DISCOVERY_DATE",
                  "DISCOVERY_DOY", "FIRE_YEAR", "STAT_CAUSE_CODE", "STAT_CAUSE_DESCR", "CONT_DOY", "CONT_DATE",
                  "FIRE_SIZE", "FIRE_SIZE_CLASS", "LATITUDE", "LONGITUDE", "Fire_State", "Fire_County",
                  "FIPS_NAME", "start_date")
PAIR_COLS = FIRE_PAIR_COLS + READING_COLS + ("Date_Local", "distance_miles", "date_diff_fire_pollution",
                                             "FIRE_MONTH")

STUDY_FIRE_FILTER = ("Fire_State IN ('Arizona', 'California') AND FIRE_YEAR BETWEEN 2008 AND 2014 "
                     "AND start_date BETWEEN DATE '2014-05-02' AND DATE '2014-06-02'")
MEASURE_FILTER = present("co_aqi") + " AND " + present("so2_aqi")


def pairs_sql(period: bool = True, fires: str = "fires", readings: str = "readings") -> str:
    """The pair table by a plain same-state join with the band and distance tests."""
    fire_filter = STUDY_FIRE_FILTER if period else "start_date IS NOT NULL"
    fcols = ", ".join(f"f.{c}" for c in FIRE_PAIR_COLS)
    rcols = ", ".join(f"r.{c}" for c in READING_COLS)
    d = distance("f.LATITUDE", "f.LONGITUDE", "r.Final_Latitude", "r.Final_Longitude")
    return f"""
SELECT {fcols}, {rcols}, r.Date_Local, {d} AS distance_miles,
  CAST(r.Date_Local - f.start_date AS INTEGER) AS date_diff_fire_pollution,
  CAST(month(f.start_date) AS INTEGER) AS FIRE_MONTH
FROM (SELECT * FROM ({CLEAN_FIRES.replace("{table}", fires)}) WHERE {fire_filter}) f
JOIN (SELECT * FROM ({CLEAN_READINGS.replace("{table}", readings)}) WHERE {MEASURE_FILTER}) r
  ON f.Fire_State = r.site_state
 AND r.Date_Local BETWEEN f.start_date - 7 AND f.start_date + 7
WHERE {d} < 20
"""


def with_pairs(body: str, period: bool = True) -> str:
    """``body`` over a CTE named ``pairs``."""
    return f"WITH pairs AS ({pairs_sql(period)})\n{body}"


def select_pairs(extra: str = "", source: str = "pairs") -> str:
    cols = ", ".join(c for c in PAIR_COLS)
    return f"SELECT {cols}{extra} FROM {source}"
