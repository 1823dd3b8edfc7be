"""Column expressions used across the jobs; all run inside Spark's generated code."""

from ashfall.functions.dates import parse_iso_date, parse_short_date, valid_short_date
from ashfall.functions.geo import great_circle_miles
from ashfall.functions.values import distance_band, is_missing, present

__all__ = [
    "distance_band",
    "great_circle_miles",
    "is_missing",
    "parse_iso_date",
    "parse_short_date",
    "present",
    "valid_short_date",
]
