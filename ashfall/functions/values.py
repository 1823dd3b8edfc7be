"""Value tests and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the three distance bands, nearest first.
UNDER_LABEL = "Under {near:g} miles"
BETWEEN_LABEL = "{near:g}-{far:g} miles"
OVER_LABEL = "Over {far:g} miles"


def is_missing(c: Column | str) -> Column:
    """True when a floating-point value is NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def present(c: Column | str) -> Column:
    """True when a floating-point value is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def distance_band(distance: Column | str, near: float = 10.0, far: float = 50.0) -> Column:
    """'Under 10 miles' below ``near``, '10-50 miles' from ``near`` to ``far`` inclusive,
    and 'Over 50 miles' otherwise, which also takes NULL and NaN distances."""
    d = F.col(distance) if isinstance(distance, str) else distance
    labels = {"near": near, "far": far}
    return (
        F.when(d < near, F.lit(UNDER_LABEL.format(**labels)))
        .when(d.between(near, far), F.lit(BETWEEN_LABEL.format(**labels)))
        .otherwise(F.lit(OVER_LABEL.format(**labels)))
    )
