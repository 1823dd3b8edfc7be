"""Study parameters.

Every threshold the study uses lives here, so a caller can re-run the analysis
for another period, radius or set of states without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Pollutants measured at every site, in the order the reports list them.
POLLUTANTS = ("co", "so2", "o3", "no2")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the fire / air-quality study; the defaults are the original study's."""

    # States whose readings are kept, as full names.
    states: tuple[str, ...] = ("Arizona", "California")
    # Two-letter fire state codes mapped to the full names used by readings.
    state_codes: tuple[tuple[str, str], ...] = (("CA", "California"), ("AZ", "Arizona"))
    # Readings count when dated from days_before before to days_after after a fire's start.
    days_before: int = 7
    days_after: int = 7
    earth_radius_miles: float = 3958.8
    # A reading pairs with a fire when strictly closer than this.
    radius_miles: float = 20.0
    # Readings must have these measures (neither NULL nor NaN).
    required_measures: tuple[str, ...] = ("co_aqi", "so2_aqi")
    # Fire years kept, inclusive.
    first_year: int | None = 2008
    last_year: int | None = 2014
    # Fire start dates kept, inclusive.
    first_start: dt.date | None = dt.date(2014, 5, 2)
    last_start: dt.date | None = dt.date(2014, 6, 2)
    # Distance band edges: below near_edge, near_edge..far_edge inclusive, above far_edge.
    near_edge: float = 10.0
    far_edge: float = 50.0
    # Day offsets averaged before and after a fire's start, inclusive.
    pre_span: tuple[int, int] = (-7, -1)
    post_span: tuple[int, int] = (1, 7)
    # Size of the grid cells used to find candidate neighbours, in degrees.
    # None derives it from the radius.
    cell_degrees: float | None = None
    # How pairs are found: "grid" (join readings on state, grid cell and period)
    # or "sites" (match fires to the distinct sites around them, then join
    # readings on site and day); both give the same rows.
    join_strategy: str = "grid"
    pollutants: tuple[str, ...] = field(default=POLLUTANTS)

    def without_period(self) -> "StudyConfig":
        """The same study over every fire year and start date."""
        return StudyConfig(**{**self.__dict__, "first_year": None, "last_year": None,
                              "first_start": None, "last_start": None})

    def reading_window(self) -> tuple[dt.date | None, dt.date | None]:
        """Reading dates that can pair with some fire of the start period."""
        lo = self.first_start - dt.timedelta(days=self.days_before) if self.first_start else None
        hi = self.last_start + dt.timedelta(days=self.days_after) if self.last_start else None
        return lo, hi

    def start_days(self) -> int | None:
        """Number of distinct start dates the period allows, or None when unbounded."""
        if self.first_start is None or self.last_start is None:
            return None
        return (self.last_start - self.first_start).days + 1
