"""ashfall: Spark jobs that relate dated, located events to nearby sensor readings.

The worked example is wildfires and air quality: every fire is paired with the
air-quality readings taken in its state, within a few days of its start and
within a given great-circle distance, and the pairs feed distance profiles,
daily peaks, before/after comparisons and size correlations.

Layout:
    functions/  Column-level helpers (distance, date parsing, value tests).
    sources/    Table schemas, CSV and Parquet I/O, publishing and warehouse loads.
    operators/  DataFrame-to-DataFrame building blocks (cleaning, proximity joins,
                ranking, statistics, upserts, connected components).
    plans/      The study and its reports, composed from operators, plus one job
                function per report that reads the input tables from a folder.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

from ashfall.config import StudyConfig

# Part of the identity of stored results: a new version recomputes them.
__version__ = "0.1.0"

__all__ = ["StudyConfig", "__version__"]
