"""Where jobs keep the files they write.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be visible to every executor, so
results and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder under the
    system temporary directory, since a single machine is its own cluster.
    A cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        found = tempfile.mkdtemp(prefix="ashfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ashfall/{label}/{uuid.uuid4().hex}"


# How stored Parquet tables are written.  Pairs repeat the values of their fire and
# reading, and pages are compressed one by one: a page ends at its size in bytes, not
# after the usual 20,000 rows, which hold too few repeats.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "1000000"}


# Session settings the jobs are designed for: adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions and merges small
# shuffle partitions.  Static broadcasts only happen for inputs whose files
# are under the broadcast threshold, which at scale rules out every table
# that grows with the data.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply ``RECOMMENDED_SETTINGS`` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
