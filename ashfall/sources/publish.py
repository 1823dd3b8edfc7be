"""Versioned outputs and all-or-nothing publication of a set of results.

Nothing is ever overwritten in place.  Each write goes to a new folder; Spark's
``_SUCCESS`` file marks it complete.  A result set becomes current when its
manifest, written last and atomically, appears in the ``_published`` folder;
readers take the newest manifest, so they see either the whole new set or the
whole previous one, whatever step fails in between.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ashfall.session import PARQUET_OPTIONS
from ashfall.sources import fs
from ashfall.sources.csv import READ_OPTIONS, WRITE_OPTIONS


@dataclass(frozen=True)
class Output:
    name: str
    path: str
    format: str
    rows: int


def write_dataframe(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> str:
    """Write ``df`` to a new folder ``path``; fails if the folder exists.

    Files are compressed: pairs repeat the values of their fire and reading many times.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**WRITE_OPTIONS).option("compression", "gzip").csv(path)
    elif fmt == "parquet":
        writer.options(**PARQUET_OPTIONS).parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return path


def read_output(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.options(**READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed."""
    return fs.exists(spark, f"{path}/_SUCCESS")


def new_version(root: str, name: str) -> str:
    """A fresh folder for one version of output ``name``."""
    return f"{root}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, outputs: list[Output], label: str = "") -> str:
    """Make ``outputs`` the current result set under ``root``.

    With a ``label``, the manifest is also recorded under that label, so
    ``published(root, label)`` finds it without reading every manifest.
    """
    for o in outputs:
        if not complete(spark, o.path):
            raise RuntimeError(f"output {o.name} at {o.path} is incomplete")
    body = json.dumps({"label": label, "outputs": [o.__dict__ for o in outputs]}, sort_keys=True)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    path = fs.write_text_once(spark, f"{root}/_published", name, body)
    if label:
        try:
            fs.write_text_once(spark, f"{root}/_labels", f"{label}.json", body)
        except FileExistsError:
            pass
    return path


def _manifest_names(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, f"{root}/_published") if n.endswith(".json") and not n.startswith("_")]


def current(spark: SparkSession, root: str) -> dict[str, Output]:
    """The current result set: the outputs of the newest manifest."""
    names = _manifest_names(spark, root)
    if not names:
        return {}
    found = json.loads(fs.read_text(spark, f"{root}/_published/{names[-1]}"))
    return {o["name"]: Output(**o) for o in found["outputs"]}


def published(spark: SparkSession, root: str, label: str) -> dict | None:
    """The manifest first published under ``label``, if any."""
    path = f"{root}/_labels/{label}.json"
    return json.loads(fs.read_text(spark, path)) if fs.exists(spark, path) else None


def replace_output(spark: SparkSession, df: DataFrame, root: str, name: str, fmt: str = "parquet",
                   label: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``name`` and make it current, replacing the
    previous version for readers without deleting it; returns the stored table.

    ``label`` (for instance a digest of the inputs) lets a later job find this
    version with ``published``.
    """
    path = write_dataframe(df, new_version(root, name), fmt)
    stored = read_output(spark, path, fmt, df.schema if fmt == "csv" else None)
    publish(spark, f"{root}/{name}", [Output(name, path, fmt, -1)], label=label or "")
    return stored
