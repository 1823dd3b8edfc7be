"""Small file operations on the cluster file system (HDFS, object stores, local),
through the Hadoop FileSystem API of the running session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_once(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Write ``folder/name`` so that readers see all of it or nothing.

    The text goes to a hidden temporary name first and is renamed into place;
    an existing ``name`` is never replaced.
    """
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/_tmp-{uuid.uuid4().hex}")
    dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, dst):
        raise FileExistsError(f"{folder}/{name} already exists")
    return f"{folder}/{name}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of every file below ``paths``, as text.

    Two runs over unchanged inputs get the same fingerprint.
    """
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts.append(f"{path}=" + ",".join(sorted(entries)))
    return "|".join(parts)
