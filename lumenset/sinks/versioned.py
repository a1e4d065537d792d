"""Tables kept as numbered Parquet versions, for upserts without a table format.

A table at ``path`` is a set of folders ``path/version=<n>``; a version counts
only once Spark's job commit has written its ``_SUCCESS`` marker, and readers
take the highest committed version. An upsert reads the current version and
writes the next one, so it never overwrites the data it is reading, and a
write that stops midway leaves the previous version current. Rewriting a
version number (for instance when a streaming micro-batch is replayed after a
restart) replaces that version whole, so replays are idempotent. Small
properties (a cutoff, the ids of merged batches) are stored as one-row JSON
files beside the data, written before the data so that a committed version
always has them.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def read_version(spark: SparkSession, path: str, schema, version: int | None = None) -> DataFrame | None:
    """The given or latest committed version, or None when the table has none."""
    v = latest_version(spark, path) if version is None else version
    if v is None:
        return None
    return spark.read.schema(schema).parquet(version_path(path, v))


def read_properties(spark: SparkSession, path: str, version: int | None = None) -> dict:
    v = latest_version(spark, path) if version is None else version
    if v is None:
        return {}
    fs, _, jvm = _fs(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(version_path(path, v) + ".properties.json")
    if not fs.exists(target):
        return {}
    stream = fs.open(target)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


def write_version(df: DataFrame, path: str, version: int, properties: dict | None = None) -> None:
    """Write ``df`` as ``version`` of the table (replacing that version), with optional properties."""
    spark = df.sparkSession
    if properties is not None:
        fs, _, jvm = _fs(spark, path)
        target = jvm.org.apache.hadoop.fs.Path(version_path(path, version) + ".properties.json")
        out = fs.create(target, True)
        try:
            out.write(bytearray(json.dumps(properties, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
    df.write.mode("overwrite").parquet(version_path(path, version))
