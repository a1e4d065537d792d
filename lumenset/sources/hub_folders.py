"""Downloaded hub datasets, read from their folders with positions and class names.

The files lie under ``<root>/<author>/<name>/<config>/<split>/<source file>``, the last of which may have
folders of its own. A row's position is its place in its file, whichever way Spark splits the file up.
Files may lack columns that their dataset doesn't use. Class names are kept in the files' schemas, as
JSON lists by column under `NAMES_KEY`; tasks read them from the footers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenset.schemas import TABLES
from lumenset.session import local_path, ship_package
from lumenset.sinks.bundle import filesystem_of

NAMES_KEY = b"class_names"
_PATH = ("repo_id", r"([^/]+/[^/]+)/[^/]+/[^/]+/.+"), ("config_name", r"[^/]+/[^/]+/([^/]+)/.+"), ("split", r"(?:[^/]+/){3}([^/]+)/.+"), ("source_file", r"(?:[^/]+/){4}(.+)")


def _footer_names(features: dict[str, str]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                filesystem, name = filesystem_of(local_path(path))
                found.append(json.loads((pq.read_schema(name, filesystem=filesystem).metadata or {}).get(NAMES_KEY, b"{}")))
            columns = [pa.array([names.get(feature) for names in found], pa.list_(pa.string())) for feature in features]
            yield pa.RecordBatch.from_arrays([batch.column("file"), *columns], names=["file", *features.values()])

    return read


def read_hub_folders(
    spark: SparkSession,
    root: str,
    columns: T.StructType | None = None,
    features: dict[str, str] | None = None,
) -> DataFrame:
    """The rows of all datasets under ``root``: where they come from, ``row_index``, ``columns``, and class names.

    ``columns`` are those that any dataset may have; null where it has none. ``features`` names the
    result's column for the class names of each feature; null where none are stored.
    """
    ship_package(spark)
    keys = [name for name, _ in _PATH] + ["row_index"]
    columns = columns or T.StructType([f for f in TABLES["hub_samples"] if f.name not in keys])
    features = features or {"label": "label_names", "genre": "genre_names", "objects.category": "box_names"}
    files = spark.read.option("recursiveFileLookup", "true")
    paths = files.format("binaryFile").load(root).select("path", F.col("_metadata.file_path").alias("file"))
    names = paths.mapInArrow(_footer_names(features), ", ".join(["file string", *(f"{c} array<string>" for c in features.values())]))

    rows = files.schema(columns).parquet(root).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    # In a file's address percent signs stand for other characters, but a plus for itself.
    joined = rows.join(names, "file").withColumn("path", F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))))
    above = "^.*?" + re.escape(root.rstrip("/").rpartition(":")[2].lstrip("/")) + "/"
    parts = [F.regexp_extract("path", f"{above}{pattern}$", 1).alias(name) for name, pattern in _PATH]
    return joined.select(*parts, "row_index", *columns.names, *features.values())
