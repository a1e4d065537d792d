"""Photos of any common format as RGB JPEG, with damaged photos told from formats that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.functions.codec import read_photo, register_codec


def convert_photos(photos: DataFrame) -> DataFrame:
    """One row per photo: its row key, ``damaged``, ``format``, ``width``, ``height`` and ``jpeg``.

    The photo is in ``image``, or in ``picture`` where ``image`` is null. Its format is told by its
    bytes. Missing, cut or corrupt bytes and unknown formats are ``damaged`` and the rest is null. An
    intact WebP photo is not damaged, but has no ``jpeg``: it cannot be read here.
    """
    register_codec(photos.sparkSession)
    encoded = F.when(F.col("image").isNull(), F.col("picture.bytes")).otherwise(F.col("image.bytes"))
    read = photos.select("repo_id", "config_name", "split", "source_file", "row_index", read_photo(encoded).alias("_photo"))
    return read.select(
        "repo_id", "config_name", "split", "source_file", "row_index", F.col("_photo").isNull().alias("damaged"), "_photo.*"
    )
