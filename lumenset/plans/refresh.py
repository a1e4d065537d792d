"""Keeping a stored enrichment of all datasets current, image by image.

The stored table is a row of numbered deltas (:mod:`lumenset.sinks.versioned`). Each holds all rows of
the images it updates, and readers take the newest delta of every image. Beside its rows an image keeps
a digest of what they were made from: its image row, labels and typed issues. A refresh computes the
digests of the current tables and recomputes exactly the images whose digest is new. It so finds late
rows, late images and renamed issue types whatever their times say, and leaves all other images' files
alone. A refresh that stops midway leaves no delta, and the next one does the same work again.

Images that have left the tables stay in the stored one. Readers slow down as deltas add up; build a
new table with :func:`incremental_enrich` at an empty path now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenset import schemas
from lumenset.plans.enrich import enrich, list_elements
from lumenset.session import stored
from lumenset.sinks import versioned

KEY = ["dataset_id", "image_id"]

STORED = T.StructType(
    schemas.ENRICHED_WITH_DATASET.fields
    + [T.StructField("image_id", T.StringType()), T.StructField("digest", T.StringType())]
)


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The newest rows of every image, with the image id, its digest and the ``version`` they came with."""
    versions = versioned.committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], STORED).withColumn("version", F.lit(0))
    paths = [versioned.version_path(table, v) for v in versions]
    rows = spark.read.schema(STORED).option("basePath", table).parquet(*paths)
    newest = Window.partitionBy(*KEY).orderBy(F.desc("version"))
    return rows.withColumn("_age", F.rank().over(newest)).where("_age = 1").drop("_age")


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    """The stored enrichment in the published column order, without internal columns."""
    return read_stored(spark, table).select(*schemas.ENRICHED_WITH_DATASET.fieldNames())


def image_digests(images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """``(dataset_id, image_id, digest)`` of every image; the order of the rows doesn't matter."""
    elements = list_elements(labels, issues, issue_types)
    parts = images.select(
        "dataset_id", F.col("id").alias("image_id"), F.xxhash64("image_uri").alias("h"), F.lit(1).alias("is_image")
    ).unionByName(elements.select(*KEY, F.xxhash64("il", "ol", "ii", "oi").alias("h"), F.lit(0).alias("is_image")))
    digest = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(20,0)")))
    return parts.groupBy(*KEY).agg(digest.alias("digest"), F.max("is_image").alias("is_image")).where("is_image = 1").drop("is_image")


def read_cutoff(spark: SparkSession, table: str) -> int | None:
    """The latest ``created_at`` taken in (epoch microseconds), or None."""
    return versioned.read_properties(spark, table).get("cutoff_micros")


def incremental_enrich(
    spark: SparkSession, table: str, images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame
) -> DataFrame:
    """Bring the stored table up to date with the given tables, or build it where there is none.

    Only images with something new are written. The latest ``created_at`` is recorded with the delta.
    """
    known = read_stored(spark, table).select(*KEY, "digest")
    digests = image_digests(images, labels, issues, issue_types)
    changed = stored(digests.join(known, [*KEY, "digest"], "left_anti"), "changed-images")
    if changed.isEmpty():
        return read_enriched(spark, table)
    keys = changed.select(*KEY)
    rows = enrich(
        images.join(keys.withColumnRenamed("image_id", "id"), ["dataset_id", "id"], "left_semi"),
        labels.join(keys, KEY, "left_semi"),
        issues.join(keys, KEY, "left_semi"),
        issue_types,
        keep_image_id=True,
    )
    times = [df.agg(F.max(F.unix_micros("created_at")).alias("newest")) for df in (images, labels, issues)]
    newest = times[0].unionAll(times[1]).unionAll(times[2]).agg(F.max("newest")).first()[0]
    last = versioned.latest_version(spark, table)
    versioned.write_version(
        rows.join(changed, KEY).select(*STORED.fieldNames()),
        table,
        0 if last is None else last + 1,
        {"cutoff_micros": newest},
    )
    return read_enriched(spark, table)
