"""Structured Streaming jobs over the curation store and the hub catalog.

Sources are Parquet tables read as file streams with their declared schemas;
each job keeps its progress in a checkpoint folder under the shared folder,
so a restarted query resumes where it stopped. No watermark is set: the jobs
promise that rows arriving late, in any order, are still counted, so no
state is dropped for lateness.

Outputs are written from ``foreachBatch`` in ways that make a replayed
micro-batch harmless after a restart:

* counts use complete output mode, and each batch replaces the count table
  with the full, current result;
* the catalog keeps one record per id with an update-mode aggregation whose
  changed rows are upserted into a numbered version of the table
  (:mod:`lumenset.sinks.versioned`), one version per micro-batch;
* screened labels are written to per-batch folders, replaced whole when a
  batch is replayed;
* the enrichment stores what each batch adds to the images' lists, also in
  per-batch folders, and readers put the lists together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenset import schemas
from lumenset.operators import catalog as cat
from lumenset.operators.curation import IMAGE, OBJECT, name_issue_types
from lumenset.functions.boxes import has_area
from lumenset.plans.enrich import attach_elements, list_elements
from lumenset.sinks import versioned
from lumenset.sources.tables import table_path

#: Files one micro-batch of the enrichment reads from each stream at most.
FILES_PER_TRIGGER = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = versioned._fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema, files in name order."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# -- counts -------------------------------------------------------------------


def issue_count_rows(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Streaming per-image counts of typed issues per (dataset, type, UTC day)."""
    named = name_issue_types(issues, issue_types)
    return named.groupBy("dataset_id", "issue_type", utc_day(F.col("created_at")).alias("day"), "image_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def run_issue_counts(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Count streamed issues per (dataset, issue type, UTC day): rows and distinct images.

    The streaming state holds one count per (dataset, type, day, image);
    each micro-batch reduces the complete state to per-day counts and
    replaces the output table.
    """
    issues = stream_table(spark, root, "store_issues")
    types = spark.read.schema(schemas.ISSUE_TYPES).parquet(table_path(root, "issue_types"))
    per_image = issue_count_rows(issues, types)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("dataset_id", "issue_type", "day")
            .agg(F.sum("n").cast("bigint").alias("issues"), F.count(F.lit(1)).alias("images"))
            .write.mode("overwrite")
            .parquet(out_dir)
        )

    _run(per_image.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(out_dir)


def run_upload_counts(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Count streamed image uploads per (dataset, UTC day), with how many have a served URI."""
    images = stream_table(spark, root, "store_images")
    counts = images.groupBy("dataset_id", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("images"), F.count("image_uri").alias("with_uri")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(out_dir)


# -- catalog ------------------------------------------------------------------

def run_catalog_latest(spark: SparkSession, root: str, table: str, checkpoint: str) -> DataFrame:
    """Maintain one current record per catalog id while crawl records stream in.

    An update-mode aggregation keeps, per id, the best record so far and the
    crawl count; each micro-batch upserts the changed ids into the next
    version of the table.
    """
    crawls = stream_table(spark, root, "hub_catalog")
    best = cat.latest_records(crawls)
    out_schema = best.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        # Version v holds the table after batch v - 1; a replayed batch
        # rewrites the same version from the same predecessor.
        current = None
        if batch_id in versioned.committed_versions(spark, table):
            current = versioned.read_version(spark, table, out_schema, batch_id)
        merged = batch if current is None else current.join(batch.select("id"), "id", "left_anti").unionByName(batch)
        versioned.write_version(merged, table, batch_id + 1)

    _run(best.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return versioned.read_version(spark, table, out_schema)


# -- label screening ----------------------------------------------------------


def screen_labels(labels: DataFrame, images: DataFrame) -> DataFrame:
    """Labels with ``reason``: null for usable ones, else the first problem by precedence."""
    keys = images.select("dataset_id", F.col("id").alias("image_id"), F.lit(True).alias("_exists"))
    joined = labels.join(keys, ["dataset_id", "image_id"], "left")
    reason = (
        F.when(~F.coalesce(F.col("type").isin(IMAGE, OBJECT), F.lit(False)), F.lit("unknown_type"))
        .when((F.col("type") == OBJECT) & ~has_area(F.col("bounding_box")), F.lit("bad_box"))
        .when(F.col("_exists").isNull(), F.lit("no_image"))
    )
    return joined.select(*labels.columns, reason.alias("reason"))


def run_quarantine_labels(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Screen streamed labels into ``out_dir/clean`` and ``out_dir/quarantine`` (bad rows whole, with reason).

    Returns the labels that are bad now. A label whose image arrived after it is released from
    quarantine when the tables are read: see :func:`screened_labels`.
    """
    labels = stream_table(spark, root, "store_labels")
    images = spark.read.schema(schemas.STORE_IMAGES).parquet(table_path(root, "store_images"))
    screened = screen_labels(labels, images)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out_dir}/clean/batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}"
        )
        batch.unpersist()

    _run(screened.writeStream.foreachBatch(write), checkpoint)
    return screened_labels(images, out_dir)[1]


def screened_labels(images: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The good and the bad labels under ``out_dir``, quarantined ones judged again by the ``images`` there are now."""
    read = images.sparkSession.read.schema(schemas.STORE_LABELS)
    columns = schemas.STORE_LABELS.fieldNames()
    again = screen_labels(read.parquet(f"{out_dir}/quarantine").select(*columns), images)
    clean = read.parquet(f"{out_dir}/clean").select(*columns)
    return clean.unionByName(again.where("reason is null").drop("reason")), again.where("reason is not null")


# -- enrichment ---------------------------------------------------------------


def run_enrich(
    spark: SparkSession, root: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Keep the enrichment of all datasets current while labels and issues stream in.

    Each micro-batch stores the list elements it brought under ``out_dir/elements``, in a folder of its
    own that a replay replaces whole. Readers nest the elements of all batches per image and attach them
    to the image table as it is then, so neither late labels nor late images are missed, and a batch
    costs as much as its own rows, however many came before.
    """
    types = spark.read.schema(schemas.ISSUE_TYPES).parquet(table_path(root, "issue_types"))
    elements = list_elements(
        stream_table(spark, root, "store_labels", files_per_trigger),
        stream_table(spark, root, "store_issues", files_per_trigger),
        types,
    )
    folder = f"{out_dir}/elements"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    _run(elements.writeStream.foreachBatch(write), checkpoint)
    stored = spark.read.schema(elements.schema).parquet(folder) if _is_dir(spark, folder) else None
    images = spark.read.schema(schemas.STORE_IMAGES).parquet(table_path(root, "store_images"))
    return attach_elements(images, stored if stored is not None else spark.createDataFrame([], elements.schema))
