"""Publishing enrichments and snapshotting the curation store as Parquet.

Writes go through Spark's file commit protocol: task output is staged and
only moved into place when the job commits, so a stopped job leaves no
partial files under final names and a re-run replaces them. Publications of
all datasets are partitioned by ``dataset_id`` and written with dynamic
partition overwrite, so only the datasets in the run are replaced.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenset import schemas
from lumenset.functions.boxes import is_four_numbers
from lumenset.operators.curation import IMAGE, OBJECT, name_issue_types
from lumenset.operators.duplicates import duplicate_clusters
from lumenset.plans.enrich import conform_schema, enrich_tables, fill_empty_lists
from lumenset.session import stored
from lumenset.sinks.versioned import _fs
from lumenset.sources.tables import check_table_schema, table_path

# Rows per Parquet file of a publication; bounds file size for readers.
MAX_ROWS_PER_FILE = 100_000


def published_rows(enriched: DataFrame, with_dataset: bool = False) -> DataFrame:
    """Enriched rows in the fixed published schema, with empty lists instead of nulls."""
    return conform_schema(fill_empty_lists(enriched), with_dataset=with_dataset)


def publish_dataset(enriched: DataFrame, out_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Write one dataset's enrichment to ``out_dir`` (replacing it) and return the rows read back."""
    spark = enriched.sparkSession
    (
        published_rows(enriched)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(out_dir)
    )
    return spark.read.schema(schemas.ENRICHED).parquet(out_dir)


def publish_all_datasets(
    tables: dict[str, DataFrame],
    out_dir: str,
    dataset_ids: list[str] | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> tuple[DataFrame, DataFrame]:
    """Publish every dataset (or ``dataset_ids``) into ``out_dir/dataset_id=<id>/``.

    ``tables`` are the curation tables by name. Partitions of datasets not in this run are left
    untouched. Returns the published rows read back and ``(dataset_id, rows)`` counts of what was
    written, taken from the written files.
    """
    if dataset_ids is not None:
        wanted = F.col("dataset_id").isin(list(dataset_ids))
        tables = {name: df.where(wanted) if "dataset_id" in df.columns else df for name, df in tables.items()}
    return write_datasets(enrich_tables(tables), tables["store_images"].select("dataset_id"), out_dir, max_rows_per_file)


def write_datasets(
    enriched: DataFrame, datasets: DataFrame, out_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> tuple[DataFrame, DataFrame]:
    """Write enriched rows partitioned by dataset; returns the rows of ``datasets`` read back, and their counts."""
    spark = enriched.sparkSession
    (
        published_rows(enriched, with_dataset=True)
        .hint("rebalance", "dataset_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("dataset_id")
        .parquet(out_dir)
    )
    back = spark.read.schema(schemas.ENRICHED_WITH_DATASET).parquet(out_dir)
    back = back.join(datasets.distinct(), "dataset_id", "left_semi").select(*schemas.ENRICHED_WITH_DATASET.fieldNames())
    return back, back.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows"))


#: The least confidence of an issue that keeps its image out of a clean publication.
FLAW_CONFIDENCE = 0.8
#: The issue type that names duplicates; those are handled by cluster instead.
DUPLICATES = "duplicates"


def removed_images(tables: dict[str, DataFrame], confidence: float = FLAW_CONFIDENCE) -> DataFrame:
    """``(dataset_id, image_id, reason)`` of the images a clean publication leaves out.

    An image is ``flawed`` when an issue other than duplication is at least this sure, and a
    ``duplicate`` when a flawless image of its cluster has a smaller id.
    """
    key = ["dataset_id", "image_id"]
    issues, types = tables["store_issues"], tables["issue_types"]
    sure = name_issue_types(issues, types).where((F.col("confidence") >= confidence) & (F.col("issue_type") != DUPLICATES))
    flawed = sure.select(*key, F.lit("flawed").alias("reason")).distinct()
    clusters = duplicate_clusters(issues, types).select(*key, "cluster_id")
    images = tables["store_images"].select("dataset_id", F.col("id").alias("image_id"))
    judged = images.join(flawed, key, "left").join(clusters, key, "left")
    judged = stored(judged, "judged-images")
    keepers = judged.where(F.col("reason").isNull() & F.col("cluster_id").isNotNull())
    keepers = keepers.groupBy("dataset_id", "cluster_id").agg(F.min("image_id").alias("keeper"))
    surplus = F.when(F.col("image_id") != F.col("keeper"), F.lit("duplicate"))
    return (
        judged.join(keepers, ["dataset_id", "cluster_id"], "left")
        .select(*key, F.coalesce("reason", surplus).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def publish_clean_datasets(tables: dict[str, DataFrame], out_dir: str, confidence: float = FLAW_CONFIDENCE) -> DataFrame:
    """Publish every dataset without flawed images and surplus duplicates; returns the rows read back.

    The rows go to ``out_dir/published``, and the removed images with their reasons to ``out_dir/removed``.
    """
    removed = write_table(removed_images(tables, confidence), f"{out_dir}/removed")
    gone = removed.select("dataset_id", F.col("image_id").alias("id"))
    images = tables["store_images"]
    kept = images.join(gone, ["dataset_id", "id"], "left_anti").select(*images.columns)
    rows, _ = write_datasets(enrich_tables(tables | {"store_images": kept}), images.select("dataset_id"), f"{out_dir}/published")
    return rows


def publish_as_hub_samples(images: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write the store's images as hub samples, with integer classes and boxes; returns the rows read back.

    An image has one row per image label. ``out_dir/samples`` is partitioned by dataset, and
    ``out_dir/names`` holds each dataset's class list and box list: the names used, in order.
    """
    key = ["dataset_id", "image_id"]
    keyed = images.select("dataset_id", F.col("id").alias("image_id"), "image_uri")
    box = F.col("bounding_box")
    usable = (F.col("type") == IMAGE) | ((F.col("type") == OBJECT) & is_four_numbers(box))
    used = labels.where(usable).join(keyed, key, "left_semi")
    used = used.select(*key, "type", F.col("category_display_name").alias("name"), "id", box.cast("array<double>").alias("box"))
    by_name = Window.partitionBy("dataset_id", "type").orderBy("name")
    names = used.where(F.col("name").isNotNull()).select("dataset_id", "type", "name").distinct()
    names = write_table(names.withColumn("position", (F.row_number().over(by_name) - 1).cast("long")), f"{out_dir}/names")
    coded = used.join(names, ["dataset_id", "type", "name"], "left")
    width, height = F.get("box", F.lit(2)), F.get("box", F.lit(3))
    one_box = F.struct("id", (width * height).cast("long").alias("area"), F.col("box").alias("bbox"), F.col("position").alias("category"))
    nested = coded.groupBy(*key).agg(
        F.collect_list(F.when(F.col("type") == IMAGE, F.struct("position"))).alias("classes"),
        F.sort_array(F.collect_list(F.when(F.col("type") == OBJECT, one_box))).alias("boxes"),
    )
    boxes = F.coalesce("boxes", F.array().cast("array<struct<id:string,area:bigint,bbox:array<double>,category:bigint>>"))
    rows = keyed.join(nested, key, "left").select("*", F.explode_outer("classes").alias("class"))
    samples = rows.select(
        "dataset_id",
        "image_uri",
        F.col("class.position").alias("label"),
        F.struct(*(boxes[field].alias(field) for field in ("id", "area", "bbox", "category"))).alias("objects"),
    )
    folder = f"{out_dir}/samples"
    samples.hint("rebalance", "dataset_id").write.mode("overwrite").partitionBy("dataset_id").parquet(folder)
    return images.sparkSession.read.schema(samples.schema).parquet(folder).select(*samples.columns)


#: The table of row counts that is written last and so marks a snapshot as complete.
ROW_COUNTS = "row_counts"


def snapshot_store_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one snapshot of the four curation tables under ``out_dir``; return rows per table and dataset.

    Every table's stored schema is checked against its declared schema, and the files of all tables are
    listed, before anything is written. Tables with a ``dataset_id`` are partitioned by it. A snapshot
    gets a folder of its own and counts once its row counts are written, so :func:`snapshot_path` goes
    from one whole snapshot to the next. The counts are read back from the written tables.
    """
    for name in schemas.STORE_TABLES:
        check_table_schema(spark, table_path(root, name), schemas.TABLES[name], name)
    tables = {name: spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name)) for name in schemas.STORE_TABLES}
    target = f"{out_dir.rstrip('/')}/snapshot={time.time_ns()}"
    counts = []
    for name, df in tables.items():
        by_dataset = "dataset_id" in df.columns
        writer = df.hint("rebalance", "dataset_id").write.partitionBy("dataset_id") if by_dataset else df.write
        writer.parquet(f"{target}/{name}")
        back = spark.read.schema(schemas.TABLES[name]).parquet(f"{target}/{name}")
        dataset = F.col("dataset_id") if by_dataset else F.lit(None).cast("string")
        counts.append(
            back.groupBy(dataset.alias("dataset_id"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "dataset_id", "row_count")
        )
    return write_table(reduce(DataFrame.unionByName, counts), f"{target}/{ROW_COUNTS}")


def snapshot_path(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete snapshot under ``out_dir``."""
    fs, folder, jvm = _fs(spark, out_dir)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, f"snapshot=*/{ROW_COUNTS}/_SUCCESS")) or []
    return max((f.getPath().getParent().getParent().toString() for f in done), default=None)


def write_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` to ``out_dir`` (replacing it) and return it read back."""
    df.write.mode("overwrite").parquet(out_dir)
    return df.sparkSession.read.schema(df.schema).parquet(out_dir)
