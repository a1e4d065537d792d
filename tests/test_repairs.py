"""Picture sizes, crawls merged again, uploads matched by name, released labels and the configuration prepared unasked."""

from pyspark.sql import functions as F

from lumenset import runs
from lumenset.operators import hub
from lumenset.sources.tables import read_catalog, read_store_tables
from lumenset.streaming import jobs


def test_a_larger_crawl_at_the_same_path_is_merged(spark, small, tmp_path):
    records, root, table = read_catalog(spark, small), str(tmp_path / "in"), str(tmp_path / "kept")
    some = records.where(F.crc32("id") % 2 == 0)
    some.write.parquet(f"{root}/hub_catalog.parquet")
    first = runs.catalog_latest(spark, root, table=table).count()
    assert first == some.select("id").distinct().count()
    assert runs.catalog_latest(spark, root, table=table).inputFiles() == runs.catalog_latest(spark, root, table=table).inputFiles()
    records.write.mode("overwrite").parquet(f"{root}/hub_catalog.parquet")
    assert runs.catalog_latest(spark, root, table=table).count() == records.select("id").distinct().count() > first


def test_uploads_match_by_their_whole_name(spark):
    names = [("r", "c", "train/1.jpg"), ("r", "c", "test/1.jpg"), ("r", "c", "2.jpg")]
    exported = spark.createDataFrame(names, "repo_id string, config_name string, image_filename string")
    uploads = [("a", "s3://b/train/1.jpg"), ("a", "s3://b/up/2.jpg "), ("z", "s3://b/test/1.jpg"), ("a", None)]
    store = spark.createDataFrame(uploads, "dataset_id string, original_uri string")
    found = {r["image_filename"]: r["store_images"] for r in hub.reconcile_with_store(exported, store, "a").collect()}
    assert found == {"train/1.jpg": 1, "test/1.jpg": 0, "2.jpg": 1}


def test_labels_leave_quarantine_when_their_image_arrives(spark, medium, tmp_path):
    tables = read_store_tables(spark, medium)
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    images = tables["store_images"]
    early = images.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    early.write.parquet(f"{root}/store_images.parquet")
    tables["store_labels"].write.parquet(f"{root}/store_labels.parquet")
    before = jobs.run_quarantine_labels(spark, root, out, str(tmp_path / "checkpoint")).count()
    images.join(early, "id", "left_anti").select(*images.columns).write.mode("append").parquet(f"{root}/store_images.parquet")
    after = jobs.run_quarantine_labels(spark, root, out, str(tmp_path / "checkpoint"))
    wanted = jobs.screen_labels(tables["store_labels"], images)
    good, bad = jobs.screened_labels(images, out)
    assert after.count() == bad.count() == wanted.where("reason is not null").count() < before
    assert good.count() == wanted.where("reason is null").count()


def test_the_prepared_configuration_has_named_boxes(spark, medium):
    rows = runs.prepare_dataset(spark, medium).select("label_name", F.explode("category_name").alias("box")).collect()
    assert any(r["box"] for r in rows) and any(r["label_name"] for r in rows)
