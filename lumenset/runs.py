"""Ready-to-run jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame. Parameters that a user
would normally pass (a dataset id, a hub configuration, a limit) can be
given; when left out they are chosen from the data with one small aggregate
(the largest dataset or configuration), so every job can run unattended over
whole tables. Jobs that write put their output under the shared folder named
by ``spark.checkpoint.dir`` unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenset.operators import catalog as cat
from lumenset.operators import changes
from lumenset.operators import curation as cur
from lumenset.operators import duplicates as dup
from lumenset.operators import hub
from lumenset.operators import quality as qa
from lumenset.operators import review
from lumenset.plans import enrich as enr
from lumenset.plans import export as exp
from lumenset.plans import photos
from lumenset.plans import publish as pub
from lumenset.plans import requests as req
from lumenset.session import new_output_dir
from lumenset.sinks import versioned
from lumenset.streaming import jobs as stream
from lumenset.sources.tables import read_catalog, read_hub_features, read_hub_samples, read_store_tables, read_table, table_path

# -- parameter choice ---------------------------------------------------------


def largest_dataset(spark: SparkSession, root: str, by: str = "images") -> str:
    """The dataset id with the most images, boxes or object-level issues (ties: the smallest id)."""
    if by == "images":
        rows = read_table(spark, root, "store_images")
    elif by == "boxes":
        rows = read_table(spark, root, "store_labels").where(F.col("type") == cur.OBJECT)
    elif by == "object_issues":
        rows = read_table(spark, root, "store_issues").where(F.col("cause").isNotNull())
    else:
        raise ValueError(f"unknown measure {by!r}")
    row = (
        rows.groupBy("dataset_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("dataset_id").asc())
        .select("dataset_id")
        .first()
    )
    if row is None:
        raise ValueError(f"no dataset has {by}")
    return row[0]


def largest_config(spark: SparkSession, root: str, need: str = "any") -> tuple[str, str]:
    """The hub configuration with the most rows among those with the wanted class-name lists.

    ``need`` is ``"label"`` (a class-label list), ``"objects"`` (a box
    category list), ``"both"``, ``"any"`` or ``"most"`` (those with the most kinds of
    lists); ties go to the smallest (repo_id, config_name).
    """
    samples = read_hub_samples(spark, root)
    features = read_hub_features(spark, root)
    has = features.groupBy(*hub.CONFIG_KEY).agg(
        F.max(F.col("kind") == "class_label").alias("_lab"),
        F.max(F.col("feature") == hub.CATEGORY_FEATURE).alias("_obj"),
    )
    cond = {
        "label": F.col("_lab"),
        "objects": F.col("_obj"),
        "both": F.col("_lab") & F.col("_obj"),
        "any": F.lit(True),
        "most": F.lit(True),
    }[need]
    kinds = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in ("_lab", "_obj"))
    counts = samples.groupBy(*hub.CONFIG_KEY).count().join(has, hub.CONFIG_KEY, "left")
    row = (
        counts.where(F.coalesce(cond, F.lit(False)))
        .orderBy(*([kinds.desc()] if need == "most" else []), F.col("count").desc(), "repo_id", "config_name")
        .first()
    )
    if row is None:
        raise ValueError(f"no hub configuration with {need} names")
    return row["repo_id"], row["config_name"]


def label_column_of(spark: SparkSession, root: str, repo_id: str, config_name: str) -> str | None:
    """The class column ('label' or 'genre') a configuration has names for, or None."""
    features = read_hub_features(spark, root)
    rows = (
        features.where(
            (F.col("repo_id") == repo_id)
            & (F.col("config_name") == config_name)
            & F.col("feature").isin(*hub.LABEL_COLUMNS)
        )
        .select("feature")
        .orderBy("feature")
        .collect()
    )
    names = [r[0] for r in rows]
    if "label" in names:
        return "label"
    return names[0] if names else None


# -- curation store -----------------------------------------------------------


def _store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_store_tables(spark, root)


def enrich_dataset(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    return enr.enrich_tables(_store(spark, root), d)


def enrich_all_datasets(spark: SparkSession, root: str) -> DataFrame:
    return enr.enrich_tables(_store(spark, root))


def select_images(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    return cur.select_images(_store(spark, root)["store_images"], d)


def image_labels(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    return cur.image_labels(_store(spark, root)["store_labels"], d)


def object_labels(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root, "boxes")
    return cur.object_labels(_store(spark, root)["store_labels"], d)


def select_issues(spark: SparkSession, root: str, dataset_id: str | None = None, level: str = "object") -> DataFrame:
    d = dataset_id or largest_dataset(spark, root, "object_issues")
    return cur.select_issues(_store(spark, root)["store_issues"], d, level)


def name_issue_types(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return cur.name_issue_types(t["store_issues"], t["issue_types"]).select(
        "dataset_id", "image_id", "type_id", "issue_type", "confidence", "description", "issue_subject_id", "cause"
    )


def nest_object_labels(spark: SparkSession, root: str) -> DataFrame:
    return cur.nest_object_labels(_store(spark, root)["store_labels"])


def nest_image_issues(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return cur.nest_image_issues(t["store_issues"], t["issue_types"])


def nest_object_issues(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return cur.nest_object_issues(t["store_issues"], t["issue_types"])


def label_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.label_class_counts(_store(spark, root)["store_labels"])


def box_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return qa.box_size_stats(_store(spark, root)["store_labels"])


def box_area_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return qa.box_area_quantiles(_store(spark, root)["store_labels"])


def box_corners(spark: SparkSession, root: str) -> DataFrame:
    return qa.box_corners(_store(spark, root)["store_labels"])


def issue_type_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.issue_type_summary(t["store_issues"], t["issue_types"])


def approx_images_per_issue_type(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.approx_images_per_issue_type(t["store_issues"], t["issue_types"])


def approx_dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.approx_dataset_counts(t["store_images"], t["store_labels"], t["store_issues"])


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.dataset_counts(t["store_images"], t["store_labels"], t["store_issues"], t["issue_types"])


def unlabeled_images(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.unlabeled_images(t["store_images"], t["store_labels"])


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.orphan_labels(t["store_images"], t["store_labels"])


def conflicting_image_labels(spark: SparkSession, root: str) -> DataFrame:
    return qa.conflicting_image_labels(_store(spark, root)["store_labels"])


def dangling_object_issues(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return qa.dangling_object_issues(t["store_issues"], t["store_labels"])


def issue_free_images(
    spark: SparkSession, root: str, dataset_id: str | None = None, threshold: float = 0.5
) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    t = _store(spark, root)
    return qa.issue_free_images(t["store_images"], t["store_issues"], t["issue_types"], d, threshold)


def sample_annotation_rows(
    spark: SparkSession, root: str, dataset_id: str | None = None, n: int = 20, seed: int = 7
) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root, "boxes")
    return qa.sample_annotation_rows(_store(spark, root)["store_labels"], d, n, seed)


def duplicate_group_members(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return dup.duplicate_group_members(t["store_issues"], t["issue_types"])


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return dup.duplicate_clusters(t["store_issues"], t["issue_types"])


# -- hub catalog --------------------------------------------------------------


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_listing(read_catalog(spark, root))


def catalog_search(
    spark: SparkSession, root: str, tag: str = cat.DEFAULT_TASK_TAG, term: str | None = "SET"
) -> DataFrame:
    return cat.search_catalog(read_catalog(spark, root), tag, term)


def catalog_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_tag_counts(cat.latest_records(read_catalog(spark, root)))


def catalog_top_downloads(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return cat.catalog_top_downloads(cat.latest_records(read_catalog(spark, root)), k)


def catalog_author_summary(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_author_summary(cat.latest_records(read_catalog(spark, root)))


# -- hub samples --------------------------------------------------------------


def _hub(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_hub_samples(spark, root), read_hub_features(spark, root)


def assign_filenames(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.assign_filenames(samples).select(*hub.ROW_KEY, "kept", "image_filename")


def filename_collisions(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.filename_collisions(samples)


def detect_index_base(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.detect_index_base(samples)


def decode_class_labels(spark: SparkSession, root: str, label_col: str = "label", on_error: str = "null") -> DataFrame:
    samples, features = _hub(spark, root)
    return hub.decode_class_labels(samples, features, label_col, on_error).select(
        *hub.ROW_KEY, F.col(label_col).alias("label"), "label_name"
    )


def decode_object_categories(spark: SparkSession, root: str, on_error: str = "null") -> DataFrame:
    samples, features = _hub(spark, root)
    return hub.decode_object_categories(samples, features, on_error).select(
        *hub.ROW_KEY, F.col("objects.category").alias("category"), "category_name"
    )


def hub_split_counts(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.hub_split_counts(samples)


def hub_class_balance(spark: SparkSession, root: str) -> DataFrame:
    samples, features = _hub(spark, root)
    return hub.hub_class_balance(samples, features)


def hub_category_counts(spark: SparkSession, root: str) -> DataFrame:
    samples, features = _hub(spark, root)
    return hub.hub_category_counts(samples, features)


def image_format_stats(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.image_format_stats(samples)


def boxes_out_of_bounds(spark: SparkSession, root: str) -> DataFrame:
    samples, _ = _hub(spark, root)
    return hub.boxes_out_of_bounds(samples)


def split_manifest(
    spark: SparkSession, root: str, repo_id: str | None = None, config_name: str | None = None, label_col: str | None = None
) -> DataFrame:
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root, "label")
    label_col = label_col or label_column_of(spark, root, repo_id, config_name) or "label"
    samples, _ = _hub(spark, root)
    return hub.split_manifest(hub.select_config(samples, repo_id, config_name), label_col)


def first_n_samples(
    spark: SparkSession,
    root: str,
    repo_id: str | None = None,
    config_name: str | None = None,
    n: int | str | None = "half",
) -> DataFrame:
    """First ``n`` rows of a configuration; ``"half"`` takes half of its rows."""
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root)
    samples, _ = _hub(spark, root)
    rows = hub.select_config(samples, repo_id, config_name).select(*hub.ROW_KEY, "label")
    if n == "half":
        n = rows.count() // 2
    return hub.first_n(rows, n).select("split", "source_file", "row_index", "label")


def load_samples(
    spark: SparkSession, root: str, repo_id: str | None = None, config_name: str | None = None, splits=None
) -> DataFrame:
    """All rows of one configuration with ``split_rank`` and the class names of its label column.

    The names are also attached to the ``label``/``genre`` column metadata,
    so they travel with the column into Parquet files written from it.
    """
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root, "label")
    samples, features = _hub(spark, root)
    rows = hub.with_split_rank(hub.select_config(samples, repo_id, config_name, splits))
    label_col = label_column_of(spark, root, repo_id, config_name)
    names = None
    if label_col is not None:
        names = hub.names_for(features, label_col)
        rows = rows.join(names, hub.CONFIG_KEY, "left").withColumnRenamed("_names", "label_names")
        found = (
            features.where(
                (F.col("repo_id") == repo_id) & (F.col("config_name") == config_name) & (F.col("feature") == label_col)
            )
            .select("names")
            .first()
        )
        if found is not None:
            rows = rows.withMetadata(label_col, {"names": list(found[0])})
    else:
        rows = rows.withColumn("label_names", F.lit(None).cast("array<string>"))
    return rows.select(
        "repo_id", "config_name", "split", "split_rank", "source_file", "row_index",
        "image", "label", "genre", "objects", "label_names",
    )


def exportable_config(spark: SparkSession, root: str, boxes: bool = False) -> tuple[str, str, str | None, bool]:
    """The configuration to export when none is named: ``(repo, config, label column, objects)``.

    Among configurations whose rows would all get safe, distinct file names,
    the one with the most kinds of names (class and box), then the most rows;
    with ``boxes``, one with box names comes first.
    """
    samples, features = _hub(spark, root)
    named = hub.assign_filenames(samples).withColumn("_fp", F.struct(*hub.ROW_KEY))
    per_name = named.groupBy(*hub.CONFIG_KEY, "image_filename").agg(F.count_distinct("_fp").alias("_variants"))
    bad = per_name.groupBy(*hub.CONFIG_KEY).agg(
        F.sum(((F.col("_variants") > 1) | hub.is_unsafe_name(F.col("image_filename"))).cast("int")).alias("_bad"),
        F.sum("_variants").alias("_rows"),
    )
    kinds = features.groupBy(*hub.CONFIG_KEY).agg(
        F.max(F.col("kind") == "class_label").alias("_lab"),
        F.max(F.col("feature") == hub.CATEGORY_FEATURE).alias("_obj"),
    )
    row = (
        bad.where(F.col("_bad") == 0)
        .join(kinds, hub.CONFIG_KEY, "left")
        .select(
            *hub.CONFIG_KEY,
            "_rows",
            F.coalesce(F.col("_lab"), F.lit(False)).alias("_lab"),
            F.coalesce(F.col("_obj"), F.lit(False)).alias("_obj"),
        )
        .orderBy(
            *([F.col("_obj").desc()] if boxes else []),
            (F.col("_lab").cast("int") + F.col("_obj").cast("int")).desc(),
            F.col("_rows").desc(),
            "repo_id",
            "config_name",
        )
        .first()
    )
    if row is None:
        raise ValueError("no hub configuration can be exported without name problems")
    label_col = label_column_of(spark, root, row["repo_id"], row["config_name"]) if row["_lab"] else None
    return row["repo_id"], row["config_name"], label_col, bool(row["_obj"])


def prepare_dataset(
    spark: SparkSession, root: str, repo_id: str | None = None, config_name: str | None = None,
    label_col: str | None = None, objects: bool | None = None, limit: int | None = None, on_error: str = "null",
    **names,
) -> DataFrame:
    """One configuration, ready to export; ``names`` are the ``class_names``, ``box_names`` and ``index_base`` to use."""
    samples, features = _hub(spark, root)
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root, "most")
        label_col = label_column_of(spark, root, repo_id, config_name)
        named = features.where((F.col("repo_id") == repo_id) & (F.col("config_name") == config_name))
        objects = not named.where(F.col("feature") == hub.CATEGORY_FEATURE).isEmpty()
    prepared = exp.prepare_dataset(
        samples, features, repo_id, config_name, label_col, bool(objects), limit, on_error, **names
    )
    return prepared.select(
        "split", "source_file", "row_index", "image_filename", "label", "label_name", "category_name", "jpeg"
    )


def normalize_images(spark: SparkSession, root: str, on_error: str = "null") -> DataFrame:
    samples, _ = _hub(spark, root)
    return exp.normalize_images(samples, on_error)


def image_annotations(
    spark: SparkSession, root: str, repo_id: str | None = None, config_name: str | None = None,
    label_col: str | None = None, limit: int | None = None, on_error: str = "null",
) -> DataFrame:
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root, "label")
        label_col = label_column_of(spark, root, repo_id, config_name)
    samples, features = _hub(spark, root)
    prepared = exp.prepare_dataset(samples, features, repo_id, config_name, label_col, False, limit, on_error, encode=False)
    return hub.image_annotations(prepared)


def object_annotations(
    spark: SparkSession, root: str, repo_id: str | None = None, config_name: str | None = None,
    limit: int | None = None, on_error: str = "null",
) -> DataFrame:
    if repo_id is None or config_name is None:
        repo_id, config_name = largest_config(spark, root, "objects")
    samples, features = _hub(spark, root)
    prepared = exp.prepare_dataset(samples, features, repo_id, config_name, None, True, limit, on_error, encode=False)
    return hub.object_annotations(prepared, on_error)


def export_bundle(
    spark: SparkSession, root: str, out_dir: str | None = None, shards: int = 2, repo_id: str | None = None,
    config_name: str | None = None, label_col: str | None = None, objects: bool = False,
    limit: int | None = None, on_error: str = "null", **names,
) -> DataFrame:
    """Write one configuration as a bundle; ``names`` as in :func:`prepare_dataset`."""
    if repo_id is None or config_name is None:
        repo_id, config_name, label_col, objects = exportable_config(spark, root)
    out_dir = out_dir or new_output_dir(spark, "bundle")
    samples, features = _hub(spark, root)
    prepared = exp.prepare_dataset(samples, features, repo_id, config_name, label_col, objects, limit, on_error, **names)
    return exp.export_bundle(prepared, out_dir, shards, label_col is not None, objects, on_error)


def export_many(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export every (repo, config, class column) with a class-label names list, one bundle each."""
    samples, features = _hub(spark, root)
    return req.export_many(samples, features, out_dir or new_output_dir(spark, "bundles"))


def export_by_request(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export every photo dataset that users asked for, each request into its own folder, and report the outcomes."""
    samples, requests = (spark.read.parquet(table_path(root, name)) for name in ("hub_photos", "export_requests"))
    report = req.export_requests(samples, requests, out_dir or new_output_dir(spark, "requested"))
    return report.drop("exported", "exported_labelled")


def validate_samples(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Problem rows of the hub samples; the flagged rows are written whole to a quarantine table."""
    from lumenset.functions.codec import decodes, register_codec

    register_codec(spark)
    samples, features = _hub(spark, root)
    flagged = hub.sample_problems(samples, features, decodes(F.col("image.bytes")))
    quarantine_dir = quarantine_dir or new_output_dir(spark, "sample-quarantine")
    back = pub.write_table(flagged, quarantine_dir)
    return back.select(*hub.ROW_KEY, "problem")


def convert_photos(spark: SparkSession, root: str) -> DataFrame:
    """Every photo of the hub photo datasets as RGB JPEG."""
    return photos.convert_photos(spark.read.parquet(table_path(root, "hub_photos")))


def hub_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Exported file names of every hub sample matched against the store's uploaded file names."""
    samples, _ = _hub(spark, root)
    exported = hub.assign_filenames(samples).select(*hub.CONFIG_KEY, "image_filename").distinct()
    return hub.reconcile_with_store(exported, read_table(spark, root, "store_images"))


def publish_dataset(
    spark: SparkSession, root: str, out_dir: str | None = None, dataset_id: str | None = None
) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    out_dir = out_dir or new_output_dir(spark, "publication")
    return pub.publish_dataset(enr.enrich_tables(_store(spark, root), d), out_dir)


def publish_all_datasets(
    spark: SparkSession, root: str, out_dir: str | None = None, dataset_ids: list[str] | None = None
) -> DataFrame:
    """Publish datasets, and the number of rows written for each beside them (``<out_dir>.row_counts``)."""
    out_dir = out_dir or new_output_dir(spark, "publications")
    rows, counts = pub.publish_all_datasets(_store(spark, root), out_dir, dataset_ids)
    pub.write_table(counts, f"{out_dir.rstrip('/')}.row_counts")
    return rows


def publish_clean_datasets(
    spark: SparkSession, root: str, out_dir: str | None = None, confidence: float = pub.FLAW_CONFIDENCE
) -> DataFrame:
    return pub.publish_clean_datasets(_store(spark, root), out_dir or new_output_dir(spark, "clean"), confidence)


def publish_as_hub_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = _store(spark, root)
    return pub.publish_as_hub_samples(t["store_images"], t["store_labels"], out_dir or new_output_dir(spark, "hub-samples"))


def store_label_history(spark: SparkSession, root: str) -> DataFrame:
    return review.store_label_history(read_table(spark, root, "store_labels"))


def duplicate_cluster_review(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return review.duplicate_cluster_review(t["store_images"], t["store_labels"], t["store_issues"], t["issue_types"])


def flagged_box_review(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return review.flagged_box_review(t["store_images"], t["store_labels"], t["store_issues"], t["issue_types"])


def overlapping_boxes(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    return review.overlapping_boxes(read_table(spark, root, "store_labels"), least)


def class_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return review.class_name_variants(read_table(spark, root, "store_labels"))


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each publication of every dataset changed, from the table of all publications."""
    return changes.publish_changes(spark.read.parquet(table_path(root, "publications")))


def snapshot_store_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return pub.snapshot_store_tables(spark, root, out_dir or new_output_dir(spark, "snapshot"))


def dedup_keep_one(
    spark: SparkSession, root: str, dataset_id: str | None = None, out_dir: str | None = None
) -> DataFrame:
    d = dataset_id or largest_dataset(spark, root)
    t = _store(spark, root)
    kept = dup.dedup_keep_one(t["store_images"], t["store_issues"], t["issue_types"], d)
    return pub.write_table(kept, out_dir or new_output_dir(spark, "kept-images"))


def validate_store_tables(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    t = _store(spark, root)
    problems = qa.store_problems(t["store_images"], t["store_labels"], t["store_issues"], t["issue_types"])
    back = pub.write_table(problems, quarantine_dir or new_output_dir(spark, "store-quarantine"))
    return qa.validate_store_tables(back)


def catalog_latest(spark: SparkSession, root: str, table: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Upsert the crawled records into the kept catalog table; a batch already merged changes nothing.

    ``batch_id`` names the crawl batch (default: a digest of its records, so a new crawl at the same path is merged).
    """
    table = table or new_output_dir(spark, "catalog")
    batch_id = batch_id or cat.crawl_digest(read_catalog(spark, root))
    props = versioned.read_properties(spark, table)
    merged_batches = list(props.get("batches", []))
    current_version = versioned.latest_version(spark, table)
    schema = cat.latest_records(read_catalog(spark, root)).schema
    if batch_id in merged_batches:
        return versioned.read_version(spark, table, schema)
    current = versioned.read_version(spark, table, schema)
    merged = cat.upsert_records(current, read_catalog(spark, root))
    next_version = 0 if current_version is None else current_version + 1
    versioned.write_version(merged, table, next_version, {"batches": merged_batches + [batch_id]})
    return versioned.read_version(spark, table, schema, next_version)


# -- streams ------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_issue_counts(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _stream_dirs(spark, "stream-issue-counts", out_dir, checkpoint)
    return stream.run_issue_counts(spark, root, out, ck).select("dataset_id", "issue_type", "day", "issues", "images")


def stream_upload_counts(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _stream_dirs(spark, "stream-upload-counts", out_dir, checkpoint)
    return stream.run_upload_counts(spark, root, out, ck).select("dataset_id", "day", "images", "with_uri")


def stream_catalog_latest(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None):
    out, ck = _stream_dirs(spark, "stream-catalog", table, checkpoint)
    return stream.run_catalog_latest(spark, root, out, ck)


def stream_quarantine_labels(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _stream_dirs(spark, "stream-labels", out_dir, checkpoint)
    return stream.run_quarantine_labels(spark, root, out, ck).select("id", "dataset_id", "image_id", "reason")


def stream_enrich(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _stream_dirs(spark, "stream-enrich", out_dir, checkpoint)
    return stream.run_enrich(spark, root, out, ck)
