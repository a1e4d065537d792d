"""Declared schemas of the input tables and of the published outputs.

Every reader in :mod:`lumenset.sources` reads with these schemas instead of
inferring them, so a column that goes missing or changes type fails loudly
instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- curation store -----------------------------------------------------------

STORE_IMAGES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("original_uri", T.StringType()),
        T.StructField("image_uri", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STORE_LABELS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category_display_name", T.StringType()),
        T.StructField("bounding_box", T.ArrayType(T.LongType())),
        T.StructField("source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STORE_ISSUES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("issue_subject_id", T.StringType()),
        T.StructField("cause", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ISSUE_TYPES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

# -- dataset hub --------------------------------------------------------------

IMAGE_CELL = T.StructType(
    [
        T.StructField("bytes", T.BinaryType()),
        T.StructField("path", T.StringType()),
    ]
)

OBJECTS = T.StructType(
    [
        T.StructField("id", T.ArrayType(T.LongType())),
        T.StructField("area", T.ArrayType(T.LongType())),
        T.StructField("bbox", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("category", T.ArrayType(T.LongType())),
    ]
)

HUB_SAMPLES = T.StructType(
    [
        T.StructField("repo_id", T.StringType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("image", IMAGE_CELL),
        T.StructField("label", T.LongType()),
        T.StructField("genre", T.LongType()),
        T.StructField("objects", OBJECTS),
    ]
)

HUB_FEATURES = T.StructType(
    [
        T.StructField("repo_id", T.StringType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
    ]
)

HUB_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("private", T.BooleanType()),
        T.StructField("gated", T.StringType()),
        T.StructField("disabled", T.BooleanType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("paperswithcode_id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TABLES = {
    "store_images": STORE_IMAGES,
    "store_labels": STORE_LABELS,
    "store_issues": STORE_ISSUES,
    "issue_types": ISSUE_TYPES,
    "hub_samples": HUB_SAMPLES,
    "hub_features": HUB_FEATURES,
    "hub_catalog": HUB_CATALOG,
}

STORE_TABLES = ("store_images", "store_labels", "store_issues", "issue_types")

# -- published enrichment -----------------------------------------------------

IMAGE_ISSUE = T.StructType(
    [
        T.StructField("confidence", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("duplicate_group_id", T.StringType()),
        T.StructField("issue_type", T.StringType()),
    ]
)

OBJECT_LABEL = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
        T.StructField("bbox_id", T.StringType()),
    ]
)

OBJECT_ISSUE = T.StructType(IMAGE_ISSUE.fields + [T.StructField("bbox_id", T.StringType())])

ENRICHED = T.StructType(
    [
        T.StructField("image_uri", T.StringType()),
        T.StructField("image_label", T.StringType()),
        T.StructField("image_issues", T.ArrayType(IMAGE_ISSUE)),
        T.StructField("object_labels", T.ArrayType(OBJECT_LABEL)),
        T.StructField("object_issues", T.ArrayType(OBJECT_ISSUE)),
    ]
)

ENRICHED_WITH_DATASET = T.StructType([T.StructField("dataset_id", T.StringType())] + ENRICHED.fields)

# -- exported bundle ----------------------------------------------------------

IMAGE_ANNOTATIONS = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

OBJECT_ANNOTATIONS = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("col_x", T.DoubleType()),
        T.StructField("row_y", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ]
)

CATALOG_LISTING = T.StructType(
    [f for f in HUB_CATALOG.fields if f.name not in ("tags", "description", "fetched_at")]
    + [T.StructField("tags", T.StringType())]
)
