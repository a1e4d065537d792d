"""Projections, lookups and per-image lists over the curation-store tables.

These are the building blocks of enrichment (:mod:`lumenset.plans.enrich`):
one dataset's images, its image-level and box labels, its issues split by
level, issue types attached by name, and the per-image sorted lists of boxes
and issues. Every function takes DataFrames and returns a DataFrame; a
``dataset_id`` argument selects one dataset with a column predicate (pushed to
the Parquet scan), and ``None`` keeps all datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenset.functions.paths import uri_stem
from lumenset.operators.joins import in_dataset

IMAGE = "IMAGE"
OBJECT = "OBJECT"


def select_images(images: DataFrame, dataset_id: str | None) -> DataFrame:
    """One dataset's images: id, the file stem of the original URI, and the served URI.

    The stem is descriptive only; joins always use ``id``.
    """
    return in_dataset(images, dataset_id).select(
        "id", uri_stem(F.col("original_uri")).alias("image_stem"), "image_uri"
    )


def image_labels(labels: DataFrame, dataset_id: str | None) -> DataFrame:
    """Image-level labels (``type`` exactly ``IMAGE``), one row per label, not grouped."""
    cols = [] if dataset_id is not None else ["dataset_id"]
    return (
        in_dataset(labels, dataset_id)
        .where(F.col("type") == IMAGE)
        .select(*cols, "image_id", F.col("category_display_name").alias("image_label"))
    )


def object_labels(labels: DataFrame, dataset_id: str | None) -> DataFrame:
    """Box labels (``type`` exactly ``OBJECT``), one row per box, boxes as stored."""
    cols = [] if dataset_id is not None else ["dataset_id"]
    return (
        in_dataset(labels, dataset_id)
        .where(F.col("type") == OBJECT)
        .select(
            *cols,
            "image_id",
            F.col("id").alias("bbox_id"),
            F.col("category_display_name").alias("object_label"),
            F.col("bounding_box").alias("bbox"),
        )
    )


def select_issues(issues: DataFrame, dataset_id: str | None, level: str) -> DataFrame:
    """One dataset's issues of one level: ``image`` (null cause) or ``object`` (any other cause)."""
    if level == "image":
        cond = F.col("cause").isNull()
    elif level == "object":
        cond = F.col("cause").isNotNull()
    else:
        raise ValueError(f"level must be 'image' or 'object', not {level!r}")
    return in_dataset(issues, dataset_id).where(cond)


def name_issue_types(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Issues with their type name as ``issue_type``; null or unknown types are dropped.

    An inner equi-join on the numeric type id. The type table is a bounded
    lookup and is broadcast after a size check.
    """
    types = (
        issue_types.select(F.col("id").cast("bigint").alias("_type_id"), F.col("name").alias("issue_type"))
    )
    return issues.join(types, issues["type_id"] == types["_type_id"], "inner").drop("_type_id")


def object_label_struct() -> Column:
    return F.struct(
        F.col("category_display_name").alias("label"),
        F.col("bounding_box").cast("array<double>").alias("bbox"),
        F.col("id").alias("bbox_id"),
    )


def image_issue_struct() -> Column:
    return F.struct(
        F.col("confidence"),
        F.col("description"),
        F.col("issue_subject_id").alias("duplicate_group_id"),
        F.col("issue_type"),
    )


def object_issue_struct() -> Column:
    return F.struct(
        F.col("confidence"),
        F.col("description"),
        F.col("issue_subject_id").alias("duplicate_group_id"),
        F.col("issue_type"),
        F.col("cause").alias("bbox_id"),
    )


def sorted_list(element: Column) -> Column:
    """All non-null ``element`` values of a group, sorted ascending by their fields, nulls first."""
    return F.sort_array(F.collect_list(element), asc=True)


def nest_object_labels(labels: DataFrame) -> DataFrame:
    """One sorted list of ``{label, bbox, bbox_id}`` per (dataset, image) with boxes; repeats kept."""
    return (
        labels.where(F.col("type") == OBJECT)
        .groupBy("dataset_id", "image_id")
        .agg(sorted_list(object_label_struct()).alias("object_labels"))
    )


def nest_image_issues(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """One sorted list of image-level issues of known type per (dataset, image)."""
    named = name_issue_types(issues.where(F.col("cause").isNull()), issue_types)
    return named.groupBy("dataset_id", "image_id").agg(sorted_list(image_issue_struct()).alias("image_issues"))


def nest_object_issues(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """One sorted list of object-level issues of known type per (dataset, image), each naming its box."""
    named = name_issue_types(issues.where(F.col("cause").isNotNull()), issue_types)
    return named.groupBy("dataset_id", "image_id").agg(sorted_list(object_issue_struct()).alias("object_issues"))


# Reference SQL (DuckDB dialect) over views named like the tables.
# ``{dataset_id}`` stands for a SQL expression giving the dataset id.

SELECT_IMAGES_SQL = r"""
SELECT id, regexp_replace(original_uri, '.+/([^/.]+)\..+$', '\1') AS image_stem, image_uri
FROM store_images WHERE dataset_id = {dataset_id}
"""

IMAGE_LABELS_SQL = """
SELECT image_id, category_display_name AS image_label
FROM store_labels WHERE dataset_id = {dataset_id} AND type = 'IMAGE'
"""

OBJECT_LABELS_SQL = """
SELECT image_id, id AS bbox_id, category_display_name AS object_label, bounding_box AS bbox
FROM store_labels WHERE dataset_id = {dataset_id} AND type = 'OBJECT'
"""

OBJECT_LEVEL_ISSUES_SQL = """
SELECT * FROM store_issues WHERE dataset_id = {dataset_id} AND cause IS NOT NULL
"""

NAME_ISSUE_TYPES_SQL = """
SELECT i.dataset_id, i.image_id, i.type_id, t.name AS issue_type, i.confidence,
       i.description, i.issue_subject_id, i.cause
FROM store_issues i JOIN issue_types t ON i.type_id = t.id
"""

NEST_OBJECT_LABELS_SQL = """
SELECT dataset_id, image_id,
       list({'label': category_display_name, 'bbox': CAST(bounding_box AS DOUBLE[]), 'bbox_id': id}
            ORDER BY category_display_name NULLS FIRST,
                     list_transform(bounding_box, lambda x: {'n': x IS NOT NULL, 'v': x}) NULLS FIRST,
                     id NULLS FIRST) AS object_labels
FROM store_labels WHERE type = 'OBJECT'
GROUP BY dataset_id, image_id
"""

NEST_IMAGE_ISSUES_SQL = """
SELECT i.dataset_id, i.image_id,
       list({'confidence': i.confidence, 'description': i.description,
             'duplicate_group_id': i.issue_subject_id, 'issue_type': t.name}
            ORDER BY i.confidence NULLS FIRST, i.description NULLS FIRST,
                     i.issue_subject_id NULLS FIRST, t.name NULLS FIRST) AS image_issues
FROM store_issues i JOIN issue_types t ON i.type_id = t.id
WHERE i.cause IS NULL
GROUP BY i.dataset_id, i.image_id
"""

NEST_OBJECT_ISSUES_SQL = """
SELECT i.dataset_id, i.image_id,
       list({'confidence': i.confidence, 'description': i.description,
             'duplicate_group_id': i.issue_subject_id, 'issue_type': t.name, 'bbox_id': i.cause}
            ORDER BY i.confidence NULLS FIRST, i.description NULLS FIRST,
                     i.issue_subject_id NULLS FIRST, t.name NULLS FIRST, i.cause NULLS FIRST) AS object_issues
FROM store_issues i JOIN issue_types t ON i.type_id = t.id
WHERE i.cause IS NOT NULL
GROUP BY i.dataset_id, i.image_id
"""
