"""Enrichment: images joined with their labels, boxes and quality issues as nested rows.

The plan is built so that each input is shuffled once. Labels and named
issues are projected to one tagged row shape, unioned, and grouped once by
``(dataset_id, image_id)``; that single aggregation builds all four per-image
lists (image labels, boxes, image issues, box issues) with map-side partial
aggregation. The grouped side is then left-joined to the images on the same
key, and the image-label list is exploded so that an image with k image
labels gives k rows (one row with a null label when it has none).

Lists are sorted ascending by their fields, nulls first; a list with no
elements is null. Publishing (:func:`fill_empty_lists`) turns null lists into
empty ones and casts to the fixed published schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset import schemas
from lumenset.operators.curation import (
    IMAGE,
    OBJECT,
    image_issue_struct,
    name_issue_types,
    object_issue_struct,
    object_label_struct,
)
from lumenset.operators.joins import in_dataset

_IMAGE_LABEL = "struct<image_label:string>"


def _nonempty(list_col: F.Column) -> F.Column:
    return F.when(F.size(list_col) > 0, list_col)


def list_elements(labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Labels and typed issues in one row shape: the key, and the element in the column of its list.

    The columns are ``il`` (image label), ``ol`` (box), ``ii`` (image issue) and ``oi`` (box issue);
    an image label is wrapped in a struct so that null names survive ``collect_list``.
    """
    none = {
        "il": F.lit(None).cast(_IMAGE_LABEL),
        "ol": F.lit(None).cast(schemas.OBJECT_LABEL.simpleString()),
        "ii": F.lit(None).cast(schemas.IMAGE_ISSUE.simpleString()),
        "oi": F.lit(None).cast(schemas.OBJECT_ISSUE.simpleString()),
    }
    label_rows = labels.where(F.col("type").isin(IMAGE, OBJECT)).select(
        "dataset_id",
        "image_id",
        F.when(F.col("type") == IMAGE, F.struct(F.col("category_display_name").alias("image_label"))).alias("il"),
        F.when(F.col("type") == OBJECT, object_label_struct()).alias("ol"),
        none["ii"].alias("ii"),
        none["oi"].alias("oi"),
    )
    issue_rows = name_issue_types(issues, issue_types).select(
        "dataset_id",
        "image_id",
        none["il"].alias("il"),
        none["ol"].alias("ol"),
        F.when(F.col("cause").isNull(), image_issue_struct()).alias("ii"),
        F.when(F.col("cause").isNotNull(), object_issue_struct()).alias("oi"),
    )
    return label_rows.unionByName(issue_rows)


def nest_elements(elements: DataFrame) -> DataFrame:
    """One row per (dataset_id, image_id) of :func:`list_elements`, with its four lists.

    All lists but ``image_label_list`` are sorted, and null when empty.
    """
    return (
        elements.groupBy("dataset_id", "image_id")
        .agg(
            F.collect_list("il").alias("image_label_list"),
            F.sort_array(F.collect_list("ol")).alias("object_labels"),
            F.sort_array(F.collect_list("ii")).alias("image_issues"),
            F.sort_array(F.collect_list("oi")).alias("object_issues"),
        )
        .select(
            "dataset_id",
            "image_id",
            "image_label_list",
            *[_nonempty(F.col(c)).alias(c) for c in ("object_labels", "image_issues", "object_issues")],
        )
    )


def attach_elements(images: DataFrame, elements: DataFrame, keep_image_id: bool = False) -> DataFrame:
    """The images with their nested elements, one row per image label (one in all if there is none)."""
    keyed = images.select("dataset_id", F.col("id").alias("image_id"), "image_uri")
    rows = keyed.join(nest_elements(elements), ["dataset_id", "image_id"], "left").select(
        "*", F.explode_outer("image_label_list").alias("il")
    )
    lists = ["image_issues", "object_labels", "object_issues"]
    return rows.select(
        "dataset_id", "image_uri", "il.image_label", *lists, *(["image_id"] if keep_image_id else [])
    )


def enrich(
    images: DataFrame,
    labels: DataFrame,
    issues: DataFrame,
    issue_types: DataFrame,
    dataset_id: str | None = None,
    keep_image_id: bool = False,
) -> DataFrame:
    """Nested enrichment of one dataset (``dataset_id``) or, with ``None``, of all datasets.

    Labels and issues attach to an image only when both dataset id and image
    id match. With ``dataset_id=None`` the output starts with a
    ``dataset_id`` column; ``keep_image_id`` adds the image id as the last
    column, for tables that are later updated per image.
    """
    elements = list_elements(in_dataset(labels, dataset_id), in_dataset(issues, dataset_id), issue_types)
    rows = attach_elements(in_dataset(images, dataset_id), elements, keep_image_id)
    return rows if dataset_id is None else rows.drop("dataset_id")


def enrich_tables(tables: dict[str, DataFrame], dataset_id: str | None = None) -> DataFrame:
    """:func:`enrich` over a dict of the four curation tables keyed by name."""
    return enrich(
        tables["store_images"], tables["store_labels"], tables["store_issues"], tables["issue_types"], dataset_id
    )


def fill_empty_lists(df: DataFrame) -> DataFrame:
    """Null list columns become empty lists; ``image_label`` stays null."""
    out = df
    for name in ("image_issues", "object_labels", "object_issues"):
        dtype = schemas.ENRICHED[name].dataType
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(dtype)))
    return out


def conform_schema(df: DataFrame, with_dataset: bool = False) -> DataFrame:
    """Cast to the published schema, matching struct fields by name."""
    target = schemas.ENRICHED_WITH_DATASET if with_dataset else schemas.ENRICHED
    return df.to(target)


# Reference SQL (DuckDB dialect) for the enrichment of every dataset, over
# views named like the tables. Lists are ordered with nulls first at every
# level, matching Spark's struct and array ordering; the bbox sort key wraps
# each element so that null elements sort before numbers.
ENRICH_ALL_DATASETS_SQL = """
WITH named AS (
  SELECT i.*, t.name AS issue_type
  FROM store_issues i JOIN issue_types t ON i.type_id = t.id
),
il AS (
  SELECT dataset_id, image_id, category_display_name AS image_label
  FROM store_labels WHERE type = 'IMAGE'
),
ol AS (
  SELECT dataset_id, image_id,
         list({'label': category_display_name,
               'bbox': CAST(bounding_box AS DOUBLE[]),
               'bbox_id': id}
              ORDER BY category_display_name NULLS FIRST,
                       list_transform(bounding_box, lambda x: {'n': x IS NOT NULL, 'v': x}) NULLS FIRST,
                       id NULLS FIRST) AS object_labels
  FROM store_labels WHERE type = 'OBJECT'
  GROUP BY dataset_id, image_id
),
ii AS (
  SELECT dataset_id, image_id,
         list({'confidence': confidence, 'description': description,
               'duplicate_group_id': issue_subject_id, 'issue_type': issue_type}
              ORDER BY confidence NULLS FIRST, description NULLS FIRST,
                       issue_subject_id NULLS FIRST, issue_type NULLS FIRST) AS image_issues
  FROM named WHERE cause IS NULL
  GROUP BY dataset_id, image_id
),
oi AS (
  SELECT dataset_id, image_id,
         list({'confidence': confidence, 'description': description,
               'duplicate_group_id': issue_subject_id, 'issue_type': issue_type,
               'bbox_id': cause}
              ORDER BY confidence NULLS FIRST, description NULLS FIRST,
                       issue_subject_id NULLS FIRST, issue_type NULLS FIRST,
                       cause NULLS FIRST) AS object_issues
  FROM named WHERE cause IS NOT NULL
  GROUP BY dataset_id, image_id
)
SELECT img.dataset_id, img.image_uri, il.image_label,
       ii.image_issues, ol.object_labels, oi.object_issues
FROM store_images img
LEFT JOIN il ON il.dataset_id = img.dataset_id AND il.image_id = img.id
LEFT JOIN ol ON ol.dataset_id = img.dataset_id AND ol.image_id = img.id
LEFT JOIN ii ON ii.dataset_id = img.dataset_id AND ii.image_id = img.id
LEFT JOIN oi ON oi.dataset_id = img.dataset_id AND oi.image_id = img.id
"""

# Reference SQL for one dataset; ``{dataset_id}`` is a SQL expression
# giving the dataset id.
ENRICH_DATASET_SQL = (
    "SELECT image_uri, image_label, image_issues, object_labels, object_issues FROM ("
    + ENRICH_ALL_DATASETS_SQL
    + ") WHERE dataset_id = {dataset_id}"
)

# Reference SQL for the published rows of every dataset: lists never null.
PUBLISHED_ALL_DATASETS_SQL = (
    "SELECT dataset_id, image_uri, image_label, coalesce(image_issues, []) AS image_issues, "
    "coalesce(object_labels, []) AS object_labels, coalesce(object_issues, []) AS object_issues FROM ("
    + ENRICH_ALL_DATASETS_SQL
    + ")"
)
