"""Work lists for the people who review a curation store: label histories, duplicates, boxes and class names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenset.functions.boxes import corners, has_area
from lumenset.operators.curation import IMAGE, OBJECT, name_issue_types
from lumenset.operators.duplicates import duplicate_clusters

KEY = ["dataset_id", "image_id"]


def store_label_history(labels: DataFrame) -> DataFrame:
    """Per image, every label it was given, of any type, in the order of time (ties by label id)."""
    changes = F.sort_array(
        F.collect_list(
            F.struct("created_at", F.col("id").alias("label_id"), "type", F.col("category_display_name").alias("label"), "source")
        )
    )
    fields = ("created_at", "type", "label", "label_id", "source")
    return labels.groupBy(*KEY).agg(F.transform(changes, lambda c: F.struct(*(c[f].alias(f) for f in fields))).alias("history"))


def duplicate_cluster_review(images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Per duplicate cluster, the image that removal of duplicates keeps and all members with their image labels.

    Members that the image table lacks have no URI, and are never kept.
    """
    names = F.sort_array(F.collect_list(F.struct(F.col("category_display_name").alias("name"))))
    named = labels.where(F.col("type") == IMAGE).groupBy(*KEY).agg(F.transform(names, lambda n: n["name"]).alias("labels"))
    present = images.select("dataset_id", F.col("id").alias("image_id"), "image_uri", F.lit(True).alias("present"))
    members = duplicate_clusters(issues, issue_types).join(present, KEY, "left").join(named, KEY, "left")
    member = F.struct("image_id", "image_uri", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))
    return members.groupBy("dataset_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.max(F.when(F.col("present") & (F.col("image_id") == F.col("cluster_id")), F.col("image_id"))).alias("kept_image_id"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )


def flagged_box_review(images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Every box that a typed issue names as its cause, with its image and all those issues."""
    flags = (
        name_issue_types(issues.where(F.col("cause").isNotNull()), issue_types)
        .groupBy(*KEY, F.col("cause").alias("bbox_id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("issue_type", "confidence", "description"))).alias("issues"),
            F.max("confidence").alias("max_confidence"),
        )
    )
    boxes = labels.where(F.col("type") == OBJECT).select(
        *KEY,
        F.col("id").alias("bbox_id"),
        F.col("category_display_name").alias("label"),
        F.col("bounding_box").cast("array<double>").alias("bbox"),
    )
    uris = images.select("dataset_id", F.col("id").alias("image_id"), "image_uri")
    return (
        boxes.join(flags, [*KEY, "bbox_id"])
        .join(uris, KEY, "left")
        .select(*KEY, "image_uri", "bbox_id", "label", "bbox", "issues", "max_confidence")
    )


def overlapping_boxes(labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Pairs of boxes on one image whose shared area is at least ``least`` of the area they cover together.

    Boxes meet in the cells of a grid, so an image with very many boxes is neither compared pair by pair
    nor left to one task. The grid of a box has cells of about four times its longer side. Sides of boxes
    that overlap enough differ by at most ``1 / least``, so each box also takes part in the next coarser
    grids up to that ratio. A pair counts in the one cell that holds the upper left corner of its overlap.
    """
    if not 0 < least <= 1:
        raise ValueError("the least overlap must be above 0 and at most 1")
    coarser = math.ceil(math.log2(1 / least)) + 1
    boxes = labels.where((F.col("type") == OBJECT) & has_area(F.col("bounding_box"))).select(
        *KEY, "id", F.col("category_display_name").alias("label"), F.col("bounding_box").cast("array<double>").alias("box")
    )
    width, height = F.get("box", F.lit(2)), F.get("box", F.lit(3))
    sized = boxes.select(
        *KEY,
        "id",
        "label",
        *(c.alias(n) for n, c in corners(F.col("box")).items()),
        (width * height).alias("area"),
        F.ceil(F.log2(F.greatest(width, height))).cast("int").alias("level"),
    )
    placed = sized.withColumn("grid", F.explode(F.sequence(F.col("level"), F.col("level") + coarser)))

    def cell(at: Column) -> Column:
        return F.floor(at / F.pow(F.lit(2.0), F.col("grid") + 2))

    placed = placed.withColumn("column", F.explode(F.sequence(cell(F.col("x_min")), cell(F.col("x_max")))))
    placed = placed.withColumn("row", F.explode(F.sequence(cell(F.col("y_min")), cell(F.col("y_max")))))
    own = ["id", "label", "x_min", "y_min", "x_max", "y_max", "area", "level"]
    where = [*KEY, "grid", "column", "row"]
    a = placed.where("grid = level").select(*where, F.struct(*own).alias("a"))
    b = placed.select(*where, F.struct(*own).alias("b"))
    left, top = F.greatest("a.x_min", "b.x_min"), F.greatest("a.y_min", "b.y_min")
    width, height = F.least("a.x_max", "b.x_max") - left, F.least("a.y_max", "b.y_max") - top
    shared = width * height
    overlap = shared / (F.col("a.area") + F.col("b.area") - shared)
    once = (F.col("b.level") < F.col("grid")) | (F.col("a.id") < F.col("b.id"))
    pairs = a.join(b, where).where(
        once & (width > 0) & (height > 0) & (cell(left) == F.col("column")) & (cell(top) == F.col("row")) & (overlap >= least)
    )
    in_order = F.col("a.id") < F.col("b.id")
    first, second = F.when(in_order, F.col("a")).otherwise(F.col("b")), F.when(in_order, F.col("b")).otherwise(F.col("a"))
    return pairs.select(
        *KEY,
        first["id"].alias("first_id"),
        second["id"].alias("second_id"),
        first["label"].alias("first_label"),
        second["label"].alias("second_label"),
        overlap.alias("overlap"),
    )


def class_name_variants(labels: DataFrame) -> DataFrame:
    """Class names that differ only in case or outer white space, each with its most used spelling."""
    spellings = (
        labels.where(F.col("category_display_name").isNotNull())
        .groupBy("dataset_id", "type", F.col("category_display_name").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("labels"))
    )
    name = F.lower(F.btrim("spelling", F.lit(" \t\r\n")))
    variants = Window.partitionBy("dataset_id", "type", "name")
    best = F.min(F.struct(-F.col("labels"), "spelling")).over(variants)["spelling"]
    return (
        spellings.withColumn("name", name)
        .select("*", best.alias("suggested"), F.count(F.lit(1)).over(variants).alias("n"))
        .where("n > 1")
        .select("dataset_id", "type", "spelling", "labels", "suggested")
    )


# Reference SQL (DuckDB dialect) over views named like the tables.

STORE_LABEL_HISTORY_SQL = """
SELECT dataset_id, image_id,
       list({'created_at': created_at, 'type': type, 'label': category_display_name, 'label_id': id, 'source': source}
            ORDER BY created_at, id) AS history
FROM store_labels GROUP BY dataset_id, image_id
"""

FLAGGED_BOX_REVIEW_SQL = """
SELECT l.dataset_id, l.image_id, any_value(m.image_uri) AS image_uri, l.id AS bbox_id,
       any_value(l.category_display_name) AS label, any_value(CAST(l.bounding_box AS DOUBLE[])) AS bbox,
       list({'issue_type': t.name, 'confidence': i.confidence, 'description': i.description}
            ORDER BY t.name, i.confidence NULLS FIRST, i.description NULLS FIRST) AS issues,
       max(i.confidence) AS max_confidence
FROM store_labels l
JOIN store_issues i ON i.dataset_id = l.dataset_id AND i.image_id = l.image_id AND i.cause = l.id
JOIN issue_types t ON i.type_id = t.id
LEFT JOIN store_images m ON m.dataset_id = l.dataset_id AND m.id = l.image_id
WHERE l.type = 'OBJECT'
GROUP BY l.dataset_id, l.image_id, l.id
"""

OVERLAPPING_BOXES_SQL = """
WITH boxes AS (
  SELECT dataset_id, image_id, id, category_display_name AS label, CAST(bounding_box AS DOUBLE[]) AS b
  FROM store_labels
  WHERE type = 'OBJECT' AND len(bounding_box) = 4 AND len(list_filter(bounding_box, lambda v: v IS NOT NULL)) = 4
    AND bounding_box[3] > 0 AND bounding_box[4] > 0
),
pairs AS (
  SELECT p.dataset_id, p.image_id, p.id AS first_id, q.id AS second_id, p.label AS first_label, q.label AS second_label,
         greatest(0, least(p.b[1] + p.b[3], q.b[1] + q.b[3]) - greatest(p.b[1], q.b[1]))
         * greatest(0, least(p.b[2] + p.b[4], q.b[2] + q.b[4]) - greatest(p.b[2], q.b[2])) AS shared,
         p.b[3] * p.b[4] + q.b[3] * q.b[4] AS areas
  FROM boxes p JOIN boxes q ON p.dataset_id = q.dataset_id AND p.image_id = q.image_id AND p.id < q.id
)
SELECT dataset_id, image_id, first_id, second_id, first_label, second_label, shared / (areas - shared) AS overlap
FROM pairs WHERE shared / (areas - shared) >= {least}
"""

CLASS_NAME_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT dataset_id, type, category_display_name AS spelling, count(*) AS labels,
         lower(trim(category_display_name, ' ' || chr(9) || chr(10) || chr(13))) AS name
  FROM store_labels WHERE category_display_name IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, type, spelling, labels,
       first(spelling) OVER (PARTITION BY dataset_id, type, name ORDER BY labels DESC, spelling) AS suggested
FROM spellings QUALIFY count(*) OVER (PARTITION BY dataset_id, type, name) > 1
"""
