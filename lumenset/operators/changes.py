"""What changed between two publications of a curation dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PUBLISH_CHANGES_SQL = """
WITH times AS (
  SELECT dataset_id, published_at, lag(published_at) OVER (PARTITION BY dataset_id ORDER BY published_at) AS earlier
  FROM (SELECT DISTINCT dataset_id, published_at FROM publications)
),
sides AS (
  SELECT t.dataset_id, t.published_at, p.published_at = t.published_at AS newer, image_uri, image_label, object_labels
  FROM times t JOIN publications p ON p.dataset_id = t.dataset_id AND p.published_at IN (t.published_at, t.earlier)
  WHERE t.earlier IS NOT NULL AND image_uri IS NOT NULL
),
images AS (
  SELECT dataset_id, published_at, image_uri, bool_or(newer) AS in_newer, bool_or(NOT newer) AS in_older
  FROM sides GROUP BY ALL
),
labels AS (
  SELECT DISTINCT dataset_id, published_at, image_uri, newer, image_label AS label FROM sides WHERE image_label IS NOT NULL
),
boxes AS (SELECT DISTINCT dataset_id, published_at, image_uri, newer, unnest(object_labels) AS box FROM sides),
label_changes AS (
  SELECT dataset_id, published_at, image_uri,
    list(label ORDER BY label) FILTER (newer) AS added, list(label ORDER BY label) FILTER (NOT newer) AS removed
  FROM (SELECT dataset_id, published_at, image_uri, label, bool_or(newer) AS newer FROM labels GROUP BY ALL HAVING count(*) = 1)
  GROUP BY ALL
),
box_changes AS (
  SELECT dataset_id, published_at, image_uri,
    list(box ORDER BY box.label NULLS FIRST, box.bbox NULLS FIRST, box.bbox_id NULLS FIRST) FILTER (newer) AS added,
    list(box ORDER BY box.label NULLS FIRST, box.bbox NULLS FIRST, box.bbox_id NULLS FIRST) FILTER (NOT newer) AS removed
  FROM (SELECT dataset_id, published_at, image_uri, box, bool_or(newer) AS newer FROM boxes GROUP BY ALL HAVING count(*) = 1)
  GROUP BY ALL
)
SELECT dataset_id, published_at, image_uri,
  CASE WHEN NOT in_older THEN 'added' WHEN NOT in_newer THEN 'removed' ELSE 'relabelled' END AS change,
  coalesce(l.added, []) AS labels_added, coalesce(l.removed, []) AS labels_removed,
  coalesce(b.added, []) AS boxes_added, coalesce(b.removed, []) AS boxes_removed
FROM images
LEFT JOIN label_changes l USING (dataset_id, published_at, image_uri)
LEFT JOIN box_changes b USING (dataset_id, published_at, image_uri)
WHERE NOT in_older OR NOT in_newer OR l.dataset_id IS NOT NULL OR b.dataset_id IS NOT NULL
"""


def publish_changes(publications: DataFrame) -> DataFrame:
    """Images that each publication added, removed or relabelled, against the dataset's previous one.

    ``publications`` holds published rows with ``dataset_id`` and ``published_at``. Each row counts for its
    own publication and for the next one's past, so all comparisons take a single shuffle by image. Only
    labels and boxes are compared; quality issues and the order of rows and boxes don't matter.
    """
    by_time = Window.partitionBy("dataset_id").orderBy("published_at")
    times = publications.select("dataset_id", "published_at").distinct()
    times = times.select(
        "dataset_id",
        "published_at",
        F.lag("published_at").over(by_time).isNotNull().alias("has_past"),
        F.lead("published_at").over(by_time).alias("next_at"),
    )
    own = F.when(F.col("has_past"), F.struct(F.col("published_at").alias("at"), F.lit(True).alias("newer")))
    past = F.when(F.col("next_at").isNotNull(), F.struct(F.col("next_at").alias("at"), F.lit(False).alias("newer")))
    rows = publications.where("image_uri is not null").select("dataset_id", "published_at", "image_uri", "image_label", "object_labels")
    rows = rows.join(times, ["dataset_id", "published_at"]).withColumn("side", F.explode(F.array_compact(F.array(own, past))))

    newer = F.col("side.newer")

    def seen(value: str, side: Column) -> Column:
        return F.collect_set(F.when(side, F.col(value)))

    images = rows.groupBy("dataset_id", F.col("side.at").alias("published_at"), "image_uri").agg(
        F.bool_or(newer).alias("in_newer"),
        F.bool_or(~newer).alias("in_older"),
        seen("image_label", newer).alias("new_labels"),
        seen("image_label", ~newer).alias("old_labels"),
        F.flatten(seen("object_labels", newer)).alias("new_boxes"),
        F.flatten(seen("object_labels", ~newer)).alias("old_boxes"),
    )

    def only(these: str, those: str) -> Column:
        return F.sort_array(F.array_except(these, those))

    change = F.when(~F.col("in_older"), "added").when(~F.col("in_newer"), "removed").otherwise("relabelled")
    changes = images.select(
        "dataset_id",
        "published_at",
        "image_uri",
        change.alias("change"),
        only("new_labels", "old_labels").alias("labels_added"),
        only("old_labels", "new_labels").alias("labels_removed"),
        only("new_boxes", "old_boxes").alias("boxes_added"),
        only("old_boxes", "new_boxes").alias("boxes_removed"),
    )
    differs = F.size("labels_added") + F.size("labels_removed") + F.size("boxes_added") + F.size("boxes_removed") > 0
    return changes.where((F.col("change") != "relabelled") | differs)
