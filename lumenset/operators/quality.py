"""Summaries and integrity checks over the curation-store tables.

All of these are aggregations or anti/semi joins keyed on
``(dataset_id, image_id)`` or ``dataset_id``. Distinct counts are computed
after a pre-aggregation on the counted key, so repeated rows never travel
through the final shuffle more than once, and approximate variants use
HyperLogLog++ sketches and quantile summaries that merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.functions.boxes import corners, has_area, is_four_numbers
from lumenset.operators.curation import IMAGE, OBJECT, name_issue_types
from lumenset.operators.joins import in_dataset


def _image_keys(images: DataFrame) -> DataFrame:
    return images.select("dataset_id", F.col("id").alias("image_id"))


# -- labels -------------------------------------------------------------------


def label_class_counts(labels: DataFrame) -> DataFrame:
    """Labels and distinct labelled images per (dataset, label type, class name as stored)."""
    return labels.groupBy("dataset_id", "type", "category_display_name").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_distinct("image_id").alias("images"),
    )


def valid_boxes(labels: DataFrame) -> DataFrame:
    """Box labels with four numbers and positive width and height, as ``w``, ``h`` and ``area``."""
    box = F.col("bounding_box")
    return labels.where((F.col("type") == OBJECT) & has_area(box)).select(
        "dataset_id",
        "category_display_name",
        F.get(box, 2).alias("w"),
        F.get(box, 3).alias("h"),
        (F.get(box, 2) * F.get(box, 3)).alias("area"),
    )


def box_size_stats(labels: DataFrame) -> DataFrame:
    """Count, extremes and means of box sizes per (dataset, class)."""
    return valid_boxes(labels).groupBy("dataset_id", "category_display_name").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.min("w").alias("min_width"),
        F.max("w").alias("max_width"),
        F.min("h").alias("min_height"),
        F.max("h").alias("max_height"),
        F.avg("w").alias("mean_width"),
        F.avg("h").alias("mean_height"),
        F.avg("area").alias("mean_area"),
    )


# Relative error target of the quantile summaries: 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def box_area_quantiles(labels: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile box area per (dataset, class).

    Greenwald-Khanna summaries merge map-side; each result is an area that
    occurs in the group, within n / ``QUANTILE_ACCURACY`` ranks of the exact one.
    """
    q = F.percentile_approx(F.col("area").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        valid_boxes(labels)
        .groupBy("dataset_id", "category_display_name")
        .agg(F.count(F.lit(1)).alias("boxes"), q.alias("q"))
        .select(
            "dataset_id",
            "category_display_name",
            "boxes",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def box_corners(labels: DataFrame) -> DataFrame:
    """Corner coordinates of every box label; null corners for malformed boxes."""
    c = corners(F.col("bounding_box"))
    return labels.where(F.col("type") == OBJECT).select(
        "id", "image_id", *[c[k].alias(k) for k in ("x_min", "y_min", "x_max", "y_max")]
    )


def unlabeled_images(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Images with no label of any kind in their dataset."""
    labelled = labels.select("dataset_id", "image_id").distinct()
    return images.join(
        labelled,
        (images["dataset_id"] == labelled["dataset_id"]) & (images["id"] == labelled["image_id"]),
        "left_anti",
    ).select("dataset_id", "id", "image_uri", "created_at")


def orphan_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels whose image does not exist in their dataset."""
    keys = _image_keys(images)
    return labels.join(keys, ["dataset_id", "image_id"], "left_anti").select("id", "dataset_id", "image_id", "type")


def conflicting_image_labels(labels: DataFrame) -> DataFrame:
    """Images whose image-level labels carry two or more distinct class names (compared as stored)."""
    per_name = (
        labels.where((F.col("type") == IMAGE) & F.col("category_display_name").isNotNull())
        .groupBy("dataset_id", "image_id", "category_display_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_name.groupBy("dataset_id", "image_id")
        .agg(
            F.sort_array(F.collect_list("category_display_name")).alias("labels"),
            F.sum("n").alias("label_rows"),
        )
        .where(F.size("labels") >= 2)
    )


def sample_annotation_rows(labels: DataFrame, dataset_id: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, candidates)`` box labels of one dataset, the same for a given seed.

    Candidates are ranked by a seeded 64-bit hash of their unique label id,
    which does not depend on partitioning; the top ``n`` are kept.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    candidates = in_dataset(labels, dataset_id).where(F.col("type") == OBJECT)
    rank = F.xxhash64(F.lit(int(seed)), F.col("id"))
    return (
        candidates.select("id", "image_id", "category_display_name", "bounding_box", rank.alias("_rank"))
        .orderBy("_rank", "id")
        .limit(n)
        .drop("_rank")
    )


# -- issues -------------------------------------------------------------------


def _level() -> F.Column:
    return F.when(F.col("cause").isNull(), F.lit("image")).otherwise(F.lit("object"))


def issue_type_summary(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Issue count, distinct images and confidence per (dataset, issue type, level)."""
    return (
        name_issue_types(issues, issue_types)
        .withColumn("level", _level())
        .groupBy("dataset_id", "issue_type", "level")
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.count_distinct("image_id").alias("images"),
            F.avg("confidence").alias("mean_confidence"),
            F.max("confidence").alias("max_confidence"),
        )
    )


def approx_images_per_issue_type(issues: DataFrame, issue_types: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct images per (dataset, issue type), from mergeable HyperLogLog++ sketches."""
    return (
        name_issue_types(issues, issue_types)
        .groupBy("dataset_id", "issue_type")
        .agg(F.approx_count_distinct("image_id", rsd).alias("images_estimate"))
    )


def issue_free_images(
    images: DataFrame, issues: DataFrame, issue_types: DataFrame, dataset_id: str, threshold: float
) -> DataFrame:
    """Images of one dataset with no typed issue at or above ``threshold`` confidence."""
    blocking = (
        name_issue_types(in_dataset(issues, dataset_id), issue_types)
        .where(F.col("confidence") >= F.lit(float(threshold)))
        .select("dataset_id", "image_id")
        .distinct()
    )
    imgs = in_dataset(images, dataset_id)
    return imgs.join(
        blocking,
        (imgs["dataset_id"] == blocking["dataset_id"]) & (imgs["id"] == blocking["image_id"]),
        "left_anti",
    ).select("id", "image_uri")


def dangling_object_issues(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Object-level issues whose cause is not a box of the same image, with the reason.

    Label ids are unique, so the left join on ``cause = id`` matches at most
    one label per issue.
    """
    lab = labels.select(
        F.col("id").alias("_lid"),
        F.col("dataset_id").alias("_lds"),
        F.col("image_id").alias("_limg"),
        F.col("type").alias("_ltype"),
    )
    obj = issues.where(F.col("cause").isNotNull())
    joined = obj.join(lab, obj["cause"] == lab["_lid"], "left")
    same_image = (F.col("_lds") == F.col("dataset_id")) & (F.col("_limg") == F.col("image_id"))
    reason = (
        F.when(F.col("_lid").isNull(), F.lit("no_such_label"))
        .when(same_image & (F.col("_ltype") == OBJECT), F.lit(None))
        .when(same_image, F.lit("not_a_box"))
        .otherwise(F.lit("other_image"))
    )
    return (
        joined.select("dataset_id", "image_id", "type_id", "cause", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# -- per dataset --------------------------------------------------------------


def dataset_counts(images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Images, image labels, boxes and images with typed issues per dataset; absent counts are 0.

    The three tables are reduced to one row per dataset each, then unioned
    and summed, so only per-dataset partial rows are shuffled.
    """
    zero = F.lit(0).cast("bigint")
    img = images.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("images"))
    lab = labels.groupBy("dataset_id").agg(
        F.count(F.when(F.col("type") == IMAGE, 1)).alias("image_labels"),
        F.count(F.when(F.col("type") == OBJECT, 1)).alias("boxes"),
    )
    types = issue_types.select(F.col("id").cast("bigint").alias("_tid"))
    typed = issues.join(types, issues["type_id"] == types["_tid"], "left")
    known = F.col("_tid").isNotNull()
    iss = typed.groupBy("dataset_id").agg(
        F.count_distinct(F.when(known & F.col("cause").isNull(), F.col("image_id"))).alias("images_with_image_issues"),
        F.count_distinct(F.when(known & F.col("cause").isNotNull(), F.col("image_id"))).alias(
            "images_with_object_issues"
        ),
    )
    cols = ["images", "image_labels", "boxes", "images_with_image_issues", "images_with_object_issues"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select("dataset_id", *[(F.col(c) if c in df.columns else zero).alias(c) for c in cols])

    return (
        widen(img)
        .unionByName(widen(lab))
        .unionByName(widen(iss))
        .groupBy("dataset_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    )


def approx_dataset_counts(images: DataFrame, labels: DataFrame, issues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact images and estimated distinct labelled and issued images per dataset."""
    zero = F.lit(0).cast("bigint")
    img = images.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("images"), zero.alias("labelled_estimate"), zero.alias("issued_estimate")
    )
    lab = labels.groupBy("dataset_id").agg(
        zero.alias("images"), F.approx_count_distinct("image_id", rsd).alias("labelled_estimate"), zero.alias("issued_estimate")
    )
    iss = issues.groupBy("dataset_id").agg(
        zero.alias("images"), zero.alias("labelled_estimate"), F.approx_count_distinct("image_id", rsd).alias("issued_estimate")
    )
    cols = ["images", "labelled_estimate", "issued_estimate"]
    return img.unionByName(lab).unionByName(iss).groupBy("dataset_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


# -- integrity ----------------------------------------------------------------

PROBLEMS = (
    "label_without_image",
    "issue_without_image",
    "unknown_issue_type",
    "dangling_cause",
    "bad_box",
    "unknown_label_type",
    "repeated_issue",
)


def store_problems(images: DataFrame, labels: DataFrame, issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Every offending row of the store tables, whole, as ``(table_name, dataset_id, problem, row)``.

    ``row`` is the offending row as JSON, so rows of different tables share
    one quarantine table. A row appears once per problem it has.
    """
    keys = _image_keys(images)

    def tagged(df: DataFrame, table: str, problem: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col("dataset_id"),
            F.lit(problem).alias("problem"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        )

    lab_cols = labels.columns
    iss_cols = issues.columns
    label_without_image = labels.join(keys, ["dataset_id", "image_id"], "left_anti").select(*lab_cols)
    issue_without_image = issues.join(keys, ["dataset_id", "image_id"], "left_anti").select(*iss_cols)
    types = issue_types.select(F.col("id").cast("bigint").alias("_tid"))
    unknown_type = issues.join(types, issues["type_id"] == types["_tid"], "left_anti").select(*iss_cols)
    lab = labels.select(
        F.col("id").alias("_lid"), F.col("dataset_id").alias("_lds"), F.col("image_id").alias("_limg"), F.col("type").alias("_ltype")
    )
    obj = issues.where(F.col("cause").isNotNull())
    dangling = (
        obj.join(lab, obj["cause"] == lab["_lid"], "left")
        .where(
            F.col("_lid").isNull()
            | ~((F.col("_lds") == F.col("dataset_id")) & (F.col("_limg") == F.col("image_id")) & (F.col("_ltype") == OBJECT))
        )
        .select(*iss_cols)
    )
    bad_box = labels.where((F.col("type") == OBJECT) & ~has_area(F.col("bounding_box")))
    unknown_label_type = labels.where(~F.coalesce(F.col("type").isin(IMAGE, OBJECT), F.lit(False)))
    # Extra copies of identical rows: count copies per distinct row (with
    # map-side partial counts, so a heavily repeated row is never gathered),
    # then emit one row per copy beyond the first.
    repeated = (
        issues.groupBy(*iss_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*iss_cols, F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))).alias("_copy"))
        .select(*iss_cols)
    )
    parts = [
        tagged(label_without_image, "store_labels", "label_without_image"),
        tagged(issue_without_image, "store_issues", "issue_without_image"),
        tagged(unknown_type, "store_issues", "unknown_issue_type"),
        tagged(dangling, "store_issues", "dangling_cause"),
        tagged(bad_box, "store_labels", "bad_box"),
        tagged(unknown_label_type, "store_labels", "unknown_label_type"),
        tagged(repeated, "store_issues", "repeated_issue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_store_tables(problems: DataFrame) -> DataFrame:
    """Offending row counts per (dataset, problem) from :func:`store_problems`."""
    return problems.groupBy("dataset_id", "problem").agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "approx_dataset_counts",
    "approx_images_per_issue_type",
    "box_area_quantiles",
    "box_corners",
    "box_size_stats",
    "conflicting_image_labels",
    "dangling_object_issues",
    "dataset_counts",
    "is_four_numbers",
    "issue_free_images",
    "issue_type_summary",
    "label_class_counts",
    "orphan_labels",
    "sample_annotation_rows",
    "store_problems",
    "unlabeled_images",
    "validate_store_tables",
]


# Reference SQL (DuckDB dialect) over views named like the tables.
# Placeholders in braces stand for SQL expressions giving the parameter.

_FOUR_NUMBERS = "len(list_filter(bounding_box, lambda v: v IS NOT NULL)) = 4 AND len(bounding_box) = 4"

LABEL_CLASS_COUNTS_SQL = """
SELECT dataset_id, type, category_display_name, count(*) AS labels, count(DISTINCT image_id) AS images
FROM store_labels GROUP BY ALL
"""

BOX_SIZE_STATS_SQL = f"""
SELECT dataset_id, category_display_name, count(*) AS boxes,
       min(bounding_box[3]) AS min_width, max(bounding_box[3]) AS max_width,
       min(bounding_box[4]) AS min_height, max(bounding_box[4]) AS max_height,
       avg(bounding_box[3]) AS mean_width, avg(bounding_box[4]) AS mean_height,
       avg(bounding_box[3] * bounding_box[4]) AS mean_area
FROM store_labels
WHERE type = 'OBJECT' AND {_FOUR_NUMBERS} AND bounding_box[3] > 0 AND bounding_box[4] > 0
GROUP BY ALL
"""

BOX_CORNERS_SQL = f"""
SELECT id, image_id,
       CASE WHEN {_FOUR_NUMBERS} THEN bounding_box[1] END AS x_min,
       CASE WHEN {_FOUR_NUMBERS} THEN bounding_box[2] END AS y_min,
       CASE WHEN {_FOUR_NUMBERS} THEN bounding_box[1] + bounding_box[3] END AS x_max,
       CASE WHEN {_FOUR_NUMBERS} THEN bounding_box[2] + bounding_box[4] END AS y_max
FROM store_labels WHERE type = 'OBJECT'
"""

ISSUE_TYPE_SUMMARY_SQL = """
SELECT i.dataset_id, t.name AS issue_type,
       CASE WHEN i.cause IS NULL THEN 'image' ELSE 'object' END AS level,
       count(*) AS issues, count(DISTINCT i.image_id) AS images,
       avg(i.confidence) AS mean_confidence, max(i.confidence) AS max_confidence
FROM store_issues i JOIN issue_types t ON i.type_id = t.id
GROUP BY ALL
"""

UNLABELED_IMAGES_SQL = """
SELECT dataset_id, id, image_uri, created_at FROM store_images img
WHERE NOT EXISTS (SELECT 1 FROM store_labels l WHERE l.dataset_id = img.dataset_id AND l.image_id = img.id)
"""

ORPHAN_LABELS_SQL = """
SELECT id, dataset_id, image_id, type FROM store_labels l
WHERE NOT EXISTS (SELECT 1 FROM store_images img WHERE img.dataset_id = l.dataset_id AND img.id = l.image_id)
"""

CONFLICTING_IMAGE_LABELS_SQL = """
SELECT dataset_id, image_id, list_sort(list(DISTINCT category_display_name)) AS labels, count(*) AS label_rows
FROM store_labels WHERE type = 'IMAGE' AND category_display_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT category_display_name) >= 2
"""

DANGLING_OBJECT_ISSUES_SQL = """
SELECT i.dataset_id, i.image_id, i.type_id, i.cause,
       CASE WHEN l.id IS NULL THEN 'no_such_label'
            WHEN l.dataset_id = i.dataset_id AND l.image_id = i.image_id THEN 'not_a_box'
            ELSE 'other_image' END AS reason
FROM store_issues i LEFT JOIN store_labels l ON l.id = i.cause
WHERE i.cause IS NOT NULL
  AND NOT (l.id IS NOT NULL AND l.dataset_id = i.dataset_id AND l.image_id = i.image_id AND l.type = 'OBJECT')
"""

ISSUE_FREE_IMAGES_SQL = """
SELECT id, image_uri FROM store_images img
WHERE dataset_id = {dataset_id}
  AND NOT EXISTS (
    SELECT 1 FROM store_issues i JOIN issue_types t ON i.type_id = t.id
    WHERE i.dataset_id = img.dataset_id AND i.image_id = img.id AND i.confidence >= {threshold})
"""

DATASET_COUNTS_SQL = """
WITH ds AS (
  SELECT dataset_id FROM store_images UNION SELECT dataset_id FROM store_labels
  UNION SELECT dataset_id FROM store_issues
),
img AS (SELECT dataset_id, count(*) AS n FROM store_images GROUP BY 1),
lab AS (SELECT dataset_id, count(*) FILTER (WHERE type = 'IMAGE') AS il,
               count(*) FILTER (WHERE type = 'OBJECT') AS ob FROM store_labels GROUP BY 1),
iss AS (SELECT i.dataset_id,
               count(DISTINCT i.image_id) FILTER (WHERE i.cause IS NULL) AS ii,
               count(DISTINCT i.image_id) FILTER (WHERE i.cause IS NOT NULL) AS oi
        FROM store_issues i JOIN issue_types t ON i.type_id = t.id GROUP BY 1)
SELECT ds.dataset_id, coalesce(img.n, 0) AS images, coalesce(lab.il, 0) AS image_labels,
       coalesce(lab.ob, 0) AS boxes, coalesce(iss.ii, 0) AS images_with_image_issues,
       coalesce(iss.oi, 0) AS images_with_object_issues
FROM ds LEFT JOIN img USING (dataset_id) LEFT JOIN lab USING (dataset_id) LEFT JOIN iss USING (dataset_id)
"""

SAMPLE_CANDIDATES_SQL = """
SELECT id, image_id, category_display_name, bounding_box
FROM store_labels WHERE dataset_id = {dataset_id} AND type = 'OBJECT'
"""

VALIDATE_STORE_TABLES_SQL = f"""
WITH p AS (
  SELECT dataset_id, 'label_without_image' AS problem, 1 AS n FROM store_labels l
  WHERE NOT EXISTS (SELECT 1 FROM store_images i WHERE i.dataset_id = l.dataset_id AND i.id = l.image_id)
  UNION ALL
  SELECT dataset_id, 'issue_without_image', 1 FROM store_issues s
  WHERE NOT EXISTS (SELECT 1 FROM store_images i WHERE i.dataset_id = s.dataset_id AND i.id = s.image_id)
  UNION ALL
  SELECT dataset_id, 'unknown_issue_type', 1 FROM store_issues s
  WHERE s.type_id IS NULL OR s.type_id NOT IN (SELECT id FROM issue_types)
  UNION ALL
  SELECT s.dataset_id, 'dangling_cause', 1 FROM store_issues s
  WHERE s.cause IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM store_labels l WHERE l.id = s.cause AND l.dataset_id = s.dataset_id
      AND l.image_id = s.image_id AND l.type = 'OBJECT')
  UNION ALL
  SELECT dataset_id, 'bad_box', 1 FROM store_labels
  WHERE type = 'OBJECT'
    AND NOT coalesce({_FOUR_NUMBERS} AND bounding_box[3] > 0 AND bounding_box[4] > 0, false)
  UNION ALL
  SELECT dataset_id, 'unknown_label_type', 1 FROM store_labels
  WHERE type IS NULL OR type NOT IN ('IMAGE', 'OBJECT')
  UNION ALL
  SELECT dataset_id, 'repeated_issue', count(*) - 1 FROM store_issues
  GROUP BY dataset_id, image_id, type_id, confidence, description, issue_subject_id, cause, created_at
)
SELECT dataset_id, problem, sum(n) AS rows FROM p GROUP BY ALL HAVING sum(n) > 0
"""
