"""Duplicate groups and clusters named by the curation store's issues.

An issue with an ``issue_subject_id`` says that its image belongs to that
duplicate group. Groups can share images, so images linked through any chain
of shared groups form one cluster: the connected components of the bipartite
image-group graph, per dataset.

Every image is linked to the least image of each of its groups, and
:func:`lumenset.operators.components.connected_components` follows the links, however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.operators.components import connected_components
from lumenset.operators.curation import name_issue_types
from lumenset.operators.joins import in_dataset


def duplicate_links(issues: DataFrame, issue_types: DataFrame, image_level_only: bool = False) -> DataFrame:
    """Distinct ``(dataset_id, group_id, image_id)`` links from typed issues with a duplicate group."""
    rows = issues.where(F.col("issue_subject_id").isNotNull())
    if image_level_only:
        rows = rows.where(F.col("cause").isNull())
    return (
        name_issue_types(rows, issue_types)
        .select("dataset_id", F.col("issue_subject_id").alias("group_id"), "image_id")
        .distinct()
    )


def duplicate_group_members(issues: DataFrame, issue_types: DataFrame) -> DataFrame:
    """The distinct images of each image-level duplicate group, ascending, with their number."""
    links = duplicate_links(issues, issue_types, image_level_only=True)
    return (
        links.groupBy("dataset_id", F.col("group_id").alias("duplicate_group_id"))
        .agg(F.sort_array(F.collect_list("image_id")).alias("images"))
        .select("dataset_id", "duplicate_group_id", "images", F.size("images").cast("bigint").alias("image_count"))
    )


def connected_images(links: DataFrame) -> DataFrame:
    """``(dataset_id, image_id, cluster_id)``: cluster_id is the least image id of the image's component."""
    group = ["dataset_id", "group_id"]
    first = links.groupBy(*group).agg(F.min("image_id").alias("first_id"))
    ends = [F.struct("dataset_id", F.col(c).alias("image_id")).alias(c) for c in ("image_id", "first_id")]
    found = connected_components(links.join(first, group).select(*ends))
    return found.select("node.dataset_id", "node.image_id", F.col("component.image_id").alias("cluster_id"))


def duplicate_clusters(issues: DataFrame, issue_types: DataFrame, dataset_id: str | None = None) -> DataFrame:
    """Every image in a duplicate group with its cluster id (least image id) and cluster size."""
    links = duplicate_links(in_dataset(issues, dataset_id), issue_types)
    clusters = connected_images(links)
    sizes = clusters.groupBy("dataset_id", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, ["dataset_id", "cluster_id"]).select("dataset_id", "image_id", "cluster_id", "cluster_size")


def dedup_keep_one(
    images: DataFrame, issues: DataFrame, issue_types: DataFrame, dataset_id: str
) -> DataFrame:
    """Images of one dataset kept after removing duplicates: each cluster's least image, and all others."""
    clusters = duplicate_clusters(issues, issue_types, dataset_id)
    imgs = in_dataset(images, dataset_id).select("dataset_id", F.col("id").alias("image_id"), "image_uri")
    joined = imgs.join(clusters, ["dataset_id", "image_id"], "left")
    return joined.where(F.col("cluster_id").isNull() | (F.col("cluster_id") == F.col("image_id"))).select(
        "image_id", "image_uri", F.coalesce(F.col("cluster_size"), F.lit(1)).cast("bigint").alias("cluster_size")
    )


# Reference SQL (DuckDB dialect) over views named like the tables. The
# cluster query follows links to a fixed point with a recursive union; it is
# quadratic per cluster and meant for checking small tables only.

DUPLICATE_GROUP_MEMBERS_SQL = """
SELECT i.dataset_id, i.issue_subject_id AS duplicate_group_id,
       list_sort(list(DISTINCT i.image_id)) AS images, count(DISTINCT i.image_id) AS image_count
FROM store_issues i JOIN issue_types t ON i.type_id = t.id
WHERE i.issue_subject_id IS NOT NULL AND i.cause IS NULL
GROUP BY ALL
"""

DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT i.dataset_id, i.issue_subject_id AS g, i.image_id AS img
  FROM store_issues i JOIN issue_types t ON i.type_id = t.id
  WHERE i.issue_subject_id IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.dataset_id, a.img AS x, b.img AS y
  FROM links a JOIN links b ON a.dataset_id = b.dataset_id AND a.g = b.g
),
reach(dataset_id, x, y) AS (
  SELECT dataset_id, x, y FROM pairs
  UNION
  SELECT r.dataset_id, r.x, p.y FROM reach r JOIN pairs p ON r.dataset_id = p.dataset_id AND r.y = p.x
)
SELECT dataset_id, x AS image_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size
FROM reach GROUP BY dataset_id, x
"""
