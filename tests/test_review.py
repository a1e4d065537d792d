"""Review lists and publications checked against plain Python over small stores made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from lumenset import runs, schemas
from lumenset.operators import review
from lumenset.plans import publish
from lumenset.sources.tables import read_store_tables


def _labels(spark, rows):
    """Labels from (id, image_id, type, name, box) rows of dataset d."""
    given = spark.createDataFrame(rows, "id string, image_id string, type string, category_display_name string, bounding_box array<bigint>")
    given = given.withColumn("dataset_id", F.lit("d"))
    missing = [f for f in schemas.STORE_LABELS.fields if f.name not in given.columns]
    return given.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)).select(*schemas.STORE_LABELS.fieldNames())


@pytest.mark.parametrize("least", [0.05, 0.3, 0.5, 1.0])
def test_overlaps_equal_all_pairs_compared(spark, least):
    pick = random.Random(5)
    boxes = {}
    for i in range(300):
        side = 2 ** pick.randint(0, 8)
        boxes[f"b{i:03d}"] = [pick.randint(-50, 300), pick.randint(-50, 300), pick.randint(1, side), pick.randint(1, side)]
    boxes["same"] = boxes["b000"]
    got = review.overlapping_boxes(_labels(spark, [(k, "i", "OBJECT", None, b) for k, b in boxes.items()]), least)
    want = set()
    for a, (ax, ay, aw, ah) in boxes.items():
        for b, (bx, by, bw, bh) in boxes.items():
            shared = max(0, min(ax + aw, bx + bw) - max(ax, bx)) * max(0, min(ay + ah, by + bh) - max(ay, by))
            if a < b and shared / (aw * ah + bw * bh - shared) >= least:
                want.add((a, b))
    pairs = [(r["first_id"], r["second_id"]) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want and want


def test_cluster_review_holds_every_member_once(spark, medium):
    t = read_store_tables(spark, medium)
    clusters = {}
    for r in runs.duplicate_clusters(spark, medium).collect():
        clusters.setdefault((r["dataset_id"], r["cluster_id"]), []).append(r["image_id"])
    uris = {(r["dataset_id"], r["id"]): r["image_uri"] for r in t["store_images"].collect()}
    names = {}
    for r in t["store_labels"].where("type = 'IMAGE'").collect():
        names.setdefault((r["dataset_id"], r["image_id"]), []).append(r["category_display_name"])
    got = runs.duplicate_cluster_review(spark, medium).collect()
    assert len(got) == len(clusters)
    for r in got:
        d, c = r["dataset_id"], r["cluster_id"]
        assert [m["image_id"] for m in r["members"]] == sorted(clusters[d, c])
        assert r["cluster_size"] == len(clusters[d, c])
        assert r["kept_image_id"] == (c if (d, c) in uris else None)
        for m in r["members"]:
            assert m["image_uri"] == uris.get((d, m["image_id"]))
            assert m["labels"] == sorted(names.get((d, m["image_id"]), []), key=lambda n: (n is not None, n or ""))


def test_clean_publication_keeps_one_flawless_image_per_cluster(spark, medium, tmp_path):
    t = read_store_tables(spark, medium)
    types = {r["id"]: r["name"] for r in t["issue_types"].collect()}
    flawed = {
        (r["dataset_id"], r["image_id"])
        for r in t["store_issues"].collect()
        if r["confidence"] is not None and r["confidence"] >= 0.8 and types.get(r["type_id"], "duplicates") != "duplicates"
    }
    images = {(r["dataset_id"], r["id"]) for r in t["store_images"].collect()}
    cluster = {(r["dataset_id"], r["image_id"]): r["cluster_id"] for r in runs.duplicate_clusters(spark, medium).collect()}
    kept, seen = set(), set()
    for key in sorted(images - flawed):
        group = (key[0], cluster.get(key))
        if group[1] is None or group not in seen:
            kept.add(key)
            seen.add(group)
    out = str(tmp_path / "clean")
    rows = runs.publish_clean_datasets(spark, medium, out)
    removed = {(r["dataset_id"], r["image_id"]): r["reason"] for r in spark.read.parquet(f"{out}/removed").collect()}
    assert set(removed) == images - kept
    assert {k for k, reason in removed.items() if reason == "flawed"} == images & flawed
    everything = runs.publish_all_datasets(spark, medium, str(tmp_path / "all"))
    assert 0 < rows.count() < everything.count()


def test_hub_samples_give_the_stored_names_back(spark, tmp_path):
    images = spark.createDataFrame([("d", "i1", "u1"), ("d", "i2", "u2")], "dataset_id string, id string, image_uri string")
    labels = _labels(spark, [
        ("l1", "i1", "IMAGE", "cat", None), ("l2", "i1", "IMAGE", "Cat", None), ("l3", "i1", "IMAGE", None, None),
        ("b2", "i1", "OBJECT", "tail", [1, 2, 3, 4]), ("b1", "i1", "OBJECT", None, [0, 0, 5, 5]),
        ("b3", "i1", "OBJECT", "short", [1, 2]), ("l4", "gone", "IMAGE", "Ape", None),
    ])
    rows = publish.publish_as_hub_samples(images, labels, str(tmp_path / "hub")).collect()
    assert sorted((r["image_uri"], r["label"] if r["label"] is not None else -1) for r in rows) == [("u1", -1), ("u1", 0), ("u1", 1), ("u2", -1)]
    for r in rows:
        boxes = r["objects"].asDict()
        if r["image_uri"] == "u2":
            assert boxes == {"id": [], "area": [], "bbox": [], "category": []}
        else:
            assert boxes == {"id": ["b1", "b2"], "area": [25, 12], "bbox": [[0, 0, 5, 5], [1, 2, 3, 4]], "category": [None, 0]}
    names = {(r["type"], r["position"]): r["name"] for r in spark.read.parquet(str(tmp_path / "hub/names")).collect()}
    assert names == {("IMAGE", 0): "Cat", ("IMAGE", 1): "cat", ("OBJECT", 0): "tail"}
