"""Edge cases on small hand-built rows, checked against brute-force Python.

All rows below are made up for the test.
"""

import struct
import zlib

import pytest
from pyspark.sql import functions as F

from lumenset import schemas
from lumenset.functions.headers import image_format, image_mode, image_size
from lumenset.operators import duplicates as D
from lumenset.operators import hub as H
from lumenset.operators import quality as Q


def _samples(spark, rows):
    """hub_samples rows from (repo, split, row_index, path, label, categories, bboxes)."""
    data = []
    for repo, split, idx, path, label, cats, boxes in rows:
        objects = None if cats is None else {"id": list(range(len(cats))), "area": [0] * len(cats), "bbox": boxes, "category": cats}
        data.append((repo, "default", split, f"default/{split}-0.parquet", idx, {"bytes": None, "path": path}, label, None, objects))
    return spark.createDataFrame(data, schemas.HUB_SAMPLES)


@pytest.mark.parametrize(
    "ids,verdict",
    [([0, 4], "zero"), ([0], "zero"), ([-1, 0, 1], "zero"), ([1], "one"), ([1, 2, 3], "one"), ([1, 3], "unclear"), ([2, 3], "unclear"), ([], "unclear")],
)
def test_index_base_verdicts(spark, ids, verdict):
    df = _samples(spark, [("r", "train", 0, "a.jpg", None, ids, [[0.0, 0.0, 1.0, 1.0]] * len(ids))])
    row = H.detect_index_base(df).collect()[0]
    assert row["verdict"] == verdict
    assert row["distinct_ids"] == len(set(ids))


def test_file_names_keep_or_generate(spark):
    paths = ["a.jpg", "B.PNG", "c.tiff", "d/e.gif", None, "", "a.tif", "a.webp", "noext"]
    df = _samples(spark, [("r", "train", i, p, None, None, None) for i, p in enumerate(paths)])
    rows = {r["row_index"]: r for r in H.assign_filenames(df).collect()}
    for i, p in enumerate(paths):
        if i < 4:
            assert rows[i]["kept"] and rows[i]["image_filename"] == p
        else:
            name = rows[i]["image_filename"]
            assert not rows[i]["kept"] and name.endswith(".jpg") and "/" not in name
    generated = [rows[i]["image_filename"] for i in range(4, len(paths))]
    assert len(set(generated)) == len(generated)
    again = {r["row_index"]: r["image_filename"] for r in H.assign_filenames(df.repartition(3)).collect()}
    assert all(again[i] == rows[i]["image_filename"] for i in rows)


def test_readme_boxes_decode_to_names(spark):
    names = ["coverall", "face_shield", "gloves", "goggles", "mask"]
    boxes = [[302.0, 109.0, 73.0, 52.0], [810.0, 100.0, 57.0, 28.0], [160.0, 31.0, 248.0, 616.0], [741.0, 68.0, 202.0, 401.0]]
    df = _samples(spark, [("r", "train", 0, "x.jpg", None, [4, 4, 0, 0], boxes)])
    features = spark.createDataFrame([("r", "default", "objects.category", "object_category", names)], schemas.HUB_FEATURES)
    decoded = H.decode_object_categories(df, features).withColumn("image_filename", F.lit("x.jpg"))
    got = [tuple(r) for r in H.object_annotations(decoded).collect()]
    assert got == [
        ("x.jpg", 302.0, 109.0, 73.0, 52.0, "mask"),
        ("x.jpg", 810.0, 100.0, 57.0, 28.0, "mask"),
        ("x.jpg", 160.0, 31.0, 248.0, 616.0, "coverall"),
        ("x.jpg", 741.0, 68.0, 202.0, 401.0, "coverall"),
    ]


def test_one_based_ids_shift_names_and_bad_ids_fail_or_null(spark):
    df = _samples(spark, [("r", "train", 0, "x.jpg", 7, [1, 2, 3], [[0.0, 0.0, 1.0, 1.0]] * 3)])
    features = spark.createDataFrame(
        [("r", "default", "objects.category", "object_category", ["a", "b", "c"]), ("r", "default", "label", "class_label", ["x", "y"])],
        schemas.HUB_FEATURES,
    )
    got = H.decode_object_categories(df, features).collect()[0]["category_name"]
    assert got == ["a", "b", "c"]
    with pytest.raises(Exception):
        H.decode_class_labels(df, features, "label", "fail").collect()
    assert H.decode_class_labels(df, features, "label", "null").collect()[0]["label_name"] is None


def test_duplicate_clusters_follow_chains(spark):
    # group g1 links i1-i2, g2 links i2-i3, g3 links i4-i5; i6 is alone in g4.
    rows = [("d", img, 0, 0.5, None, grp, None, None) for grp, img in
            [("g1", "i1"), ("g1", "i2"), ("g2", "i2"), ("g2", "i3"), ("g3", "i5"), ("g3", "i4"), ("g4", "i6")]]
    issues = spark.createDataFrame(rows, schemas.STORE_ISSUES)
    types = spark.createDataFrame([(0, "duplicates")], schemas.ISSUE_TYPES)
    got = {r["image_id"]: (r["cluster_id"], r["cluster_size"]) for r in D.duplicate_clusters(issues, types).collect()}
    assert got == {"i1": ("i1", 3), "i2": ("i1", 3), "i3": ("i1", 3), "i4": ("i4", 2), "i5": ("i4", 2), "i6": ("i6", 1)}


def test_box_corners_and_sizes(spark):
    rows = [
        ("l1", "d", "i", "OBJECT", "c", [1, 2, 3, 4], None, None),
        ("l2", "d", "i", "OBJECT", "c", [5, 5, -2, 3], None, None),
        ("l3", "d", "i", "OBJECT", "c", [1, 2, 3], None, None),
        ("l4", "d", "i", "OBJECT", "c", [1, None, 3, 4], None, None),
        ("l5", "d", "i", "OBJECT", "c", None, None, None),
        ("l6", "d", "i", "IMAGE", "c", [1, 2, 3, 4], None, None),
    ]
    labels = spark.createDataFrame(rows, schemas.STORE_LABELS)
    corners = {r["id"]: tuple(r)[2:] for r in Q.box_corners(labels).collect()}
    assert corners == {"l1": (1, 2, 4, 6), "l2": (5, 5, 3, 8), "l3": (None,) * 4, "l4": (None,) * 4, "l5": (None,) * 4}
    stats = Q.box_size_stats(labels).collect()
    assert [(r["boxes"], r["mean_area"]) for r in stats] == [(1, 12.0)]


def _png_header(w, h, color_type):
    ihdr = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + ihdr + struct.pack(">I", zlib.crc32(b"IHDR" + ihdr))


def _bmp_header(w, h, bits):
    return b"BM" + b"\x00" * 12 + struct.pack("<IiiHH", 40, w, h, 1, bits) + b"\x00" * 24


def test_header_facts_match_brute_force(spark):
    cases = [
        (_png_header(7, 3, 0), ("png", "L", 7, 3)),
        (_png_header(9, 4, 6), ("png", "RGBA", 9, 4)),
        (_png_header(2, 2, 3), ("png", "P", 2, 2)),
        (_bmp_header(5, -6, 24), ("bmp", "RGB", 5, 6)),
        (_bmp_header(5, 6, 8), ("bmp", None, 5, 6)),
        (_png_header(7, 3, 0)[:20], ("unknown", None, None, None)),
        (b"junk", ("unknown", None, None, None)),
        (None, ("missing", None, None, None)),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "i int, b binary")
    w, h = image_size(F.col("b"))
    got = {r["i"]: (r["f"], r["m"], r["w"], r["h"]) for r in df.select("i", image_format(F.col("b")).alias("f"), image_mode(F.col("b")).alias("m"), w.alias("w"), h.alias("h")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_sample_rows_are_reproducible_and_exact(spark, medium):
    from lumenset.sources.tables import read_table

    labels = read_table(spark, medium, "store_labels")
    d = labels.where(F.col("type") == "OBJECT").groupBy("dataset_id").count().orderBy(F.desc("count")).first()[0]
    a = sorted(r[0] for r in Q.sample_annotation_rows(labels, d, 15, 3).collect())
    b = sorted(r[0] for r in Q.sample_annotation_rows(labels.repartition(5), d, 15, 3).collect())
    assert a == b and len(a) == 15 and len(set(a)) == 15
    c = sorted(r[0] for r in Q.sample_annotation_rows(labels, d, 15, 4).collect())
    assert c != a
    with pytest.raises(ValueError):
        Q.sample_annotation_rows(labels, d, -1, 3)


def test_approximate_counts_within_five_percent(spark, medium):
    from lumenset.sources.tables import read_store_tables

    t = read_store_tables(spark, medium)
    approx = {(r[0], r[1]): r[2] for r in Q.approx_images_per_issue_type(t["store_issues"], t["issue_types"]).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in Q.issue_type_summary(t["store_issues"], t["issue_types"])
        .groupBy("dataset_id", "issue_type")
        .agg(F.sum("images"))
        .collect()
    }
    from lumenset.operators.curation import name_issue_types

    exact = {
        (r[0], r[1]): r[2]
        for r in name_issue_types(t["store_issues"], t["issue_types"]).groupBy("dataset_id", "issue_type").agg(F.count_distinct("image_id")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, -(-v * 5 // 100))


def _py_header(b):
    if b is None:
        return ("missing", None, None, None)
    if b[:8] == b"\x89PNG\r\n\x1a\n" and len(b) >= 29:
        w, h = struct.unpack(">II", b[16:24])
        mode = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}.get(b[25])
        return ("png", mode, w, h)
    if b[:2] == b"BM" and len(b) >= 30:
        w, h = struct.unpack("<ii", b[18:26])
        bits = struct.unpack("<H", b[28:30])[0]
        return ("bmp", "RGB" if bits == 24 else None, abs(w), abs(h))
    return ("unknown", None, None, None)


def test_image_format_stats_match_brute_force(spark, medium):
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(medium, "hub_samples.parquet"), columns=["repo_id", "image"]).to_pylist()
    want = {}
    for row in table:
        b = None if row["image"] is None else row["image"]["bytes"]
        fmt, mode, w, h = _py_header(b)
        key = (row["repo_id"], fmt, mode)
        n, ws, hs = want.get(key, (0, [], []))
        want[key] = (n + 1, ws + ([w] if w is not None else []), hs + ([h] if h is not None else []))
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in H.image_format_stats(spark.read.parquet(os.path.join(medium, "hub_samples.parquet"))).collect()}
    assert got.keys() == want.keys()
    for k, (n, ws, hs) in want.items():
        assert got[k] == (n, min(ws, default=None), max(ws, default=None), min(hs, default=None), max(hs, default=None))


def test_box_area_quantiles_ranks(spark, medium):
    from lumenset.sources.tables import read_table

    labels = read_table(spark, medium, "store_labels")
    areas = {}
    for r in Q.valid_boxes(labels).collect():
        areas.setdefault((r["dataset_id"], r["category_display_name"]), []).append(r["area"])
    for r in Q.box_area_quantiles(labels).collect():
        vals = sorted(areas[(r["dataset_id"], r["category_display_name"])])
        n = len(vals)
        assert r["boxes"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = -(-int(q * n * 1000) // 1000) if q * n != int(q * n) else int(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, got
            tol = max(1, 0.01 * n)
            assert min(abs(k - max(target, 1)) for k in ranks) <= tol


def test_boxes_out_of_bounds_match_brute_force(spark, medium):
    import os

    import pyarrow.parquet as pq

    path = os.path.join(medium, "hub_samples.parquet")
    want = []
    for row in pq.read_table(path).to_pylist():
        b = None if row["image"] is None else row["image"]["bytes"]
        fmt, _, w_img, h_img = _py_header(b)
        if w_img is None or row["objects"] is None or row["objects"]["bbox"] is None:
            continue
        for i, box in enumerate(row["objects"]["bbox"]):
            if box is None or len(box) != 4 or any(v is None for v in box):
                continue
            x, y, w, h = box
            if w <= 0 or h <= 0 or x < 0 or y < 0 or x + w > w_img or y + h > h_img:
                want.append((row["repo_id"], row["split"], row["source_file"], row["row_index"], i))
    got = [
        (r["repo_id"], r["split"], r["source_file"], r["row_index"], r["box_index"])
        for r in H.boxes_out_of_bounds(spark.read.parquet(path)).collect()
    ]
    assert sorted(got) == sorted(want)
