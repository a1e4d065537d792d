"""Round trips and equivalences for the jobs that write, stream or re-encode."""

import io
import os
import struct
import tarfile
import zlib

import pytest
from pyspark.sql import functions as F

from lumenset import runs, schemas
from lumenset.plans import enrich as E
from lumenset.plans import publish, refresh
from lumenset.session import new_output_dir
from lumenset.sources import bundle
from lumenset.sources.tables import read_store_tables
from lumenset.streaming import jobs as stream
from oracle import canon, rows_of_spark, same


def _same_rows(a, b):
    ra, rb = rows_of_spark(a), rows_of_spark(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert same(x, y), f"{x}\n{y}"


def test_publish_round_trip_has_no_null_lists(spark, medium, tmp_path):
    out = str(tmp_path / "pub")
    back = runs.publish_dataset(spark, medium, out)
    assert back.schema == schemas.ENRICHED
    assert back.where(F.col("image_issues").isNull() | F.col("object_labels").isNull() | F.col("object_issues").isNull()).count() == 0
    d = runs.largest_dataset(spark, medium)
    enriched = E.fill_empty_lists(E.enrich_tables(read_store_tables(spark, medium), d))
    _same_rows(back, enriched)
    n = back.count()
    files = sorted(os.listdir(out))
    again = runs.publish_dataset(spark, medium, out)
    assert again.count() == n
    assert len(os.listdir(out)) == len(files)


def test_publish_all_replaces_only_published_datasets(spark, medium, tmp_path):
    out = str(tmp_path / "all")
    ids = [r[0] for r in read_store_tables(spark, medium)["store_images"].select("dataset_id").distinct().orderBy("dataset_id").collect()]
    first, second = ids[:2], ids[2:4]
    runs.publish_all_datasets(spark, medium, out, first)
    before = {p: sorted(os.listdir(os.path.join(out, p))) for p in os.listdir(out) if p.startswith("dataset_id=")}
    runs.publish_all_datasets(spark, medium, out, second)
    after = {p: sorted(os.listdir(os.path.join(out, p))) for p in os.listdir(out) if p.startswith("dataset_id=")}
    for p, files in before.items():
        assert after[p] == files
    assert len(after) == 4


def test_stream_enrich_equals_batch_enrichment(spark, medium):
    streamed = runs.stream_enrich(spark, medium)
    _same_rows(streamed, runs.enrich_all_datasets(spark, medium))


def _stored_files(table):
    return {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}


def test_incremental_enrich_writes_only_images_with_something_new(spark, medium, tmp_path):
    t = read_store_tables(spark, medium)
    names = ["store_images", "store_labels", "store_issues"]
    cutoff = t["store_labels"].select(F.percentile_approx(F.unix_micros("created_at"), 0.3)).collect()[0][0]
    table = str(tmp_path / "stored")
    refresh.incremental_enrich(spark, table, *(t[n].where(F.unix_micros("created_at") <= cutoff) for n in names), t["issue_types"])
    out = refresh.incremental_enrich(spark, table, *(t[n] for n in names), t["issue_types"])
    _same_rows(out, runs.enrich_all_datasets(spark, medium))
    files = _stored_files(table)
    again = refresh.incremental_enrich(spark, table, *(t[n] for n in names), t["issue_types"])
    _same_rows(again, out)
    assert _stored_files(table) == files
    # A label that comes last but was created before all others.
    first = t["store_labels"].where("type = 'IMAGE'").join(t["store_images"].select(F.col("id").alias("image_id")), "image_id", "left_semi").orderBy("id").limit(1)
    late = first.withColumn("id", F.lit("late")).withColumn("created_at", F.lit("2001-01-01").cast("timestamp")).select(*t["store_labels"].columns)
    labels = t["store_labels"].unionByName(late)
    after = refresh.incremental_enrich(spark, table, t["store_images"], labels, t["store_issues"], t["issue_types"])
    _same_rows(after, E.enrich(t["store_images"], labels, t["store_issues"], t["issue_types"]))
    assert files < _stored_files(table)
    last = refresh.read_stored(spark, table)
    assert last.where(F.col("version") == last.agg(F.max("version")).first()[0]).select("image_id").distinct().count() == 1


def test_stream_enrich_takes_late_images_and_resumes(spark, medium, tmp_path):
    t = read_store_tables(spark, medium)
    root = tmp_path / "store"
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    t["issue_types"].write.parquet(str(root / "issue_types.parquet"))
    t["store_issues"].repartition(3).write.parquet(str(root / "store_issues.parquet"))
    t["store_labels"].where(half).repartition(3).write.parquet(str(root / "store_labels.parquet"))
    t["store_images"].where(half).write.parquet(str(root / "store_images.parquet"))
    where = (str(root), str(tmp_path / "out"), str(tmp_path / "checkpoint"), 1)
    stream.run_enrich(spark, *where).count()
    t["store_images"].where(~half).write.mode("append").parquet(str(root / "store_images.parquet"))
    _same_rows(
        stream.run_enrich(spark, *where),
        E.enrich(t["store_images"], t["store_labels"].where(half), t["store_issues"], t["issue_types"]),
    )
    t["store_labels"].where(~half).write.mode("append").parquet(str(root / "store_labels.parquet"))
    _same_rows(stream.run_enrich(spark, *where), runs.enrich_all_datasets(spark, medium))


def test_snapshot_counts_rows_and_switches_as_a_whole(spark, medium, tmp_path):
    out = str(tmp_path / "snapshots")
    counts = runs.snapshot_store_tables(spark, medium, out)
    first = publish.snapshot_path(spark, out)
    for name, df in read_store_tables(spark, medium).items():
        back = spark.read.schema(df.schema).parquet(f"{first}/{name}")
        _same_rows(back.select(*df.columns), df)
        assert counts.where(F.col("table_name") == name).agg(F.sum("row_count")).first()[0] == df.count()
    # A snapshot without its row counts was stopped midway and doesn't count.
    os.makedirs(f"{out}/snapshot=9999999999999999999/store_images")
    assert publish.snapshot_path(spark, out) == first


def test_stream_counts_equal_batch_counts(spark, medium):
    from lumenset.operators.curation import name_issue_types

    t = read_store_tables(spark, medium)
    day = F.to_date(F.col("created_at"))
    batch = (
        name_issue_types(t["store_issues"], t["issue_types"])
        .groupBy("dataset_id", "issue_type", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("issues"), F.count_distinct("image_id").alias("images"))
    )
    _same_rows(runs.stream_issue_counts(spark, medium), batch)
    uploads = t["store_images"].groupBy("dataset_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("images"), F.count("image_uri").alias("with_uri")
    )
    _same_rows(runs.stream_upload_counts(spark, medium), uploads)


def test_catalog_upsert_is_idempotent_and_matches_stream(spark, medium):
    table = new_output_dir(spark, "test-catalog")
    first = runs.catalog_latest(spark, medium, table, "batch-1")
    again = runs.catalog_latest(spark, medium, table, "batch-1")
    _same_rows(first, again)
    _same_rows(runs.stream_catalog_latest(spark, medium), first)
    twice = runs.catalog_latest(spark, medium, table, "batch-2")
    assert twice.agg(F.sum("crawls")).collect()[0][0] == 2 * first.agg(F.sum("crawls")).collect()[0][0]


def test_quarantine_stream_matches_batch_screen(spark, medium):
    from lumenset.streaming.jobs import screen_labels

    t = read_store_tables(spark, medium)
    batch = screen_labels(t["store_labels"], t["store_images"]).where(F.col("reason").isNotNull())
    _same_rows(runs.stream_quarantine_labels(spark, medium), batch.select("id", "dataset_id", "image_id", "reason"))


# -- pictures -----------------------------------------------------------------


def _png(width, height, color_type, pixels: bytes, palette: bytes | None = None) -> bytes:
    """A PNG built by hand for the test (filter type 0 on every row)."""
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    raw = b"".join(b"\x00" + pixels[y * width * channels : (y + 1) * width * channels] for y in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    body = chunk(b"IHDR", ihdr)
    if palette:
        body += chunk(b"PLTE", palette)
    return b"\x89PNG\r\n\x1a\n" + body + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _expected_rgb(width, height, color_type, pixels, palette=None):
    out = bytearray()
    if color_type == 0:
        for v in pixels:
            out += bytes([v, v, v])
    elif color_type == 4:
        for i in range(0, len(pixels), 2):
            out += bytes([pixels[i]] * 3)
    elif color_type == 2:
        out += pixels
    elif color_type == 6:
        for i in range(0, len(pixels), 4):
            out += pixels[i : i + 3]
    elif color_type == 3:
        for v in pixels:
            out += palette[v * 3 : v * 3 + 3]
    return bytes(out)


def test_export_bundle_round_trip(spark, medium, tmp_path):
    repo, config, label_col, objects = runs.exportable_config(spark, medium)
    out = str(tmp_path / "bundle")
    manifest = runs.export_bundle(spark, medium, out, 3, repo, config, label_col, objects, None, "null")
    first_rows = sorted(canon(tuple(r)) for r in manifest.collect())
    names = sorted(r[0] for r in manifest.select("filename").collect())
    files = bundle.read_image_files(spark, out)
    assert sorted(r[0] for r in files.select("filename").collect()) == names
    assert files.where(F.col("width").isNull()).count() == 0
    members = bundle.read_tar_shards(spark, out).collect()
    assert len({m["shard"] for m in members}) == 3
    image_members = sorted(m["name"] for m in members if m["kind"] == "image")
    assert image_members == names
    by_shard = {}
    for m in members:
        by_shard.setdefault(m["shard"], []).append(m)
    for shard, ms in by_shard.items():
        kinds = [m["kind"] for m in ms if m["kind"] != "image"]
        assert len(kinds) == len(set(kinds))
        with tarfile.open(os.path.join(out, shard)) as tf:
            own = {m.name for m in tf.getmembers() if not m.name.endswith(".parquet")}
            for ann in ("image_annotations.parquet", "object_annotations.parquet"):
                if ann in tf.getnames():
                    import pyarrow.parquet as pq

                    table = pq.read_table(io.BytesIO(tf.extractfile(ann).read()))
                    assert set(table.column("filename").to_pylist()) <= own
    again = runs.export_bundle(spark, medium, out, 3, repo, config, label_col, objects, None, "null")
    assert sorted(canon(tuple(r)) for r in again.collect()) == first_rows


def test_export_many_reports_each_spec_and_reruns_cleanly(spark, medium, tmp_path):
    out = str(tmp_path / "many")
    first = {(r["repo_id"], r["label_column"]): tuple(r)[3:] for r in runs.export_many(spark, medium, out).collect()}
    assert {v[0] for v in first.values()} <= {"written", "rejected"}
    assert any(v[0] == "written" and v[1] > 0 for v in first.values())
    assert all(v[1] == 0 for v in first.values() if v[0] == "rejected")
    written = sorted(os.listdir(out))
    again = {(r["repo_id"], r["label_column"]): tuple(r)[3:] for r in runs.export_many(spark, medium, out).collect()}
    assert again == first
    assert sorted(os.listdir(out)) == written
