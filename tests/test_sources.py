"""Hub folders and archives, written here file by file and read back."""

import io
import json
import tarfile

import pyarrow as pa
import pyarrow.parquet as pq
from oracle import sf_dir

from lumenset import runs
from lumenset.sources import bundle
from lumenset.sources.hub_folders import NAMES_KEY, read_hub_folders


def test_hub_folders_keep_positions_and_names(spark, tmp_path):
    image = [{"bytes": b"x", "path": None}, {"bytes": None, "path": "a b.png"}, None]
    files = {
        "ann/birds/default/train/default/train-0.parquet": ({"image": image, "label": [2, 2, None]}, {"label": ["wren", "tit "]}),
        "ann/birds/default/test/default/test 1+%.parquet": ({"image": image[:1], "label": [-1]}, {"label": ["wren", "tit "]}),
        "bob/art/full/train/x.parquet": ({"image": image[1:], "genre": [0, 1]}, None),
    }
    want = set()
    for name, (columns, names) in files.items():
        path = tmp_path / "hub" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        kinds = [("image", pa.struct([("bytes", pa.binary()), ("path", pa.string())])), *((c, pa.int64()) for c in columns if c != "image")]
        pq.write_table(pa.table(columns, schema=pa.schema(kinds)).replace_schema_metadata({NAMES_KEY: json.dumps(names)} if names else None), path, row_group_size=1)
        author, title, config, split, source = name.split("/", 4)
        for k, picture in enumerate(columns["image"]):
            own = [columns.get(c, [None] * 9)[k] for c in ("label", "genre")]
            want.add((f"{author}/{title}", config, split, source, k, (picture or {}).get("path"), *own, tuple(names["label"]) if names else None))
    got = read_hub_folders(spark, str(tmp_path / "hub")).collect()
    assert {(*tuple(r)[:5], r.image and r.image.path, r.label, r.genre, r.label_names and tuple(r.label_names)) for r in got} == want
    assert len(got) == len(want)
    assert all(r.objects is None and r.genre_names is None and r.box_names is None for r in got)


def test_archives_give_contents_by_ranges(spark, tmp_path):
    out = str(tmp_path / "bundle")
    runs.export_bundle(spark, sf_dir("0.01"), out, 2)
    want = set()
    for shard in ("shard-00000.tar", "shard-00001.tar"):
        with tarfile.open(f"{out}/{shard}") as tar:
            want |= {(shard, m.name, m.size, tar.extractfile(m).read()) for m in tar.getmembers()}
    members = bundle.read_archive(spark, out, task_bytes=10_000)
    assert members.rdd.getNumPartitions() > 2
    assert {(r.shard, r.name, r.size, bytes(r.content)) for r in members.collect()} == want
    tables = [r for r in members.collect() if r.kind == "image_annotations"]
    assert sum(pq.read_table(io.BytesIO(r.content)).num_rows for r in tables) == len(want) - len(tables)
