"""Reading exported bundles back: picture files, annotation tables and tar shards.

Spark's file sources skip names starting with ``_`` or ``.``, but such names
are legal picture names in a bundle. Picture files and tar shards are
therefore read through small Python data sources: the driver lists the top of
the folder only; executors list what is in its folders and read the files. Sizes and pixel
dimensions are then computed with the JVM-side codec functions.
"""

from __future__ import annotations

import posixpath
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lumenset import schemas
from lumenset.functions.codec import picture_size, register_codec
from lumenset.operators.positions import global_offsets
from lumenset.session import ship_package, stored
from lumenset.sinks.bundle import IMAGE_ANNOTATIONS, OBJECT_ANNOTATIONS, TEMP_SUFFIX, filesystem_of
from lumenset.sinks.folders import MANIFEST

FILES_PER_PARTITION = 256
#: Bytes of an archive that one task reads.
TASK_BYTES = 128 << 20
_NOT_PICTURES = (IMAGE_ANNOTATIONS, OBJECT_ANNOTATIONS, MANIFEST)


def _is_picture(rel: str) -> bool:
    top = rel.split("/", 1)[0]
    return not (top in _NOT_PICTURES or (rel.endswith(".tar") and "/" not in rel) or rel.endswith(TEMP_SUFFIX))


class _Chunk(InputPartition):
    def __init__(self, root: str, names: list[str], folder: str = ""):
        super().__init__(folder or names)
        self.root, self.names, self.folder = root, names, folder


class PictureFilesReader(DataSourceReader):
    def __init__(self, options):
        self.root = options["path"]

    def partitions(self):
        """One part for each folder at the top, listed by the task that reads it, and parts of the files beside them."""
        from pyarrow import fs as pafs

        filesystem, base = filesystem_of(self.root)
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
        folders = sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory and _is_picture(i.base_name))
        names = sorted(i.base_name for i in infos if i.type == pafs.FileType.File and _is_picture(i.base_name))
        parts = [_Chunk(self.root, names[i : i + FILES_PER_PARTITION]) for i in range(0, len(names), FILES_PER_PARTITION)]
        return [*parts, *(_Chunk(self.root, [], folder) for folder in folders)]

    def read(self, partition):
        from pyarrow import fs as pafs

        filesystem, base = filesystem_of(partition.root)
        names = partition.names
        if partition.folder:
            infos = filesystem.get_file_info(pafs.FileSelector(posixpath.join(base, partition.folder), recursive=True))
            names = sorted(posixpath.relpath(i.path, base) for i in infos if i.type == pafs.FileType.File)
        for rel in filter(_is_picture, names):
            with filesystem.open_input_stream(posixpath.join(base, rel)) as fh:
                content = fh.read()
            yield rel, len(content), content


class PictureFiles(DataSource):
    """Every file below a bundle folder except annotation tables and tar shards."""

    @classmethod
    def name(cls):
        return "lumenset_picture_files"

    def schema(self):
        return "filename string, length bigint, content binary"

    def reader(self, schema):
        return PictureFilesReader(self.options)


class TarMembersReader(DataSourceReader):
    def __init__(self, options):
        self.root = options["path"]

    def partitions(self):
        from pyarrow import fs as pafs

        filesystem, base = filesystem_of(self.root)
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
        tars = sorted(posixpath.basename(i.path) for i in infos if i.type == pafs.FileType.File and i.path.endswith(".tar"))
        return [_Chunk(self.root, [t]) for t in tars]

    def read(self, partition):
        filesystem, base = filesystem_of(partition.root)
        for shard in partition.names:
            with filesystem.open_input_file(posixpath.join(base, shard)) as fh:
                with tarfile.open(fileobj=fh, mode="r:") as tar:
                    for member in tar:
                        if not member.isfile():
                            continue
                        if member.name == IMAGE_ANNOTATIONS:
                            kind = "image_annotations"
                        elif member.name == OBJECT_ANNOTATIONS:
                            kind = "object_annotations"
                        else:
                            kind = "image"
                        yield shard, member.name, kind, member.size, member.offset_data


class TarMembers(DataSource):
    """One row per member of every tar shard at the top of a bundle folder."""

    @classmethod
    def name(cls):
        return "lumenset_tar_members"

    def schema(self):
        return "shard string, name string, kind string, size bigint, start bigint"

    def reader(self, schema):
        return TarMembersReader(self.options)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(PictureFiles)
    spark.dataSource.register(TarMembers)


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per picture file below ``folder``: relative name, size in bytes, width, height, channels."""
    _register(spark)
    register_codec(spark)
    files = spark.read.format(PictureFiles.name()).option("path", folder).load()
    w, h = picture_size(F.col("content"))
    return files.select(
        "filename", "length", w.alias("width"), h.alias("height"), F.lit(3).cast("int").alias("channels")
    )


def read_tar_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tar member: shard file name, member name, kind and size."""
    _register(spark)
    return spark.read.format(TarMembers.name()).option("path", folder).load().drop("start")


def read_archive(spark: SparkSession, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row per tar member with its ``content``; ``shard``, ``name``, ``kind`` and ``size`` as in `read_tar_shards`.

    The headers are read first, skipping the contents, and give the place of each member. Members are
    then dealt out by their bytes and read from these places, so a single large tar keeps many tasks busy.
    """
    _register(spark)
    index = stored(spark.read.format(TarMembers.name()).option("path", folder).load(), "tar-index")
    placed = global_offsets(index, ["shard", "start"], "size").withColumn("task", F.floor(F.col("_start") / task_bytes).cast("int"))
    tasks = (placed.agg(F.max("task")).first()[0] or 0) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with filesystem.open_input_file(posixpath.join(base, row["shard"])) as fh:
                    content = fh.read_at(row["size"], row["start"])
                values = [row["shard"], row["name"], row["kind"], row["size"], content]
                types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=["shard", "name", "kind", "size", "content"])

    ordered = placed.repartitionById(tasks, "task").sortWithinPartitions("shard", "start").select(*index.columns)
    return ordered.mapInArrow(read, "shard string, name string, kind string, size long, content binary")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Image and object annotation rows of a bundle as one table; a missing table gives no rows."""
    parts = []
    image_path = posixpath.join(folder, IMAGE_ANNOTATIONS)
    object_path = posixpath.join(folder, OBJECT_ANNOTATIONS)
    if _exists(spark, image_path):
        img = spark.read.schema(schemas.IMAGE_ANNOTATIONS).parquet(image_path)
        parts.append(
            img.select(
                F.lit("image").alias("kind"),
                "filename",
                "label",
                *[F.lit(None).cast("double").alias(c) for c in ("col_x", "row_y", "width", "height")],
            )
        )
    if _exists(spark, object_path):
        obj = spark.read.schema(schemas.OBJECT_ANNOTATIONS).parquet(object_path)
        parts.append(obj.select(F.lit("object").alias("kind"), "filename", "label", "col_x", "row_y", "width", "height"))
    if not parts:
        return spark.createDataFrame(
            [], "kind string, filename string, label string, col_x double, row_y double, width double, height double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "filename", "label", "col_x", "row_y", "width", "height")


def boxes_with_images(files: DataFrame, annotations: DataFrame) -> DataFrame:
    """Each picture file with its object annotation rows, sorted; files without boxes are left out."""
    boxes = (
        annotations.where(F.col("kind") == "object")
        .groupBy("filename")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("col_x", "row_y", "width", "height", "label"))
            ).alias("boxes")
        )
    )
    return files.select("filename", "width", "height").join(boxes, "filename", "inner")
