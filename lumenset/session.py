"""Session settings and the shared working folder.

Jobs that write (exports, publications, snapshots, streaming checkpoints)
put their output under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so files
written there survive the loss of any one machine. Only when nothing is
configured (a laptop or a unit test) is a private folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on. Timestamps are handled as instants and
# days are computed from epoch microseconds, so the session time zone does not
# change any result; UTC only makes printed values agree with the stored ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lumenset", **conf: str) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a private folder is made and registered in local mode,
    and a cluster is refused, as its machines would write to different places.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="lumenset-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/lumenset/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    The work is done once, survives the loss of executors, and Spark knows the size of the result
    when it plans the next join.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI or plain path, for Python-side file I/O."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per session).

    Jobs that run Python on executors (file writers, Python data sources)
    need the package there. When it is not installed on the cluster, a zip of
    it is added with ``addPyFile``, which Spark distributes to every executor.
    """
    key = id(spark.sparkContext)
    if key in _shipped:
        return
    import hashlib
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = []
    for dirpath, dirnames, filenames in os.walk(pkg_dir):
        dirnames[:] = sorted(d for d in dirnames if d != "__pycache__")
        for name in sorted(filenames):
            if name.endswith(".py"):
                files.append(os.path.join(dirpath, name))
    digest = hashlib.sha256()
    for path in files:
        with open(path, "rb") as fh:
            digest.update(path.encode() + fh.read())
    root = shared_dir(spark)
    base = local_path(root) if is_local_path(root) else tempfile.mkdtemp(prefix="lumenset-pkg-")
    out_dir = os.path.join(base, "lumenset", "package")
    os.makedirs(out_dir, exist_ok=True)
    target = os.path.join(out_dir, f"lumenset-{digest.hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        staged = f"{target}.{uuid.uuid4().hex}.partial"
        with zipfile.ZipFile(staged, "w") as zf:
            for path in files:
                zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
        os.replace(staged, target)
    spark.sparkContext.addPyFile(target)
    _shipped.add(key)
