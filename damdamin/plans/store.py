"""Where jobs keep the tables and models they write.

Results that later sessions reuse (clean tables, training sets, model bundles,
predictions) lie in the warehouse folder (``spark.sql.warehouse.dir``), keyed by the
files they were made from.  Working files of one run lie in the checkpoint folder
(``spark.checkpoint.dir``).  On a cluster both are on a shared file system.  Only a
local session without a checkpoint folder gets a fresh private one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Part of every key; raise it when the rules that make stored results change.
STORE_VERSION = 1


def workspace(spark: SparkSession, *parts: str) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="damdamin-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = sc.getCheckpointDir()
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def checkpointed(df):
    """``df`` computed once and kept in the shared checkpoint folder."""
    workspace(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path that later sessions with the same warehouse folder find again."""
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "damdamin", *parts])


def all_completed(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """The folders in ``folder`` that hold ``marker``, which is written last; those of
    interrupted runs are passed over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(s.getPath().toString() for s in fs.listStatus(path)) if fs.exists(path) else []
    return [f for f in found if path_exists(spark, f"{f}/{marker}")]


def stored_once(spark: SparkSession, folder: str, marker: str, build) -> str:
    """The path of a completed result in ``folder``; ``build(path)`` makes it if there is none."""
    found = all_completed(spark, folder, marker)
    if found:
        return found[0]
    path = f"{folder}/{uuid.uuid4().hex}"
    build(path)
    return path


def path_key(tables_dir: str) -> str:
    """A short id of a tables folder, whatever it holds."""
    base = tables_dir.rstrip("/")
    return hashlib.sha1((base if "://" in base else os.path.abspath(base)).encode()).hexdigest()[:16]


def input_key(spark: SparkSession, tables_dir: str, names, *settings) -> str:
    """A short id for settings and the files of input tables (path, size and modification
    time), so that a stored result is reused only for the same inputs."""
    paths = [f"{tables_dir.rstrip('/')}/{n}.parquet" for n in sorted(names)]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                           .cast("decimal(38,0)"))).first())
    return hashlib.sha1(repr((STORE_VERSION, *files, settings)).encode()).hexdigest()[:16]
