"""Session-level helpers: the shared folder for tables, models and checkpoints."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every table, model or checkpoint the library writes on its own goes below
    it, so that lost executors never take intermediate results with them.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no cluster: its own scratch folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def release_shuffles() -> None:
    """Have Spark delete the shuffle files of results that nothing refers to any
    more.  It does so when the driver collects its garbage, which a long job with little
    driver-side work may not cause for half an hour."""
    gc.collect()
    SparkSession.active()._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reaches."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing if there is no such folder."""
    if not path_exists(spark, path):
        return []
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [x.getPath().getName() for x in where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name in one step."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (source, target))
    if not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def build_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """``path``, holding what ``write(folder)`` makes.  A finished folder is used
    again.  A new one is made under a hidden name and renamed when complete, so
    a job that dies leaves nothing that looks finished."""
    if not path_exists(spark, path):
        parent, name = path.rsplit("/", 1)
        part = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
        write(part)
        move_folder(spark, part, path)
    return path


def new_folder(spark: SparkSession, path: str) -> str:
    """``path``, which must not exist yet; checked before any work is done."""
    if path_exists(spark, path):
        raise FileExistsError(f"the output folder exists already: {path}")
    return path


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared root; ``unique`` appends a fresh suffix."""
    tail = "/".join(p.strip("/") for p in parts)
    if unique:
        tail = f"{tail}-{uuid.uuid4().hex[:12]}"
    return f"{shared_root(spark)}/shelfcast/{tail}"


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path that later sessions find again.  Spark gives the checkpoints of
    every session a folder of their own below ``spark.checkpoint.dir``; this
    path starts at the configured folder itself."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    return "/".join([root.rstrip("/"), "shelfcast", *(p.strip("/") for p in parts)])
