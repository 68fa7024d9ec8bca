"""Where jobs keep their outputs and checkpoints.

Every job that writes (sinks, streaming checkpoints, staged outputs) writes under the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors, unlike a machine-local temp dir.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        cp = spark.sparkContext.getCheckpointDir()
        if cp:
            root = cp.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The standing output folder of ``job`` for one input folder: reruns on the same input write to the
    same place, different inputs never share one."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{tag}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (checked through Hadoop's API)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
