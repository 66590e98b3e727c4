"""Where jobs keep models, checkpoints and written tables.

The location is the shared folder named by ``spark.checkpoint.dir`` (or the
SparkContext's checkpoint directory). A local session without one gets a
private folder for its lifetime; a cluster session without one is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="riskloom-")
        root = _LOCAL_ROOTS[app]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of each input's path, total bytes, file count and modification time.

    Fitted artefacts are stored under it, so a job reuses a model fitted on the
    same inputs and refits when they change. The figures come from Hadoop's
    FileSystem in a few calls per input, so the digest costs the same on local
    disk, HDFS or object stores however many files a table has.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for p in sorted(paths):
        h.update(p.encode())
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        summary = fs.getContentSummary(path)
        mtime = fs.getFileStatus(path).getModificationTime()
        h.update(f"{summary.getLength()}:{summary.getFileCount()}:{mtime // 1000}".encode())
    return h.hexdigest()[:16]


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder under the storage root for one run of a job."""
    return os.path.join(storage_root(spark), kind, uuid.uuid4().hex)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` under the storage root and return the written table.

    What follows reads the same rows however often it runs, also after the loss of an
    executor, and the planner knows their size.
    """
    path = run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def artefact_folder(spark: SparkSession, kind: str, fingerprint: str) -> str:
    return os.path.join(storage_root(spark), kind, fingerprint)
