"""File-system helpers on the cluster's Hadoop file system (HDFS, S3A, local).

They list, test and rename paths through the Hadoop ``FileSystem`` of the
session, so the same code works on a laptop and on a cluster's shared
storage. Nothing here deletes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly in ``folder`` (not recursive) whose name ends in ``suffix``, by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def committed_batches(spark: SparkSession, folder: str, after: int = -1) -> dict[int, str]:
    """Completely written ``batch_id=<n>`` folders in ``folder`` with ``n`` above ``after``, by number."""
    fs, p = _fs(spark, folder)
    found = {}
    for st in fs.listStatus(p) if fs.exists(p) else []:
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id=") and int(name[9:]) > after:
            if exists(spark, f"{folder}/{name}/_SUCCESS"):
                found[int(name[9:])] = f"{folder}/{name}"
    return dict(sorted(found.items()))


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a file; the folder of ``dst`` is created when missing."""
    fs, s = _fs(spark, src)
    to, d = _fs(spark, dst)
    util = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil
    util.copy(fs, s, to, d, False, spark.sparkContext._jsc.hadoopConfiguration())


def status(spark: SparkSession, path: str) -> tuple[int, int]:
    """(size in bytes, modification time in ms) of a file."""
    fs, p = _fs(spark, path)
    st = fs.getFileStatus(p)
    return int(st.getLen()), int(st.getModificationTime())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename where the file system offers one (HDFS, local)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def replace(spark: SparkSession, staged: str, target: str, aside: str) -> None:
    """Publish ``staged`` as ``target``; an older version moves to ``aside`` and is kept.

    If the new version can't be moved in, the older one returns to its place.
    """
    replaced = exists(spark, target)
    if replaced and not rename(spark, target, aside):
        raise OSError(f"could not move {target} aside")
    if not rename(spark, staged, target):
        if replaced:
            rename(spark, aside, target)
        raise OSError(f"could not publish {target}")
