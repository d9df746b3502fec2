"""Small file-system queries through the session's Hadoop file system.

They work on any path Spark can read (local, HDFS, object stores) and only
list directory names; no data passes through them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def holds_file(spark: SparkSession, path: str) -> bool:
    """``path`` is a file or a folder with a file that isn't hidden, at any depth."""
    fs, p = _fs_path(spark, path)
    found = fs.listFiles(p, True)
    while found.hasNext():
        if found.next().getPath().getName()[0] not in "._":
            return True
    return False


def committed(spark: SparkSession, path: str) -> bool:
    """A Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified by its file system (scheme and authority)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())
