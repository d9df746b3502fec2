"""The source bucket and the raw zone: landing copies and dataset discovery.

Landing copies every source object unchanged to ``raw/<key>`` in the lake.
The object listing is a DataFrame (an inventory of the bucket, or a listing
made with :func:`list_files`), so the copy work is spread over executors:
each task streams its objects' bytes with Arrow's file systems, which reach
local disks, HDFS and object stores alike.  A copy replaces what is at the
target, so a retried task or a rerun lands the same bytes again.  Folder
markers (keys ending in ``/``) become empty folders.

Discovery reduces the raw zone's keys to dataset names: folder markers and
hidden objects (last segment starting with ``.`` or ``_``) are skipped, the
first path segment is the entry, and the entry up to its first dot is the
dataset.  One row per dataset counts its files, says whether a spec exists
and flags a clash, where one dataset name comes from several entries (such
as ``weather.csv`` and ``weather.json``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.naming import (RAW_PREFIX, dataset_name, entry_name, is_folder_marker,
                                      is_hidden, target_key)
from pitwall.sinks import paths
from pitwall.specs import RACING_SPECS

AUDIT_SCHEMA = "source_key string, target_key string, bytes long"
COPY_CHUNK = 8 << 20
MAX_COPY_TASKS = 20_000


# Hadoop file-system schemes and the Arrow scheme that reaches the same store.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "abfss": "abfs", "abfs": "abfs"}


def arrow_filesystem(uri: str):
    """Arrow file system and path for a qualified URI (``paths.qualified`` gives one)."""
    from pyarrow import fs as pafs

    scheme, _, rest = uri.rpartition("://")
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), rest.removeprefix("file:")
    return pafs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}")


def land_objects(listing: DataFrame, source_root: str, lake_root: str,
                 key_col: str = "objectKey", prefix: str = RAW_PREFIX,
                 audit_path: str | None = None) -> DataFrame:
    """Copy each listed object from ``source_root`` to ``lake_root/<prefix><key>``.

    Runs the copies when called.  The audit (source_key, target_key, bytes
    written) is written as a Parquet table, by default under
    ``lake_root/_audit/landing``, and returned read back, so a lost executor
    never forces the copies to run again just to recompute the audit.
    """
    spark = listing.sparkSession
    src_root, dst_root = (paths.qualified(spark, r).rstrip("/") for r in (source_root, lake_root))
    keys = listing.select(F.col(key_col).alias("source_key"),
                          target_key(F.col(key_col), prefix).alias("target_key"))
    # One task per object (up to a cap), so large objects never queue
    # behind each other in one task and a lost task redoes little.
    tasks = max(1, min(keys.count(), MAX_COPY_TASKS))

    def copy_objects(batches):
        import pandas as pd

        src_fs, src_base = arrow_filesystem(src_root)
        dst_fs, dst_base = arrow_filesystem(dst_root)
        for pdf in batches:
            written = []
            for skey, tkey in zip(pdf["source_key"], pdf["target_key"]):
                dst = f"{dst_base}/{tkey}"
                if skey.endswith("/"):
                    dst_fs.create_dir(dst.rstrip("/"), recursive=True)
                    written.append(0)
                    continue
                dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                n = 0
                with src_fs.open_input_stream(f"{src_base}/{skey}") as fin, \
                        dst_fs.open_output_stream(dst) as fout:
                    while True:
                        chunk = fin.read(COPY_CHUNK)
                        if not chunk:
                            break
                        fout.write(chunk)
                        n += len(chunk)
                written.append(n)
            yield pd.DataFrame({"source_key": pdf["source_key"], "target_key": pdf["target_key"],
                                "bytes": pd.Series(written, dtype="int64")})

    audit_path = audit_path or f"{lake_root.rstrip('/')}/_audit/landing"
    keys.repartition(tasks).mapInPandas(copy_objects, AUDIT_SCHEMA).write.mode("overwrite").parquet(audit_path)
    return spark.read.parquet(audit_path)


LISTING_SCHEMA = "objectKey string, sizeBytes long"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` as (objectKey, sizeBytes), for landing.

    Unlike :func:`list_files`, hidden files and empty files are included, and
    folders appear as ``key/`` markers of size 0.  The top level is listed on
    the driver (one entry per dataset or file); each top-level folder's
    subtree is then listed by its own task.
    """
    from pyarrow import fs as pafs

    root = paths.qualified(spark, root).rstrip("/")
    fs, base = arrow_filesystem(root)
    top = fs.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
    names = [i.base_name for i in top]
    is_dir = [i.type == pafs.FileType.Directory for i in top]
    sizes = [0 if d else (i.size or 0) for i, d in zip(top, is_dir)]
    entries = spark.createDataFrame(pa.table({
        "name": pa.array(names, pa.string()), "is_dir": pa.array(is_dir, pa.bool_()),
        "size": pa.array(sizes, pa.int64())}), "name string, is_dir boolean, size long")

    def expand(batches):
        import pandas as pd
        from pyarrow import fs as afs

        efs, ebase = arrow_filesystem(root)
        for pdf in batches:
            keys, lens = [], []
            for name, folder, size in zip(pdf["name"], pdf["is_dir"], pdf["size"]):
                if not folder:
                    keys.append(name)
                    lens.append(int(size))
                    continue
                keys.append(name + "/")
                lens.append(0)
                for info in efs.get_file_info(afs.FileSelector(f"{ebase}/{name}", recursive=True)):
                    rel = name + "/" + info.path[len(f"{ebase}/{name}/"):]
                    if info.type == afs.FileType.Directory:
                        keys.append(rel + "/")
                        lens.append(0)
                    else:
                        keys.append(rel)
                        lens.append(int(info.size or 0))
            yield pd.DataFrame({"objectKey": keys, "sizeBytes": pd.Series(lens, dtype="int64")})

    tasks = max(1, min(len(names), spark.sparkContext.defaultParallelism * 4))
    return entries.repartition(tasks).mapInPandas(expand, LISTING_SCHEMA)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files under ``root`` as (key relative to root, size), listed by Spark.

    Uses the ``binaryFile`` source for its parallel listing, reading no file
    contents.  Hidden files (names starting with ``.`` or ``_``) and empty
    folders are not listed, which is what discovery skips anyway; neither
    are zero-length files, which hold no rows.
    """
    base = paths.qualified(spark, root).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "length"))
    return files.select(
        F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})"))
        .otherwise(F.col("path")).alias("key"),
        F.col("length").alias("size"))


def dataset_entries(listing: DataFrame, key_col: str = "key") -> DataFrame:
    """Visible keys of a raw-zone listing with their entry and dataset names."""
    key = F.col(key_col)
    visible = listing.where(~is_folder_marker(key) & ~is_hidden(key))
    return visible.select(key.alias("key"), entry_name(key).alias("entry")) \
        .withColumn("dataset", dataset_name(F.col("entry")))


def discover_datasets(listing: DataFrame, key_col: str = "key",
                      spec_names=tuple(RACING_SPECS)) -> DataFrame:
    """One row per dataset of a raw-zone listing: dataset, files, has_spec, clash."""
    entries = dataset_entries(listing, key_col)
    per_dataset = entries.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("entry").alias("_entries"))
    return per_dataset.select(
        "dataset", "files",
        F.col("dataset").isin(list(spec_names)).alias("has_spec"),
        (F.col("_entries") > 1).alias("clash"))


def discover_listed_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery over the bucket listing table ``landing_objects`` in ``tables_dir``."""
    listing = spark.read.parquet(f"{tables_dir}/landing_objects.parquet")
    return discover_datasets(listing, "objectKey")
