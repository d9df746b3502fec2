"""Bring the raw zone up to date with the source bucket, copying only what is missing.

An object is landed once its bytes lie complete under ``raw/`` and its etag stands in the
ledger.  All others are copied in parts: byte ranges of bounded size, each written by
whichever task is free, so one huge object keeps many tasks busy and small ones share
them.  A finished part is never copied again, also not by a later run.  Once an object
has all its parts they are put in its place in one step, and the ledger takes its etag.

``_sync/`` beside the raw zone holds the ledger (one table for each run) and the parts, in a
folder for each object and etag.  Parts that an earlier run left behind are used but not
deleted; that is left to the lake's retention rules.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.naming import RAW_PREFIX
from pitwall.sinks import paths
from pitwall.sinks.scratch import stored
from pitwall.sources.landing import COPY_CHUNK, arrow_filesystem

PART_BYTES = 64 << 20
#: A task copies about this much; opening an object counts as much as copying OPEN_COST bytes.
TASK_BYTES, OPEN_COST = 256 << 20, 1 << 20
MAX_TASKS = 20_000
#: Objects are landed in rounds of about this much, since parts take disk until their round ends.
ROUND_BYTES, MAX_ROUNDS = 2 << 30, 16
LEDGER = "source_key string, etag string, bytes long, run long"


def part_folder(lake: str, key: str, etag: str) -> str:
    """Where the parts of one version of an object are kept."""
    return f"{lake}/_sync/parts/{hashlib.sha256(f'{etag} {key}'.encode()).hexdigest()}"


def stream(source, sink, length: int) -> None:
    """Copy ``length`` bytes; a source that ends before is an error."""
    while length:
        chunk = source.read(min(length, COPY_CHUNK))
        if not chunk:
            raise EOFError(f"{length} bytes are missing")
        sink.write(chunk)
        length -= len(chunk)


def _size(fs, path: str) -> int | None:
    info = fs.get_file_info(path)
    return None if info.type == pafs.FileType.NotFound else info.size or 0


def _states(lake_uri: str, prefix: str):
    """Whether each object's target has its size, has any other content, or has begun to be copied."""
    def look(batches):
        fs, lake = arrow_filesystem(lake_uri)
        for batch in batches:
            rows = batch.to_pylist()
            sizes = [_size(fs, f"{lake}/{prefix}{r['source_key']}".rstrip("/")) for r in rows]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([s is not None for s in sizes], pa.bool_()), pa.array([s == r["size"] for s, r in zip(sizes, rows)], pa.bool_()),
                pa.array([bool(fs.get_file_info(pafs.FileSelector(part_folder(lake, r["source_key"], r["etag"]), allow_not_found=True)))
                          for r in rows], pa.bool_())],
                names=[*batch.schema.names, "exists", "complete", "begun"])
    return look


def _copy_parts(source_uri: str, lake_uri: str):
    """source_key and part of every part that was copied now."""
    def copy(batches):
        (source_fs, source), (fs, lake) = arrow_filesystem(source_uri), arrow_filesystem(lake_uri)
        for batch in batches:
            new = []
            for row in batch.to_pylist():
                folder = part_folder(lake, row["source_key"], row["etag"])
                part = f"{folder}/{row['part']}"
                if row["source_key"].endswith("/") or _size(fs, part) == row["length"]:
                    continue
                fs.create_dir(folder, recursive=True)
                draft = f"{part}.{uuid.uuid4().hex}"
                with source_fs.open_input_file(f"{source}/{row['source_key']}") as origin, fs.open_output_stream(draft) as sink:
                    origin.seek(row["start"])
                    stream(origin, sink, row["length"])
                fs.move(draft, part)
                new.append((row["source_key"], row["part"]))
            if new:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*new), (pa.string(), pa.int64()))],
                                                 names=["source_key", "part"])
    return copy


def _assemble(lake_uri: str, prefix: str, part_bytes: int, run: int):
    """Rows of the ledger for objects that got their place."""
    def assemble(batches):
        fs, lake = arrow_filesystem(lake_uri)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                key, size = row["source_key"], row["size"]
                target = f"{lake}/{prefix}{key}"
                if key.endswith("/"):
                    fs.create_dir(target.rstrip("/"), recursive=True)
                    continue
                folder = part_folder(lake, key, row["etag"])
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                draft = f"{folder}/whole.{uuid.uuid4().hex}"
                with fs.open_output_stream(draft) as sink:
                    for start in range(0, max(size, 1), part_bytes):
                        with fs.open_input_stream(f"{folder}/{start // part_bytes}") as origin:
                            stream(origin, sink, min(part_bytes, size - start))
                fs.move(draft, target)
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("source_key"), batch.column("etag"), batch.column("size"),
                                                  pa.array([run] * len(rows), pa.int64())], names=["source_key", "etag", "bytes", "run"])
    return assemble


def _clear(lake_uri: str):
    """Delete parts that this run copied and no longer needs."""
    def clear(batches):
        fs, lake = arrow_filesystem(lake_uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{part_folder(lake, row['source_key'], row['etag'])}/{row['part']}"
                if _size(fs, path) is not None:
                    fs.delete_file(path)
            yield batch.select(["part"])
    return clear


def ledger(spark: SparkSession, lake_root: str) -> DataFrame:
    """source_key, etag and bytes of every object landed, by its latest run."""
    root = f"{lake_root.rstrip('/')}/_sync/ledger"
    runs = [d for d in paths.child_dirs(spark, root) if paths.committed(spark, f"{root}/{d}")]
    rows = spark.read.schema(LEDGER).parquet(*[f"{root}/{d}" for d in runs]) if runs else spark.createDataFrame([], LEDGER)
    return rows.groupBy("source_key").agg(F.max_by(F.struct("etag", "bytes"), "run").alias("last")).select("source_key", "last.*")


def sync_objects(listing: DataFrame, source_root: str, lake_root: str, part_bytes: int = PART_BYTES, prefix: str = RAW_PREFIX) -> DataFrame:
    """Land every object of ``listing`` (objectKey, sizeBytes, etag) that isn't landed with this etag.

    Returns source_key, target_key, bytes and action: ``kept`` for an object that was up to
    date, ``replaced`` for one that had another version in its place, ``resumed`` for one whose
    copy had begun, ``new`` for any other.  A kept object costs one look at its target.  If
    the source changes during a copy so that it ends early, the run fails and the
    next one goes on.  Keep ``part_bytes`` the same between runs: other parts don't fit.
    One run at a time.  Objects larger than a part are joined from their parts by one task each.
    """
    spark = listing.sparkSession
    source, lake = (paths.qualified(spark, r).rstrip("/") for r in (source_root, lake_root))
    wanted = listing.select(F.col("objectKey").alias("source_key"), F.col("sizeBytes").cast("long").alias("size"), "etag")
    known = ledger(spark, lake).select("source_key", F.col("etag").alias("landed"))
    tasks = max(1, min(MAX_TASKS, wanted.count() // 100))
    schema = "source_key string, size long, etag string, landed string, exists boolean, complete boolean, begun boolean"
    whole = F.col("complete") | (F.col("source_key").endswith("/") & F.col("exists"))
    objects = stored(wanted.join(known, "source_key", "left").repartition(tasks).mapInArrow(_states(lake, prefix), schema).select(
        "source_key", "size", "etag", F.when((F.col("landed") == F.col("etag")) & whole, "kept").when(F.col("exists"), "replaced").when(
            F.col("begun"), "resumed").otherwise("new").alias("action")), "sync-plan")

    stale = objects.where("action != 'kept'")
    rounds = min(MAX_ROUNDS, 1 + (stale.agg(F.sum("size")).first()[0] or 0) // ROUND_BYTES)
    for turn in range(rounds):
        _land(stale.where(F.pmod(F.xxhash64("source_key"), F.lit(rounds)) == turn), source, lake, part_bytes, prefix)
    return objects.select("source_key", F.concat(F.lit(prefix), "source_key").alias("target_key"), F.col("size").alias("bytes"), "action")


def _land(stale: DataFrame, source: str, lake: str, part_bytes: int, prefix: str) -> None:
    """Copy the missing parts of ``stale`` objects, join them, enter them in the ledger and delete what was copied."""
    spark = stale.sparkSession
    parts = stale.select("source_key", "size", "etag", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0) div {part_bytes})")).alias("part")).select(
        "source_key", "etag", "part", (F.col("part") * part_bytes).alias("start"),
        F.least(F.lit(part_bytes), F.col("size") - F.col("part") * part_bytes).alias("length"))
    work = parts.agg(F.sum(F.col("length") + OPEN_COST)).first()[0]
    if work:
        # At least one task for each core, at most one for each part.
        cores = spark.sparkContext.defaultParallelism
        tasks = min(MAX_TASKS, max(cores, work // TASK_BYTES))
        copied = stored(parts.repartition(tasks).mapInArrow(_copy_parts(source, lake), "source_key string, part long"), "copied-parts")
        run = max([int(d.split("=")[1]) for d in paths.child_dirs(spark, f"{lake}/_sync/ledger")], default=0) + 1
        stale.repartition(tasks).mapInArrow(_assemble(lake, prefix, part_bytes, run), LEDGER).write.parquet(f"{lake}/_sync/ledger/run={run}")
        copied.join(stale, "source_key").select("source_key", "etag", "part").mapInArrow(_clear(lake), "part long").write.format(
            "noop").mode("overwrite").save()
