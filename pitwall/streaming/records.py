"""The record stream format and the lap-record publisher.

A record stream is a folder of Parquet files, each record holding
``seq`` (increasing in publish order, and the stream's order), ``partitionKey``, ``data`` (base64
text of the payload bytes) and ``arrivedAt``.  It is what a broker
delivers, and what :mod:`pitwall.streaming.lap_stream` consumes with
``readStream``.  Publishing appends one batch of files.

Lap records carry a JSON object of six string fields, ``race_id``,
``driver_id``, ``lap``, ``position``, ``time`` and ``milliseconds``, holding
the lap row's text (a missing value as the empty string) under a constant
partition key.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sinks import paths
from pitwall.operators.ordinal import ordinal_from_splits, tag_splits, with_stored_ordinal
from pitwall.sources.raw_files import read_raw_text, text_schema
from pitwall.specs import LAP_TIMES, TableSpec

RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partitionKey", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("arrivedAt", T.TimestampType()),
])

LAP_FIELDS = ("race_id", "driver_id", "lap", "position", "time", "milliseconds")
DEFAULT_PARTITION_KEY = "lap"
# Streaming publishes number records batch_id * BATCH_SEQ_SPAN + position in batch.
BATCH_SEQ_SPAN = 1 << 40


def lap_payload(rows: DataFrame, spec: TableSpec = LAP_TIMES) -> DataFrame:
    """Add ``payload``: the JSON object of the six lap fields, all as text."""
    fields = [F.coalesce(F.col(f.source).cast("string"), F.lit("")).alias(out)
              for f, out in zip(spec.fields, LAP_FIELDS)]
    return rows.withColumn("payload", F.to_json(F.struct(*fields)))


def read_lap_rows(spark: SparkSession, path: str | list[str], spec: TableSpec = LAP_TIMES) -> DataFrame:
    """Lap rows of the headerless CSV files at ``path``, every field as text, with ``ordinal``."""
    return with_stored_ordinal(read_raw_text(spark, path, spec))


def leading_files(spark: SparkSession, path: str, n: int, spec: TableSpec = LAP_TIMES) -> list[str]:
    """Files at ``path``, from the first in stored order, that hold at least ``n`` rows, or all of them.

    The number of files doubles until they hold enough, so the others are never read.
    """
    files = [unquote(f) for f in sorted(read_raw_text(spark, path, spec).inputFiles())]
    take = 1
    while take < len(files) and read_raw_text(spark, files[:take], spec).limit(n).count() < n:
        take *= 2
    return files[:take]


def entity_key(spec: TableSpec = LAP_TIMES) -> Column:
    """Partition key per race and driver, ``<race>-<driver>``, from the lap row's text."""
    race, driver = spec.fields[0].source, spec.fields[1].source
    return F.concat_ws("-", F.coalesce(F.col(race), F.lit("")), F.coalesce(F.col(driver), F.lit("")))


# Spark's base64() breaks long output into 76-character MIME lines unless
# this setting is off; records carry their data on one line.
CHUNKED_BASE64 = "spark.sql.chunkBase64String.enabled"


def single_line_base64_session(spark: SparkSession) -> SparkSession:
    """A session sharing ``spark``'s context whose ``base64()`` writes one line.

    Only the new session's setting changes; the caller's session is untouched.
    """
    session = spark.newSession()
    session.conf.set(CHUNKED_BASE64, "false")
    return session


def _base64_line(data: Column, session: SparkSession) -> Column:
    encoded = F.base64(data)
    if session.conf.get(CHUNKED_BASE64, "true") == "false":
        return encoded
    return F.replace(F.replace(encoded, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def to_records(payloads: DataFrame, seq_col: str = "ordinal",
               partition_key: str | Column = DEFAULT_PARTITION_KEY) -> DataFrame:
    """Wrap ``payload`` text as stream records (base64 data on one line).

    ``partition_key`` is a constant text or a column such as :func:`entity_key`.
    Built in a :func:`single_line_base64_session`, the encoding needs no
    clean-up pass.
    """
    key = partition_key if isinstance(partition_key, Column) else F.lit(partition_key)
    return payloads.select(
        F.col(seq_col).cast("long").alias("seq"),
        key.alias("partitionKey"),
        _base64_line(F.encode(F.col("payload"), "UTF-8"), payloads.sparkSession).alias("data"),
        F.current_timestamp().alias("arrivedAt"),
    )


def lap_records(rows: DataFrame, seq_col: str, partition_key: str | Column = DEFAULT_PARTITION_KEY) -> DataFrame:
    """Lap rows as stream records, which each task has in the order of ``seq_col``.

    Rows are sorted before they are encoded: they are smaller then, so a task with
    many of them spills less.
    """
    return to_records(lap_payload(rows.sortWithinPartitions(seq_col)), seq_col, partition_key)


def publish(records: DataFrame, stream_dir: str, files: int | None = None, in_order: bool = False) -> None:
    """Append ``records`` to the stream folder.

    Each task writes its own records, sorted by ``seq``; the order of the
    stream is carried by ``seq`` (consumers order by it), so no shuffle is
    spent arranging files globally.  ``files`` merges tasks' output into at
    most that many files, still without a shuffle.  ``in_order`` spares the sort
    where each task has its records in that order already, as from :func:`lap_records`.
    """
    if files:
        records = records.coalesce(files)
    if files or not in_order:
        records = records.sortWithinPartitions("seq")
    records.write.mode("append").option("compression", "zstd").parquet(stream_dir)


def read_published(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Published records as (ordinal, partition_key, payload text)."""
    recs = spark.read.schema(RECORD_SCHEMA).parquet(stream_dir)
    return recs.select(
        F.col("seq").alias("ordinal"),
        F.col("partitionKey").alias("partition_key"),
        F.decode(F.unbase64(F.col("data")), "UTF-8").alias("payload"),
    )


def next_seq(spark: SparkSession, stream_dir: str) -> int:
    """The number after the largest ``seq`` in the stream folder, 0 for a new stream."""
    if not paths.exists(spark, stream_dir):
        return 0
    last = spark.read.schema(RECORD_SCHEMA).parquet(stream_dir).agg(F.max("seq")).first()[0]
    return 0 if last is None else last + 1


def publish_lap_records(spark: SparkSession, lap_path: str, stream_dir: str,
                        first_n: int | None = None,
                        partition_key: str | Column = DEFAULT_PARTITION_KEY) -> DataFrame:
    """Publish lap rows of the CSV files at ``lap_path`` as records, in stored order.

    ``first_n`` keeps only the records with ordinal below it (all when the
    table is smaller) and reads no more files than it needs.  The seq of each
    record is its ordinal plus the first free number of the stream, so what is
    published later wins.  One publisher may run at a time.  Returns the records
    that this call published, read back from the stream folder, with their ordinals.
    """
    first = next_seq(spark, stream_dir)
    source = lap_path if first_n is None else leading_files(spark, lap_path, first_n) or lap_path
    rows = read_lap_rows(single_line_base64_session(spark), source)
    if first_n is not None:
        rows = rows.where(F.col("ordinal") < F.lit(first_n))
    rows = rows.withColumn("ordinal", F.col("ordinal") + F.lit(first))
    publish(lap_records(rows, "ordinal", partition_key), stream_dir, in_order=True)
    return read_published(spark, stream_dir).where(F.col("ordinal") >= first).withColumn(
        "ordinal", F.col("ordinal") - F.lit(first))


def publish_lap_files_stream(spark: SparkSession, lap_dir: str, stream_dir: str,
                             checkpoint_dir: str, partition_key: str | Column = DEFAULT_PARTITION_KEY,
                             files_per_batch: int | None = None, timeout_s: float | None = None) -> dict:
    """Publish lap files as they arrive in ``lap_dir``, with Structured Streaming.

    Every headerless CSV file that lands in the folder is read once (progress
    is kept in the checkpoint) and its rows are appended to the stream folder
    as records.  Within a micro-batch records follow stored order; ``seq``
    is ``batch_id * BATCH_SEQ_SPAN`` plus the row's position in the batch,
    so it increases in publish order across batches.  A batch redone after
    a crash resends its records with the same numbers: copies, which
    consumers keyed on ``seq`` ignore.  Runs until the files present are
    published, or raises after ``timeout_s`` seconds if that is given.
    """
    session = single_line_base64_session(spark)
    rows = tag_splits(session.readStream.schema(text_schema(LAP_TIMES)).option("header", False)
                      .option("quote", '"').option("escape", '"')
                      .option("maxFilesPerTrigger", files_per_batch or 1000).csv(lap_dir))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ordered = ordinal_from_splits(batch, "_position")
        seq = F.lit(batch_id).cast("long") * F.lit(BATCH_SEQ_SPAN) + F.col("_position")
        publish(lap_records(ordered.withColumn("_seq", seq), "_seq", partition_key), stream_dir, in_order=True)

    query = (rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if not query.awaitTermination(timeout_s) and timeout_s is not None:
        query.stop()
        raise TimeoutError(f"lap publisher did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return {"query_id": query.id}


DELIVERED_RECORDS = "array<struct<kinesis: struct<sequenceNumber: string, partitionKey: string, data: string>>>"


def unnest_deliveries(deliveries: DataFrame, text_col: str = "value", time_col: str = "timestamp") -> DataFrame:
    """The records inside deliveries of a stream service, with their place in each, ready for decoding.

    ``deliveries`` is any batch or streaming DataFrame with the JSON text of a
    delivery in each row.  An empty list gives no row; a delivery without a list of
    records fails the job.
    """
    records = F.coalesce(F.from_json(text_col, f"Records {DELIVERED_RECORDS}")["Records"],
                         F.raise_error(F.lit("delivery without Records")).cast(DELIVERED_RECORDS))
    return deliveries.select(F.col(time_col).alias("delivery"), F.posexplode(records).alias("ordinal", "record")).select(
        "delivery", "ordinal", F.col("record.kinesis.sequenceNumber").cast("long").alias("seq"),
        F.col("record.kinesis.partitionKey").alias("partition_key"), F.col("record.kinesis.data").alias("data"))
