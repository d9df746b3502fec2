"""The keyed lap table over time, and its comparison with laps loaded in batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dealing import dealt_by
from pitwall.operators.latest import latest_per_key
from pitwall.streaming.decode import DEFAULT_KEYS, decode_records, keyed_rows, with_key_check
from pitwall.streaming.keyed_table import KeyedTable
from pitwall.streaming.records import LAP_FIELDS

LAP_VALUES = ("position", "time", "milliseconds")


def lap_versions(records: DataFrame, as_of: int | None = None) -> DataFrame:
    """Every version of every lap: one row per accepted record, with the seq that replaced it.

    Redelivered copies add no version.  With ``as_of``, only the versions that were
    current after that sequence number.  Undecodable records are left out.
    """
    rows = keyed_rows(with_key_check(decode_records(records))).dropDuplicates(["seq"])
    if as_of is not None:
        rows = rows.where(F.col("seq") <= as_of)
    versions = rows.withColumn("replaced_by", F.lead("seq").over(Window.partitionBy(*DEFAULT_KEYS).orderBy("seq")))
    return versions if as_of is None else versions.where("replaced_by is null")


def compare_laps(streamed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each lap of either side with both sides' values and a status: same, changed, stream_only or batch_only.

    All values are compared as text; NULL equals only NULL.
    """
    rows = loaded.count()

    def side(table, name):
        values = F.struct(*[F.col(c).cast("string").alias(c) for c in LAP_VALUES])
        # Both sides are dealt alike, so that the join needs no other shuffle.
        return dealt_by(table.select(*[F.col(k).cast("string").alias(k) for k in DEFAULT_KEYS], values.alias(name)), list(DEFAULT_KEYS), rows)

    status = (F.when(F.col("batch").isNull(), "stream_only").when(F.col("stream").isNull(), "batch_only")
              .when(F.col("stream").eqNullSafe(F.col("batch")), "same").otherwise("changed"))
    return side(streamed, "stream").join(side(loaded, "batch").distinct(), list(DEFAULT_KEYS), "full").withColumn("status", status)


def reconcile_laps(streamed: DataFrame, loaded: DataFrame, out_dir: str) -> DataFrame:
    """Laps per race by status; ``out_dir`` gets the table ``changed`` with both sides' values.

    The counts are stored there too, as ``races``, so the sides are compared once.
    """
    laps = compare_laps(streamed, loaded).persist()
    laps.where("status = 'changed'").drop("status").write.parquet(f"{out_dir}/changed")
    laps.groupBy("race_id").agg(*[F.count_if(F.col("status") == s).alias(s) for s in (
        "same", "changed", "stream_only", "batch_only")]).write.parquet(f"{out_dir}/races")
    laps.unpersist()
    return streamed.sparkSession.read.parquet(f"{out_dir}/races")


def add_missing_laps(table: KeyedTable, loaded: DataFrame) -> None:
    """Complete ``table`` with the laps of ``loaded`` that it has no row for.

    Added rows have no seq, so any record that the stream delivers later replaces them.
    Rows that are there stay as they are; a second run adds nothing.
    """
    laps = loaded.select(*[F.col(c).cast("string").alias(c) for c in LAP_FIELDS]).dropna(subset=table.keys)
    missing = laps.join(table.read().select(*table.keys), table.keys, "left_anti").withColumns(
        {"extra": F.create_map().cast("map<string,string>"), "seq": F.lit(None).cast("long")})
    table.write_batch(missing, f"backfill-{uuid.uuid4().hex}", 0)


def current_laps(records: DataFrame) -> DataFrame:
    """The newest accepted record of each lap."""
    return latest_per_key(keyed_rows(with_key_check(decode_records(records))), list(DEFAULT_KEYS), "seq")


def lap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the laps in the delivered-records table ``lap_stream``."""
    return lap_versions(spark.read.parquet(f"{tables_dir}/lap_stream.parquet"))
