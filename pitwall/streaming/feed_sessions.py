"""Streaming job: when each race's lap feed was live, and where it fell silent.

A session is a run of records with no gap longer than ``gap`` between them.  The
streaming state of a race holds its sessions and the numbers of its records, so a
record counts once, and one that comes late can still open, lengthen or join sessions.
A race has few laps, which bounds the state.

Under the job's path lie ``sessions``, a keyed table with the sessions of each race;
``reported``, each session once the stream has gone on for longer than the gap after it; and
``late``, the records that changed a session already reported, which is then reported
again.  A micro-batch that is redone writes the same rows to the same folders.
"""

from __future__ import annotations

import json
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.sinks import paths
from pitwall.streaming.decode import decode_records, with_key_check
from pitwall.streaming.keyed_table import KeyedTable
from pitwall.streaming.lap_stream import read_record_stream, start_batches

GAP = timedelta(minutes=30)

# Times are microseconds; a session is [start, end, records, changed in this batch].
SESSIONS_SCHEMA = T.StructType([
    T.StructField("race_id", T.StringType()), T.StructField("sessions", T.StringType()),
    T.StructField("late", T.StringType()), T.StructField("clock", T.LongType()), T.StructField("version", T.LongType())])
REPORT = "race_id string, started_at timestamp, ended_at timestamp, records long"
LATE = "race_id string, seq long, arrived_at timestamp"


def merge_sessions(sessions: list[list[int]], times: list[int], gap: int) -> list[list[int]]:
    """``sessions`` with records at ``times`` added; the last number tells whether a session changed."""
    merged: list[list[int]] = []
    for start, end, records, new in sorted([[*s[:3], 0] for s in sessions] + [[t, t, 1, 1] for t in times]):
        if merged and start - merged[-1][1] <= gap:
            last = merged[-1]
            merged[-1] = [last[0], max(last[1], end), last[2] + records, last[3] | new]
        else:
            merged.append([start, end, records, new])
    return merged


def _update_race(gap: int):
    def update(key, frames, state: GroupState):
        """Take a race's new records into the state and return the race's row."""
        held = json.loads(state.get[0]) if state.exists else {"seqs": [], "sessions": []}
        seqs, new = set(held["seqs"]), {}
        for frame in frames:
            new.update((seq, at) for seq, at in zip(frame["seq"].tolist(), frame["at"].tolist()) if seq not in seqs)
        if not new:
            return
        clock = state.getCurrentWatermarkMs() * 1000
        sessions = merge_sessions(held["sessions"], list(new.values()), gap)
        reported = [s for s in held["sessions"] if s[1] + gap < clock]
        reopened = [s for s in sessions if s[3] and any(s[0] <= r[0] <= s[1] for r in reported)]
        late = [(seq, at) for seq, at in new.items() if any(s[0] <= at <= s[1] for s in reopened)]
        seqs.update(new)
        state.update((json.dumps({"seqs": sorted(seqs), "sessions": sessions}),))
        yield pd.DataFrame({"race_id": [key[0]], "sessions": [json.dumps(sessions)], "late": [json.dumps(late)],
                            "clock": [clock], "version": [len(seqs)]})
    return update


def _listed(rows: DataFrame) -> DataFrame:
    """One row for each session: race_id, clock, start, end, records and changed."""
    return rows.select("race_id", "clock", F.explode(F.from_json("sessions", "array<array<long>>")).alias("s")).select(
        "race_id", "clock", *[F.col("s")[i].alias(c) for i, c in enumerate(("start", "end", "records", "changed"))])


def _report(rows: DataFrame) -> DataFrame:
    return rows.select("race_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "records")


def start_feed_sessions(spark: SparkSession, source: str | DataFrame, path: str, checkpoint_dir: str, gap: timedelta = GAP,
                        files_per_batch: int | None = None, trigger_interval: str = "10 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Start the job and return its query without waiting.

    ``source`` is a record-stream folder, or any streaming DataFrame with its columns.
    Records that can't be decoded, lack a key field or have no time of arrival are left out.
    """
    records = read_record_stream(spark, source, files_per_batch) if isinstance(source, str) else source
    checked = with_key_check(decode_records(records)).where("reason is null and arrived_at is not null")
    span, path = gap // timedelta(microseconds=1), path.rstrip("/")
    # The watermark only tells the time; without a time-out Spark drops no late record.
    changed = checked.select("race_id", "seq", "arrived_at", F.unix_micros("arrived_at").alias("at")).withWatermark(
        "arrived_at", "0 seconds").groupBy("race_id").applyInPandasWithState(
        _update_race(span), SESSIONS_SCHEMA, "state string", "update", GroupStateTimeout.NoTimeout)
    table = _table(spark, path)

    def apply(batch: DataFrame, batch_id: int, writer: str) -> None:
        table.write_batch(batch, writer, batch_id)
        rows = spark.read.schema(SESSIONS_SCHEMA).parquet(f"{path}/sessions/batches/w={writer}/b={batch_id}")
        before = rows.agg(F.max("clock")).first()[0]
        if before is None:
            return
        everything = table.read()
        now = _listed(everything).agg(F.max("end")).first()[0] // 1000 * 1000
        silent, told = F.col("end") + span < now, F.col("end") + span < before
        closed = _listed(rows).where(silent & (~told | (F.col("changed") == 1))).unionAll(
            _listed(everything.join(rows, "race_id", "left_anti")).where(silent & ~told))
        _report(closed).write.mode("overwrite").parquet(f"{path}/reported/w={writer}/b={batch_id}")
        rows.select("race_id", F.explode(F.from_json("late", "array<array<long>>")).alias("r")).select(
            "race_id", F.col("r")[0].alias("seq"), F.timestamp_micros(F.col("r")[1]).alias("arrived_at")).write.mode(
            "overwrite").parquet(f"{path}/late/w={writer}/b={batch_id}")

    return start_batches(changed, apply, checkpoint_dir, trigger_interval, available_now, output_mode="update")


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path.rstrip('/')}/sessions", ("race_id",), "version", SESSIONS_SCHEMA)


def read_feed_sessions(spark: SparkSession, path: str) -> DataFrame:
    """race_id, started_at, ended_at and records of every session so far, open ones included."""
    return _report(_listed(_table(spark, path).read()))


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not paths.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def read_reported_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Every report of a session that had fallen silent, in its state at the time."""
    return _batches(spark, f"{path.rstrip('/')}/reported", REPORT)


def read_late_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that changed a session after its report."""
    return _batches(spark, f"{path.rstrip('/')}/late", LATE)
