"""Feed sessions for made-up records in several orders and batches."""

import base64
import json
import os
import random
from datetime import datetime, timedelta, timezone

from pitwall.streaming.feed_sessions import (merge_sessions, read_feed_sessions, read_late_records, read_reported_sessions,
                                             start_feed_sessions)
from pitwall.streaming.records import RECORD_SCHEMA

START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def record(seq, race, minutes, data=None):
    payload = json.dumps({"race_id": race, "driver_id": "1", "lap": str(seq)})
    return (seq, "lap", data or base64.b64encode(payload.encode()).decode(), START + timedelta(minutes=minutes))


def run(spark, workdir, name, batches, restart=False):
    folder = os.path.join(workdir, name)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/stream")
        if restart or i == len(batches) - 1:
            start_feed_sessions(spark, f"{folder}/stream", f"{folder}/out", f"{folder}/ckpt", files_per_batch=1,
                                available_now=True).awaitTermination()
    return f"{folder}/out"


def in_minutes(rows):
    return sorted((r.race_id, *((t.replace(tzinfo=timezone.utc) - START) / timedelta(minutes=1) for t in (r.started_at, r.ended_at)), r.records)
                  for r in rows.collect())


def test_late_records_lengthen_and_join_sessions_that_were_reported(spark, workdir):
    batches = [[record(1, "a", 0), record(2, "a", 30), record(3, "b", 5)],  # exactly 30 minutes: still one session
               [record(4, "a", 90), record(4, "a", 90), record(5, "b", 200, "not base64"), record(6, "b", 300)],
               [record(7, "a", 60), record(1, "a", 0)]]  # joins both sessions of race a; one copy
    out = run(spark, workdir, "late", batches, restart=True)
    assert in_minutes(read_feed_sessions(spark, out)) == [("a", 0, 90, 4), ("b", 5, 5, 1), ("b", 300, 300, 1)]
    assert [(r.race_id, r.seq) for r in read_late_records(spark, out).collect()] == [("a", 7)]
    assert in_minutes(read_reported_sessions(spark, out)) == [("a", 0, 30, 2), ("a", 0, 90, 4), ("a", 90, 90, 1), ("b", 5, 5, 1)]


def test_sessions_do_not_depend_on_order_and_batches():
    pick = random.Random(6)
    times = [pick.randrange(10_000) for _ in range(200)]
    whole = [s[:3] for s in merge_sessions([], times, 40)]
    assert sum(s[2] for s in whole) == 200 and all(b[0] - a[1] > 40 for a, b in zip(whole, whole[1:]))
    for _ in range(20):
        pick.shuffle(times)
        sessions, cut = [], pick.randrange(200)
        for part in (times[:cut], times[cut:], []):
            sessions = merge_sessions(sessions, part, 40)
        assert [s[:3] for s in sessions] == whole
