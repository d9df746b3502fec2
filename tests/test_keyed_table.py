import base64
import datetime
import json
import os
from pitwall.streaming.records import RECORD_SCHEMA

AT = datetime.datetime(2020, 1, 1)


def _lap(seq, race, drv, lap, pos, extra=None, drop=()):
    obj = {"race_id": race, "driver_id": drv, "lap": lap, "position": pos, "time": f"1:{seq % 60:02d}.000",
           "milliseconds": str(60000 + seq)}
    obj.update(extra or {})
    for k in drop:
        obj.pop(k)
    return (seq, "lap", base64.b64encode(json.dumps(obj).encode()).decode(), AT)


# Made-up records for the test: corrections, copies, a late stale record,
# an undecodable record and one without a key field.
RECORDS = [
    _lap(1, "1", "1", "1", "3"), _lap(2, "1", "2", "1", "1"),
    _lap(3, "1", "1", "1", "2"),  # correction of seq 1
    _lap(3, "1", "1", "1", "2"),  # redelivered copy
    _lap(4, "1", "1", "2", "2", extra={"sector_1": "30.0"}),
    _lap(5, "1", "1", "2", "4", drop=("time", "milliseconds")),  # newer record lacks fields
    _lap(6, "1", "2", "1", None),
    _lap(2_000, "2", "1", "1", "9"),
    (7, "lap", "not base64!", AT),
    _lap(8, "2", "1", "01", "5"),  # different key text
    _lap(9, None, "1", "1", "5"),
    _lap(1_500, "2", "1", "1", "8"),  # stale record arriving late: smaller seq loses
]


def expected_table(records=RECORDS):
    table = {}
    for seq, _, data, _ in records:
        try:
            obj = json.loads(base64.b64decode(data, validate=True))
        except Exception:
            continue
        key = (obj.get("race_id"), obj.get("driver_id"), obj.get("lap"))
        if None in key:
            continue
        if key not in table or table[key][-1] < seq:
            extra = {k: v for k, v in obj.items()
                     if k not in ("race_id", "driver_id", "lap", "position", "time", "milliseconds")}
            table[key] = (*key, obj.get("position"), obj.get("time"), obj.get("milliseconds"),
                          tuple(sorted(extra.items())), seq)
    return sorted(table.values(), key=repr)


def _norm(rows):
    return sorted(((*r[:6], tuple(sorted(r[6].items())), r[7]) for r in rows), key=repr)


def _frame(spark, recs):
    return spark.createDataFrame(recs, RECORD_SCHEMA)


def test_timing_board_is_the_same_for_any_batches_and_after_a_restart(spark, workdir):
    from pitwall.streaming.timing_board import read_timing_board, start_timing_board

    # Made-up records: the best lap is corrected to a slower one, then loses its time.
    records = RECORDS + [_lap(20, "3", "1", "2", "1"), _lap(10, "3", "1", "1", "4"), _lap(30, "3", "1", "+1", "5", drop=("milliseconds",)),
                         _lap(25, "3", "1", "3", "2"), _lap(40, "3", "1", "x", "2"), _lap(12, "3", "1", "3", "7"),
                         _lap(50, "3", "2", "1", "1", drop=("milliseconds",))]
    laps, want = {}, []
    for race, drv, lap, position, _, ms, _, seq in sorted((r for r in expected_table(records)), key=lambda r: r[-1]):
        if lap != "x":
            laps.setdefault((race, drv), {})[int(lap)] = (position, ms and int(ms))
    for key, own in laps.items():
        best = min(((ms, lap) for lap, (_, ms) in own.items() if ms is not None), default=(None, None))
        want.append((*key, len(own), max(own), own[max(own)][0], *best))
    for per_file in (3, len(records)):
        src, board, ckpt = (os.path.join(workdir, f"{n}{per_file}") for n in ("stream", "board", "ckpt"))
        half = len(records) // 2
        for part in (records[:half], records[half:]):
            for i in range(0, len(part), per_file):
                _frame(spark, part[i:i + per_file]).coalesce(1).write.mode("append").parquet(src)
            start_timing_board(spark, src, board, ckpt, files_per_batch=1, available_now=True).awaitTermination()
        assert sorted(map(tuple, read_timing_board(spark, board).collect())) == sorted(want)
