import os
from pitwall.specs import LAP_TIMES

from tests.rawfiles import write_csv


def test_every_row_is_published_once_when_files_arrive_between_runs(spark, workdir):
    import shutil

    from pitwall.streaming.records import publish_lap_records

    laps, spare = os.path.join(workdir, "laps"), os.path.join(workdir, "spare.csv")
    for f in range(2):
        write_csv(os.path.join(laps, f"split_{f}.csv"), [[str(f), "1", str(i), "1", "t", "9"] for i in range(100)])
    write_csv(spare, [["2", "1", str(i), "1", "t", "9"] for i in range(100)])
    first = publish_lap_records(spark, laps, os.path.join(workdir, "stream1"))
    assert sorted(r.ordinal for r in first.collect()) == list(range(200))
    shutil.copy(spare, os.path.join(laps, "split_2.csv"))  # lands without Spark taking part
    again = publish_lap_records(spark, laps, os.path.join(workdir, "stream2"))
    assert sorted(r.ordinal for r in again.collect()) == list(range(300))


def test_publishing_the_first_rows_reads_only_the_files_that_hold_them(spark, workdir):
    from pitwall.streaming.records import leading_files, publish_lap_records

    laps = os.path.join(workdir, "laps of a season")
    for f in range(5):
        write_csv(os.path.join(laps, f"split_{f}.csv"), [[str(f), "1", str(i), "1", "t", "9"] for i in range(10)])
    for n, files in ((0, 1), (10, 1), (11, 2), (21, 4), (50, 5), (99, 5)):
        assert [p[-11:] for p in leading_files(spark, laps, n)] == [f"split_{f}.csv" for f in range(files)]
        got = publish_lap_records(spark, laps, os.path.join(workdir, f"stream{n}"), first_n=n)
        assert sorted(r.ordinal for r in got.collect()) == list(range(min(n, 50)))


def test_streaming_publisher_numbers_records_in_publish_order(spark, workdir):
    import json

    from pitwall.streaming.records import entity_key, publish_lap_files_stream, read_published

    laps = os.path.join(workdir, "laps")
    expected = []
    for f in range(3):
        rows = [[str(10 + f), str(i % 3), str(i), str(i % 20), "1:30.000", ""] for i in range(50)]
        write_csv(os.path.join(laps, f"split_{f}.csv"), rows)
        expected.extend(rows)
    stream, ckpt = os.path.join(workdir, "stream"), os.path.join(workdir, "ckpt")
    publish_lap_files_stream(spark, laps, stream, ckpt, partition_key=entity_key(), files_per_batch=1)
    # a rerun on the same checkpoint publishes nothing new
    publish_lap_files_stream(spark, laps, stream, ckpt, partition_key=entity_key(), files_per_batch=1)
    recs = read_published(spark, stream).orderBy("ordinal").collect()
    assert len(recs) == len(expected)
    assert len({r.ordinal for r in recs}) == len(recs)
    got = sorted((json.loads(r.payload)["race_id"], int(json.loads(r.payload)["lap"]), r.partition_key)
                 for r in recs)
    want = sorted((row[0], int(row[2]), f"{row[0]}-{row[1]}") for row in expected)
    assert got == want
    # within a file, seq follows line order
    by_file = {}
    for r in recs:
        p = json.loads(r.payload)
        by_file.setdefault(p["race_id"], []).append(int(p["lap"]))
    assert all(v == sorted(v) for v in by_file.values())
    assert json.loads(recs[0].payload)["milliseconds"] == ""
    first = json.loads(recs[0].payload)
    assert recs[0].partition_key == f"{first['race_id']}-{first['driver_id']}"


def test_records_are_sorted_before_they_are_encoded(spark, workdir):
    from pitwall.streaming.records import lap_records, publish

    rows = spark.createDataFrame([("1", "2", str(i), "1", "t", "9", i) for i in (3, 1, 2)],
                                 [*(f.source for f in LAP_TIMES.fields), "place"]).coalesce(1)
    records = lap_records(rows, "place")
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index(" AS data#") < plan.index("Sort ")  # the plan lists the last step first
    publish(records, os.path.join(workdir, "stream"), in_order=True)
    assert [r.seq for r in spark.read.parquet(os.path.join(workdir, "stream")).collect()] == [1, 2, 3]
