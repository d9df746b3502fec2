import base64
import datetime
import json

import pytest

AT = datetime.datetime(2020, 1, 1)


def _rec(seq, data):
    return (seq, "lap", data, AT)


def b64(obj_text):
    return base64.b64encode(obj_text.encode()).decode()


def _records(spark):
    # Made-up lap records for the test, several deliberately corrupted.
    lap = {"race_id": "50", "driver_id": "1", "lap": "1", "position": "1", "time": "1:36.401",
           "milliseconds": "96401"}
    return spark.createDataFrame([
        _rec(1, b64(json.dumps(lap))),
        _rec(2, b64(json.dumps({**lap, "sector_1": "30.1", "position": None}))),
        _rec(3, b64(json.dumps({"race_id": "50", "driver_id": "1", "lap": "2"}))),
        _rec(4, "%%not-base64"),
        _rec(5, b64('{"race_id": "50"')),  # truncated JSON
        _rec(6, b64("[1, 2]")),
        _rec(7, base64.b64encode(b"\xff\xfe{}").decode()),
        _rec(8, b64(json.dumps({"driver_id": "1", "lap": "3"}))),
        _rec(9, b64(json.dumps(lap)).rstrip("=")),  # unpadded
        _rec(10, b64(json.dumps({**lap, "lap": 3, "Race_ID": "x"}))),
    ], "seq long, partitionKey string, data string, arrivedAt timestamp")


def test_records_carry_single_line_base64_in_any_session(spark):
    from pitwall.streaming.records import CHUNKED_BASE64, single_line_base64_session, to_records

    long_text = json.dumps({"race_id": "1", "driver_id": "2", "lap": "3", "note": "x" * 300})
    before = spark.conf.get(CHUNKED_BASE64)
    for session in (spark, single_line_base64_session(spark)):
        df = session.createDataFrame([(0, long_text)], "ordinal long, payload string")
        data = to_records(df).first().data
        assert "\n" not in data and "\r" not in data
        assert base64.b64decode(data, validate=True).decode() == long_text
    assert spark.conf.get(CHUNKED_BASE64) == before
