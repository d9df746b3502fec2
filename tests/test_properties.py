"""Property tests: typing and decoding against plain-Python statements of the rules."""

import base64
import binascii
import datetime
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.typing import typed

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

numberish = st.text(alphabet="0123456789+-. eE\\N\t\n\x00", min_size=0, max_size=12)
dateish = st.builds(lambda y, m, d, sep: f"{y}{sep}{m:02d}{sep}{d:02d}",
                    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
                    st.sampled_from(["-", "/", ""]))


def int_rule(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def float_rule(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    return float(t)


def date_rule(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return datetime.date.fromisoformat(t)
    except ValueError:
        return None


def _typed_values(spark, texts, spec_type):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", typed(F.col("t"), spec_type).alias("v")).collect()
    return [r.v for r in sorted(rows)]


@SETTINGS
@given(st.lists(st.one_of(numberish, st.none()), min_size=1, max_size=200))
def test_int_typing_matches_rule(spark, texts):
    assert _typed_values(spark, texts, "int") == [int_rule(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(numberish, st.none()), min_size=1, max_size=200))
def test_float_typing_matches_rule(spark, texts):
    for got, t in zip(_typed_values(spark, texts, "float"), texts):
        want = float_rule(t)
        assert (got is None) == (want is None), t
        if want is not None:
            assert abs(got - want) <= 1e-6 * max(1.0, abs(want)), t


@SETTINGS
@given(st.lists(st.one_of(dateish, numberish, st.none()), min_size=1, max_size=200))
def test_date_typing_matches_rule(spark, texts):
    assert _typed_values(spark, texts, "date") == [date_rule(t) for t in texts]


FIELDS = ("race_id", "driver_id", "lap", "position", "time", "milliseconds")
value = st.one_of(st.none(), st.text(max_size=8))
payload = st.dictionaries(st.sampled_from(FIELDS + ("sector_1", "Lap", "x")), value, max_size=8)
# Generated payloads are made up for the test; some are deliberately corrupted.
corruption = st.sampled_from(["none", "truncate_json", "strip_padding", "bad_char", "not_object"])


def _encode(obj, how):
    text = json.dumps(obj, ensure_ascii=False)
    if how == "truncate_json":
        text = text[:-1]
    if how == "not_object":
        text = json.dumps(list(obj.values()))
    data = base64.b64encode(text.encode("utf-8")).decode()
    if how == "strip_padding" and data.endswith("="):
        data = data.rstrip("=")
    if how == "bad_char":
        data = "*" + data
    return data


def _model(data):
    if not re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", data):
        return "not_base64", None
    try:
        obj = json.loads(base64.b64decode(data, validate=True).decode("utf-8"))
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    return None, obj


@SETTINGS
@given(st.lists(st.one_of(numberish, st.none()), min_size=1, max_size=200))
def test_int_typing_ignores_the_ansi_setting(spark, texts):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _typed_values(spark, texts, "int") == [int_rule(t) for t in texts]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


key_seq = st.tuples(st.integers(0, 15), st.integers(0, 30))
