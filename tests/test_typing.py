import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.functions.typing import conform, rename_columns, spark_type, typed
from pitwall.specs import Field, TableSpec


@pytest.mark.parametrize("spec_type,text,expected", [
    ("int", "7", 7), ("int", "+7", 7), ("int", "-30", -30), ("int", "\\N", None),
    ("int", "12.5", None), ("int", " 7", None), ("int", "2147483647", 2147483647),
    ("int", "2147483648", None), ("int", "", None), ("int", None, None), ("int", "1e3", None),
    ("float", "12.5", 12.5), ("float", "-18.5", -18.5), ("float", "25", 25.0),
    ("float", "1e3", None), ("float", "NaN", None), ("float", " 4.5", None), ("float", "\\N", None),
    ("date", "1997-07-26", datetime.date(1997, 7, 26)), ("date", "2020-1-1", None),
    ("date", "2020-02-30", None), ("date", "2020-02-03T00", None), ("date", "\\N", None),
    ("varchar", " Ada ", " Ada "), ("varchar", "\\N", "\\N"), ("time", "12:30:00", "12:30:00"),
    ("mystery", "x", "x"),
])
def test_typing_rules(spark, spec_type, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(typed(F.col("t"), spec_type).alias("v")).first()["v"]
    assert got == expected


def test_unknown_type_is_string():
    assert spark_type("time").simpleString() == "string"
    assert spark_type("int").simpleString() == "int"


def test_rename_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "b", "b": "a", "zzz": "ignored"})
    assert out.columns == ["b", "a", "c"]
    assert out.first() == (1, 2, 3)


def test_conform_orders_types_and_uses_alternates(spark):
    spec = TableSpec("t", "json", fields=(
        Field("b", "bee", "int"), Field("a", "ay", "varchar"),
        Field("fastesLap", "fastest_lap", "int", alternates=("fastestLap",))))
    df = spark.createDataFrame([("x", "5", None, "12"), ("y", "\\N", "3", "4")],
                               "a string, b string, fastesLap string, fastestLap string")
    out = conform(df, spec)
    assert out.columns == ["bee", "ay", "fastest_lap"]
    assert sorted(out.collect(), key=repr) == sorted([(5, "x", 12), (None, "y", 3)], key=repr)


@pytest.mark.parametrize("spec_type,text", [
    ("float", "0\n"), ("float", "1.5\n"), ("date", "2020-01-01\n"), ("int", "7\n")])
def test_trailing_line_break_is_not_accepted(spark, spec_type, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(typed(F.col("t"), spec_type).alias("v")).first()["v"] is None
