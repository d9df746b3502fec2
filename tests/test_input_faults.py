"""Inputs that are easy to read wrongly.  All texts and files here are made up for the test."""

import base64
import os

import pytest
from pyspark.sql import functions as F

from pitwall.functions.outcome import clean_speed
from pitwall.functions.typing import typed
from pitwall.plans.fact import fact_sql
from pitwall.plans.ingest import ingest_raw_zone
from pitwall.sinks.stores import CatalogStore, JdbcStore
from pitwall.sources.raw_files import read_dataset
from pitwall.specs import CIRCUITS
from pitwall.streaming.records import publish_lap_records

PAYLOADS = {
    '{"race_id":"1"}': True, '{"race_id":"1"}\n': True, '\t{"race_id":"1"}': True, "{}": True,
    "{'race_id':'1'}": False, '{"race_id":"1"} {"race_id":"2"}': False, '{"race_id":"1"}}': False,
    '{"race_id":"1"} oops}': False, '{"race_id":"1"},{"race_id":"2"}': False, '{"race_id":"1"}], [{"race_id":"2"}': False,
    '{"race_id":NaN}': False, "null": False, "": False,
}


def test_numbers_with_stray_characters(spark):
    df = spark.createDataFrame([("7",), ("\x7f7",), ("7\x7f",), ("-7",)], "t string")
    assert [r[0] for r in df.select(typed(F.col("t"), "int")).collect()] == [7, None, None, -7]
    for text in ("218.3d", "218.3f"):
        with pytest.raises(Exception, match="not a number"):
            spark.createDataFrame([(text,)], "t string").select(clean_speed(F.col("t"))).collect()


def test_line_break_in_a_quoted_field(spark, workdir):
    with open(f"{workdir}/circuits.csv", "w") as f:
        f.write('circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,a,"Two\nlines",x,y,1.5,2.5,3,u\n')
    rows = read_dataset(spark, f"{workdir}/circuits.csv", CIRCUITS).collect()
    assert [(r.circuit_id, r.circuit_name) for r in rows] == [(1, "Two\nlines")]


def test_empty_dataset_is_an_empty_table(spark, workdir):
    os.makedirs(f"{workdir}/raw")
    open(f"{workdir}/raw/drivers.json", "w").close()
    with open(f"{workdir}/raw/constructors.json", "w") as f:
        f.write('{"constructorId": 1, "name": "A"}\n')
    store = CatalogStore(spark, f"{workdir}/db")
    counts = ingest_raw_zone(spark, f"{workdir}/raw", f"{workdir}/processed", store, "empty_zone").collect()
    assert sorted(map(tuple, counts)) == [("constructors", 1), ("drivers", 0)]
    assert store.read("empty_zone", "drivers").count() == 0


def test_later_publish_gets_later_numbers(spark, workdir):
    os.makedirs(f"{workdir}/laps")
    for position in ("1", "2"):
        with open(f"{workdir}/laps/a.csv", "w") as f:
            f.write(f"10,1,1,{position},1:30.000,90000\n")
        (row,) = publish_lap_records(spark, f"{workdir}/laps", f"{workdir}/stream").collect()
        assert row.ordinal == 0 and f'"position":"{position}"' in row.payload.replace(" ", "")
    assert [r.seq for r in spark.read.parquet(f"{workdir}/stream").orderBy("seq").collect()] == [0, 1]


def test_store_names_the_double_type(spark):
    assert "AS DOUBLE PRECISION)" in fact_sql(double_type=JdbcStore.double_type)
    assert JdbcStore(spark, "jdbc:x:y").properties["fetchsize"] == "10000"
