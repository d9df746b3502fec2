"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import os

import pytest

from pitwall.plans.fact import fact_races_results
from pitwall.sources.raw_files import read_dataset
from pitwall.specs import RESULTS, TableSpec

from tests.rawfiles import write_json_lines

SLOW_OR_WRONG = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin")


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_unknown_file_type_is_rejected():
    with pytest.raises(ValueError, match="unknown file type"):
        TableSpec("x", "xml", fields=())


def test_ingest_and_fact_plans_stay_in_the_jvm(spark, workdir):
    p = os.path.join(workdir, "results.json")
    write_json_lines(p, [{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": "1"}])
    results = read_dataset(spark, p, RESULTS)
    assert not any(s in _plan(results) for s in SLOW_OR_WRONG)
    races = spark.createDataFrame([(1, 2000, 1)], "race_id int, year int, circuit_id int")
    dims = dict(drivers=spark.createDataFrame([(1,)], "driver_id int"),
                constructors=spark.createDataFrame([(1, "a")], "constructor_id int, name string"),
                circuits=spark.createDataFrame([(1,)], "circuit_id int"),
                qualifying=spark.createDataFrame([(1, 1, 1)], "race_id int, driver_id int, position int"))
    fact = fact_races_results(results, races, **dims)
    plan = _plan(fact)
    assert not any(s in plan for s in SLOW_OR_WRONG)
    # only the seven results fields the fact table needs are read
    assert ("ReadSchema: struct<resultId:string,raceId:string,driverId:string,constructorId:string,"
            "position:string,laps:string,fastestLapSpeed:string>") in plan


def test_tables_bucketed_alike_join_without_a_shuffle(spark, workdir):
    from pitwall.sinks.stores import CatalogStore

    store = CatalogStore(spark, workdir)
    rows = [(i % 50, i % 7, i) for i in range(2000)]
    for name in ("big_a", "big_b"):
        df = spark.createDataFrame(rows, "race_id int, driver_id int, v int")
        store.replace(df, "layout_test", name, bucket_by=["race_id", "driver_id"], buckets=8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("layout_test", "big_a").join(store.read("layout_test", "big_b"),
                                                         ["race_id", "driver_id"])
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == sum(1 for a in rows for b in rows if a[:2] == b[:2])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
