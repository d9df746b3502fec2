import os

import pytest

from pitwall.plans.ingest import DatasetClashError, ingest_dataset, ingest_raw_zone
from pitwall.plans.warehouse import materialize_named_queries, staged_load
from pitwall.sinks.stores import CatalogStore
from pitwall.specs import UnknownDatasetError

from tests.rawfiles import write_csv, write_json_lines


def _zone(root):
    write_csv(os.path.join(root, "circuits.csv"), [["1", "a", "A", "l", "c", "1.5", "2.5", "10", "u"]],
              header=["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
    write_json_lines(os.path.join(root, "drivers", "d_000.json"),
                     [{"driverId": 1, "forename": " Ada "}, {"driverId": 2, "dob": "\\N"}])
    write_json_lines(os.path.join(root, "drivers", "d_001.json"), [{"driverId": 2, "dob": "1990-01-02"}])
    write_csv(os.path.join(root, "weather.csv"), [["x"]])
    write_csv(os.path.join(root, "weather.json"), [["x"]])
    os.makedirs(os.path.join(root, "lap_times"), exist_ok=True)
    open(os.path.join(root, ".DS_Store"), "wb").write(b"\0")


def test_ingest_zone_writes_both_sinks_and_reruns_cleanly(spark, workdir):
    raw, processed = os.path.join(workdir, "raw"), os.path.join(workdir, "processed")
    _zone(raw)
    store = CatalogStore(spark, os.path.join(workdir, "db"))
    for _ in range(2):
        counts = {r.table: r.rows for r in ingest_raw_zone(spark, raw, processed, store, "f1").collect()}
        assert counts == {"circuits": 1, "drivers": 3}
        assert store.read("f1", "drivers").count() == 3
        assert spark.read.parquet(os.path.join(processed, "drivers")).count() == 3
    assert store.read("f1", "drivers").where("forename = ' Ada '").count() == 1


def test_clash_among_loadable_datasets_fails_before_writing(spark, workdir):
    raw = os.path.join(workdir, "raw")
    _zone(raw)
    write_json_lines(os.path.join(raw, "circuits.json"), [{"circuitId": 9}])
    with pytest.raises(DatasetClashError):
        ingest_raw_zone(spark, raw, os.path.join(workdir, "processed"),
                        CatalogStore(spark, os.path.join(workdir, "db")), "f1")
    assert not os.path.exists(os.path.join(workdir, "processed"))


def test_dataset_without_spec_fails_and_writes_nothing(spark, workdir):
    raw = os.path.join(workdir, "raw")
    _zone(raw)
    with pytest.raises(UnknownDatasetError, match="weather"):
        ingest_dataset(spark, os.path.join(raw, "weather.csv"), "weather.csv",
                       os.path.join(workdir, "processed"), CatalogStore(spark, workdir), "f1")
    assert not os.path.exists(os.path.join(workdir, "processed"))


def test_named_queries_and_staged_load(spark, workdir):
    store = CatalogStore(spark, os.path.join(workdir, "db"))
    warehouse = CatalogStore(spark, os.path.join(workdir, "wh"), "warehouse")
    df = spark.createDataFrame([(1, None), (2, 5)], "id int, position int")
    store.replace(df, "f1", "t")
    out = materialize_named_queries({"copy_t": "SELECT id, position FROM `f1`.`t`"}, store, warehouse)
    assert sorted(out["copy_t"].collect(), key=repr) == sorted(df.collect(), key=repr)
    assert dict(out["copy_t"].dtypes)["position"] == "int"
    for _ in range(2):
        back = staged_load(df, warehouse, "f1", "results", os.path.join(workdir, "tmp"))
        assert back.count() == 2


def test_views_over_processed_folders(spark, workdir):
    from pyspark.errors import AnalysisException

    from pitwall.plans.fact import fact_sql
    from pitwall.sources.views import register_parquet_views

    session = spark.newSession()  # its own temporary views
    assert register_parquet_views(session, os.path.join(workdir, "missing")) == []
    with pytest.raises(AnalysisException):
        session.sql(fact_sql()).collect()
    processed = os.path.join(workdir, "processed")
    session.createDataFrame([(1, "x")], "id int, v string").write.parquet(os.path.join(processed, "t1"))
    os.makedirs(os.path.join(processed, "_tmp"))
    assert register_parquet_views(session, processed) == ["t1"]
    assert session.sql("SELECT v FROM t1").first().v == "x"
