import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pitwall.plans.fact import FACT_COLUMNS, fact_races_results, fact_sql


def _tables(spark, speed="218.300", results_extra=(), quali_extra=()):
    results = spark.createDataFrame(
        [(1, 10, 100, 7, 1, 58, speed), (2, 10, 101, 7, None, 30, "\\N"),
         (3, 10, 102, 8, 2, 58, None), (4, 10, 999, 7, 3, 58, "200.1"),  # unknown driver
         (5, 11, 100, 7, 1, 58, "201.0"),  # race at an unknown circuit
         (6, 10, 103, 7, 4, 58, "199.0"),  # no qualifying row
         *results_extra],
        "result_id int, race_id int, driver_id int, constructor_id int, position int, laps int, "
        "fastest_lap_speed string")
    races = spark.createDataFrame([(10, 2001, 1), (11, 2002, 99)], "race_id int, year int, circuit_id int")
    drivers = spark.createDataFrame([(100,), (101,), (102,), (103,)], "driver_id int")
    constructors = spark.createDataFrame([(7, "Olro"), (8, "Nikar")], "constructor_id int, name string")
    circuits = spark.createDataFrame([(1,)], "circuit_id int")
    qualifying = spark.createDataFrame(
        [(10, 100, 1), (10, 101, 2), (10, 102, None), (11, 100, 1), *quali_extra],
        "race_id int, driver_id int, position int")
    return dict(results=results, races=races, drivers=drivers, constructors=constructors,
                circuits=circuits, qualifying=qualifying)


def test_fact_rows_and_flags(spark):
    rows = {r.result_id: r for r in fact_races_results(**_tables(spark)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].has_made_pole_and_won == 1 and rows[1].has_won == 1 and rows[1].has_finished == 1
    assert rows[1].fastest_lap_speed == pytest.approx(218.3)
    assert rows[2].has_abandoned == 1 and rows[2].has_finished == 0 and rows[2].fastest_lap_speed == 0.0
    assert rows[3].q_position is None and rows[3].fastest_lap_speed is None
    assert rows[3].has_made_pole_and_won == 0 and rows[3].constructor_name == "Nikar"
    for r in rows.values():
        assert r.has_finished + r.has_abandoned == 1
        assert r.has_made_pole_and_won <= r.has_won <= r.has_finished


def test_fact_columns_and_types(spark):
    df = fact_races_results(**_tables(spark))
    assert df.columns == FACT_COLUMNS
    types = dict(df.dtypes)
    assert types["fastest_lap_speed"] == "double" and types["has_won"] == "int"
    assert types["position"] == "int" and types["q_position"] == "int"


def test_duplicates_multiply(spark):
    t = _tables(spark, results_extra=[(1, 10, 100, 7, 1, 58, "218.300")],
                quali_extra=[(10, 100, 3)])
    rows = [r for r in fact_races_results(**t).collect() if r.result_id == 1]
    assert len(rows) == 4


def test_bad_speed_fails_the_job(spark):
    with pytest.raises((Py4JJavaError, PySparkException)):
        fact_races_results(**_tables(spark, speed="fast")).collect()


def test_sql_text_matches_dataframe_form(spark):
    t = _tables(spark)
    for name, df in t.items():
        df.createOrReplaceTempView(f"t_{name}")
    via_sql = spark.sql(fact_sql({n: f"t_{n}" for n in t}))
    assert via_sql.columns == FACT_COLUMNS
    assert sorted(via_sql.collect()) == sorted(fact_races_results(**t).collect())


def test_bad_speed_fails_even_without_ansi_mode(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises((Py4JJavaError, PySparkException), match="not a number"):
            fact_races_results(**_tables(spark, speed="fast")).collect()
        good = {r.result_id: r.fastest_lap_speed for r in fact_races_results(**_tables(spark)).collect()}
        assert good[1] == pytest.approx(218.3) and good[2] == 0.0 and good[3] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
