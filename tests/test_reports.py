"""Standings, stints, audits and the lap history on small hand-made rows."""

import base64
import json

import pytest
from pyspark.errors import PySparkException

from pitwall.plans import reports
from pitwall.specs import CIRCUITS
from pitwall.streaming import history
from pitwall.streaming.records import unnest_deliveries


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_standings_count_copies_once_and_share_ranks(spark):
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, None)], "race_id int, year int")
    results = spark.createDataFrame(
        [(1, 1, 10, 5, 1, 25.0), (1, 1, 10, 5, 1, 25.0), (2, 1, 11, 5, 2, 0.1), (3, 2, 11, 6, 3, 0.2), (4, 2, 12, 6, 4, 0.3),
         (5, 2, 13, 6, None, None), (6, 3, 13, 6, 1, 25.0), (7, 9, 13, 6, 1, 25.0)],
        "result_id int, race_id int, driver_id int, constructor_id int, position int, points float")
    # 0.1 + 0.2 equals 0.3 only in decimals.
    assert rows(reports.season_standings(results, races)) == [
        (2020, "constructor", 5, 25.1, 1, 1), (2020, "constructor", 6, 0.5, 0, 2),
        (2020, "driver", 10, 25.0, 1, 1), (2020, "driver", 11, 0.3, 0, 2), (2020, "driver", 12, 0.3, 0, 2),
        (2020, "driver", 13, 0.0, 0, 4)]


def test_a_stop_ends_the_stint_with_its_own_lap(spark):
    laps = spark.createDataFrame(
        [(1, 7, n, 1, "t", ms) for n, ms in [(1, 100), (2, 90), (2, 90), (3, None), (4, 80), (None, 5)]] + [(1, 8, 1, 2, "t", None)],
        "race_id int, driver_id int, lap int, position int, time string, milliseconds int")
    stops = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (1, 7, 3), (1, 7, None), (1, 9, 1)], "race_id int, driver_id int, lap int")
    assert rows(reports.race_stints(laps, stops)) == [
        (1, 7, 1, 1, 2, 2, 95.0, 90), (1, 7, 2, 3, 3, 1, None, None), (1, 7, 3, 4, 4, 1, 80.0, 80), (1, 8, 1, 1, 1, 1, None, None)]


def test_fact_coverage_names_the_missing_match(spark):
    def ids(name, *values):
        return spark.createDataFrame([(v,) for v in values], f"{name} int")

    results = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, 2, 1), (2, 1, 2, 1), (3, 2, 1, 1), (4, 9, 9, 9), (5, 1, 3, 1)],
        "result_id int, race_id int, driver_id int, constructor_id int")
    races = spark.createDataFrame([(1, 1), (2, None)], "race_id int, circuit_id int")
    qualifying = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "race_id int, driver_id int")
    found = reports.fact_coverage(results, races, ids("driver_id", 1, 2, 3), ids("constructor_id", 1), ids("circuit_id", 1), qualifying)
    assert rows(found.drop("race_id", "driver_id", "constructor_id")) == [
        (2, 2, False, False, False, False, 1, 2), (3, 1, False, False, False, True, 1, 0),
        (4, 1, True, True, True, True, 0, 0), (5, 1, False, False, False, False, 0, 0)]


def test_typing_losses_tell_markers_from_broken_values(spark):
    raw = spark.createDataFrame([("1", "\\N", "\\N"), ("2", "12.5", None), ("3", "7", "x")], "circuitId string, alt string, name string")
    found = {r[1]: tuple(r)[2:] for r in reports.typing_losses(raw, CIRCUITS).collect()}
    assert found["altitud"] == (3, 0, 1, 1) and found["circuit_name"] == (3, 1, 1, 0) and found["url"] == (3, 3, 0, 0)
    assert [r.rows for r in reports.typing_losses(raw.where("false"), CIRCUITS).collect()] == [0] * len(CIRCUITS.fields)


def record(seq, lap, position):
    """A made-up delivered record."""
    data = base64.b64encode(json.dumps({"race_id": "1", "driver_id": "2", "lap": lap, "position": position}).encode()).decode()
    return seq, "lap", data, None


def test_lap_versions_and_the_table_at_an_earlier_time(spark):
    records = spark.createDataFrame(
        [record(5, "1", "3"), record(1, "1", "4"), record(1, "1", "4"), record(3, "2", "9"), (4, "lap", "?", None)],
        "seq long, partitionKey string, data string, arrivedAt timestamp")
    assert rows(history.lap_versions(records), "seq", "replaced_by") == [(1, 5), (3, None), (5, None)]
    assert rows(history.lap_versions(records, as_of=4), "seq", "position") == [(1, "4"), (3, "9")]


def test_reconciled_laps_compare_text_and_nulls(spark, workdir):
    schema = "race_id string, driver_id string, lap string, position string, time string, milliseconds string"
    streamed = spark.createDataFrame([("1", "1", "1", "2", None, "5"), ("1", "1", "2", "2", "t", "5"), ("2", "1", "1", "1", "t", "5")], schema)
    loaded = spark.createDataFrame([("1", "1", "1", "2", None, "5"), ("1", "1", "1", "2", None, "5"), ("1", "1", "2", "\\N", "t", "5"),
                                    ("3", "1", "1", None, None, None)], schema)
    assert rows(history.reconcile_laps(streamed, loaded, f"{workdir}/out")) == [("1", 1, 1, 0, 0), ("2", 0, 0, 1, 0), ("3", 0, 0, 0, 1)]
    changed = spark.read.parquet(f"{workdir}/out/changed").first()
    assert (changed.lap, changed.stream.position, changed.batch.position) == ("2", "2", "\\N")


def test_deliveries_give_their_records_in_order(spark):
    made_up = [{"kinesis": {"sequenceNumber": n, "partitionKey": "lap", "data": "not base64"}} for n in ("7", "7", "9")]
    texts = spark.createDataFrame([(json.dumps({"Records": made_up}),), ('{"Records": []}',)], "value string").selectExpr(
        "timestamp_seconds(0) as timestamp", "value")
    assert rows(unnest_deliveries(texts), "ordinal", "seq", "data") == [(0, 7, "not base64"), (1, 7, "not base64"), (2, 9, "not base64")]
    with pytest.raises(PySparkException, match="delivery without Records"):
        unnest_deliveries(texts.selectExpr("timestamp", "'{}' as value")).collect()


def test_points_of_any_size_add_up(spark):
    """Made-up points at both ends of what a season table has to hold."""
    results = spark.createDataFrame([(1, 1, 7, 1, 1, 1e20), (2, 1, 8, 2, 2, 1e-11), (3, 1, 8, 2, 3, 1e-11)],
                                    "result_id int, race_id int, driver_id int, constructor_id int, position int, points float")
    races = spark.createDataFrame([(1, 2020)], "race_id int, year int")
    got = {r.competitor_id: r.points for r in reports.season_standings(results, races).where("kind = 'driver'").collect()}
    assert got == {7: 1e20, 8: 2e-11}
