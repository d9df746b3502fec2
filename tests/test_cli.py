import os

from pitwall.cli import main

from tests.rawfiles import write_csv, write_json_array, write_json_lines


def test_cli_runs_ingest_fact_publish_stream_and_compact(spark, workdir):
    raw = os.path.join(workdir, "raw")
    write_csv(os.path.join(raw, "lap_times", "a.csv"), [["1", "1", "1", "2", "1:30.000", "90000"],
                                                        ["1", "1", "2", "1", "1:29.000", "89000"]])
    write_json_lines(os.path.join(raw, "drivers.json"), [{"driverId": 1, "forename": "Ada"}])
    out = main(["ingest", raw, os.path.join(workdir, "processed"),
                "--store", f"catalog:{os.path.join(workdir, 'db')}", "--schema", "cli_f1"], spark)
    assert out["tables"] == {"lap_times": 2, "drivers": 1}

    stream, table = os.path.join(workdir, "stream"), os.path.join(workdir, "table")
    main(["publish", os.path.join(raw, "lap_times"), stream, "--entity-keys"], spark)
    main(["lap-stream", stream, table, os.path.join(workdir, "ckpt"),
          "--rejects", os.path.join(workdir, "rejects")], spark)
    assert main(["compact", table], spark)["version"] == 0
    rows = sorted((r.lap, r.position) for r in
                  spark.read.parquet(os.path.join(table, "compacted", "v=0")).collect())
    assert rows == [("1", "2"), ("2", "1")]


def test_cli_refresh_from_a_listed_source(spark, workdir):
    from pitwall.sinks.stores import CatalogStore

    bucket = os.path.join(workdir, "bucket")
    write_csv(os.path.join(bucket, "circuits.csv"), [["1", "a", "A", "l", "c", "1.5", "2.5", "10", "u"]],
              header=["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
    write_csv(os.path.join(bucket, "races", "r.csv"), [["10", "2001", "1", "1", "GP", "2001-03-04", "\\N", "u"]],
              header=["raceId", "year", "round", "circuitId", "name", "date", "time", "url"])
    write_json_lines(os.path.join(bucket, "drivers", "d.json"), [{"driverId": 1}, {"driverId": 2}])
    write_json_lines(os.path.join(bucket, "constructors.json"), [{"constructorId": 7, "name": "Olro"}])
    write_json_lines(os.path.join(bucket, "results", "r.json"), [
        {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 7, "position": 1,
         "laps": 58, "fastestLapSpeed": "\\N", "statusId": 1},
        {"resultId": 2, "raceId": 10, "driverId": 2, "constructorId": 7, "position": "\\N",
         "laps": 20, "fastestLapSpeed": "201.5", "statusId": 3}])
    write_json_array(os.path.join(bucket, "qualifying", "q.json"), [
        {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 7, "position": "1"},
        {"qualifyId": 2, "raceId": 10, "driverId": 2, "constructorId": 7, "position": "2"}])
    open(os.path.join(bucket, ".DS_Store"), "wb").write(b"\0")
    out = main(["refresh", "-", bucket, os.path.join(workdir, "lake"),
                "--store", f"catalog:{os.path.join(workdir, 'db')}", "--schema", "cli_refresh",
                "--warehouse", f"catalog:{os.path.join(workdir, 'wh')}"], spark)
    assert out["tables"] == ["fact_races_results"]
    fact = CatalogStore(spark, os.path.join(workdir, "wh"), "warehouse").read(None, "fact_races_results")
    rows = {r.result_id: r for r in fact.collect()}
    assert rows[1].has_made_pole_and_won == 1 and rows[1].fastest_lap_speed == 0.0
    assert rows[2].has_abandoned == 1 and rows[2].fastest_lap_speed == 201.5
    assert os.path.exists(os.path.join(workdir, "lake", "raw", ".DS_Store"))
