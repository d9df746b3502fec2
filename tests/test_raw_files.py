import json
import os

from pitwall.sources.raw_files import read_dataset
from pitwall.specs import CIRCUITS, LAP_TIMES, PIT_STOPS, RESULTS

from tests.rawfiles import write_csv, write_json_array


def test_csv_with_header_binds_by_position(spark, workdir):
    p = os.path.join(workdir, "circuits.csv")
    write_csv(p, [
        ["1", "graarden", 'Graarden, Grand Prix "Nord"', "Venmoka", "Øst", "-18.44654", "73.5", "-30", "u1"],
        ["2", "b", "B", "loc", "c", "\\N", "1.5", "\\N", "u2"],
        ["3", "short"],
    ], header=["cid", "ref", "nm", "loc", "ctry", "la", "lo", "al", "url"])
    rows = {r.circuit_id: r for r in read_dataset(spark, p, CIRCUITS).collect()}
    assert rows[1].circuit_name == 'Graarden, Grand Prix "Nord"'
    assert rows[1].country == "Øst" and rows[1].altitud == -30
    assert abs(rows[1].latitud - (-18.44654)) < 1e-4
    assert rows[2].latitud is None and rows[2].altitud is None and rows[2].longitud == 1.5
    assert rows[3].circuit_ref == "short" and rows[3].url is None
    assert read_dataset(spark, p, CIRCUITS).columns == CIRCUITS.columns


def test_headerless_split_files_form_one_table(spark, workdir):
    d = os.path.join(workdir, "lap_times")
    write_csv(os.path.join(d, "lap_times_split_1.csv"), [["1", "1", "1", "\\N", "1:31.250", "91250"]])
    write_csv(os.path.join(d, "lap_times_split_2.csv"), [["1", "1", "2", "3", None, "90000"],
                                                         ["1", "1", "2", "3", None, "90000"]])
    rows = sorted(read_dataset(spark, d, LAP_TIMES).collect())
    assert rows == [(1, 1, 1, None, "1:31.250", 91250), (1, 1, 2, 3, None, 90000),
                    (1, 1, 2, 3, None, 90000)]


def test_json_lines_by_key_with_dirty_values(spark, workdir):
    p = os.path.join(workdir, "results.json")
    lines = [
        {"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 2, "position": "\\N",
         "positionText": "R", "points": "12.5", "fastestLapSpeed": 218.300, "fastestLap": "37",
         "statusId": 1, "undeclared": "x"},
        {"resultId": 2, "raceId": 1, "driverId": 2, "constructorId": 2, "position": 1, "points": 25,
         "fastesLap": "5", "fastestLap": "6", "statusId": 1, "RACEID": 9},
    ]
    with open(p, "w") as f:
        for r in lines:
            f.write(json.dumps(r) + "\n")
        f.write("{broken\n")  # a deliberately broken line, made up for the test
    rows = read_dataset(spark, p, RESULTS).collect()
    assert len(rows) == 3
    by_id = {r.result_id: r for r in rows}
    assert by_id[1].position is None and by_id[1].position_text == "R"
    assert by_id[1].points == 12.5 and by_id[1].fastest_lap == 37
    assert by_id[1].fastest_lap_speed == "218.3" or by_id[1].fastest_lap_speed.startswith("218.3")
    assert by_id[2].position == 1 and by_id[2].fastest_lap == 5 and by_id[2].race_id == 1
    assert by_id[None] == tuple([None] * len(RESULTS.fields))


def test_multiline_json_arrays(spark, workdir):
    d = os.path.join(workdir, "pit_stops")
    write_json_array(os.path.join(d, "a.json"), [
        {"raceId": 1, "driverId": 1, "stop": "1", "lap": "29", "time": "15:04:20",
         "duration": "52.951", "milliseconds": "52951"},
        {"raceId": 1, "driverId": 2, "stop": "1", "lap": "x", "time": "15:05:20",
         "duration": "1:02.100", "milliseconds": "\\N"},
    ])
    write_json_array(os.path.join(d, "b.json"), [{"raceId": 2, "driverId": 1, "stop": "2"}])
    rows = sorted(read_dataset(spark, d, PIT_STOPS).collect(), key=lambda r: (r.race_id, r.driver_id))
    assert rows[0] == (1, 1, 1, 29, "15:04:20", "52.951", 52951)
    assert rows[1] == (1, 2, 1, None, "15:05:20", "1:02.100", None)
    assert rows[2] == (2, 1, 2, None, None, None, None)


def test_csv_rows_too_long_are_truncated_and_quoted_empty_is_null(spark, workdir):
    p = os.path.join(workdir, "laps.csv")
    with open(p, "w") as f:
        f.write('1,2,3,4,"1:30.000",90000,extra,fields\n1,2,4,"",\\N,\n')
    rows = sorted(read_dataset(spark, p, LAP_TIMES).collect(), key=lambda r: r.lap)
    assert rows == [(1, 2, 3, 4, "1:30.000", 90000), (1, 2, 4, None, "\\N", None)]


def test_truncated_multiline_file_gives_one_null_row(spark, workdir):
    d = os.path.join(workdir, "pit_stops")
    os.makedirs(d)
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write('[{"raceId": 1, "driverId": 1, "stop": "1"}, {"raceId": 1, "driv')
    rows = read_dataset(spark, d, PIT_STOPS).collect()
    assert rows == [tuple([None] * len(PIT_STOPS.fields))]


def test_json_lines_read_as_one_document_keeps_the_first_record(spark, workdir):
    d = os.path.join(workdir, "pit_stops_lines")
    os.makedirs(d)
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write('{"raceId": 1, "driverId": 1, "stop": "1"}\n{"raceId": 2, "driverId": 1, "stop": "1"}\n')
    rows = read_dataset(spark, d, PIT_STOPS).collect()
    assert [r.race_id for r in rows] == [1]
