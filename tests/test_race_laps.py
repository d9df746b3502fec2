"""Gaps, overtakes and pace breaks against plain versions, over made-up races with odd rows."""

import datetime
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from pitwall.plans.race_laps import (cheapest_runs, circuit_lap_records, cut_stints, gap_to_leader, lap_overtakes,
                                       stint_pace_breaks)

LAPS = "race_id int, driver_id int, lap int, position int, time string, milliseconds int"


@pytest.fixture(scope="module")
def laps():
    pick = random.Random(8)
    rows = [(race, driver, lap, pick.choice([None, *range(1, 7)]), "t", pick.choice([None] + 14 * [90, 91, 92, 100, 180]))
            for race in range(1, 6) for driver in range(1, 7) for lap in range(0, pick.randint(1, 15)) if pick.random() > 0.04]
    return rows + rows[:20] + [(1, 1, None, 1, "t", 90)]


def test_gap_to_leader_equals_a_scan_of_each_race(spark, laps):
    done = defaultdict(dict)
    for race, driver, lap, _, _, ms in laps:
        done[race, driver][lap] = ms
    times = defaultdict(list)
    for (race, driver), own in done.items():
        total, lap = 0, 1
        while own.get(lap) is not None:
            total += own[lap]
            times[race].append((total, driver, lap))
            lap += 1
    expected = set()
    for race, passed in times.items():
        for at, driver, lap in passed:
            top, since, leader = min((-n, t, d) for t, d, n in passed if t <= at)
            expected.add((race, driver, lap, at, leader, -top - lap, at - min(t for t, _, n in passed if n == lap)))
    got = [tuple(r) for r in gap_to_leader(spark.createDataFrame(laps, LAPS)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_overtakes_equal_comparing_all_pairs(spark, laps):
    position = {r[:3]: r[3] for r in laps if r[2] is not None and r[3] is not None}
    moved = defaultdict(list)
    for (race, driver, lap), now in position.items():
        if (race, driver, lap - 1) in position:
            moved[race, lap].append((driver, position[race, driver, lap - 1], now))
    expected = {(race, d, lap, sum(b > b2 and n < n2 for _, b2, n2 in rows), sum(b < b2 and n > n2 for _, b2, n2 in rows))
                for (race, lap), rows in moved.items() for d, b, n in rows}
    got = [tuple(r) for r in lap_overtakes(spark.createDataFrame(laps, LAPS)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_cheapest_runs_equal_trying_every_cut():
    from fractions import Fraction

    pick = random.Random(9)
    for _ in range(150):
        values = [pick.choice([0, 3, 6, 20]) for _ in range(pick.randint(1, 9))]
        tried = []
        for n in range(len(values)):
            for cuts in combinations(range(1, len(values)), n):
                runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
                cost = sum(sum((v - Fraction(sum(r), len(r))) ** 2 for v in r) + 9 for r in runs)
                tried.append((cost, n, [0, *cuts]))
        assert cheapest_runs(values, 9) == min(tried)[2]


def test_stints_cut_together_as_one_by_one():
    pick = np.random.default_rng(5)
    # Few different times make many cuts cost the same; the largest would overflow.
    for most, penalty in [(4, 2), (30, 0), (5_000, 10_000_000), (10**7, 10_000_000), (10**10, 50)] * 5:
        lengths = pick.integers(1, 25, 12)
        firsts = np.cumsum(lengths) - lengths
        times = 80_000 + pick.integers(0, most, lengths.sum())
        assert cut_stints(times, firsts, penalty).tolist() == [
            first + run for first, n in zip(firsts, lengths) for run in cheapest_runs(times[first:first + n].tolist(), penalty)]


def test_pace_breaks_within_stints(spark):
    times = [90_000] * 5 + [95_000] * 4 + [None] + [120_000] + [90_000] * 3
    laps = spark.createDataFrame([(1, 7, i, 1, "t", ms) for i, ms in enumerate(times, 1)], LAPS)
    stops = spark.createDataFrame([(1, 7, 12)], "race_id int, driver_id int, lap int")
    assert sorted(tuple(r) for r in stint_pace_breaks(laps, stops).collect()) == [
        (1, 7, 1, 1, 1, 5, 5, 90_000.0), (1, 7, 1, 2, 6, 9, 4, 95_000.0), (1, 7, 1, 3, 11, 11, 1, 120_000.0),
        (1, 7, 1, 4, 12, 12, 1, 90_000.0), (1, 7, 2, 1, 13, 14, 2, 90_000.0)]


def test_lap_records_equal_going_through_the_days(spark, laps):
    day = lambda n: datetime.date(2020, 1, 1) + datetime.timedelta(n)
    races = [(1, 1, day(0)), (2, 1, day(9)), (3, 1, day(9)), (4, 2, day(4)), (5, None, day(1)), (6, 1, None)]
    # Two faster laps on one later day, and one that only equals the record.
    laps = laps + [(3, 2, 30, 1, "t", 80), (2, 9, 30, 1, "t", 80), (7, 1, 1, 1, "t", 1), (8, 4, 2, 1, "t", 80), (9, 4, 2, 1, "t", 70)]
    races += [(8, 1, day(20)), (9, 1, day(31))]
    expected = []
    for circuit in (1, 2):
        record = None
        for date in sorted({d for _, c, d in races if c == circuit and d}):
            ids = {r for r, c, d in races if c == circuit and d == date}
            best = min((ms, race, driver, lap) for race, driver, lap, _, _, ms in laps if race in ids and ms and lap is not None)
            if record is None or best[0] < record[0]:
                if record:
                    expected[-1][-1] = (date - expected[-1][1]).days
                expected.append([circuit, date, *best, record and record[0] - best[0], None])
                record = best
    got = circuit_lap_records(spark.createDataFrame(laps, LAPS), spark.createDataFrame(races, "race_id int, circuit_id int, race_date date"))
    assert sorted(map(list, got.collect()), key=repr) == sorted(expected, key=repr) and len(expected) == 4


def test_empty_tables(spark):
    laps = spark.createDataFrame([], LAPS)
    assert [job.count() for job in (gap_to_leader(laps), lap_overtakes(laps), stint_pace_breaks(laps, laps))] == [0, 0, 0]
