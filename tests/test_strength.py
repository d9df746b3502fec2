"""Driver strengths against a plain solver."""

import random

import numpy as np

from pitwall.plans import strength
from pitwall.plans.strength import driver_strength

RESULTS = "result_id int, race_id int, driver_id int, position int"


def plain_strengths(rows):
    """Newton's method on the whole problem at once."""
    rows = [r for r in set(rows) if r[3] is not None]
    drivers = sorted({r[2] for r in rows})
    log = np.zeros(len(drivers))
    for _ in range(100):
        slope, bend = log.copy(), np.eye(len(drivers))
        for _, race, driver, place in rows:
            group = [drivers.index(d) for _, r, d, p in rows if r == race and p >= place]
            share = np.bincount(group, np.exp(log[group]), len(drivers))
            share /= share.sum()
            slope += share
            slope[drivers.index(driver)] -= 1
            bend += np.diag(share) - np.outer(share, share)
        step = np.linalg.solve(bend, slope)
        log -= step * min(1, 1 / np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip(drivers, np.exp(log)))


def test_strengths_equal_a_plain_solver(spark):
    pick, rows = random.Random(6), []
    for race in range(12):
        # Driver 1 enters every race; places may be shared, missing, or taken twice by one driver.
        for driver in {1, *pick.choices(range(2, 10), k=5)}:
            place = pick.choice([None, 1, 2, 3, 4, 5, 6]) if driver != 9 else 1
            rows.append((len(rows), race, driver, place))
    rows += [(len(rows), 3, 1, 4), (len(rows) + 1, 99, 50, 1), (len(rows) + 2, 98, 51, None)] + rows[:9]
    got = {r.driver_id: r for r in driver_strength(spark.createDataFrame(rows, RESULTS)).collect()}
    expected = plain_strengths(rows)
    assert got.keys() == expected.keys() and 50 in got and 51 not in got
    assert all(abs(got[d].strength - s) < 1e-6 * s for d, s in expected.items())
    assert got[1].results == len({r for r in rows if r[2] == 1 and r[3] is not None})
    assert abs(np.prod([r.strength for r in got.values()]) - 1) < 1e-6


def test_many_drivers_are_not_broadcast(spark, monkeypatch, capsys):
    results = spark.createDataFrame([(0, 1, 1, 1), (1, 1, 2, 2), (2, 2, 2, 1), (3, 2, 3, 2), (4, 3, 3, 1)], RESULTS)
    expected = {r.driver_id: r.strength for r in driver_strength(results).collect()}
    plans, measured = [], strength._with_slopes

    def noted(*args):
        found = measured(*args)
        found.explain()
        plans.append(capsys.readouterr().out)
        return found

    monkeypatch.setattr(strength, "_with_slopes", noted)
    monkeypatch.setattr(strength, "MAX_BROADCAST_DRIVERS", 2)
    got = {r.driver_id: r.strength for r in driver_strength(results).collect()}
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert got.keys() == expected.keys() and all(abs(got[d] - s) < 1e-6 for d, s in expected.items())


def test_no_results(spark):
    assert driver_strength(spark.createDataFrame([(1, 1, 1, None)], RESULTS)).count() == 0
