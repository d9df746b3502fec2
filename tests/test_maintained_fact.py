"""The maintained fact table against the one computed anew, after every batch of made-up changes."""

import random
from collections import Counter

import pytest

from pitwall.plans.fact import FACT_INPUTS, fact_races_results
from pitwall.plans.maintained_fact import WEIGHT, MaintainedFact, source_schema


def random_row(pick, table):
    """Few different ids and values, so that rows refer to each other and repeat."""
    some = lambda top: pick.choice([None, *range(1, top)])
    return {"results": lambda: (pick.randint(1, 40), some(5), some(6), some(4), some(3), 58, pick.choice(["\\N", "201.5", None])),
            "races": lambda: (some(5), 2000 + pick.randint(0, 1), some(4)), "drivers": lambda: (some(6),),
            "constructors": lambda: (some(4), pick.choice(["Olro", "Nikar"])), "circuits": lambda: (some(4),),
            "qualifying": lambda: (some(5), some(6), some(3))}[table]()


def frame(spark, table, changes):
    row = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in source_schema(table) if f.name != WEIGHT)
    return spark.createDataFrame(changes, f"before struct<{row}>, after struct<{row}>")


def plain(spark, tables):
    return Counter(tuple(r) for r in fact_races_results(**{
        t: frame(spark, t, [(None, row) for row in rows.elements()]).select("after.*") for t, rows in tables.items()}).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_table_computed_anew_after_every_batch(spark, workdir, seed):
    pick = random.Random(seed)
    tables = {t: Counter() for t in FACT_INPUTS}
    fact = MaintainedFact(spark, f"{workdir}/fact")
    for batch in range(4):
        changes = {}
        for table in pick.sample(FACT_INPUTS, 6 if batch < 2 else 2):
            held, sent = tables[table], []
            for _ in range(pick.randint(5, 30)):
                old = pick.choice([None, *held.elements()])
                new = random_row(pick, table) if old is None or pick.random() < 0.6 else None
                held.subtract([old] if old else [])
                held.update([new] if new else [])
                tables[table] = held = +held
                sent.append((old, new))
            changes[table] = frame(spark, table, sent)
        fact.apply(changes, batch)
        assert Counter(tuple(r) for r in fact.read().collect()) == plain(spark, tables)
        fact.apply(changes, batch)  # delivered twice
        if batch == 2:
            fact.compact()
    assert Counter(tuple(r) for r in fact.read().collect()) == plain(spark, tables)


def test_a_batch_that_broke_off_is_redone(spark, workdir, monkeypatch):
    rows = {"results": (1, 10, 100, 7, 1, 58, "201.5"), "races": (10, 2001, 1), "drivers": (100,), "constructors": (7, "Olro"),
            "circuits": (1,), "qualifying": (10, 100, 1)}
    changes = {t: frame(spark, t, [(None, row)]) for t, row in rows.items()}
    fact = MaintainedFact(spark, f"{workdir}/fact")
    assert fact.read().count() == 0
    with monkeypatch.context() as broken:
        broken.setattr("pitwall.plans.maintained_fact.fact_races_results", lambda **_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact.apply(changes, 5)
    assert fact.read().count() == 0
    fact.apply(changes, 5)
    assert [r.result_id for r in fact.read().collect()] == [1]
    with pytest.raises(ValueError):
        fact.apply(changes, 4)


def test_changes_of_other_columns_touch_no_fact_row(spark, workdir):
    fact = MaintainedFact(spark, f"{workdir}/fact")
    fact.apply({"drivers": frame(spark, "drivers", [((100,), (100,))])}, 0)
    assert spark.read.parquet(f"{workdir}/fact/changes/drivers/batch=0").count() == 0
