"""Undeclared references against a comparison of every column with every key."""

import random
from collections import Counter

from pitwall.plans.references import find_references


def plain_references(tables, max_broken):
    columns = {}
    for name, (schema, rows) in tables.items():
        for i, column in enumerate(c.split()[0] for c in schema.split(", ")):
            columns[name, column] = [None if r[i] in (None, "\\N") else str(r[i]) for r in set(rows)]
    keys = {c: set(v) for c, v in columns.items() if v and None not in v and len(set(v)) == len(v)}
    found, broken = set(), set()
    for (table, column), values in columns.items():
        values = [v for v in values if v is not None]
        for (key_table, key_column), key in keys.items():
            lost = Counter(v for v in values if v not in key)
            if table != key_table and values and sum(lost.values()) <= max_broken * len(values):
                found.add((table, column, key_table, key_column, len(values), sum(lost.values()), len(lost)))
                broken |= {(table, column, key_table, key_column, v, n) for v, n in lost.items()}
    return found, broken


def test_references_equal_comparing_all_columns(spark, workdir):
    pick = random.Random(5)
    tables = {
        "races": ("raceId long, circuitId long, round string", [(i, pick.choice([1, 2, 3, 3, 3]), str(i % 7)) for i in range(40)]),
        "circuits": ("circuitId long, name string, alt string", [(1, "a", "7"), (2, "b", "\\N"), (3, "c", None)]),
        "results": ("id long, raceId long, place string",
                    [(i, 999 if i % 40 == 7 else pick.randrange(40), pick.choice(["1", "2", "\\N", None])) for i in range(300)]),
        "empty": ("id long, raceId long", []),
        "blank": ("code string, other string", [("\\N", None), ("\\N", "x")]),
    }
    tables["results"][1].extend(tables["results"][1][:50])
    got = find_references({n: spark.createDataFrame(rows, schema) for n, (schema, rows) in tables.items()}, workdir)
    found, broken = plain_references(tables, 0.05)
    assert ("results", "raceId", "races", "raceId") in {f[:4] for f in found} and broken
    assert sorted(map(tuple, got.collect())) == sorted(found)
    pair = ["table_name", "column_name", "key_table", "key_column"]
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/broken_values").select(*pair, "value", "rows").collect())) == sorted(broken)
