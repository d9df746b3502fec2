"""The race-results fact table, kept current from changes in its six source tables.

Every change is a row with a weight: 1 for a row that comes, -1 for one that goes; a
correction is both.  The fact table is a join, and a join distributes over sums of
such weighted rows.  So what a batch changes in the fact table is the sum of six
joins, each of one table's changes with the other tables as they stand: the tables
before it as after the batch, those behind it as before.  Fact rows that a batch doesn't
concern are neither read nor written.

Layout under the store's path: ``changes/<table>/batch=<n>`` and ``fact/batch=<n>`` hold
each batch's weighted rows, and ``done/batch=<n>`` is written last.  A batch that broke off
before that is simply applied again over its own folders.  ``compact`` sums up all
batches into ``<log>/upto=<n>``, which readers take instead of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.typing import spark_type
from pitwall.plans.fact import FACT_COLUMNS, FACT_INPUTS, FACT_SOURCE_COLUMNS, fact_races_results
from pitwall.sinks import paths
from pitwall.sinks.scratch import stored
from pitwall.specs import RACING_SPECS

WEIGHT = "weight"
FACT_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c == "constructor_name" else T.DoubleType() if c == "fastest_lap_speed" else T.IntegerType())
    for c in FACT_COLUMNS] + [T.StructField(WEIGHT, T.LongType())])


def source_schema(table: str) -> T.StructType:
    """The columns of ``table`` that the fact table depends on, with the weight."""
    types = {f.column: spark_type(f.type) for f in RACING_SPECS[table].fields}
    return T.StructType([T.StructField(c, types[c]) for c in FACT_SOURCE_COLUMNS[table]] + [T.StructField(WEIGHT, T.LongType())])


def summed(rows: DataFrame) -> DataFrame:
    """Equal rows as one, with the sum of their weights; rows that cancel out disappear."""
    return rows.groupBy(*[c for c in rows.columns if c != WEIGHT]).agg(F.sum(WEIGHT).alias(WEIGHT)).where(F.col(WEIGHT) != 0)


class MaintainedFact:
    """A stored fact table that takes batches of changes, one at a time, numbered upwards."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self, log: str, kind: str) -> list[int]:
        return sorted(int(d.split("=")[1]) for d in paths.child_dirs(self.spark, f"{self.path}/{log}")
                      if d.startswith(f"{kind}=") and paths.committed(self.spark, f"{self.path}/{log}/{d}"))

    def _state(self) -> tuple[int | None, list[int]]:
        """The last batch that compaction covers, and the finished ones after it."""
        base = max(self._numbers("compacted", "upto"), default=None)
        return base, [b for b in self._numbers("done", "batch") if base is None or b > base]

    def _log(self, log: str, schema: T.StructType, base: int | None, batches: list[int]) -> DataFrame:
        folders = ([] if base is None else [f"upto={base}"]) + [f"batch={b}" for b in batches]
        held = paths.child_dirs(self.spark, f"{self.path}/{log}")
        folders = [f for f in folders if f in held]  # a batch has no folder for a table that it doesn't name
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{log}/{f}" for f in folders])

    def _write_changes(self, table: str, changes: DataFrame, batch: int) -> DataFrame | None:
        """The batch's weighted rows of ``table``, stored; None if they cancel out."""
        rows = [changes.where(f"{side} is not null").select(
            *[F.col(side)[c].alias(c) for c in FACT_SOURCE_COLUMNS[table]], F.lit(weight).cast("long").alias(WEIGHT))
            for side, weight in (("before", -1), ("after", 1))]
        path = f"{self.path}/changes/{table}/batch={batch}"
        summed(rows[0].unionAll(rows[1])).write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(source_schema(table)).parquet(path)
        return None if written.isEmpty() else written

    def apply(self, changes: dict[str, DataFrame], batch: int) -> None:
        """Apply a batch: for each table named, rows with the structs ``before`` and ``after``.

        Both hold the table's cleaned columns; ``before`` is null for a new row,
        ``after`` for a deleted one.  A batch that was applied before changes nothing.
        Changes that leave the fact table's own columns alone cost no join.
        """
        base, done = self._state()
        if batch in done or (base is not None and batch <= base):
            return
        if done and batch < done[-1]:
            raise ValueError(f"batch {batch} comes after batch {done[-1]}")
        before = {t: self._log(f"changes/{t}", source_schema(t), base, done) for t in FACT_INPUTS}
        with ThreadPoolExecutor(len(FACT_INPUTS)) as pool:
            written = dict(zip(changes, pool.map(lambda t: self._write_changes(t, changes[t], batch), changes)))
        delta = {t: rows for t, rows in written.items() if rows is not None}
        after = {t: before[t].unionAll(delta[t]) if t in delta else before[t] for t in FACT_INPUTS}

        def fact_changes(table: str) -> DataFrame:
            place = FACT_INPUTS.index(table)
            return stored(fact_races_results(**{
                name: delta[name] if name == table else after[name] if i < place else before[name]
                for i, name in enumerate(FACT_INPUTS)}, weight=WEIGHT), "fact-changes")

        # Six small jobs side by side are planned and run much faster than one of thirty joins.
        with ThreadPoolExecutor(len(FACT_INPUTS)) as pool:
            parts = list(pool.map(fact_changes, delta))
        fact = summed(reduce(DataFrame.unionAll, parts)) if parts else self.spark.createDataFrame([], FACT_SCHEMA)
        fact.write.mode("overwrite").parquet(f"{self.path}/fact/batch={batch}")
        self.spark.range(0).write.mode("overwrite").parquet(f"{self.path}/done/batch={batch}")

    def read(self) -> DataFrame:
        """The fact table as it stands, copies included."""
        base, done = self._state()
        rows = self._log("fact", FACT_SCHEMA, base, done)
        # Compacted rows are distinct already.
        rows = summed(rows) if done else rows
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), WEIGHT))).select(*FACT_COLUMNS)

    def compact(self) -> None:
        """Sum up all finished batches, so that reading costs no more than the table's size.

        Run it between batches.  The folders that it replaces stay until retention removes them.
        """
        base, done = self._state()
        if done:
            schemas = {f"changes/{t}": source_schema(t) for t in FACT_INPUTS} | {"fact": FACT_SCHEMA}
            for log, schema in schemas.items():
                summed(self._log(log, schema, base, done)).write.mode("overwrite").parquet(f"{self.path}/{log}/upto={done[-1]}")
            self.spark.range(0).write.mode("overwrite").parquet(f"{self.path}/compacted/upto={done[-1]}")
