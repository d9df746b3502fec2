"""Warehouse loads: named queries materialised as tables, and staged loads.

Named queries map a warehouse table name to SQL text.  Each query runs
inside the relational store that holds the cleaned tables, and its result
replaces the warehouse table of that (unqualified) name.  Results move
between stores as DataFrames, partition by partition; nothing is gathered
into one process.  A failed write raises and stops the run.

A staged load writes the rows as files under a temporary folder first and
loads the target from those files, as warehouse connectors that bulk-load
from object storage do; the target's schema is always the caller's.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitwall.plans.fact import fact_sql


@dataclass(frozen=True)
class NamedQuery:
    """A warehouse query and how to read its result from the store in parallel."""

    sql: str
    split_column: str | None = None  # numeric column to split the read on
    partitions: int | None = None


def named_queries(schema: str, double_type: str = "DOUBLE") -> dict[str, NamedQuery]:
    """The warehouse tables and their queries over the cleaned tables in ``schema``,
    for a store whose name for 64-bit floats is ``double_type``."""
    return {"fact_races_results": NamedQuery(fact_sql(schema=schema, double_type=double_type), split_column="result_id")}


def materialize_named_queries(queries: dict[str, str | NamedQuery], source_store, warehouse,
                              warehouse_schema: str | None = None) -> dict[str, DataFrame]:
    """Replace each warehouse table with its query's result; return them read back."""
    out = {}
    for table, query in queries.items():
        q = NamedQuery(query) if isinstance(query, str) else query
        result = source_store.query(q.sql, split_column=q.split_column, partitions=q.partitions)
        warehouse.replace(result, warehouse_schema, table)
        out[table] = warehouse.read(warehouse_schema, table)
    return out


def staged_load(df: DataFrame, warehouse, schema: str, table: str, tempdir: str,
                connector: str | None = None, connector_options: dict | None = None) -> DataFrame:
    """Replace ``schema.table`` through files staged under ``tempdir``.

    With a bulk-load ``connector`` (a Spark data source that stages in
    ``tempdir`` itself), the rows are written through it; otherwise they are
    staged as Parquet in a fresh sub-folder of ``tempdir`` and the warehouse
    table is replaced from those files.  Returns the target read back.
    """
    if connector is not None:
        (df.write.format(connector).options(**(connector_options or {}))
         .option("tempdir", tempdir).option("dbtable", f"{schema}.{table}")
         .mode("overwrite").save())
        return warehouse.read(schema, table)
    staged = f"{tempdir.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staged)
    warehouse.replace(df.sparkSession.read.parquet(staged), schema, table)
    return warehouse.read(schema, table)
