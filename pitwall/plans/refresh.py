"""The whole batch refresh: land, ingest, and rebuild the warehouse tables.

Steps run in order and the first failure stops the run: land every source
object under ``raw/``, ingest the raw zone to processed Parquet and the
relational store, then replace each named warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.fact import FACT_JOIN_LAYOUT
from pitwall.plans.ingest import ingest_raw_zone
from pitwall.plans.warehouse import materialize_named_queries, named_queries
from pitwall.sources.landing import land_objects


def raw_zone_to_warehouse(spark: SparkSession, listing: DataFrame, source_root: str,
                          lake_root: str, store, schema: str, warehouse,
                          warehouse_schema: str | None = None,
                          key_col: str = "objectKey") -> dict[str, DataFrame]:
    """Run the refresh; returns the warehouse tables read back, by name."""
    lake_root = lake_root.rstrip("/")
    land_objects(listing, source_root, lake_root, key_col)
    ingest_raw_zone(spark, f"{lake_root}/raw", f"{lake_root}/processed", store, schema,
                    layouts=FACT_JOIN_LAYOUT)
    return materialize_named_queries(named_queries(schema, store.double_type), store, warehouse, warehouse_schema)
