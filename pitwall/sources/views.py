"""Processed Parquet tables as SQL views, for running SQL text in Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitwall.sinks import paths


def register_parquet_views(spark: SparkSession, processed_dir: str) -> list[str]:
    """Register every table folder under ``processed_dir`` as a temporary view.

    Each view is named after its folder.  A missing folder registers none,
    so a query over it then fails for the missing table.
    """
    names = [d for d in paths.child_dirs(spark, processed_dir)
             if not d.startswith((".", "_"))]
    for name in names:
        spark.read.parquet(f"{processed_dir.rstrip('/')}/{name}").createOrReplaceTempView(name)
    return names
