"""Unique keys for the rows of a table, and tables that cut the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sinks.scratch import shared_folder, stored

__all__ = ["shared_folder", "stored", "with_row_keys"]


def with_row_keys(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``key``: a number that no other row has, in the order of the ids.

    Ids that are complete and unique serve as they are.  Otherwise the rows are
    numbered and stored: rows with the same id in an order given by their texts,
    rows without id last.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    if not ids.groupBy("id").count().agg(F.expr("bool_or(id is null or count > 1)")).first()[0]:
        return docs.withColumn(key, F.col(id_col).cast("long"))
    # The last two columns also spread the rows of one id over many tasks.
    order = [F.col(id_col).cast("long").asc_nulls_last(), F.xxhash64(text_col), F.col(key)]
    numbered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(*order)
    return stored(numbered.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")
