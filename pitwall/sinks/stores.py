"""Relational stores: where cleaned tables are loaded and warehouse queries run.

A store replaces tables (drop, create, insert), reads them back and runs SQL
text inside itself, returning the result as a distributed DataFrame.

* :class:`JdbcStore` talks to a database over JDBC (PostgreSQL for the
  cleaned tables, a warehouse for the fact table).  Writes go from every
  partition in parallel; queries run inside the database and are read in
  parallel when given a numeric split column.
* :class:`CatalogStore` keeps the same tables in the Spark SQL catalog, as
  external Parquet tables under a root folder, and runs SQL with Spark.  It
  needs no database server, so it serves deployments without one and runs
  the same jobs in tests.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class CatalogStore:
    """Tables in the Spark SQL catalog, stored as Parquet under ``root``."""

    double_type = "DOUBLE"
    _catalog_lock = threading.Lock()

    def __init__(self, spark: SparkSession, root: str, default_schema: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_schema = default_schema

    def _name(self, schema: str | None, table: str) -> str:
        return f"{_ident(schema or self.default_schema)}.{_ident(table)}"

    def location(self, schema: str | None, table: str) -> str:
        return f"{self.root}/{schema or self.default_schema}/{table}"

    def replace(self, df: DataFrame, schema: str | None, table: str,
                bucket_by: list[str] | None = None, buckets: int | None = None) -> None:
        """Replace ``schema.table`` with the rows of ``df`` (drop, create, insert).

        With ``bucket_by``, the table is stored hash-bucketed and sorted on
        those columns.  Tables bucketed alike on a join key are then joined
        without shuffling either side, if they have as many ``buckets``; the one
        shuffle happens here, once.  By default the number follows the size of
        the input.
        """
        schema = schema or self.default_schema
        with self._catalog_lock:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(schema)} "
                           f"LOCATION '{self.root}/{schema}.db'")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(schema, table)}")
        writer = df
        if bucket_by:
            buckets = buckets or max(1, df.rdd.getNumPartitions())
            # One file per bucket: group each bucket's rows into one task.
            writer = df.repartition(buckets, *bucket_by)
        writer = (writer.write.mode("overwrite").format("parquet")
                  .option("path", self.location(schema, table)))
        if bucket_by:
            writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
        writer.saveAsTable(self._name(schema, table))

    def read(self, schema: str | None, table: str) -> DataFrame:
        return self.spark.table(self._name(schema, table))

    def query(self, sql: str, split_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
        """Run ``sql`` over the store's tables.  Spark already reads in parallel,
        so the split arguments only matter for JDBC stores."""
        return self.spark.sql(sql)


# Concurrent JDBC connections per write unless the caller sets numPartitions;
# a DataFrame with more partitions is coalesced to this many writers.
DEFAULT_JDBC_WRITERS = 32
# Rows that the database sends at a time; some drivers otherwise hold a whole result in memory.
DEFAULT_FETCH_ROWS = 10_000


class JdbcStore:
    """A relational database reached over JDBC.

    ``properties`` are passed to Spark's JDBC source (user, password, driver,
    ``batchsize``, ``fetchsize``, ``numPartitions``, ...).
    """

    double_type = "DOUBLE PRECISION"

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 default_schema: str | None = None):
        self.spark = spark
        self.url = url
        self.properties = {"fetchsize": str(DEFAULT_FETCH_ROWS), **(properties or {})}
        self.default_schema = default_schema

    def _name(self, schema: str | None, table: str) -> str:
        schema = schema or self.default_schema
        return f"{schema}.{table}" if schema else table

    def replace(self, df: DataFrame, schema: str | None, table: str,
                bucket_by: list[str] | None = None, buckets: int | None = None) -> None:
        """Drop, create and insert ``schema.table``; a failed write raises.

        The database lays out its own tables, so ``bucket_by`` is ignored.
        """
        (df.write.format("jdbc").option("url", self.url)
         .option("dbtable", self._name(schema, table))
         .option("numPartitions", DEFAULT_JDBC_WRITERS)
         .options(**self.properties).mode("overwrite").save())

    def read(self, schema: str | None, table: str) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url)
                .option("dbtable", self._name(schema, table)).options(**self.properties).load())

    def query(self, sql: str, split_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
        """Run ``sql`` inside the database and read its rows as a DataFrame.

        With ``split_column`` (numeric), the result is read by ``partitions``
        parallel queries, each over one range of the column (NULLs go to the
        first).  Bounds not given are taken inside the database with one
        ``min``/``max`` query over the result.
        """
        reader = self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)
        if split_column is None:
            return reader.option("query", sql).load()
        if lower is None or upper is None:
            bounds = (reader.option("query", f"SELECT MIN({split_column}) AS lo, "
                                             f"MAX({split_column}) AS hi FROM ({sql}) q")
                      .load().first())
            if bounds is None or bounds[0] is None:
                return reader.option("query", sql).load()
            lower = bounds[0] if lower is None else lower
            upper = bounds[1] if upper is None else upper
        reader = self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)
        return (reader.option("dbtable", f"({sql}) AS q")
                .option("partitionColumn", split_column)
                .option("lowerBound", lower).option("upperBound", upper)
                .option("numPartitions", partitions or self.spark.sparkContext.defaultParallelism)
                .load())
