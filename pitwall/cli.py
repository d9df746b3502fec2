"""Command line for running the jobs with ``spark-submit``.

Examples::

    spark-submit --py-files pitwall.zip pitwall/cli.py ingest s3a://lake/raw \
        s3a://lake/processed --store jdbc:postgresql://db/f1 --jdbc-property user=etl
    python -m pitwall lap-stream s3a://lake/lap-records s3a://lake/lap_table \
        s3a://lake/_checkpoints/lap_table --rejects s3a://lake/lap_rejects --continuous

A store is ``catalog:<root folder>`` (Spark-catalog tables over Parquet) or a
JDBC URL; ``--jdbc-property key=value`` may repeat.  The session comes from
``SparkSession.builder.getOrCreate()``, so master and settings are the
submitter's.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _store(spark, spec: str, properties: list[str], default_schema: str | None = None):
    from pitwall.sinks.stores import CatalogStore, JdbcStore

    if spec.startswith("catalog:"):
        return CatalogStore(spark, spec[len("catalog:"):], default_schema or "default")
    props = dict(p.split("=", 1) for p in properties)
    return JdbcStore(spark, spec, props, default_schema)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pitwall", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def store_args(sp, warehouse=False):
        sp.add_argument("--store", required=True, help="catalog:<root> or a JDBC URL")
        sp.add_argument("--schema", default="f1", help="schema of the cleaned tables")
        sp.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE")
        if warehouse:
            sp.add_argument("--warehouse", required=True, help="catalog:<root> or a JDBC URL")
            sp.add_argument("--warehouse-property", action="append", default=[], metavar="KEY=VALUE")

    sp = sub.add_parser("ingest", help="ingest every dataset of a raw zone")
    sp.add_argument("raw_dir")
    sp.add_argument("processed_dir")
    sp.add_argument("--bucket-fact-inputs", action="store_true",
                    help="store results and qualifying bucketed on (race_id, driver_id)")
    store_args(sp)

    sp = sub.add_parser("refresh", help="land, ingest and rebuild the warehouse tables")
    sp.add_argument("listing", help="Parquet listing of the source bucket (objectKey, sizeBytes), "
                                    "or '-' to list the source root")
    sp.add_argument("source_root")
    sp.add_argument("lake_root")
    store_args(sp, warehouse=True)

    sp = sub.add_parser("fact", help="the fact table over processed Parquet, written as Parquet")
    sp.add_argument("processed_dir")
    sp.add_argument("output")

    sp = sub.add_parser("publish", help="publish lap split files as records")
    sp.add_argument("lap_dir")
    sp.add_argument("stream_dir")
    sp.add_argument("--first-n", type=int)
    sp.add_argument("--entity-keys", action="store_true", help="key records by race and driver")
    sp.add_argument("--checkpoint", help="publish arriving files with a streaming job")

    sp = sub.add_parser("lap-stream", help="stream delivered records into the keyed lap table")
    sp.add_argument("source_dir")
    sp.add_argument("table_path")
    sp.add_argument("checkpoint_dir")
    sp.add_argument("--rejects")
    sp.add_argument("--files-per-batch", type=int)
    sp.add_argument("--continuous", action="store_true", help="keep running")
    sp.add_argument("--interval", default="10 seconds")

    sp = sub.add_parser("compact", help="compact the keyed lap table")
    sp.add_argument("table_path")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one job; returns a small summary that is also printed as JSON."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pitwall-{args.command}").getOrCreate()
    out: dict = {"command": args.command}

    if args.command == "ingest":
        from pitwall.plans.fact import FACT_JOIN_LAYOUT
        from pitwall.plans.ingest import ingest_raw_zone

        store = _store(spark, args.store, args.jdbc_property)
        counts = ingest_raw_zone(spark, args.raw_dir, args.processed_dir, store, args.schema,
                                 layouts=FACT_JOIN_LAYOUT if args.bucket_fact_inputs else None)
        out["tables"] = {r["table"]: r["rows"] for r in counts.collect()}
    elif args.command == "refresh":
        from pitwall.plans.refresh import raw_zone_to_warehouse

        store = _store(spark, args.store, args.jdbc_property)
        warehouse = _store(spark, args.warehouse, args.warehouse_property, "warehouse")
        from pitwall.sources.landing import list_objects

        listing = (list_objects(spark, args.source_root) if args.listing == "-"
                   else spark.read.parquet(args.listing))
        tables = raw_zone_to_warehouse(spark, listing, args.source_root, args.lake_root, store,
                                       args.schema, warehouse)
        out["tables"] = sorted(tables)
    elif args.command == "fact":
        from pitwall.plans.fact import fact_sql
        from pitwall.sources.views import register_parquet_views

        out["views"] = register_parquet_views(spark, args.processed_dir)
        spark.sql(fact_sql()).write.mode("overwrite").parquet(args.output)
    elif args.command == "publish":
        from pitwall.streaming.records import (DEFAULT_PARTITION_KEY, entity_key,
                                               publish_lap_files_stream, publish_lap_records)

        key = entity_key() if args.entity_keys else DEFAULT_PARTITION_KEY
        if args.checkpoint:
            out.update(publish_lap_files_stream(spark, args.lap_dir, args.stream_dir,
                                                args.checkpoint, partition_key=key))
        else:
            publish_lap_records(spark, args.lap_dir, args.stream_dir, first_n=args.first_n,
                                partition_key=key)
    elif args.command == "lap-stream":
        from pitwall.streaming.lap_stream import run_lap_stream, start_lap_stream

        if args.continuous:
            query = start_lap_stream(spark, args.source_dir, args.table_path, args.checkpoint_dir,
                                     args.rejects, files_per_batch=args.files_per_batch,
                                     trigger_interval=args.interval)
            query.awaitTermination()
        else:
            out.update(run_lap_stream(spark, args.source_dir, args.table_path, args.checkpoint_dir,
                                      args.rejects, files_per_batch=args.files_per_batch))
    elif args.command == "compact":
        from pitwall.streaming.keyed_table import KeyedTable

        out["version"] = KeyedTable(spark, args.table_path).compact()
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
