"""Ingest raw datasets into processed Parquet and a relational store.

For one dataset: choose its spec by name, read and type it once, write it to
``processed/<table>`` (replacing it), then load ``<schema>.<table>`` in the
relational store from the Parquet just written, so the raw files are parsed
only once.  Both sinks are replaced, so a rerun leaves the same rows.

For the whole raw zone: discover the datasets, report those without a spec,
fail on a name clash among the datasets to load before writing anything,
then ingest each one.  The result is one row per ingested table with the
number of rows written.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sinks import paths
from pitwall.sources.landing import dataset_entries, list_files
from pitwall.sources.raw_files import read_dataset
from pitwall.specs import RACING_SPECS, spec_for

log = logging.getLogger(__name__)


# Raw bytes for each bucket of the largest bucketed table.
BUCKET_BYTES = 256 << 20


class DatasetClashError(ValueError):
    """Several raw entries would load the same table."""


def ingest_dataset(spark: SparkSession, raw_path: str, entry: str, processed_dir: str,
                   store, schema: str, specs=None, layouts: dict | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Ingest the raw entry ``entry`` stored at ``raw_path``; return the written table.

    The dataset is ``entry`` up to its first dot and chooses the spec; an
    entry with no spec fails before anything is written.  ``layouts`` maps
    a table to the columns the store should bucket it by (see
    :data:`pitwall.plans.fact.FACT_JOIN_LAYOUT`), into ``buckets`` buckets.
    """
    dataset = entry.split(".", 1)[0]
    spec = spec_for(dataset, specs)
    target = f"{processed_dir.rstrip('/')}/{dataset}"
    read_dataset(spark, raw_path, spec).write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    store.replace(written, schema, dataset, bucket_by=(layouts or {}).get(dataset), buckets=buckets)
    return written


def plan_raw_zone(spark: SparkSession, raw_dir: str, specs=None):
    """Discover the raw zone: (datasets to load as (dataset, entry, bytes), datasets without spec).

    One listing pass yields the size of each top-level entry.  Spark's listing
    leaves out files without content, so the names at the top level complete it:
    a dataset of empty files is an empty dataset.
    """
    specs = RACING_SPECS if specs is None else specs
    listing = list_files(spark, raw_dir)
    sizes = {r["entry"]: r["size"] for r in dataset_entries(listing, "key").join(listing, "key")
             .groupBy("entry").agg(F.sum("size").alias("size")).collect()}
    sizes |= {name: 0 for name in paths.children(spark, raw_dir) if name[0] not in "._" and name not in sizes
              and paths.holds_file(spark, f"{raw_dir.rstrip('/')}/{name}")}
    entries_of: dict[str, set] = {}
    for entry in sizes:
        entries_of.setdefault(entry.split(".", 1)[0], set()).add(entry)
    clashes = sorted(d for d, e in entries_of.items() if d in specs and len(e) > 1)
    if clashes:
        raise DatasetClashError(f"several raw entries for datasets {clashes}")
    to_load = sorted((d, entry, sizes[entry]) for d, (entry, *_) in entries_of.items() if d in specs)
    unknown = sorted(d for d in entries_of if d not in specs)
    return to_load, unknown


def ingest_raw_zone(spark: SparkSession, raw_dir: str, processed_dir: str, store,
                    schema: str, specs=None, parallel: int = 8,
                    layouts: dict | None = None) -> DataFrame:
    """Full refresh of every dataset with a spec; returns (table, rows) per table.

    Datasets without a spec are reported as a warning and not ingested.
    """
    to_load, unknown = plan_raw_zone(spark, raw_dir, specs)
    if unknown:
        log.warning("raw datasets without a spec, not ingested: %s", ", ".join(unknown))

    # Tables that are joined on their buckets need the same number of them.
    laid_out = [size for dataset, _, size in to_load if dataset in (layouts or {})]
    buckets = max(1, -(-max(laid_out, default=0) // BUCKET_BYTES))

    def one(item):
        dataset, entry, _ = item
        written = ingest_dataset(spark, f"{raw_dir.rstrip('/')}/{entry}", entry, processed_dir,
                                 store, schema, specs, layouts, buckets)
        return dataset, written.count()

    # Datasets are independent; submitting their jobs together lets the
    # scheduler fill the cluster with small tables while large ones run.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(to_load)))) as pool:
        counts = list(pool.map(one, to_load))
    # A handful of rows built on the driver: Arrow avoids starting Python workers.
    return spark.createDataFrame(pa.table({
        "table": pa.array([t for t, _ in counts], pa.string()),
        "rows": pa.array([n for _, n in counts], pa.int64())}))
