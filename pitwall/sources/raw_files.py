"""Typed scans of raw CSV and JSON datasets, driven by a table spec.

The read schema is always the spec's own field list (never inferred), with
every field read as text; :func:`pitwall.functions.typing.conform` then types
and renames it in the same projection.  CSV binds fields by position and
skips a header line when the spec declares one; JSON binds by key name and
ignores keys the spec does not declare.  Parsing is PERMISSIVE: a broken
record gives a row of NULLs instead of failing the read.

A CSV dataset may be a single file or a directory of split files; both are
one ``spark.read`` call, so split files are scanned in parallel.  A
multi-line JSON file is one document (a top-level array gives a row per
element) and is therefore read by one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.functions.typing import conform
from pitwall.specs import TableSpec


def text_schema(spec: TableSpec) -> T.StructType:
    """The spec's source fields, in order, all as strings.

    JSON specs also read their alternate keys; CSV binds by position, so only
    the declared fields are listed.
    """
    names: list[str] = []
    for fld in spec.fields:
        names.append(fld.source)
        if spec.file_type == "json":
            names.extend(a for a in fld.alternates if a not in names)
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_raw_text(spark: SparkSession, path: str | list[str], spec: TableSpec) -> DataFrame:
    """Scan ``path`` (a file, a directory of files or a list of these) as the spec's text fields."""
    reader = spark.read.schema(text_schema(spec)).option("mode", "PERMISSIVE")
    if spec.file_type == "csv":
        # RFC 4180 quoting: a quote inside a quoted field is written twice.
        reader = (reader.option("header", spec.header)
                  .option("quote", '"').option("escape", '"')
                  .option("encoding", "UTF-8"))
        return reader.options(**spec.options).csv(path)
    reader = reader.option("multiLine", spec.multiline)
    if spec.multiline:
        # Naming the charset skips the reader's encoding detection, which
        # makes parsing whole-file documents several times slower.
        reader = reader.option("encoding", "UTF-8")
    return reader.options(**spec.options).json(path)


def read_dataset(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a raw dataset and return its cleaned table: typed, renamed, in order."""
    return conform(read_raw_text(spark, path, spec), spec)
