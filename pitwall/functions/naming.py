"""Object keys to dataset names, and landing target keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"


def entry_name(key: Column) -> Column:
    """First path segment of a key relative to the raw zone (``a/b.csv`` -> ``a``)."""
    return F.substring_index(key, "/", 1)


def dataset_name(entry: Column) -> Column:
    """An entry's text before its first dot (``circuits.csv`` -> ``circuits``)."""
    return F.substring_index(entry, ".", 1)


def is_folder_marker(key: Column) -> Column:
    return key.endswith("/")


def is_hidden(key: Column) -> Column:
    """Last path segment starts with ``.`` or ``_`` (``.DS_Store``, ``_manifest.txt``)."""
    last = F.substring_index(key, "/", -1)
    return last.startswith(".") | last.startswith("_")


def target_key(source_key: Column, prefix: str = RAW_PREFIX) -> Column:
    """Landing key of a source object: the prefix followed by the key unchanged."""
    return F.concat(F.lit(prefix), source_key)
