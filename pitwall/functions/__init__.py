"""Column-level building blocks: spec typing, renames, key naming, fact flags."""
