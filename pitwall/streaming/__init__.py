"""Lap record streams: publish rows as records, decode them, keep a keyed table."""
