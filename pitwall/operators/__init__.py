"""Relational operators: fact joins, latest row per key, stored-order ordinals."""
