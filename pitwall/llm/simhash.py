"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; similar texts differ in few.  Of two fingerprints
within 3 bits of each other, one half (32 bits) differs in at most one bit.  So
each half is a key into a table, and the keys at one bit's distance are looked up
as well; it is enough that the side with the 0 looks for the side with the 1.
All fingerprints that meet at a key are compared over their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, spanning_links
from pitwall.llm.tables import stored
from pitwall.llm.words import word_runs

SEED = 42
SMALL_GROUP = 16


def fingerprint(text: str, shingle: int) -> int:
    """Each bit is 1 if it is set in over half of the XXH64 hashes of the word shingles.

    A-Z are lower-cased.  A text with fewer words is one shingle, one without
    words has fingerprint 0.
    """
    total, ones, words = 0, np.zeros(64, np.int64), []
    for words in word_runs(text.encode().lower(), shingle - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    if total:
        return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])
    return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0


def whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield pa.Table.from_batches([batch.slice(0, last)])
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def near(prints: np.ndarray, other, max_bits: int) -> np.ndarray:
    return np.bitwise_count(prints ^ other) <= max_bits


def links_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows, enough to connect all rows of a key that near links connect."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    in_small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, int(sizes.max(initial=1)))):
        found = np.flatnonzero((keys[step:] == keys[:-step]) & in_small[step:] & near(prints[step:], prints[:-step], max_bits))
        left.append(found)
        right.append(found + step)
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        # Walk from row to near row; rows already reached are never compared again.
        rest = np.arange(start, start + size)
        while len(rest) > 1:
            first, rest = rest[0], rest[1:]
            reached = [first]
            while reached and len(rest):
                close = near(prints[rest], prints[reached.pop()], max_bits)
                new, rest = rest[close], rest[~close]
                left.append(np.full(len(new), first))
                right.append(new)
                reached.extend(new)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest id that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits, which may be 0 to 3.  A
    null text counts as empty; texts without words are linked like others.  Rows
    without id get a component only if rows with an id are linked to them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints within 3 bits only")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def read(batches):
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "bits"])

    prints = stored(rows.mapInArrow(read, "doc_id long, bits long"), "fingerprints")
    # Copies share a fingerprint: from here on they are one row.
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first"))
    halves = distinct.select("bits", "first", F.explode(F.expr(
        "array(struct(0L as side, bits & 4294967295L as half), struct(1L as side, shiftrightunsigned(bits, 32) as half))")).alias("part"))
    keys = halves.select("bits", "first", F.explode(F.expr(
        "transform(filter(sequence(-1, 31), i -> i < 0 or (part.half & shiftleft(1L, i)) = 0),"
        " i -> part.side * 4294967296L + (part.half | if(i < 0, 0L, shiftleft(1L, i))))")).alias("key"))

    def link(batches):
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for table in whole_groups(batches, "key"):
            first = table["first"].to_numpy()
            left, right = links_in_groups(table["key"].to_numpy(), table["bits"].to_numpy().view(np.uint64), max_bits)
            waiting.append((first[left], first[right]))
            if sum(len(a) for a, _ in waiting) > 1_000_000:
                waiting = [spanning_links(*map(np.concatenate, zip(*waiting)))]
        if waiting:
            a, b = spanning_links(*map(np.concatenate, zip(*waiting)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    links = keys.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    groups = distinct.join(connected_components(links).withColumnRenamed("id", "first"), "first", "left").select(
        "bits", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
