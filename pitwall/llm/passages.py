"""Removal of passages that occurred earlier, found by full-text indexes over shards.

A window is 20 consecutive words.  A word is removed if a window that covers it
also starts earlier: in a document with a smaller id, or earlier in the same one.

A window's anchor is the smallest hash among its runs of five words, so equal
windows have equal anchors, and neighbouring windows mostly share theirs.
Anchors that occur once in the corpus rule out most of the text.  The rest is cut
into segments of one anchor, and all segments of an anchor meet in one shard.  A
shard's compressed FM-index answers by backward search which of the windows in it
occur more than once, and where first.

An anchor inside a passage that very many documents share would fill a shard with
segments that differ at the passage's edges.  Its windows are therefore sent one by
one, by their own hash.  And each task sends equal segments once: only the first can
be the earliest.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitwall.llm.fm_index import FMIndex
from pitwall.llm.simhash import whole_groups
from pitwall.llm.tables import stored
from pitwall.llm.words import sequence_codes, word_codes

WINDOW = 20
ANCHOR_WORDS = 5
#: Anchors with more occurrences have their windows sent one by one.
COMMON_ANCHOR = 2_000


def sliding(best: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of each run of ``span`` values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, by the window's first word, and the anchor at each place that holds one.

    Anchors only select candidates, so 48 bits are enough.
    """
    size = min(ANCHOR_WORDS, window)
    runs, span = sequence_codes(codes, size) >> np.uint64(16), window - size + 1
    least = sliding(np.minimum, runs, span)
    if not len(least):
        return least, least
    edge = np.zeros(span - 1, np.uint64)
    return least, runs[sliding(np.maximum, np.concatenate([edge, least, edge]), span) == runs]


def segments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal values."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return first, np.diff(np.append(first, len(values)))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _repeated_anchors(rows: DataFrame, window: int) -> DataFrame:
    """doc_id and its anchors that occur more than once in the corpus, common ones apart."""
    def read(batches):
        for batch in batches:
            ids, parts = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                # Count places, not segments: a text that repeats itself can be one segment.
                found, counts = np.unique(anchors(word_codes(_words(text)), window)[1], return_counts=True)
                ids.append(np.full(len(found), doc_id, np.int64))
                parts.append((found, counts))
            if ids:
                found, counts = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.concatenate(ids)), pa.array(counts)],
                                                 names=["anchor", "doc_id", "n"])

    # Counted and joined: stored, so that the texts are read and hashed once.
    found = stored(rows.select("doc_id", "text").mapInArrow(read, "anchor long, doc_id long, n long"), "anchors")
    repeated = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    return found.drop("n").join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n") <= COMMON_ANCHOR, F.col("anchor"))).alias("anchors"),
        F.collect_list(F.when(F.col("n") > COMMON_ANCHOR, F.col("anchor"))).alias("common"))


SEGMENT = "key long, doc_id long, mark int, first long, n long, words binary"


def _candidates(codes: np.ndarray, own: list[int], common: list[int], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and number of windows of each segment to compare."""
    values = anchors(codes, window)[0]
    first, n = segments(values)
    keys = values[first].view(np.int64)
    wanted, single = np.isin(keys, own), np.isin(keys, common) if common else np.zeros(len(keys), bool)
    if not single.any():
        return keys[wanted], first[wanted], n[wanted]
    alone = np.flatnonzero(np.repeat(single, n))
    alone_keys = sequence_codes(codes, window)[alone]
    runs, sizes = segments(alone_keys + (alone - np.arange(len(alone))).astype(np.uint64))
    return (np.concatenate([keys[wanted], alone_keys[runs].view(np.int64)]), np.concatenate([first[wanted], alone[runs]]),
            np.concatenate([n[wanted], sizes]))


def _cut_segments(window: int):
    """Rows of ``SEGMENT``; one without words has equal segments before it and is removed already."""
    def cut(batches):
        for batch in batches:
            seen: dict[tuple[int, bytes], tuple[int, int]] = {}
            out = []
            columns = [batch.column(c) for c in ("doc_id", "mark", "text", "anchors", "common")]
            order = np.argsort(columns[0].to_numpy(), kind="stable").tolist()
            for doc_id, mark, text, own, common in ([c[i].as_py() for c in columns] for i in order):
                plain = _words(text)
                codes = word_codes(plain)
                known = np.zeros(len(codes) + 1, bool)
                for key, first, n in sorted(zip(*(a.tolist() for a in _candidates(codes, own, common, window))), key=lambda s: s[1]):
                    words = b" ".join(plain[first:first + n + window - 1])
                    if seen.setdefault((key, words), (doc_id, first)) == (doc_id, first):
                        out.append((key, doc_id, mark, first, n, words))
                    else:
                        known[first:first + n] = True
                if known.any():
                    first, n = segments(known)
                    out += [(hash((doc_id, a)), doc_id, mark, a, b, None) for a, b in zip(first[known[first]].tolist(), n[known[first]].tolist())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])],
                    names=["key", "doc_id", "mark", "first", "n", "words"])
    return cut


def _search_shards(window: int):
    """doc_id, mark, first and n of runs of windows that also start earlier."""
    names = ["doc_id", "mark", "first", "n"]

    def search(batches):
        for table in whole_groups(batches, "key"):
            known = pa.compute.is_null(table["words"])
            yield from table.filter(known).select(names).to_batches()
            table = table.filter(pa.compute.invert(known)).sort_by([("doc_id", "ascending"), ("first", "ascending")])
            if not table.num_rows:
                continue
            doc_id, mark, first, n = (table[c].to_numpy() for c in names)
            sizes = n + window - 1
            stops = np.cumsum(sizes + 1) - 1
            # A line break, which no word holds, closes each segment; every other word gets a number of its own.
            number_of = defaultdict(itertools.count().__next__)
            number_of[b"\n"]
            words = b" \n ".join([*table["words"].to_pylist(), b""]).split(b" ")[:-1]
            numbers = np.fromiter(map(number_of.__getitem__, words), np.int64, len(words))
            row = np.repeat(np.arange(len(n)), n)
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts = (stops - sizes)[row] + offset
            index = FMIndex(numbers)

            def earlier(row, starts, lengths):
                """Which patterns also start in an earlier document or at an earlier word."""
                found, place = index.repeats(numbers, starts, lengths)
                other, row = np.searchsorted(stops, place), row[found]
                before = first[other] + place - (stops - sizes)[other] < first[row] + starts[found] - (stops - sizes)[row]
                return found[(doc_id[other] < doc_id[row]) | ((doc_id[other] == doc_id[row]) & before)]

            # A segment that stood earlier as a whole needs no search for its windows.
            whole = np.zeros(len(n), bool)
            whole[earlier(np.arange(len(n)), stops - sizes, sizes)] = True
            late = np.repeat(whole, n)
            rest = np.flatnonzero(~late)
            late[rest[earlier(row[rest], starts[rest], np.full(len(rest), window))]] = True
            start = first[row] + offset
            row, start = row[late], start[late]
            if len(row):
                head, count = segments(start - np.arange(len(start)) + row * (int(start.max()) + len(start) + 1))
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (
                    doc_id[row[head]], mark[row[head]], start[head], count)], names=names)
    return search


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, the words that stay joined by single spaces.

    Words are split at space and the bytes 09 to 0D, and compared as they are.  A null text counts as empty.  Rows without id keep all
    their words and take no part.  Rows that repeat an id are documents at the same
    place: neither is earlier than the other.  Columns that bear one of the three
    names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    numbered, number, mark = docs.where(docs[id_col].isNotNull()), docs[id_col].cast("long"), F.hash(docs[text_col].cast("string"))
    rows = numbered.select(number.alias("doc_id"), docs[text_col].cast("string").alias("text"))
    # Both joins deal the same rows by the same key, so Spark can shuffle the texts once for both.
    found = numbered.join(_repeated_anchors(rows, window).withColumnRenamed("doc_id", "_id"), number == F.col("_id")).select(
        F.col("_id").alias("doc_id"), mark.alias("mark"), docs[text_col].cast("string").alias("text"), "anchors", "common").mapInArrow(
        _cut_segments(window), SEGMENT)
    spans = found.repartition("key").sortWithinPartitions("key").mapInArrow(
        _search_shards(window), "doc_id long, mark int, first long, n long").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("mark", "first", "n")).alias("_spans"))
    own = F.filter("_spans", lambda span: span["mark"] == mark)
    joined = numbered.join(spans, number == F.col("_id"), "left").select(*docs.columns, own.alias("_spans")).unionByName(
        docs.where(docs[id_col].isNull()), allowMissingColumns=True)

    names = docs.columns

    def cut(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, own in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist()):
                words = _words(text)
                stay = np.ones(len(words), bool)
                for span in own or ():
                    stay[span["first"]:span["first"] + span["n"] + window - 1] = False
                sizes.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stay)] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*names, "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(cut, StructType([
        *docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]))
