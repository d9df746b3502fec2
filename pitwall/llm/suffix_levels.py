"""Removal of long strings that occur more than once, found by levels of suffix arrays.

A window is a string of 400 bytes.  A byte is removed if a window that covers it also
starts anywhere else; the first copy goes like all others.

A window's anchor is the place of the smallest hash among its runs of 16 bytes, so
equal windows hold equal anchors at the same distance.  Neighbouring windows with one
anchor form a segment.  Segments whose anchor occurs once are done, and so are
segments that occur more than once as a whole: digests tell both apart.  What is left
are the edges of repeated passages.  All edges of an anchor meet in one task, which
reads them in batches.  Each batch gets a suffix array and is merged with the arrays
of earlier batches to find long matches; arrays of similar size are then merged into
one, so their number stays logarithmic.

An anchor inside a passage that very many documents share has an edge in each of them.
Its windows are counted one by one, by their digests, and never gathered.
"""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.passages import segments, sliding
from pitwall.llm.simhash import whole_groups
from pitwall.llm.tables import stored, with_row_keys

WINDOW = 400
GRAM = 16
#: Suffixes are indexed at every 32nd place before an anchor.
STEP = 32
BATCH_ROWS = 2_000
#: Anchors with more different segments have their windows counted one by one.
COMMON_ANCHOR = 5_000
PIECE_BYTES = 4 << 20
PLACE_BITS = np.uint64(23)

SEGMENT = "anchor long, content long, doc long, first long, n int, place int, copies int"
SPAN = "doc long, first long, n long"


def gram_codes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 16 bytes."""
    halves = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    n = len(raw) - GRAM + 1
    codes = halves[:n] * np.uint64(0x9E3779B97F4A7C15) ^ halves[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(32)


def anchored_segments(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window, number of windows and the anchor's place in each segment of ``data``."""
    codes = gram_codes(np.frombuffer(data, np.uint8))
    places = np.arange(len(codes), dtype=np.uint64)
    # Of equal hashes the leftmost counts: the place is the lower part of the number.
    least = sliding(np.minimum, (codes >> PLACE_BITS << PLACE_BITS) | places, window - GRAM + 1)
    first, n = segments(least)
    place = (least[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return codes[place].view(np.int64), first, n, place - first


def _cut_segments(window: int):
    """Rows of ``SEGMENT``, each segment once a document; windows that a document repeats itself have no anchor."""
    def cut(batches):
        for batch in batches:
            parts = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                data = (text or "").encode()
                for start in range(0, len(data) - window + 1, PIECE_BYTES):
                    piece = data[start:start + PIECE_BYTES + window - 1]
                    anchor, first, n, place = anchored_segments(piece, window)
                    content = np.fromiter((xxhash.xxh3_64_intdigest(piece[a:a + size + window - 1])
                                           for a, size in zip(first.tolist(), n.tolist())), np.uint64, len(first)).view(np.int64)
                    _, one, same, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                    parts.append((anchor[one], content[one], np.full(len(one), doc), first[one] + start, n[one], place[one], copies))
                    if len(one) < len(first):
                        again = np.flatnonzero(copies[same] > 1)
                        # Neighbouring segments are one run of windows.
                        joined = np.flatnonzero(np.r_[True, first[again][1:] != (first + n)[again][:-1]])
                        size = np.add.reduceat(n[again], joined)
                        parts.append((np.full(len(joined), np.iinfo(np.int64).min), np.zeros(len(joined), np.int64),
                                      np.full(len(joined), doc), first[again][joined] + start, size, size, size))
            if parts:
                anchor, *rest = (np.concatenate(c) for c in zip(*parts))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64(), mask=anchor == np.iinfo(np.int64).min), *(pa.array(c, t) for c, t in zip(rest, types))],
                    names=["anchor", "content", "doc", "first", "n", "place", "copies"])
    return cut


EDGE = "anchor long, common boolean, known boolean, doc long, first long, n int, place int, data binary"


def _cut_edges(window: int):
    """Rows of ``EDGE`` with the bytes of each segment to compare."""
    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, edges in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "edges"))):
                data = text.encode()
                out += [(e["anchor"], e["common"], e["known"], doc, e["first"], e["n"], e["place"],
                         data[e["first"]:e["first"] + e["n"] + window - 1]) for e in edges]
            if out:
                types = [pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 names=["anchor", "common", "known", "doc", "first", "n", "place", "data"])
    return cut


class SuffixLevels:
    """Suffix arrays of growing size, each a sorted list of (suffix, number).

    ``shared`` holds the numbers of all suffixes that equal another one.
    """

    def __init__(self):
        self.levels: list[list[tuple[bytes, int]]] = []
        self.shared: dict[int, bytes] = {}

    def _scan(self, array: list[tuple[bytes, int]]) -> None:
        for (suffix, number), (following, other) in pairwise(array):
            if suffix == following:
                self.shared[number] = self.shared[other] = suffix

    def add(self, batch: list[tuple[bytes, int]]) -> None:
        """Sort a batch, find its matches in itself and in every level, and keep it as a level."""
        new = sorted(batch)
        self._scan(new)
        kept = []
        for level in self.levels:
            merged = sorted(level + new)  # two sorted runs: one pass merges them
            self._scan(merged)
            kept.append(level)
        while kept and len(kept[-1]) <= len(new):
            new = sorted(kept.pop() + new)
        self.levels = [*kept, new]


def repeated_windows(table: pa.Table, window: int) -> list[set[int]]:
    """For each row of ``EDGE``, the windows in it that occur elsewhere in the table."""
    data, sizes, places = (table[c].to_pylist() for c in ("data", "n", "place"))
    step = min(STEP, window)
    index, samples = SuffixLevels(), []
    for start in range(0, len(data), BATCH_ROWS):
        batch = []
        for row in range(start, min(start + BATCH_ROWS, len(data))):
            # A window's first indexed place is less than ``step`` bytes behind its start.
            for place in range(places[row] % step, min(places[row], sizes[row] + step - 2) + 1, step):
                batch.append((data[row][place:place + window - step + 1], len(samples)))
                samples.append((row, place))
        index.add(batch)
    found = [set() for _ in data]
    for _, same in groupby(sorted(index.shared.items(), key=lambda s: s[1]), key=lambda s: s[1]):
        owners: dict[bytes, tuple[int, int]] = {}
        for number, _ in same:
            row, place = samples[number]
            text = data[row]
            for first in range(max(0, place - step + 1), min(place + 1, sizes[row])):
                other, at = owners.setdefault(text[first:first + window], (row, first))
                if other != row or at != first:
                    found[row].add(first)
                    found[other].add(at)
    return found


def _match_edges(window: int):
    def match(batches):
        for table in whole_groups(batches, "anchor"):
            out = []
            for windows, known, doc, first in zip(repeated_windows(table, window), *(table[c].to_pylist() for c in ("known", "doc", "first"))):
                if windows and not known:
                    places = np.sort(np.fromiter(windows, np.int64, len(windows)))
                    head, n = segments(places - np.arange(len(places)))
                    out += [(doc, first + a, b) for a, b in zip(places[head].tolist(), n.tolist())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["doc", "first", "n"])
    return match


def _single_windows(window: int):
    def read(batches):
        for batch in batches:
            for anchor, doc, first, n, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "first", "n", "data"))):
                codes = np.fromiter((xxhash.xxh3_64_intdigest(data[i:i + window]) for i in range(n)), np.uint64, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor)), pa.array(codes.view(np.int64)), pa.array(np.full(n, doc)), pa.array(first + np.arange(n))],
                    names=["anchor", "code", "doc", "first"])
    return read


def _cut_texts(window: int):
    names = ["n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = (text or "").encode()
                kept, end, n_spans, last = [], 0, 0, -1
                for first, stop in sorted((s["first"], s["first"] + s["n"] + window - 1) for s in spans or ()):
                    if first > last:
                        n_spans += 1
                        kept.append(data[end:first])
                    end = last = max(last, stop)
                kept = b"".join([*kept, data[end:]])
                out.append((len(data), len(data) - len(kept), n_spans, kept))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int64(), pa.int64(), pa.int64(), pa.binary()]))], names=["id", *names])
    return cut


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the bytes that stay, of every row.

    Texts are compared as UTF-8 bytes, so ``kept`` need not be valid text.  A null
    text counts as empty.  Every row is a document of its own, also if its id is
    null or repeated.  Other columns of ``docs`` are ignored.  ``window`` is at
    least 16 bytes.
    """
    if window < GRAM:
        raise ValueError(f"windows have at least {GRAM} bytes")
    plain = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    texts = with_row_keys(plain, "doc", "id")
    found = stored(texts.select("doc", "text").mapInArrow(_cut_segments(window), SEGMENT), "segments")
    kinds = found.where("anchor is not null").groupBy("anchor", "content").agg(
        F.count("*").alias("docs"), F.sum("copies").alias("copies"), F.min(F.struct("doc", "first", "n", "place")).alias("at"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = kinds.join(shared, "anchor").groupBy("at.doc").agg(F.collect_list(F.struct(
        "anchor", (F.col("kinds") > COMMON_ANCHOR).alias("common"), (F.col("copies") > 1).alias("known"),
        "at.first", "at.n", "at.place")).alias("edges"))
    edges = stored(texts.join(edges, "doc").select("doc", "text", "edges").mapInArrow(_cut_edges(window), EDGE), "edges")

    whole = found.join(kinds.where("docs > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    matched = edges.where("not common").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_edges(window), SPAN)
    single = edges.where("common").mapInArrow(_single_windows(window), "anchor long, code long, doc long, first long")
    again = single.groupBy("anchor", "code").count().where("count > 1")
    spans = (whole.unionByName(found.where("anchor is null")).select("doc", "first", F.col("n").cast("long"))
             .unionAll(matched).unionAll(single.join(again, ["anchor", "code"], "left_semi").select("doc", "first", F.lit(1).cast("long"))))
    return texts.join(spans.groupBy("doc").agg(F.collect_list(F.struct("first", "n")).alias("spans")), "doc", "left").select(
        "id", "text", "spans").mapInArrow(_cut_texts(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
                                          ).withColumnRenamed("id", "doc_id")
