"""Passages of training documents that repeat the items of a benchmark.

Short runs of words that an item shares with a document are seeds.  Around every
seed, Smith-Waterman alignment compares the item with the document's passage word
by word and so scores copies with words changed, left out or added as well.

No copy above the required score is lost.  Its edits can break an item into only so
many pieces, which gives the length of run that always survives, and how many runs
survive at least.  Of an item's runs, those most common in the corpus are left out, as
many as still leave one survivor among the rest.  A passage that doesn't hold enough
of the item's words isn't aligned.

The benchmark is a given set of queries: it is taken in blocks of bounded size,
and each block is held against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.words import LETTERS_AND_DIGITS, sequence_codes, word_codes

#: Shorter items count only where they are quoted whole.
WHOLE_WORDS = 5
#: Of the greatest possible alignment score; a copy with every tenth word changed has 0.8.
MIN_SCORE = 0.6
BLOCK_CHARS = 50_000_000


def text_codes(text: str | None) -> np.ndarray:
    """Codes of the words: runs of letters, digits and characters beyond ASCII, with A-Z as a-z."""
    return word_codes((text or "").encode().translate(LETTERS_AND_DIGITS).split())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the place behind its end in ``passage``.

    An equal word counts 1, a changed, missing or added one -1.
    """
    steps, row, best, end = np.arange(len(passage)), np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        scores = np.maximum(np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1), 0)
        row[1:] = np.maximum.accumulate(scores + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def needed_score(length: int, min_score: float) -> int:
    """The least score of a copy of an item with ``length`` words."""
    return length if length < WHOLE_WORDS else max(1, math.ceil(round(min_score * length, 9)))


def surviving_runs(length: int, needed: int) -> tuple[int, int]:
    """A number of words such that every copy keeps runs of that many, and how many it keeps at least.

    A copy with e edits has ``needed`` + e equal words or more, in e + 1 pieces or fewer.
    """
    edits = length - needed
    words = -(-length // (edits + 1))
    return words, max(1, min(needed + e - (words - 1) * (e + 1) for e in (0, edits)))


class Seeds:
    """The runs of words of a block of items, sorted for look-up by their number of words."""

    def __init__(self, ids: list[int], items: list[np.ndarray], min_score: float):
        self.ids, self.items = ids, items
        self.needed = [needed_score(len(i), min_score) for i in items]
        self.runs = {}
        kinds = [surviving_runs(len(i), n) if len(i) else (0, 0) for i, n in zip(items, self.needed)]
        for words in {k[0] for k in kinds} - {0}:
            own = [i for i, k in enumerate(kinds) if k[0] == words]
            codes = [sequence_codes(items[i], words) for i in own]
            sizes = [len(c) for c in codes]
            self._sort(words, np.concatenate(codes), np.repeat(own, sizes), np.repeat([kinds[i][1] - 1 for i in own], sizes))

    def _sort(self, words: int, codes: np.ndarray, owners: np.ndarray, spare: np.ndarray) -> None:
        order = np.argsort(codes, kind="stable")
        self.runs[words] = codes[order], owners[order], spare[order]

    def count(self, texts: Iterable[np.ndarray]) -> dict[int, np.ndarray]:
        """How often each run occurs in ``texts``."""
        counts = {words: np.zeros(len(codes), np.int64) for words, (codes, _, _) in self.runs.items()}
        for text in texts:
            for words, (codes, _, _) in self.runs.items():
                runs = sequence_codes(text, words)
                first = np.searchsorted(codes, runs)
                first = first[codes[np.minimum(first, len(codes) - 1)] == runs]
                np.add.at(counts[words], first, 1)
        return counts

    def keep_rare(self, counts: dict[int, np.ndarray]) -> None:
        """Leave out each item's most common runs, as many as it can spare."""
        for words, (codes, owners, spare) in self.runs.items():
            # Equal runs were counted at the first of them.
            common = counts[words][np.searchsorted(codes, codes)]
            order = np.lexsort((-common, owners))
            starts = np.searchsorted(owners[order], owners[order])
            kept = order[np.arange(len(order)) - starts >= spare[order]]
            self._sort(words, codes[kept], owners[kept], spare[kept])

    def hits(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` and the items that share a run there, one row for each pair."""
        all_places, all_owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for words, (codes, owners, _) in self.runs.items():
            runs = sequence_codes(text, words)
            low = np.searchsorted(codes, runs)
            places = np.flatnonzero(codes[np.minimum(low, len(codes) - 1)] == runs)
            low = low[places]
            counts = np.searchsorted(codes, runs[places], "right") - low
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            all_places.append(np.repeat(places, counts))
            all_owners.append(owners[np.repeat(low, counts) + offsets])
        return np.concatenate(all_places), np.concatenate(all_owners)

    def matches(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Item id, score, first and last word of the best copy of each item that seeds find."""
        places, owners = self.hits(words)
        order = np.lexsort((places, owners))
        places, owners, found = places[order], owners[order], []
        for owner in np.unique(owners):
            own, item = places[slice(*np.searchsorted(owners, [owner, owner + 1]))], self.items[owner]
            needed = self.needed[owner]
            best = (0, 0, 0)
            for group in np.split(own, np.flatnonzero(np.diff(own) > 2 * len(item)) + 1):
                start = max(0, group[0] - 2 * len(item))
                passage = words[start:group[-1] + 2 * len(item)]
                possible = np.isin(item, passage).sum()
                if possible <= best[0] or possible < needed:
                    continue
                score, end = align(item, passage)
                if score > best[0]:
                    back = align(item[::-1], passage[:end][::-1])[1]
                    best = (score, int(start + end - back), int(start + end - 1))
            if best[0] >= needed:
                found.append((self.ids[owner], best[0] / len(item), *best[1:]))
        return found


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
                          text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """doc_id, item_id, score, first_word and last_word for each document and item that it repeats.

    The score is the alignment's share of the item's length, 1 for an exact copy.
    Items with fewer than five words count only where they are quoted whole; items
    without words, and null texts, match nothing.  A repeated row of either table is
    compared like any other; a null id is returned as null.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    items = benchmark.select(benchmark[item_col].cast("long").alias("item_id"), benchmark[item_text_col].alias("text"))
    context = docs.sparkSession.sparkContext
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        seeds = Seeds(own["item_id"].to_pylist(), [text_codes(t) for t in own["text"].to_pylist()], min_score)
        counted = rows.select("text").mapInArrow(_count(context.broadcast(seeds)), "words int, run long, n long").groupBy("words", "run").agg(
            F.sum("n").alias("n")).toArrow()
        counts = {words: np.zeros(len(runs[0]), np.int64) for words, runs in seeds.runs.items()}
        for words, own_counts in counts.items():
            mine = counted.filter(pc.equal(counted["words"], words))
            own_counts[mine["run"].to_numpy()] = mine["n"].to_numpy()
        seeds.keep_rare(counts)
        found.append(rows.mapInArrow(_search(context.broadcast(seeds)),
                                     "doc_id long, item_id long, score double, first_word long, last_word long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return stored(out, "benchmark-copies")


def _count(shared):
    def count(batches):
        for words, n in shared.value.count(text_codes(t) for batch in batches for t in batch.column("text").to_pylist()).items():
            runs = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), words, np.int32)), pa.array(runs), pa.array(n[runs])],
                                             names=["words", "run", "n"])
    return count


def _search(shared):
    def search(batches):
        seeds = shared.value
        for batch in batches:
            found = [(i, *m) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                     for m in seeds.matches(text_codes(text))]
            if found:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 names=["doc_id", "item_id", "score", "first_word", "last_word"])
    return search
