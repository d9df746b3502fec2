"""Grouping of words with their misspellings: frequent words and rare ones a single edit away.

Two words differ by one inserted, deleted or replaced character exactly if their
common prefix and common suffix together reach the longer word's length less one.
One of the two then covers at least half of the longer word, so only words that share
a first or last half are compared: as matrices of code points, block against block.
Groups larger than a block are split into pairs of blocks that go to different tasks,
and a task returns one row for each word instead of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.simhash import whole_groups
from pitwall.llm.tables import stored

BLOCK_WORDS = 512
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``docs`` with a column ``word``, one row for each match of ``pattern`` in the text; A-Z become lower case.

    A null text has no words.
    """
    words = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(pattern), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(words).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def single_edits(a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray, longest: int, by_suffix: bool) -> np.ndarray:
    """Which words of block ``a`` are one edit from which of block ``b``, if the longer one has ``longest`` characters.

    The blocks hold code points, padded with 0.  Pairs that share their first half
    count only if ``by_suffix`` is false, the others only if it is true.
    """
    def shared(x, y):
        """Length of the common beginning of each pair of rows."""
        differs = np.ones((len(x), len(y), longest + 1), bool)
        np.not_equal(x[:, None, :longest], y[None, :, :longest], out=differs[:, :, :longest])
        return differs.argmax(2)

    shorter = np.minimum(a_size[:, None], b_size[None, :])
    prefix = np.minimum(shared(a, b), shorter)
    suffix = np.minimum(shared(reversed_rows(a, a_size), reversed_rows(b, b_size)), shorter)
    half = (prefix < longest // 2) == by_suffix
    return half & (np.maximum(a_size[:, None], b_size[None, :]) == longest) & (prefix < longest) & (prefix + suffix >= longest - 1)


def reversed_rows(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    places = sizes[:, None] - 1 - np.arange(codes.shape[1])
    return np.where(places >= 0, np.take_along_axis(codes, np.maximum(places, 0), 1), 0)


def _compare_blocks(batches):
    """number, near and best (the smallest number of a near word) of the words of each pair of blocks."""
    for table in whole_groups(batches, "tile"):
        tiles, numbers, blocks, within, longest, by_suffix = (
            table[c].to_numpy() for c in ("tile", "number", "block", "within", "longest", "by_suffix"))
        words = table["word"].to_pylist()
        # A group for longer words may hold shorter ones only: leave room for one more character.
        words = np.array(words, dtype=f"U{max(map(len, words)) + 1}")
        codes = words.view(np.uint32).reshape(len(words), -1)
        sizes = np.char.str_len(words)
        starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]])
        ends = np.r_[starts[1:], len(tiles)]
        out = []
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            rows = np.arange(start, end)
            first = blocks[rows] == blocks[start]
            a, b = (rows, rows) if within[start] else (rows[first], rows[~first])
            width = int(longest[start])
            near = single_edits(codes[a], sizes[a], codes[b], sizes[b], width, bool(by_suffix[start]))
            for one, other, links in ((a, b, near), *([] if a is b else [(b, a, near.T)])):
                found = links.any(1)
                if found.any():
                    links = links[found]
                    best = np.where(links, numbers[other][None, :], np.iinfo(np.int64).max).min(1)
                    out.append((numbers[one][found], links.sum(1), best))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                                             names=["number", "near", "best"])


def near_words(ranked: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """number, n_near and best of every word in ``ranked`` (number, word) that is one edit from another word."""
    halves = ranked.select("number", "word", F.explode(F.expr(
        "transform(array(0, 1, 2, 3), i -> struct((length(word) + i div 2) as longest, i % 2 = 1 as by_suffix))")).alias("key")).select(
        "number", "word", "key.*").withColumn("half", F.expr(
            "xxhash64(longest, by_suffix, if(by_suffix, right(word, longest div 2), left(word, longest div 2)))"))
    large = halves.groupBy("half").count().where(F.col("count") > block_words).select(
        "half", F.ceil(F.col("count") / block_words).cast("int").alias("blocks"))
    tiles = halves.join(large, "half", "left").withColumn("block", F.expr("pmod(hash(word), coalesce(blocks, 1))")).withColumn(
        "other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)"))).select(
        F.xxhash64("half", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        "number", "word", "block", (F.col("block") == F.col("other")).alias("within"), "longest", "by_suffix")
    return tiles.repartition("tile").sortWithinPartitions("tile", "block").mapInArrow(
        _compare_blocks, "number long, near long, best long").groupBy("number").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word.

    ``words`` has one row for each occurrence, in the column ``word``; others are
    ignored, and so are nulls, words of fewer than ``min_length`` characters and
    words that occur fewer than ``min_count`` times.  n is the number of occurrences,
    n_near the number of words a single edit away.  A word's form is the most
    frequent of these (of equals the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null; form_n is its number of occurrences.
    root is where the chain of forms ends, the word itself if it has no form.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than the word")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    # Numbers follow the order in which words are preferred as forms.
    ranked = stored(counts.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("number"), "word", "n"), "words")
    near = stored(near_words(ranked), "near-words")
    best = ranked.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = ranked.join(near, "number").join(best, "best")
    links = stored(linked.where(F.col("form_n") >= ratio * F.col("n")).select("number", F.col("best").alias("root")), "forms")

    # Each form is ``ratio`` times as frequent as the word before it, and every round doubles the distance covered.
    most = ranked.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = links.select(F.col("number").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root")), "roots")
    forms = links.join(best.select(F.col("best").alias("root"), F.col("form").alias("end")), "root").select("number", "end")
    chosen = linked.select("number", "n_near", F.expr(f"if(form_n >= {ratio} * n, form, null)").alias("form"),
                           F.expr(f"if(form_n >= {ratio} * n, form_n, null)").alias("form_n"))
    return ranked.join(chosen, "number", "left").join(forms, "number", "left").select(
        "word", "form", F.coalesce("end", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
