"""Spelling variants against a plain version.  All words are made up for the test."""

import random
from collections import Counter

import pytest

from pitwall.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    pick = random.Random(3)
    base = ["".join(pick.choices("abé\U0001f600", k=pick.randint(3, 9))) for _ in range(60)]
    chain = ["aaaaaa"] * 130 + ["aaaaab"] * 26 + ["aaaabb"] * 5 + ["aaabbb"]
    return base * 3 + [b[:i] + b[i + 1:] for b in base for i in (0, 2)] + pick.choices(base, k=900) + chain + [None, ""]


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 3])
def test_equals_comparing_all_pairs(spark, words, block, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block,))
    table = spark.createDataFrame([(w, "a clash") for w in words], "word string, n string").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(table, 3, 1, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(words, 3, 1, 3)


def test_words_that_are_alone_among_longer_ones(spark):
    """Both words are also compared as candidates for a word with one more letter."""
    got = spelling.spelling_variants(spark.createDataFrame([("abcdef",), ("abcdeg",)], "word string"), 6, 1).collect()
    assert sorted(tuple(r) for r in got) == [("abcdef", None, "abcdef", 1, 1, None), ("abcdeg", None, "abcdeg", 1, 1, None)]


def test_words_of_odd_texts(spark):
    texts = ["Ab-cÉ1de", None, "", "123", "É×x  ÿ"]
    got = spelling.words_of(spark.createDataFrame([(t, i, "a clash") for i, t in enumerate(texts)], "text string, doc_id int, word string"))
    assert [tuple(r) for r in got.orderBy("doc_id", "word").collect()] == [
        (0, "ab"), (0, "cÉ"), (0, "de"), (4, "É×x"), (4, "ÿ")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
