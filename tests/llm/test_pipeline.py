"""The stages of the corpus pipeline.  All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

PICK = random.Random(3)
WORDS = ["".join(PICK.choices("aeioulmnrst", k=6)) for _ in range(2000)]
SCHEMA = "doc_id long, text string, n_chars long"


def prose(n):
    return " ".join(PICK.choices(WORDS, k=n))


@pytest.fixture
def run_stage(spark):
    """The rows that a stage leaves of (doc_id, text) pairs, sorted."""
    def run(stage, rows, tables_dir=""):
        docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA).repartition(3)
        out = stage(spark, docs, str(tables_dir))
        assert out.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    return run


def test_quality_judges_rows_without_and_with_repeated_ids(spark, run_stage, tmp_path):
    good = [" ".join(PICK.choices(["the", "of", "and", "to"] * 15 + WORDS[:140], k=120)) + "." for _ in range(400)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:100]]
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for doc_id in (None, 5):
        assert run_stage(corpus_pipeline.keep_good, [(doc_id, t) for t in good + bad], tmp_path) == sorted(((doc_id, t) for t in good), key=str)


def test_near_copies_without_and_with_repeated_ids(run_stage):
    a, b, c, d, e = (prose(80) for _ in range(5))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (None, d), (2, e), (3, e)]
    assert run_stage(corpus_pipeline.keep_one_of_each_group, rows) == sorted([(1, a), (1, b), (None, c), (None, d), (2, e)], key=str)


def test_passages_without_and_with_repeated_ids(run_stage):
    a, b, c, d, own = (prose(n) for n in (80, 80, 80, 80, 9))
    rows = [(1, a), (1, a), (1, b), (None, f"{own} {a}"), (None, c), (None, c), (2, d), (3, d)]
    assert run_stage(corpus_pipeline.cut_repeated_passages, rows) == sorted([(1, a), (1, b), (None, own), (None, c), (2, d)], key=str)


def test_benchmark_copies_without_and_with_repeated_ids(spark, run_stage, tmp_path):
    item, a, b = prose(40), prose(80), prose(80)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, f"{b} {item}"), (None, b), (None, f"{item} {a}")]
    assert run_stage(corpus_pipeline.drop_benchmark_copies, rows, tmp_path) == sorted([(1, a), (None, b)], key=str)


def test_encoding_returns_the_token_ids(spark, tokenizer_path):
    texts = {1: "The car stops for new tyres.", 2: "", None: "naïve É"}
    got = corpus_pipeline.encode(spark, spark.createDataFrame([*texts.items()], "doc_id long, text string"), "").collect()
    assert len(got) == 3
    for row in got:
        ids = Tokenizer.from_file(tokenizer_path).encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
