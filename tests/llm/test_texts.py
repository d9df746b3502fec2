"""Text operators against plain versions.  All texts are made up for the test, some deliberately odd."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pitwall.llm import bpe, decontamination, licenses, passages, quality, simhash, token_files

WORDS = [f"w{i}" for i in range(300)]
ODD = [None, "", " ", "one", "a  b\n\n c\t", "<|endoftext|> x<|endoftext|>", "naïve É   日本語 \U0001f600", "ab" * 3000,
       "same " * 90, "It's 'll  don't\r\n\r\n  12.5%!!", "x " * 40 + "tail"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    base = [" ".join(pick.choices(WORDS, k=pick.randint(10, 400))) for _ in range(30)]
    shared = " ".join(pick.choices(WORDS, k=45))
    return ODD + base + base[:6] + [f"{b[:200]} {shared} {b[200:]}" for b in base[:12]] + [b.replace("w7 ", "w8 ") for b in base[:8]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a clash", 0) for i, t in enumerate(texts)] + [(None, texts[20], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, n_tokens int").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_encoding_equals_the_library(docs, texts, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    got = by_id(bpe.encode_and_decode(docs, tokenizer_path))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == plain.decode(ids, skip_special_tokens=False)


def test_token_files_hold_all_ids_in_order(spark, docs, texts, tokenizer_path, tmp_path):
    plain, start = Tokenizer.from_file(tokenizer_path), 0
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer_path, length=64)
    got = by_id(token_files.read_token_files(spark, f"{tmp_path}/tokens"))
    start = min(r.start for r in got.values())  # the row without id comes first
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_sequences_are_masked_at_the_end_only(tmp_path):
    path = f"{tmp_path}/a.arrow"
    writer = token_files.TokenFileWriter(path, np.dtype("<u2"), 4)
    writer.append(np.arange(1, 7, dtype="<u2").tobytes())
    writer.close()
    file = token_files.TokenFile(path)
    assert [(ids.tolist(), mask.to_pylist()) for ids, mask in map(file.sequence, (0, 1))] == [
        ([1, 2, 3, 4], [True] * 4), ([5, 6, 0, 0], [True, True, False, False])]


def test_repeated_passages(docs, texts):
    got, seen = by_id(passages.remove_repeated_passages(docs)), set()
    for i, text in enumerate(texts):
        words = words_of(text)
        stay = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                stay[k:k + 20] = [False] * 20
            seen.add(window)
        kept = [w for w, s in zip(words, stay) if s]
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(words) - len(kept), b" ".join(kept).decode())


def test_simhash_groups(docs, texts):
    got, prints = by_id(simhash.simhash_groups(docs)), []
    for i, text in enumerate(texts):
        words = words_of((text or "").encode().lower().decode())
        shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_dense_groups_stay_connected():
    prints = np.random.default_rng(3).integers(0, 2 ** 63, 3, dtype=np.uint64)
    flips = np.uint64(1) << np.random.default_rng(4).integers(0, 20, (60, 2), dtype=np.uint64)
    prints = np.concatenate([p ^ flips[:, 0] ^ flips[:, 1] for p in prints])
    a, b = simhash.links_in_groups(np.zeros(len(prints), int), prints, 3)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    assert near[a, b].all() or len(a) < len(prints)
    reach = lambda links: [tuple(np.flatnonzero(np.linalg.matrix_power((links | links.T | np.eye(len(links), dtype=bool)).astype(float), 40)[i])) for i in range(0, len(links), 7)]
    found = np.zeros_like(near)
    found[a, b] = True
    assert reach(found) == reach(near)


def test_license_notices(spark):
    text = "Licensed UNDER the MIT license. SPDX-License-Identifier: Apache-2.0; see Apache License, Version 2.0 (cc-by-nc)."
    got = by_id(licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "no words of law")], "doc_id long, text string")))
    notices = [(d.label, d.first_word, d.last_word) for d in got[1].detections if d.notice]
    assert notices == [("mit", 1, 4), ("apache-2", 12, 15), ("cc-by-nc", 17, 19)]
    assert got[2].detections == got[3].detections == [] and got[3].n_words == 4
    assert sum(map(len, licenses.signature_rules().values())) > 300


def test_benchmark_copies(spark):
    pick = random.Random(9)
    items = [pick.choices(WORDS, k=40) for _ in range(6)]
    edited = [w if i % 10 else "new" for i, w in enumerate(items[1])]
    clean = " ".join(pick.choices(WORDS, k=500))
    rows = [(0, clean), (1, f"{clean} {' '.join(items[0])}. {clean}"), (2, " ".join(edited)), (3, None), (4, " ".join(items[2][:12]))]
    got = decontamination.find_benchmark_copies(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (9, None), (10, "not quoted")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in got.collect()) == [(1, 0, 500, 539), (2, 1, 1, 39)]


def test_benchmark_copies_with_many_words_changed(spark):
    pick = random.Random(10)
    items = {step: [f"item{step}", *pick.choices(WORDS, k=39)] for step in (6, 7, 8, 9)}
    rows = [(step, " ".join("new" if i % step == step - 1 else w for i, w in enumerate(t))) for step, t in items.items()]
    # A stock phrase, and the passage quoted in part before its edited copy, hide nothing.
    rows += [(20, " ".join(items[6][:5])), (21, " ".join([*items[7][4:12], *["gap"] * 200, rows[1][1]]))]
    got = decontamination.find_benchmark_copies(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(step, " ".join(t)) for step, t in items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.score) for r in got.collect()) == [
        (6, 6, 0.7), (7, 7, 0.75), (8, 8, 0.775), (9, 9, 0.8), (21, 7, 0.75)]


@pytest.mark.parametrize("text, labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation", {"mit"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", {"isc"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", {"bsd"}),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission.", {"bsd-3-clause"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", {"gpl"}),
    ("You may not use this file except in compliance with the License.", {"apache"}),
    ("GPLv2", {"gpl"}), ("(LGPLv2.1+)", {"lgpl"}), ("AGPL3", {"agpl"}), ("MPLv2.0", {"mpl"}),
    ("Permission is granted to leave. This software is free of charge in both forms. A gplv9 is unknown.", set()),
])
def test_licence_texts_and_joined_versions(text, labels):
    assert {rule.label for rule, _, _ in licenses.find_licenses(text)[1]} == labels


def plain_score(item, text):
    """Smith-Waterman, cell by cell."""
    best, row = 0, [0] * (len(text) + 1)
    for word in item:
        last, row = row, [0]
        for j, other in enumerate(text, 1):
            row.append(max(0, last[j - 1] + (1 if word == other else -1), last[j] - 1, row[j - 1] - 1))
        best = max(best, *row)
    return best


def test_benchmark_copies_equal_aligning_all_pairs(spark):
    pick = random.Random(11)
    items = [pick.choices(WORDS[:60], k=n) for n in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 14, 15, 20, 21, 40, 40, 59)]
    items.append(items[-2][:20] + items[3] * 2)
    rows = [[w if i % 5 else "new" for i, w in enumerate(item)] for item in items]
    for item in items * 8:
        chance = pick.choice([0.05, 0.1, 0.2, 0.3])
        copy = [w for word in item for w in pick.choice([[], ["x"], [word, "y"], [word, "y"]] if pick.random() < chance else [[word]])]
        rows.append(pick.choices(WORDS[:60], k=pick.randint(0, 30)) + copy + pick.choices(WORDS[:60], k=pick.randint(0, 30)))
    got = decontamination.find_benchmark_copies(*(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(table)], f"{key} long, text string")
                                                  for table, key in ((rows, "doc_id"), (items, "item_id"))))
    scores = {(d, i): plain_score(item, text) / len(item) for d, text in enumerate(rows) if text for i, item in enumerate(items)}
    expected = {pair: s for pair, s in scores.items() if s >= (0.6 if len(items[pair[1]]) >= 5 else 1)}
    assert {(r.doc_id, r.item_id): r.score for r in got.collect()} == expected


def test_quality_on_held_out_documents(spark):
    pick = random.Random(2)
    good = lambda: " ".join(pick.choices(["the", "of", "and", "to", *WORDS[:40]], k=120)) + "."
    kinds = [good, lambda: good().upper().replace(" ", "!! "), lambda: good().replace("w3 ", "blorf "), lambda: "again " * 150]
    rows = [(i, kinds[i % 8 if i % 8 < 4 else 0]()) for i in range(1600)]
    is_good = {i: i % 8 not in (1, 2, 3) for i, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    reviews = spark.createDataFrame([(i, int(i % 8 not in (1, 3)), int(i % 8 == 2)) for i in range(800)], "doc_id long, quality int, toxic int")
    scores = by_id(quality.score_quality(docs, quality.train_quality_model(docs, reviews)))
    right = [(scores[i].quality_score >= quality.MIN_QUALITY) == is_good[i] for i in range(800, 1600)]
    assert np.mean(right) > 0.97


def test_empty_tables(spark, tokenizer_path, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    token_files.write_token_files(empty, f"{tmp_path}/none", tokenizer_path)
    for df in (bpe.encode_and_decode(empty, tokenizer_path), token_files.read_token_files(spark, f"{tmp_path}/none"),
               passages.remove_repeated_passages(empty), simhash.simhash_groups(empty), licenses.scan_licenses(empty),
               decontamination.find_benchmark_copies(empty, items), quality.score_quality(empty, quality.train_quality_model(empty))):
        assert df.count() == 0


def test_words_that_share_half_their_hash_are_different(spark):
    """The lower 32 bits of the hashes of these two made-up ids are equal."""
    around = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*around[:30], word, *around[30:]])) for i, word in enumerate(["id45158", "id75823"])]
    got = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].n_removed, got[1].kept_text) == (60, "id75823")


def test_passage_removal_shuffles_the_texts_once(spark):
    """Two joins need the texts; the second reads what the first has dealt."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = " ".join(f"w{i}" for i in range(30))
        got = passages.remove_repeated_passages(spark.createDataFrame([(1, text), (2, text), (None, text)], "doc_id long, text string"))
        assert sorted((r.n_removed for r in got.collect())) == [0, 0, 30]
        plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert re.search(r"ReusedExchange \[[^]]*text", plan)
