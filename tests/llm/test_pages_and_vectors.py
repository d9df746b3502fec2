"""URL rules, the web archive and near vectors against plain versions, on rows made up for the test."""

import hashlib
import random
import re

import numpy as np

from pitwall.llm import url_rules, vectors, warc
from pitwall.llm.components import connected_components


def test_url_rules(spark):
    pick = random.Random(1)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "net", "A.net", "c.b.a.com", ""]
    paths = ["/", "/x/", "/x/y", "/é", "", "/x"]
    rules = sorted({(h.lower(), p): (h.lower(), p, pick.choice(["allow", "block"])) for h in hosts for p in paths if h and pick.random() < 0.5}.values())
    urls = [None, "", "no scheme", "http://", *(f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/x/", "#f", "z"))]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, None, "clash")], "page_id long, url string, rule string")
    got = url_rules.match_url_rules(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow")), row
    assert {r.host for r in got} == {h.lower() for h in hosts if h} | {"", "comz", "a.comz", "b.a.comz", "xa.comz", "netz", "a.netz", "c.b.a.comz", "z"}


def test_archive_round_trip(spark, tmp_path):
    long, short = "<p>é</p>" * 40, "<p>"
    rows = [(5, "http://a/", long), (3, "http://b/\r\nX: y", long), (9, None, long), (1, "u", short), (2, "u", short), (4, "u", None), (None, "u", long), (3, "again", long)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archive")
    got = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        [(5, "revisit", 3), (3, "response", None), (3, "response", None), (9, "revisit", 3), (1, "response", None),
         (2, "response", None), (4, "response", None), (None, "response", None)], key=str)
    for r in got:
        assert r.payload_digest == hashlib.sha256(bytes(r.payload)).hexdigest() and r.payload_bytes == len(r.payload)
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.decode() + "\r\n\r\n" == r.header and body == (b"" if r.record_type == "revisit" else bytes(r.payload)) + b"\r\n\r\n"


def test_near_vectors(spark):
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(12, 10))
    data = (centres[chance.integers(0, 12, 300)] + 0.25 * chance.normal(size=(300, 10))).astype(np.float32)
    data[250:] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 10, [None] + [1.0] * 9, [float("nan")] * 10, [1.0] * 3]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near, group = unit @ unit.T >= 0.9, np.arange(300)
    np.fill_diagonal(near, True)
    for _ in range(300):
        group = np.array([group[n].min() for n in near])
    assert [got[i] for i in range(300)] == [(int(near[i].sum()) - 1, int(group[i])) for i in range(300)]
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(len(odd)))
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, None)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_records_have_the_fields_that_the_format_requires(spark, tmp_path):
    """Each header holds the mandatory fields, and a revisit says what it has in common with the other record."""
    pages = spark.createDataFrame([(1, "http://a.example/", "x" * 200), (2, "http://b.example/", "x" * 200)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    for row in warc.read_archive(spark, f"{tmp_path}/archive").collect():
        first, *lines = row.header.split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines if line)
        assert first == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= fields.keys()
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == (row.record_type == "revisit") == (row.page_id == 2)
