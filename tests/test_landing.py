import os

from pitwall.sources.landing import discover_datasets, land_objects, list_files


def _listing(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def test_discovery_skips_markers_and_hidden_and_flags_clashes(spark):
    keys = ["circuits.csv", "lap_times/", "lap_times/a.csv", "lap_times/b.csv", ".DS_Store",
            "_manifest.txt", "qualifying/.keep", "qualifying/q.json", "weather.csv", "weather.json",
            "raw_old/results.json", "Results.json"]
    got = {r.dataset: (r.files, r.has_spec, r.clash) for r in discover_datasets(_listing(spark, keys)).collect()}
    assert got == {
        "circuits": (1, True, False), "lap_times": (2, True, False), "qualifying": (1, True, False),
        "weather": (2, False, True), "raw_old": (1, False, False), "Results": (1, False, False),
    }


def test_discovery_of_empty_listing(spark):
    assert discover_datasets(_listing(spark, [])).count() == 0


def test_land_copies_bytes_and_replaces(spark, workdir):
    src, lake = os.path.join(workdir, "bucket"), os.path.join(workdir, "lake")
    objects = {"circuits.csv": b"a,b\n1,2\n", "lap_times/x.csv": b"1,1,1\n" * 1000, ".DS_Store": b"\0",
               "empty.txt": b""}
    for k, v in objects.items():
        os.makedirs(os.path.dirname(os.path.join(src, k)), exist_ok=True)
        open(os.path.join(src, k), "wb").write(v)
    os.makedirs(os.path.join(lake, "raw"), exist_ok=True)
    open(os.path.join(lake, "raw", "circuits.csv"), "wb").write(b"old content that is longer")
    listing = spark.createDataFrame([(k,) for k in [*objects, "lap_times/"]], "objectKey string")
    for _ in range(2):
        audit = {r.source_key: (r.target_key, r.bytes) for r in land_objects(listing, src, lake).collect()}
        assert audit["lap_times/"] == ("raw/lap_times/", 0)
        for k, v in objects.items():
            assert audit[k] == ("raw/" + k, len(v))
            assert open(os.path.join(lake, "raw", k), "rb").read() == v
    assert os.path.isdir(os.path.join(lake, "raw", "lap_times"))


def test_list_files_gives_relative_keys(spark, workdir):
    for k in ["a.csv", "d/x.json", "d/.hidden"]:
        p = os.path.join(workdir, k)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        open(p, "w").write("x")
    assert sorted(r.key for r in list_files(spark, workdir).collect()) == ["a.csv", "d/x.json"]


def test_list_objects_sees_hidden_files_and_folders_and_feeds_landing(spark, workdir):
    from pitwall.sources.landing import list_objects

    src, lake = os.path.join(workdir, "bucket"), os.path.join(workdir, "lake")
    files = {"circuits.csv": b"a\n", ".DS_Store": b"\0\0", "_manifest.txt": b"m",
             "lap_times/s_1.csv": b"1,1\n", "lap_times/deep/s_2.csv": b"2,2\n",
             "qualifying/.keep": b"", "empty.txt": b""}
    for k, v in files.items():
        os.makedirs(os.path.dirname(os.path.join(src, k)), exist_ok=True)
        open(os.path.join(src, k), "wb").write(v)
    os.makedirs(os.path.join(src, "marker_only"))
    listing = list_objects(spark, src)
    got = {r.objectKey: r.sizeBytes for r in listing.collect()}
    want = {k: len(v) for k, v in files.items()}
    want.update({"lap_times/": 0, "lap_times/deep/": 0, "qualifying/": 0, "marker_only/": 0})
    assert got == want
    audit = {r.source_key: r.bytes for r in land_objects(listing, src, lake).collect()}
    assert audit == want
    assert open(os.path.join(lake, "raw", "lap_times/deep/s_2.csv"), "rb").read() == b"2,2\n"
    assert os.path.isdir(os.path.join(lake, "raw", "marker_only"))
