"""Syncing the raw zone with a source bucket of made-up objects."""

import os

import pytest

from pitwall.sources import sync
from pitwall.sources.sync import ledger, part_folder, sync_objects

OBJECTS = {"big.csv": b"0123456789" * 1000, "laps/a 1.csv": b"x", "laps/.keep": b"", "laps/": None, "é.json": b"abcde" * 7}


@pytest.fixture
def bucket(spark, workdir):
    """Writes objects to the source and lists them; the etag is the text given or the content's hash."""
    def put(objects):
        for key, data in objects.items():
            path = os.path.join(workdir, "bucket", key)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            if data is not None:
                with open(path, "wb") as f:
                    f.write(data)
        return spark.createDataFrame([(k, len(d or b""), str(hash(d))) for k, d in objects.items()], "objectKey string, sizeBytes long, etag string")
    return put


def actions(rows):
    return {r.source_key: r.action for r in rows.collect()}


def landed(workdir, objects):
    return all(os.path.isdir(os.path.join(workdir, "lake/raw", k)) if d is None else
               open(os.path.join(workdir, "lake/raw", k), "rb").read() == d for k, d in objects.items())


def written(workdir):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(f"{workdir}/lake") for f in files}


def test_lands_everything_once(spark, workdir, bucket):
    args = f"{workdir}/bucket", f"{workdir}/lake", 999
    listing = bucket(OBJECTS)
    rows = sync_objects(listing, *args).collect()
    assert {(r.source_key, r.target_key, r.bytes, r.action) for r in rows} == {
        (k, "raw/" + k, len(d or b""), "new") for k, d in OBJECTS.items()}
    assert landed(workdir, OBJECTS)
    before = written(workdir)
    assert set(actions(sync_objects(listing, *args)).values()) == {"kept"}
    assert written(workdir) == before

    changed = OBJECTS | {"laps/a 1.csv": b"y", "more.csv": b"new"}
    os.remove(f"{workdir}/lake/raw/é.json")  # lost since: not kept
    assert actions(sync_objects(bucket(changed), *args)) == {
        "big.csv": "kept", "laps/a 1.csv": "replaced", "laps/.keep": "kept", "laps/": "kept", "é.json": "new", "more.csv": "new"}
    assert landed(workdir, changed)


def test_a_broken_run_is_resumed_without_its_finished_parts(spark, workdir, bucket):
    args = f"{workdir}/bucket", f"{workdir}/lake", 1000
    listing = bucket({"big.csv": OBJECTS["big.csv"]})
    with open(f"{workdir}/bucket/big.csv", "wb") as f:  # the source is cut short: the last parts can't be read
        f.write(OBJECTS["big.csv"][:5500])
    with pytest.raises(Exception, match="bytes are missing"):
        sync_objects(listing, *args)
    assert ledger(spark, args[1]).count() == 0 and not os.path.exists(f"{workdir}/lake/raw/big.csv")

    folder = part_folder(f"{workdir}/lake", "big.csv", listing.first().etag)
    finished = [p for p in os.listdir(folder) if "." not in p]
    assert finished
    # Mark a finished part, to see that it is used and not copied again.
    marked = sorted(finished)[0]
    with open(f"{folder}/{marked}", "wb") as f:
        f.write(b"#" * 1000)
    bucket({"big.csv": OBJECTS["big.csv"]})
    assert actions(sync_objects(listing, *args)) == {"big.csv": "resumed"}
    start = int(marked) * 1000
    with open(f"{workdir}/lake/raw/big.csv", "rb") as f:
        assert f.read() == OBJECTS["big.csv"][:start] + b"#" * 1000 + OBJECTS["big.csv"][start + 1000:]


def test_empty_listing(spark, workdir, bucket):
    assert sync_objects(bucket({}), f"{workdir}/bucket", f"{workdir}/lake").count() == 0


def test_rounds_bound_the_disk_that_parts_take(spark, workdir, bucket, monkeypatch):
    monkeypatch.setattr(sync, "ROUND_BYTES", 3000)
    args = f"{workdir}/bucket", f"{workdir}/lake", 999
    assert set(actions(sync_objects(bucket(OBJECTS), *args)).values()) == {"new"}
    assert landed(workdir, OBJECTS)
    assert len(os.listdir(f"{workdir}/lake/_sync/ledger")) > 1
    assert set(actions(sync_objects(bucket(OBJECTS), *args)).values()) == {"kept"}
