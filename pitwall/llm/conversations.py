"""The tree of shared beginnings of conversations.

Each beginning is known by a chained digest of its turns.  A count-min sketch over all
digests screens them first: its estimates are never too low, so an estimate of one
proves that a beginning belongs to one conversation only, and all longer ones as well.
Those are finished where they stand.  Only beginnings that may be shared are shuffled
and grouped exactly.

Totals over subtrees need no walk along the tree.  Each node's share is booked on its
smallest conversation; summed along every conversation from its end to its start and
then over a node's members, each node below counts exactly once.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

SKETCH_ROWS = 3
#: A sketch has two cells for each beginning, but no row of it more than 16 MB.
MAX_CELLS = 1 << 24
BLOCK = 1 << 16
#: Parents with more children than a ten-thousandth of all rows; so there are at most this many.
MAX_BROAD = 10_000
ID_RUN = 50_000

NOBODY = hashlib.sha256(b"").hexdigest()


def _chain(batches):
    """conv_id, digests (16 bytes each) and sizes (8 bytes each) of a conversation's beginnings, from ordered turns."""
    conv, last, digests, sizes, done = None, b"", [], [], []

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.binary(), pa.binary()])],
                                          names=["conv_id", "digests", "sizes"])

    for batch in batches:
        for key, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if key != conv:
                if conv is not None:
                    done.append((conv, b"".join(digests), np.array(sizes, "<i8").tobytes()))
                conv, last, digests, sizes = key, bytes(16), [], []
            if position is not None:
                role, text = role or "", text or ""
                turn = f"{len(role)}:{role}{text}".encode()
                last = hashlib.blake2b(last + turn, digest_size=16).digest()
                digests.append(last)
                sizes.append(len(text))
        if done:
            yield batch_of(done)
            done = []
    if conv is not None:
        yield batch_of([(conv, b"".join(digests), np.array(sizes, "<i8").tobytes())])


def sketch_cells(digests: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest (two numbers) in each row of the sketch."""
    return (digests[:, 0] + np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None] * digests[:, 1]) & np.uint64(width - 1)


def count_min_sketch(chains: DataFrame) -> np.ndarray:
    """How often each cell is hit, 2 standing for any larger number.  Its size is bounded, whatever the table's."""
    beginnings = chains.agg(F.sum(F.length("digests") / 16)).first()[0] or 0
    width = min(MAX_CELLS, max(BLOCK, 1 << int(2 * beginnings).bit_length()))

    def count(batches):
        table = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            digests = np.frombuffer(b"".join(batch.column("digests").to_pylist()), "<u8").reshape(-1, 2)
            for row, cells in zip(table, sketch_cells(digests, width)):
                hit, times = np.unique(cells, return_counts=True)
                row[hit] = np.minimum(row[hit] + times, 2)
        blocks = table.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        for i in used.tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([blocks[i].tobytes()])], names=["block", "hits"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, hits in zip(batch.column("block").to_pylist(), batch.column("hits").to_pylist()):
                hits = np.frombuffer(hits, np.uint8)
                total[i] = np.minimum(total[i] + hits, 2) if i in total else hits
        for i, hits in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([hits.tobytes()])], names=["block", "hits"])

    schema = "block long, hits binary"
    sketch = np.zeros((SKETCH_ROWS * width // BLOCK, BLOCK), np.uint8)
    for i, hits in chains.select("digests").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        sketch[i] = np.frombuffer(hits, np.uint8)
    return sketch.reshape(SKETCH_ROWS, width)


PREFIX = ("a long, b long, parent_a long, parent_b long, conv_id long, depth long, size long, last boolean, tail boolean, "
          "alone boolean, top boolean")


def _screen(sketch):
    """Rows of ``PREFIX``, one for each beginning of each conversation, the empty one included.

    ``alone`` marks those proven to belong to one conversation, ``top`` the first of
    them, and ``tail`` the shared beginning before it.
    """
    def read(batches):
        table = sketch.value
        for batch in batches:
            if not batch.num_rows:
                continue
            convs = batch.column("conv_id").to_numpy()
            digests = [bytes(16) + d for d in batch.column("digests").to_pylist()]
            counts = np.array([len(d) // 16 for d in digests])
            starts = np.cumsum(counts) - counts
            digests = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
            sizes = np.frombuffer(b"".join(bytes(8) + s for s in batch.column("sizes").to_pylist()), "<i8")
            depth = np.arange(len(sizes)) - np.repeat(starts, counts)
            hits = np.min([row[cells] for row, cells in zip(table, sketch_cells(digests, table.shape[1]))], 0)
            single = (hits < 2) & (depth > 0)
            first = np.repeat(np.minimum.reduceat(np.where(single, depth, len(sizes) + 1), starts), counts)
            last = depth == np.repeat(counts, counts) - 1
            parents = np.concatenate([digests[:1], digests[:-1]])
            columns = [*digests.view("<i8").T, *parents.view("<i8").T, np.repeat(convs, counts), depth, sizes, last,
                       depth == first - 1, depth >= first, depth == first]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             names=[c.split()[0] for c in PREFIX.split(", ")])
    return read


def _runs_of_ids(batches):
    """a, b, first and ids: comma-joined ids of consecutive rows with the same digest."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id")))
        out = []
        for (a, b), same in groupby(rows, key=lambda r: r[:2]):
            ids = [r[2] for r in same]
            out += [(a, b, ids[i], ",".join(map(str, ids[i:i + ID_RUN]))) for i in range(0, len(ids), ID_RUN)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["a", "b", "first", "ids"])


def _digests_of_ids(batches):
    """a, b and the SHA-256 of all their ids, from ordered runs."""
    key, state = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if key == (a, b):
                state.update(b"," + ids.encode())
            else:
                if key:
                    out.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["a", "b", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, state.hexdigest())], names=["a", "b", "ends_sha256"])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, position, role, text).

    Turns are ordered by position; of equal positions the smaller role and text come
    first.  A null role or text counts as empty.  A row without position is no turn, it
    only names a conversation, which may have no turns at all.  Rows without conv_id
    and other columns are ignored.  An empty table has no tree.

    A node is a sequence of turns (role and text), from the empty one at depth 0;
    conversations that start with it are its members.  Columns: conv_id, the smallest
    member; depth; parent_conv_id, that of the node one turn shorter; n_convs, members;
    n_children; n_leaves, nodes without children in its subtree, itself included;
    saved_tokens, summed over the subtree: characters of a node's last text, once for each member
    but one; ends_sha256, digest of the comma-joined ids of members that end here.
    """
    spark = turns.sparkSession
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "position", "role", "text")
    chains = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text").mapInArrow(
        _chain, "conv_id long, digests binary, sizes binary"), "conversation-chains")
    sketch = spark.sparkContext.broadcast(count_min_sketch(chains))
    prefixes = stored(chains.mapInArrow(_screen(sketch), PREFIX), "conversation-prefixes")
    shared, alone = prefixes.where("not alone"), prefixes.where("alone")

    nodes = stored(shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.count_if("last").alias("ended")), "shared-prefixes")

    booked = nodes.select("conv_id", "depth", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"), F.lit(0).alias("tail"),
                          F.lit(1).alias("node"), (F.col("ended") == F.col("n_convs")).cast("int").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    members = shared.select("conv_id", "depth", "a", "b", F.col("tail").cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("long"))
    along = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below, next_turn = along.rangeBetween(Window.unboundedPreceding, Window.currentRow), along.rangeBetween(-1, -1)
    totals = members.unionAll(booked.select("conv_id", "depth", "a", "b", "tail", "node", "leaf", "saved")).toDF(
        "conv_id", "depth", "a", "b", "tail", "node", "leaf", "saved").select(
        "a", "b", (F.sum("saved").over(below)).alias("saved"), (F.sum("leaf").over(below) + F.sum("tail").over(below)).alias("leaves"),
        (F.coalesce(F.sum("node").over(next_turn), F.lit(0)) + F.col("tail")).alias("children")).where("a is not null").groupBy("a", "b").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = shared.where("last").select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions(
        "a", "b", "conv_id").mapInArrow(_runs_of_ids, "a long, b long, first long, ids string")
    ends = ends.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_digests_of_ids, "a long, b long, ends_sha256 string")
    grouped = nodes.join(totals, ["a", "b"]).join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_a", "parent_b", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))

    tails = alone.select("conv_id", "depth", "parent_a", "parent_b", F.lit(1).cast("long"), (~F.col("last")).cast("long"), F.lit(1).cast("long"),
                         F.lit(0).cast("long"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOBODY), "top").toDF(
        *grouped.columns, "top")
    inner = tails.where("not top").withColumn("parent_conv_id", F.col("conv_id"))
    root = grouped.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return _with_parents(grouped.where("depth > 0").unionAll(tails.where("top").drop("top")), nodes).unionByName(
        inner.drop("top", "parent_a", "parent_b")).unionByName(root.drop("parent_a", "parent_b")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _with_parents(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with parent_conv_id instead of the parent's digest; parents of very many rows are looked up in a broadcast."""
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    broad = parents.agg(F.sum("n_convs")).first()[0] or 0
    many, key = F.col("n_convs") > broad / MAX_BROAD, ["parent_a", "parent_b"]
    many, few = F.broadcast(parents.where(many).drop("n_convs")), parents.where(~many).drop("n_convs")
    return rows.join(many, key).unionByName(rows.join(many, key, "left_anti").join(few, key)).drop(*key)
