"""Near-duplicate embeddings by a range join in low-dimensional blocks.

Unit vectors with a cosine of at least c have a squared distance of at most
2 - 2c.  Cut into k blocks of dimensions, the pair's squared distances in the
blocks add up to that, so in one block it is at most a k-th of it.  A rotation to
the axes of greatest variance comes first and deals them out to the blocks.

For each block, vectors are sorted by the block's leading coordinate and packed
into cells; only cells whose ranges come near each other are joined.  Within a
pair of cells, all vectors that are near in the block are candidates, and their
exact cosine decides.  A pair counts in the block where it is nearest, so none is
counted twice.  Tasks return sums and enough links to connect the groups, never
all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, spanning_links
from pitwall.llm.tables import stored

BLOCKS = 4
CELL = 4096
SLICE = 512
#: The rotation is fitted on at most this many vectors; any rotation gives the same links.
ROTATION_SAMPLE = 10_000
ROUNDING = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit_rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix; the axes of greatest variance lead the blocks in turn."""
    size = sample.shape[1]
    axes = np.linalg.eigh(np.cov(sample.T).reshape(size, size) if len(sample) > 1 else np.eye(size))[1][:, ::-1]
    return axes[:, np.concatenate([np.arange(b, size, BLOCKS) for b in range(BLOCKS)])]


def block_edges(size: int) -> np.ndarray:
    return np.cumsum([0, *(len(range(b, size, BLOCKS)) for b in range(BLOCKS))])


def near_pairs(left: np.ndarray, right: np.ndarray, same: bool, block: int, min_cosine: float):
    """Rows of ``left`` and ``right`` (rotated unit vectors) that are linked and nearest in ``block``."""
    edges = block_edges(left.shape[1])
    part, budget = slice(edges[block], edges[block + 1]), (2 - 2 * min_cosine) / BLOCKS + ROUNDING
    a, b = left[:, part].astype(np.float32), right[:, part].astype(np.float32)
    # One product gives (budget - distance ** 2) / 2 for all pairs.
    ones = lambda m: np.ones((len(m), 1), np.float32)
    a = np.hstack([a, (budget - (a * a).sum(1, keepdims=True)) / 2, ones(a)])
    b = np.hstack([b, ones(b), -(b * b).sum(1, keepdims=True) / 2]).T.copy()
    for start in range(0, len(left), SLICE):
        i, j = np.nonzero(a[start:start + SLICE] @ b >= 0)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        rows, place = np.unique(i, return_inverse=True)
        linked = (left[rows] @ right.T)[place, j] >= min_cosine if len(i) else np.empty(0, bool)
        i, j = i[linked], j[linked]
        for at in range(0, len(i), 1 << 16):
            k, m = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            nearest = np.add.reduceat((left[k] - right[m]) ** 2, edges[:-1], axis=1).argmin(1) == block
            yield k[nearest], m[nearest]


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id, n_links (other vectors at a cosine of at least ``min_cosine``) and component_id
    (the smallest id reachable over such links) of every row.

    Equal vectors are compared once and counted in full.  Vectors that are null,
    empty or zero, that hold a null or a non-finite number, or whose length isn't
    the table's most frequent one link with nothing; neither do rows without id.
    Rows that repeat an id count as further vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<float>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.expr(
        "coalesce(forall(vector, x -> x is not null and abs(x) < float('inf')) and exists(vector, x -> x != 0), false)")
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    length = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = max(BLOCKS, length.n) if length else BLOCKS
    if length:
        rows = rows.withColumn("vector", F.when(F.size("vector") == length.n, F.concat(
            "vector", F.array_repeat(F.lit(0.0).cast("float"), size - length.n))))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    sample = distinct.orderBy(F.xxhash64("first")).limit(ROTATION_SAMPLE).select("vector").toArrow()["vector"]
    rotation = fit_rotation(unit(np.array(sample.to_pylist(), np.float64).reshape(-1, size)))
    leads = block_edges(size)[:-1]

    def matrix(column):
        return unit(column.flatten().to_numpy().reshape(-1, size)) @ rotation

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                for block, lead in enumerate(matrix(batch.column("vector"))[:, leads].T):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lead), block, np.int32)), pa.array(lead), *batch.columns],
                                                     names=["block", "lead", *batch.schema.names])

    def pack(batches):
        cell, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            while held.num_rows >= CELL:
                yield from packed(held.slice(0, CELL), cell)
                held, cell = held.slice(CELL), cell + BLOCKS
        if held:
            yield from packed(held, cell)

    def packed(table, cell):
        blocks = table["block"].to_numpy()
        for block in np.unique(blocks):
            own = table.slice(*(lambda a, b: (a, b - a))(*np.searchsorted(blocks, [block, block + 1]))).combine_chunks()
            lead = own["lead"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "cell": [cell + int(block)], "low": [lead[0]], "high": [lead[-1]],
                "firsts": [own["first"].to_numpy().tobytes()], "copies": [own["copies"].to_numpy().tobytes()],
                "vectors": [own["vector"].combine_chunks().flatten().to_numpy().astype("<f4").tobytes()]})

    placed = distinct.select("first", "copies", "vector").mapInArrow(
        place, "block int, lead double, first long, copies long, vector array<float>")
    cells = stored(placed.repartitionByRange("block", "lead", "first").sortWithinPartitions("block", "lead").mapInArrow(
        pack, "block int, cell long, low double, high double, firsts binary, copies binary, vectors binary"), "vector-cells")
    reach = float(np.sqrt((2 - 2 * min_cosine) / BLOCKS + ROUNDING))
    left, right = (cells.select(*[F.col(c).alias(f"{side}_{c}") for c in cells.columns]) for side in "ab")
    heads = left.select("a_block", "a_cell", "a_low", "a_high").join(
        right.select("b_block", "b_cell", "b_low", "b_high"),
        F.expr(f"a_block = b_block and a_cell <= b_cell and b_low - a_high <= {reach} and a_low - b_high <= {reach}"))
    pairs = (heads.select("a_cell", "b_cell").join(left.drop("a_low", "a_high"), "a_cell")
             .join(right.select("b_cell", "b_firsts", "b_copies", "b_vectors"), "b_cell"))

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[f"{s}_firsts"], np.int64) for s in "ab")
                na, nb = (np.frombuffer(row[f"{s}_copies"], np.int64) for s in "ab")
                va, vb = (unit(np.frombuffer(row[f"{s}_vectors"], "<f4").reshape(-1, size)) @ rotation for s in "ab")
                links_a, links_b, ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
                for i, j in near_pairs(va, vb, row["a_cell"] == row["b_cell"], row["a_block"], min_cosine):
                    links_a += np.bincount(i, nb[j], len(a)).astype(np.int64)
                    links_b += np.bincount(j, na[i], len(b)).astype(np.int64)
                    ends.append(spanning_links(a[i], b[j]))
                ids, counts = np.concatenate([a, b]), np.concatenate([links_a, links_b])
                x, y = spanning_links(*map(np.concatenate, zip(*ends))) if ends else (a[:0], a[:0])
                ids, counts = ids[counts > 0], counts[counts > 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[ids, x]), pa.array(np.r_[ids, y]), pa.array(np.r_[counts, 0 * x])],
                                                 names=["a", "b", "n"])

    links = stored(pairs.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    groups = (distinct.join(links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
              .join(connected_components(links).withColumnRenamed("id", "first"), "first", "left")
              .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
