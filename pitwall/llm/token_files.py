"""Token ids in Arrow IPC files: equal-length sequences with masks, for random access without copies.

Each file holds record batches of ``BATCH_SEQUENCES`` rows with two columns,
``ids`` and ``mask``, both fixed-size lists.  The documents of a file follow each
other without gaps, each closed by an end id; only the file's last sequence is
padded, which its mask marks.  A memory-mapped file gives any sequence as a view.
A Parquet table ``index`` beside the files says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.bpe import in_groups, piece_encoder
from pitwall.sources.landing import arrow_filesystem

SEQUENCE = 2048
BATCH_SEQUENCES = 256
INDEX = "file string, part int, doc_id long, first long, n_tokens long"


class TokenFileWriter:
    """Cuts a run of ids into sequences and writes them in batches."""

    def __init__(self, sink, dtype: np.dtype, length: int = SEQUENCE):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[bytes] = []
        self.size = self.written = 0

    def append(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        full = self.length * BATCH_SEQUENCES * self.dtype.itemsize
        if self.size >= full:
            data = b"".join(self.waiting)
            for at in range(0, len(data) - full + 1, full):
                self._write(np.frombuffer(data, self.dtype, self.length * BATCH_SEQUENCES, at))
            self.waiting = [data[len(data) // full * full:]]
            self.size = len(self.waiting[0])

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (padded, np.arange(len(padded)) < len(ids))]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.frombuffer(b"".join(self.waiting), self.dtype))
        self.writer.close()


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, source):
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self._batch = lru_cache(maxsize=2)(self.reader.get_batch)

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of a sequence; views of the file if it is memory-mapped."""
        batch, row = self._batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        return (batch.column("ids").values.to_numpy()[(batch.column("ids").offset + row) * self.length:][:self.length],
                batch.column("mask")[row].values)

    def runs(self, first: int, count: int):
        """The ids from position ``first`` on as views, one for each record batch that they touch."""
        per_batch = self.length * BATCH_SEQUENCES
        while count:
            ids = self._batch(first // per_batch).column("ids").values.to_numpy()[first % per_batch:][:count]
            yield ids
            first, count = first + len(ids), count - len(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write its ids to ``folder`` in ascending order of the id column.

    A null text counts as empty: it has the end id alone.  Rows without id come
    first; rows with the same id stand next to each other.  An empty table gives
    an empty index.  A task that runs twice leaves a second file, which the index
    doesn't name.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def write(batches):
        encoder, writer, part = piece_encoder(tokenizer_path), None, TaskContext.get().partitionId()
        end, first = np.array([end_id], encoder.dtype).tobytes(), 0
        for batch in batches:
            if batch.num_rows and writer is None:
                uri = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
                fs, path = arrow_filesystem(uri)
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                sink = fs.open_output_stream(path)
                writer = TokenFileWriter(sink, encoder.dtype, length)
            counts = []
            for group in in_groups([t or "" for t in batch.column("text").to_pylist()]):
                for ids in encoder.encode(group):
                    writer.append(ids + end)
                    counts.append(len(ids) // encoder.dtype.itemsize + 1)
            if counts:
                ends = np.cumsum(counts) + first
                yield pa.RecordBatch.from_pydict({
                    "file": [uri] * len(counts), "part": pa.array([part] * len(counts), pa.int32()),
                    "doc_id": batch.column("doc_id"), "first": ends - counts, "n_tokens": pa.array(counts, pa.int64())})
                first = int(ends[-1])
        if writer:
            writer.close()
            sink.close()

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
     .write.option("compression", "zstd").parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as 4-byte little-endian numbers), read from the files."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))

    def read(batches):
        name = tokens = None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    fs, path = arrow_filesystem(file)
                    local = fs.type_name == "local"
                    name, tokens = file, TokenFile(pa.memory_map(path) if local else fs.open_input_file(path))
                crc = 0
                for run in tokens.runs(first, count):
                    crc = zlib.crc32(run.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file", "doc_id", "first", "n_tokens")), pa.array(sums, pa.int64())],
                names=["file", "doc_id", "first", "n_tokens", "ids_crc32"])

    summed = (index.repartition("file").sortWithinPartitions("file", "first")
              .mapInArrow(read, "file string, doc_id long, first long, n_tokens long, ids_crc32 long"))
    return summed.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
