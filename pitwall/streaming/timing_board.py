"""Streaming job: a timing board kept current from the lap stream.

The board has one row per driver and race with the latest and the best lap.  The
streaming state of a driver holds the newest record of every lap, so a correction
replaces what it corrects and a best lap can become slower or vanish.  A driver
has few laps in a race, which bounds the state.

Each micro-batch writes the rows that it changed to a keyed table.  ``version``
orders them: it is the sum of seq + 1 over the records that count, which grows with
every change, whatever the order of arrival.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.typing import typed
from pitwall.streaming.decode import decode_records, keyed_rows, with_key_check
from pitwall.streaming.keyed_table import KeyedTable
from pitwall.streaming.lap_stream import read_record_stream, start_batches

BOARD_KEYS = ("race_id", "driver_id")
BOARD_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in BOARD_KEYS],
    T.StructField("laps", T.LongType()),
    T.StructField("last_lap", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("best_ms", T.IntegerType()),
    T.StructField("best_lap", T.IntegerType()),
    T.StructField("version", T.DecimalType(38, 0)),
])


def numbered_laps(records: DataFrame) -> DataFrame:
    """Decoded records with lap and milliseconds as integers; rejects and laps without a number are left out."""
    rows = keyed_rows(with_key_check(decode_records(records)))
    return rows.select(*BOARD_KEYS, typed(F.col("lap"), "int").alias("lap"), "position",
                       typed(F.col("milliseconds"), "int").alias("ms"), "seq").where("lap is not null")


def update_driver(key, frames, state: GroupState):
    """Take a driver's new records into the state and return the driver's row of the board."""
    laps = {int(lap): record for lap, record in json.loads(state.get[0]).items()} if state.exists else {}
    for frame in frames:
        for lap, position, ms, seq in zip(*(frame[c].tolist() for c in ("lap", "position", "ms", "seq"))):
            if lap not in laps or laps[lap][0] < seq:
                laps[lap] = (seq, None if pd.isna(position) else position, None if pd.isna(ms) else int(ms))
    state.update((json.dumps(laps),))
    last = max(laps)
    best_ms, best_lap = min(((ms, lap) for lap, (_, _, ms) in laps.items() if ms is not None), default=(None, None))
    version = Decimal(sum(seq + 1 for seq, _, _ in laps.values()))
    yield pd.DataFrame({name: pd.Series([value], dtype=object) for name, value in zip(
        BOARD_SCHEMA.fieldNames(), (*key, len(laps), last, laps[last][1], best_ms, best_lap, version))})


def start_timing_board(spark: SparkSession, source: str | DataFrame, board_path: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, trigger_interval: str = "10 seconds",
                       available_now: bool = False) -> StreamingQuery:
    """Start the job and return its query without waiting.

    ``source`` is a record-stream folder, or any streaming DataFrame with its
    columns.  With ``available_now`` the query ends once the records present are on
    the board.
    """
    records = read_record_stream(spark, source, files_per_batch) if isinstance(source, str) else source
    changed = numbered_laps(records).groupBy(*BOARD_KEYS).applyInPandasWithState(
        update_driver, BOARD_SCHEMA, "laps string", "update", GroupStateTimeout.NoTimeout)
    board = _board(spark, board_path)
    return start_batches(changed, lambda batch, batch_id, writer: board.write_batch(batch, writer, batch_id),
                         checkpoint_dir, trigger_interval, available_now, output_mode="update")


def read_timing_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The board as it stands after the last finished micro-batch."""
    return _board(spark, board_path).read().drop("version")


def _board(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, BOARD_KEYS, "version", BOARD_SCHEMA)
