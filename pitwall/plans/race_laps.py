"""Lap-by-lap analysis of races: gaps to the leader, overtakes, changes of pace and lap records.

Gaps and overtakes shuffle the laps once, by race; changes of pace shuffle them by driver, then by
stint; lap records shuffle one lap of each race.  A race has as many laps as its drivers drive, which
bounds what meets in one task.  The functions take cleaned tables; the jobs at the
end read raw tables stored as ``<tables_dir>/raw_<dataset>.parquet``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.typing import conform
from pitwall.operators.dealing import dealt_by
from pitwall.plans.reports import laps_with_stints
from pitwall.specs import LAP_TIMES, PIT_STOPS, RACES


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """race_ms, leader_id, laps_down and gap_ms of every driver each time they complete a lap.

    race_ms is the driver's time since the start.  It is unknown from their first lap
    that is missing or has no time; such laps give no row and count for nobody.  The
    leader is who has completed the highest lap by then, on equal laps who did so
    first, then the smaller id.  gap_ms is the time since the lap was first completed.
    """
    laps = dealt_by(lap_times.where("lap >= 1").select("race_id", "driver_id", "lap", "milliseconds"), ["race_id"], lap_times.count()).distinct()
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    timed = laps.select("race_id", "driver_id", "lap", F.sum("milliseconds").over(so_far).alias("race_ms"),
                        F.count("milliseconds").over(so_far).alias("known")).where("known = lap")
    # Laps completed at the same moment are all in the frame.
    until_now = Window.partitionBy("race_id").orderBy("race_ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.max(F.struct("lap", (-F.col("race_ms")).alias("since"), (-F.col("driver_id")).alias("driver"))).over(until_now)
    return timed.withColumn("ahead", ahead).select(
        "race_id", "driver_id", "lap", "race_ms", (-F.col("ahead")["driver"]).alias("leader_id"),
        (F.col("ahead")["lap"] - F.col("lap")).alias("laps_down"),
        (F.col("race_ms") - F.min("race_ms").over(Window.partitionBy("race_id", "lap"))).alias("gap_ms"))


def count_inversions(groups: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the rows of its group that were smaller and are larger now, and the other way round.

    Rows are merged by the bits of ``after``, highest first, in the order of ``before``.  Two rows
    part at the highest bit in which they differ, and there they are counted once.
    """
    ranks = np.unique(after, return_inverse=True)[1]
    order = np.lexsort((ranks, before, groups))
    groups = np.unique(groups, return_inverse=True)[1]
    overtaken, overtaking = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    bits = int(ranks.max(initial=0)).bit_length()
    for bit in range(bits - 1, -1, -1):
        block = (groups[order] << (bits - bit - 1)) | (ranks[order] >> (bit + 1))
        place = np.argsort(block, kind="stable")
        order, block = order[place], block[place]
        ones = (ranks[order] >> bit) & 1
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        sizes = np.diff(np.r_[starts, len(order)])
        ones_before = np.cumsum(ones) - ones
        ones_before -= np.repeat(ones_before[starts], sizes)
        zeros = np.repeat(np.add.reduceat(1 - ones, starts), sizes)
        zeros_before = np.arange(len(order)) - np.repeat(starts, sizes) - ones_before
        overtaken[order] += np.where(ones == 0, ones_before, 0)
        overtaking[order] += np.where(ones == 1, zeros - zeros_before, 0)
    return overtaken, overtaking


def lap_overtakes(lap_times: DataFrame) -> DataFrame:
    """How many rivals each driver passed on a lap and was passed by.

    Only drivers with a position on this lap and the one before count.  Equal
    positions on either lap make no pass.
    """
    laps = lap_times.where("lap is not null and position is not null").select("race_id", "driver_id", "lap", "position")
    own = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = dealt_by(laps, ["race_id"], lap_times.count()).distinct().withColumns(
        {"last_lap": F.lag("lap").over(own), "before": F.lag("position").over(own)}).where("last_lap = lap - 1").drop("last_lap")

    def count(race: pa.Table) -> pa.Table:
        passed, passed_by = count_inversions(*(race[c].to_numpy() for c in ("lap", "before", "position")))
        return race.select(["race_id", "driver_id", "lap"]).append_column("passed", pa.array(passed)).append_column(
            "passed_by", pa.array(passed_by))

    return moves.groupBy("race_id").applyInArrow(count, "race_id int, driver_id int, lap int, passed long, passed_by long")


def cheapest_runs(values: list[int], penalty: int) -> list[int]:
    """First places of the runs that cut ``values`` most cheaply.

    A run costs the squared distances from its mean, plus ``penalty``.  Of equally
    cheap cuts the one with the fewest runs counts, then the one whose runs start
    earliest.  A start that is dearer than the best cut so far, even without a penalty
    for what follows, can never win again and is dropped.
    """
    scale = math.lcm(*range(1, len(values) + 1))  # keeps all costs whole numbers, so that ties are exact
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    starts = [0]
    for end in range(1, len(values) + 1):
        costs = [best[i][0] + scale * (squares[end] - squares[i]) - scale // (end - i) * (sums[end] - sums[i]) ** 2 for i in starts]
        least = min(costs)
        cost, runs, cut = min((cost, best[i][1] + 1, (*best[i][2], i)) for i, cost in zip(starts, costs) if cost == least)
        best.append((cost + scale * penalty, runs, cut))
        starts = [i for i, c in zip(starts, costs) if c <= best[-1][0]] + [end]
    return list(best[-1][2])


def cut_stints(times: np.ndarray, firsts: np.ndarray, penalty: int) -> np.ndarray:
    """First places of the cheapest runs (see :func:`cheapest_runs`) of all stints, in order.

    ``firsts`` holds the place in ``times`` where each stint begins.  All stints take the next
    lap together, in floating point.  Stints in which two cuts cost the same, but for
    rounding, are cut again with whole numbers.
    """
    lengths = np.diff(np.r_[firsts, len(times)])
    values = times.astype(np.int64) - np.repeat(times[firsts], lengths)  # small numbers round less
    if float(np.square(values, dtype=np.float64).sum()) * len(values) > 2.0 ** 62:
        doubtful = np.ones(len(firsts), bool)  # sums would overflow
    else:
        # Each stint has a slot before its first lap and one after every lap.
        slots = firsts + np.arange(len(firsts))
        sums, squares = (np.cumsum(np.insert(v, firsts, 0)) for v in (values, values * values))
        spread = (squares[slots + lengths] - squares[slots]).astype(np.float64)
        rounding = 1e-14 * lengths * (spread + float(penalty) * lengths)
        best, last = np.zeros(len(sums)), np.zeros(len(sums), np.int64)
        doubtful = np.zeros(len(firsts), bool)
        longest_first = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max() + 1), side="right")
        for end in range(1, lengths.max() + 1):
            stints = longest_first[:running[end]]
            starts = slots[stints, None] + np.arange(end)
            ends = slots[stints] + end
            total = (sums[ends, None] - sums[starts]).astype(np.float64)
            costs = best[starts] + (squares[ends, None] - squares[starts]) - total * total / np.arange(end, 0, -1)
            least = costs.min(axis=1)
            doubtful[stints] |= (costs <= (least + rounding[stints])[:, None]).sum(axis=1) > 1
            best[ends], last[ends] = least + penalty, costs.argmin(axis=1)
    begins = np.zeros(len(times), bool)
    stints = np.flatnonzero(~doubtful)
    place = lengths[stints]
    while len(stints):
        place = last[slots[stints] + place]
        begins[firsts[stints] + place] = True
        stints, place = stints[place > 0], place[place > 0]
    for stint in np.flatnonzero(doubtful):
        first = firsts[stint]
        begins[first + np.array(cheapest_runs(times[first:first + lengths[stint]].tolist(), penalty))] = True
    return np.flatnonzero(begins)


PACE_PENALTY = 10_000_000
LAPS_CUT_TOGETHER = 50_000
PACE_RUNS = "race_id int, driver_id int, stint int, run int, first_lap int, last_lap int, laps long, avg_ms double"


def stint_pace_breaks(lap_times: DataFrame, pit_stops: DataFrame, penalty: int = PACE_PENALTY) -> DataFrame:
    """The runs of steady pace within every stint: their laps and mean time.

    Laps without a time are left out.  A larger ``penalty`` gives fewer runs.
    """
    timed = lap_times.select("race_id", "driver_id", "lap", "milliseconds")
    laps = laps_with_stints(timed, pit_stops).where("milliseconds is not null").drop("stop")

    def cut(stints: pa.Table) -> pa.Table:
        stints = stints.sort_by([(c, "ascending") for c in ("race_id", "driver_id", "stint", "lap")])
        race, driver, stint, lap, times = (stints[c].to_numpy() for c in ("race_id", "driver_id", "stint", "lap", "milliseconds"))
        firsts = np.flatnonzero(np.r_[True, (race[1:] != race[:-1]) | (driver[1:] != driver[:-1]) | (stint[1:] != stint[:-1])])
        runs = cut_stints(times, firsts, penalty)
        lasts = np.r_[runs[1:], len(times)] - 1
        sizes = lasts - runs + 1
        number = np.arange(len(runs)) - np.searchsorted(runs, firsts)[np.searchsorted(firsts, runs, side="right") - 1] + 1
        columns = [race[runs], driver[runs], stint[runs], number, lap[runs], lap[lasts], sizes, np.add.reduceat(times, runs) / sizes]
        names = [c.split()[0] for c in PACE_RUNS.split(", ")]
        types = [pa.int32()] * 6 + [pa.int64(), pa.float64()]
        return pa.Table.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], names=names)

    # Many stints are cut together, as many as make a group of bounded size.
    groups = lap_times.count() // LAPS_CUT_TOGETHER + 1
    return laps.groupBy(F.pmod(F.xxhash64("race_id", "driver_id", "stint"), F.lit(groups))).applyInArrow(cut, PACE_RUNS)


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every race day on which a circuit's lap record fell: the lap, its gain and how long it stood.

    A circuit's first day counts; equalling a record doesn't.  Of equally fast laps the
    one with the smallest race, driver and lap stands.  Laps without time or number, and
    races without circuit or date, are left out.
    """
    fastest = lap_times.where("lap is not null and milliseconds is not null").groupBy("race_id").agg(
        F.min(F.struct("milliseconds", "race_id", "driver_id", "lap")).alias("best"))
    days = (fastest.join(races.where("circuit_id is not null and race_date is not null").select("race_id", "circuit_id", "race_date"), "race_id")
            .groupBy("circuit_id", "race_date").agg(F.min("best").alias("best")))
    by_date = Window.partitionBy("circuit_id").orderBy("race_date")
    before = F.min("best.milliseconds").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("before", before).where("before is null or best.milliseconds < before").select(
        "circuit_id", "race_date", F.col("best.milliseconds").alias("record_ms"), "best.race_id", "best.driver_id", "best.lap",
        (F.col("before") - F.col("best.milliseconds")).alias("gain_ms"),
        F.date_diff(F.lead("race_date").over(by_date), "race_date").alias("days_stood")))


def _laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(f"{tables_dir}/raw_lap_times.parquet"), LAP_TIMES)


def gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's gap to the leader at each lap."""
    return gap_to_leader(_laps(spark, tables_dir))


def overtakes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes made and suffered by every driver on each lap."""
    return lap_overtakes(_laps(spark, tables_dir))


def pace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every driver's pace changed within a stint."""
    return stint_pace_breaks(_laps(spark, tables_dir), conform(spark.read.parquet(f"{tables_dir}/raw_pit_stops.parquet"), PIT_STOPS))


def lap_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the lap record of every circuit fell."""
    return circuit_lap_records(_laps(spark, tables_dir), conform(spark.read.parquet(f"{tables_dir}/raw_races.parquet"), RACES))
