"""One scale for the drivers of all seasons, from whom they finished ahead of.

In a race, each finisher is the winner among themselves and everyone behind; the
chance of that is their strength's share of the group's.  The strengths make the
results seen as likely as possible, with a mild pull towards 1 that keeps
drivers who only ever won or lost at a finite value.

The fit runs on tables: a row per driver holds their strength and the last few
steps of the search (limited-memory BFGS).  Only sums over all drivers, a few dozen
numbers a step, reach the session, so the number of drivers has no bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.typing import conform
from pitwall.sinks.scratch import stored
from pitwall.specs import RESULTS

#: Steps that the search remembers.
MEMORY = 5
MAX_STEPS = 500
#: Up to this many drivers are sent to all tasks in each step.  More would pass through the session every time.
MAX_BROADCAST_DRIVERS = 10_000


def _with_slopes(places: DataFrame, drivers: DataFrame, join: str) -> DataFrame:
    """``drivers`` with the loss of their results and its slope along their scaled log strength ``x``.

    ``join`` is the hint for both joins.
    """
    # Both frames take in drivers who share a place.
    not_ahead = Window.partitionBy("race_id").orderBy(F.desc("position"))
    not_behind = Window.partitionBy("race_id").orderBy("position")
    sums = (places.join(drivers.select("driver_id", (F.col("x") / F.col("scale")).alias("log")).hint(join), "driver_id")
            .withColumn("group", F.sum(F.exp("log")).over(not_ahead))
            .withColumn("expected", F.exp("log") * F.sum(1 / F.col("group")).over(not_behind))
            .groupBy("driver_id").agg(F.sum(F.log("group") - F.col("log")).alias("loss"),
                                      F.sum(F.col("expected") - 1).alias("excess")))
    log = F.col("x") / F.col("scale")
    return drivers.join(sums.hint(join), "driver_id").withColumns(
        {"loss": F.col("loss") + log * log / 2, "slope": (F.col("excess") + log) / F.col("scale")}).drop("excess")


def search_direction(products: np.ndarray) -> np.ndarray:
    """Weights of the remembered vectors in the next step of limited-memory BFGS.

    ``products`` holds the dot products of all pairs of vectors: the last steps,
    newest first, the changes of slope that they brought, and the slope.
    """
    steps = len(products) // 2
    weights, taken = np.zeros(len(products)), []
    weights[-1] = -1
    for i in range(steps):
        taken.append(products[i] @ weights / products[i, steps + i])
        weights[steps + i] -= taken[i]
    if steps:
        weights *= products[0, steps] / products[steps, steps]
    for i in reversed(range(steps)):
        weights[i] += taken[i] - products[steps + i] @ weights / products[i, steps + i]
    return weights


def _measure(drivers: DataFrame, steps: int) -> tuple[float, float, np.ndarray]:
    """Total loss, length of its unscaled slope and the dot products that the next step needs."""
    vectors = [F.col(name)[i] for name in ("steps", "turns") for i in range(steps)] + [F.col("slope")]
    pairs = [(i, j) for i in range(len(vectors)) for j in range(i + 1)]
    loss, slope, *sums = drivers.agg(F.sum("loss"), F.sqrt(F.sum((F.col("slope") * F.col("scale")) ** 2)),
                                     *[F.sum(vectors[i] * vectors[j]) for i, j in pairs]).first()
    products = np.zeros((len(vectors), len(vectors)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0
    return loss or 0.0, slope or 0.0, products


def driver_strength(results: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """results and strength of every driver who was ever classified.

    Repeated results count once.  No log strength is further than ``tolerance`` from
    its best value, but for rounding: the pull towards 1 makes the slope's length a bound on that.
    """
    places = (results.where("position is not null").select("result_id", "race_id", "driver_id", "position")
              .dropDuplicates(["result_id"]))
    many = results.select("driver_id").distinct().count() > MAX_BROADCAST_DRIVERS
    join = "shuffle_hash" if many else "broadcast"
    places = places.repartition("driver_id" if many else "race_id").persist()
    none = F.array().cast("array<double>")
    start = places.groupBy("driver_id").agg(F.count("*").alias("results")).withColumns(
        {"scale": F.sqrt(F.col("results") + 1), "x": F.lit(0.0), "steps": none, "turns": none})
    drivers, kept = stored(_with_slopes(places, stored(start, "strength"), join), "strength"), 0
    loss, slope, products = _measure(drivers, kept)
    for _ in range(MAX_STEPS):
        if slope <= tolerance + 1e-15 * loss:
            break
        weights, length = search_direction(products), 1.0
        gain = products[-1] @ weights
        vectors = [F.col(name)[i] for name in ("steps", "turns") for i in range(kept)] + [F.col("slope")]
        while True:
            step = sum(v * float(w * length) for v, w in zip(vectors, weights))
            moved = drivers.withColumn("step", step).withColumns({"x": F.col("x") + F.col("step"), "last_slope": F.col("slope")})
            tried = _with_slopes(places, moved.drop("loss", "slope"), join).select(
                "driver_id", "results", "scale", "x", "loss", "slope",
                F.slice(F.concat(F.array("step"), "steps"), 1, MEMORY).alias("steps"),
                F.slice(F.concat(F.array(F.col("slope") - F.col("last_slope")), "turns"), 1, MEMORY).alias("turns"))
            tried = stored(tried, "strength")
            now = _measure(tried, min(kept + 1, MEMORY))
            # The last term leaves room for rounding close to the end.
            if now[0] <= loss + 1e-4 * length * gain + 1e-12 * abs(loss):
                break
            length /= 2
        drivers, kept, (loss, slope, products) = tried, min(kept + 1, MEMORY), now
    else:
        raise RuntimeError(f"strengths did not settle: slope {slope} after {MAX_STEPS} steps")
    places.unpersist()
    return drivers.select("driver_id", "results", F.exp(F.col("x") / F.col("scale")).alias("strength"))


def strength_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strengths from the raw results in ``tables_dir``."""
    return driver_strength(conform(spark.read.parquet(f"{tables_dir}/raw_results.parquet"), RESULTS))
