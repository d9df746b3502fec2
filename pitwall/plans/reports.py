"""Reports over the racing datasets: standings, stints, and audits of ingest and the fact table.

The functions take cleaned tables; the jobs at the end read raw tables stored
as ``<tables_dir>/raw_<dataset>.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.typing import conform, source_text, spark_type, typed
from pitwall.specs import RACING_SPECS, TableSpec

MISSING_MARKER = "\\N"


def season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and rank of every driver and constructor in each season.

    Repeated results count once; results whose race or year is unknown are left
    out.  Points are added as decimals, so that the order of rows cannot change a
    rank.  Competitors equal in points and wins share a rank.
    """
    # The text of a 32-bit float is the decimal that it was read from.
    # 21 digits before the point and 11 behind it leave room for sums of a million seasons.
    points = F.coalesce(F.col("points").cast("string").cast("decimal(32,11)"), F.lit(0))
    scored = (results.select("result_id", "race_id", "driver_id", "constructor_id", "position", "points")
              .dropDuplicates(["result_id"])
              .join(races.where("year is not null").select("race_id", "year"), "race_id")
              .select("year", points.alias("points"), F.expr("position <=> 1").alias("won"),
                      F.expr("inline(array(struct('driver' as kind, driver_id as competitor_id),"
                             " struct('constructor' as kind, constructor_id as competitor_id)))")))
    season = Window.partitionBy("year", "kind").orderBy(F.desc("points"), F.desc("wins"))
    return (scored.groupBy("year", "kind", "competitor_id")
            .agg(F.sum("points").alias("points"), F.count_if("won").alias("wins"))
            .withColumn("rank", F.rank().over(season))
            .withColumn("points", F.col("points").cast("double")))


def laps_with_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every lap once, with its stint in the driver's race; all columns of ``lap_times`` stay.

    A pit stop ends a stint with the lap it is made on.  Laps and stops meet in one
    shuffle by race and driver, which also serves to drop copies and to aggregate.
    """
    laps = lap_times.withColumn("stop", F.lit(0))
    stops = pit_stops.select("race_id", "driver_id", "lap", F.lit(1).alias("stop"))
    events = (laps.unionByName(stops, allowMissingColumns=True).where("lap is not null")
              .repartition("race_id", "driver_id").distinct())
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap", "stop").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("stint", (F.sum("stop").over(before) + 1).cast("int")).where("stop = 0")


def race_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length and pace of every stint of a driver in a race."""
    return (laps_with_stints(lap_times, pit_stops)
            .groupBy("race_id", "driver_id", "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
                 F.avg("milliseconds").alias("avg_ms"), F.min("milliseconds").alias("best_ms")))


def fact_coverage(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                  circuits: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Results that the fact table's joins drop or repeat, with the match to blame."""
    def known(table, key, flag):
        return table.select(key).distinct().withColumn(flag, F.lit(True))

    places = (races.select("race_id", "circuit_id").dropDuplicates(["race_id"])
              .join(known(circuits, "circuit_id", "circuit"), "circuit_id", "left")
              .select("race_id", "circuit", F.lit(True).alias("race")))
    qualified = qualifying.groupBy("race_id", "driver_id").agg(F.count("*").alias("qualifying_rows"))
    once = results.groupBy("result_id").agg(
        *[F.first(c).alias(c) for c in ("race_id", "driver_id", "constructor_id")], F.count("*").alias("copies"))
    matches = ("race", "driver", "constructor", "circuit")
    return (once.join(places, "race_id", "left")
            .join(known(drivers, "driver_id", "driver"), "driver_id", "left")
            .join(known(constructors, "constructor_id", "constructor"), "constructor_id", "left")
            .join(qualified, ["race_id", "driver_id"], "left")
            .select("result_id", "race_id", "driver_id", "constructor_id", "copies",
                    *[F.col(m).isNull().alias(f"no_{m}") for m in matches],
                    F.coalesce("qualifying_rows", F.lit(0)).alias("qualifying_rows"))
            .withColumn("fact_rows", F.when(F.expr("no_race or no_driver or no_constructor or no_circuit"), 0)
                        .otherwise(F.col("copies") * F.col("qualifying_rows")))
            .where("fact_rows != 1"))


def typing_losses(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """For every column of ``spec``: how many raw values were absent, marked missing or lost in typing.

    All columns are counted in one pass.  Text columns lose nothing.
    """
    def counts(fld):
        text = source_text(raw, fld)
        lost = F.lit(False) if spark_type(fld.type) == T.StringType() else (
            text.isNotNull() & (text != MISSING_MARKER) & typed(text, fld.type).isNull())
        return F.struct(F.lit(spec.name).alias("dataset"), F.lit(fld.column).alias("column_name"), F.count("*").alias("rows"),
                        F.count_if(text.isNull()).alias("absent"), F.count_if(text == MISSING_MARKER).alias("marked"),
                        F.count_if(lost).alias("failed"))

    return raw.agg(F.array(*[counts(f) for f in spec.fields]).alias("columns")).select(F.inline("columns"))


def _raw(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/raw_{dataset}.parquet")


def _cleaned(spark: SparkSession, tables_dir: str, *datasets: str) -> list[DataFrame]:
    return [conform(_raw(spark, tables_dir, d), RACING_SPECS[d]) for d in datasets]


def standings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Championship tables of all seasons."""
    return season_standings(*_cleaned(spark, tables_dir, "results", "races"))


def stints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints of all drivers in all races."""
    return race_stints(*_cleaned(spark, tables_dir, "lap_times", "pit_stops"))


def fact_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that the fact table lacks or repeats."""
    return fact_coverage(*_cleaned(spark, tables_dir, "results", "races", "drivers", "constructors", "circuits", "qualifying"))


def typing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losses in typing for every column of all datasets."""
    return reduce(DataFrame.unionAll, [typing_losses(_raw(spark, tables_dir, n), s) for n, s in RACING_SPECS.items()])
