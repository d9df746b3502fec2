"""The race-results fact table.

Each result is joined to its race, driver, constructor, the race's circuit
and its qualifying row (same race and driver).  All five joins are inner:
a result lacking any match gives no row, NULL keys never match, and
repeated results or several qualifying rows multiply rows.  The driver and
circuit joins add no column but still drop results that reference unknown
keys.  Output, in order: result_id, circuit_id, race_id, year, driver_id,
constructor_name, position, q_position, laps, fastest_lap_speed and four 0/1
outcome flags.

Plan shape: every input is pruned to the columns the query needs before it
is joined, so the scans read only those columns.  Only results and
qualifying grow to many rows per race; they meet in one shuffled sort-merge
join on (race_id, driver_id), which has no hot key.  The dimension joins are
left to Spark's size checks: a side is broadcast only when its measured size
is under the broadcast thresholds (adaptive execution re-plans at runtime
from real sizes), and stays a shuffled join beyond them, where adaptive skew
handling splits the hot driver key.  No hints are given.

``FACT_RACES_RESULTS_SQL`` is the same query as SQL text, for engines that
run it over registered views or inside a relational store.  Its plain
``CAST`` fails on a speed that is not a number only under ANSI SQL (Spark's
default, and PostgreSQL's behaviour); the DataFrame form fails regardless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import outcome

FACT_COLUMNS = [
    "result_id", "circuit_id", "race_id", "year", "driver_id", "constructor_name",
    "position", "q_position", "laps", "fastest_lap_speed",
    "has_made_pole_and_won", "has_won", "has_abandoned", "has_finished",
]

FACT_INPUTS = ("results", "races", "drivers", "constructors", "circuits", "qualifying")

# Store layout for the two inputs that grow to many rows per race: bucketed
# alike on the qualifying join key, they meet without a shuffle.
FACT_JOIN_LAYOUT = {"results": ["race_id", "driver_id"], "qualifying": ["race_id", "driver_id"]}

# The fact query as portable SQL.  Table names are placeholders; chr(92) is a
# backslash, so chr(92) || 'N' is the source's missing-value marker in any
# SQL dialect, whatever its string-escape rules.
FACT_RACES_RESULTS_SQL = """
SELECT r.result_id,
       ra.circuit_id,
       r.race_id,
       ra.year,
       r.driver_id,
       c.name AS constructor_name,
       r.position,
       q.position AS q_position,
       r.laps,
       CAST(replace(r.fastest_lap_speed, chr(92) || 'N', '0') AS {double}) AS fastest_lap_speed,
       CASE WHEN q.position = 1 AND r.position = 1 THEN 1 ELSE 0 END AS has_made_pole_and_won,
       CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS has_won,
       CASE WHEN r.position IS NULL THEN 1 ELSE 0 END AS has_abandoned,
       CASE WHEN r.position IS NOT NULL THEN 1 ELSE 0 END AS has_finished
FROM {results} r
JOIN {races} ra ON r.race_id = ra.race_id
JOIN {drivers} d ON r.driver_id = d.driver_id
JOIN {constructors} c ON r.constructor_id = c.constructor_id
JOIN {circuits} ci ON ra.circuit_id = ci.circuit_id
JOIN {qualifying} q ON r.race_id = q.race_id AND r.driver_id = q.driver_id
"""


def fact_sql(table_names: dict[str, str] | None = None, schema: str | None = None,
             double_type: str = "DOUBLE") -> str:
    """The fact query text over the given table names (default: the input names).

    With ``schema``, unmapped names are qualified as ``schema.name``.
    ``double_type`` is the database's name for 64-bit floats; stores know theirs.
    """
    names = {}
    for t in FACT_INPUTS:
        default = f"{schema}.{t}" if schema else t
        names[t] = (table_names or {}).get(t, default)
    return FACT_RACES_RESULTS_SQL.format(**names, double=double_type)


# The columns of each input that the fact table depends on.
FACT_SOURCE_COLUMNS = {
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "position", "laps", "fastest_lap_speed"],
    "races": ["race_id", "year", "circuit_id"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id", "name"],
    "circuits": ["circuit_id"],
    "qualifying": ["race_id", "driver_id", "position"],
}


def fact_races_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, circuits: DataFrame,
                       qualifying: DataFrame, weight: str | None = None) -> DataFrame:
    """Build the fact table from the six cleaned tables (DataFrame form of the SQL).

    If every input has a column ``weight``, the number of times that a row counts,
    the fact rows get one as well: the product of the weights that they come from.
    """
    def pruned(table, name):
        own = [] if weight is None else [F.col(weight).alias(f"_{name}_{weight}")]
        return table.select(*FACT_SOURCE_COLUMNS[name], *own)

    r, ra, d, ci = (pruned(t, n) for t, n in (
        (results, "results"), (races, "races"), (drivers, "drivers"), (circuits, "circuits")))
    c = pruned(constructors, "constructors").withColumnRenamed("name", "constructor_name")
    q = pruned(qualifying, "qualifying").withColumnRenamed("position", "q_position")

    joined = (r.join(ra, "race_id")
              .join(ci, "circuit_id")
              .join(d, "driver_id")
              .join(c, "constructor_id")
              .join(q, ["race_id", "driver_id"]))
    pos, qpos = F.col("position"), F.col("q_position")
    return joined.select(
        "result_id", "circuit_id", "race_id", "year", "driver_id", "constructor_name",
        "position", "q_position", "laps",
        outcome.clean_speed(F.col("fastest_lap_speed")).alias("fastest_lap_speed"),
        outcome.has_made_pole_and_won(qpos, pos).alias("has_made_pole_and_won"),
        outcome.has_won(pos).alias("has_won"),
        outcome.has_abandoned(pos).alias("has_abandoned"),
        outcome.has_finished(pos).alias("has_finished"),
        *([] if weight is None else [F.expr("*".join(f"_{n}_{weight}" for n in FACT_INPUTS)).alias(weight)]),
    )
