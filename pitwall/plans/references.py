"""References between datasets that declare none: which columns hold the keys of other tables.

All columns are searched at once.  Each distinct value of a column becomes one
row with its count, and rows with the same value meet in one group.  A group has at
most one entry per column, however often the value occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.reports import MISSING_MARKER
from pitwall.sinks.scratch import shared_folder, stored
from pitwall.specs import RACING_SPECS

#: Share of a column's rows that may hold a value which the key lacks.
MAX_BROKEN = 0.05


def column_values(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, value and its number of rows.  Copies of a row count once.

    Rows without a value are counted under a null value.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`").cast("string"), F.lit(MISSING_MARKER))
                                         .alias("value")) for c in table.columns]))
    return (table.distinct().select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "rows"))


def find_references(tables: dict[str, DataFrame], out_dir: str, max_broken: float = MAX_BROKEN) -> DataFrame:
    """Each column and key of another table where at most ``max_broken`` of the column's filled rows lack a match.

    A key has a value in every row and none twice.  ``out_dir`` gets the table
    ``broken_values``: the values that break each reference, with their number of rows.
    """
    counts = stored(reduce(DataFrame.unionAll, [column_values(t, name) for name, t in tables.items()]), "column-values")
    filled = F.col("value").isNotNull()
    columns = counts.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("rows"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct"),
        F.bool_and(filled & (F.col("rows") == 1)).alias("is_key"))
    columns = stored(columns, "columns")
    keys = columns.where("is_key").select("table_name", "column_name", "is_key")

    # What each value occurs in, and the keys that hold it.
    entry = F.struct("table_name", "column_name", "rows")
    values = stored(counts.where(filled).join(F.broadcast(keys), ["table_name", "column_name"], "left").groupBy("value").agg(
        F.collect_list(entry).alias("columns"),
        F.collect_list(F.when(F.col("is_key"), F.struct(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column")))).alias("keys")),
        "values")
    pair = ["table_name", "column_name", "key_table", "key_column"]
    matched = (values.where(F.size("keys") > 0).select(F.explode("columns").alias("c"), "keys").select("c.*", F.inline("keys"))
               .where("table_name != key_table").groupBy(*pair).agg(F.sum("rows").alias("matched"), F.count("*").alias("matched_values")))
    references = stored(matched.join(columns, ["table_name", "column_name"]).select(
        *pair, "filled", (F.col("filled") - F.col("matched")).alias("broken"), (F.col("distinct") - F.col("matched_values")).alias("broken_values"))
        .where(F.col("broken") <= max_broken * F.col("filled")), "references")

    # A pair of columns is a row here, so the broadcast side has at most the square of the number of columns.
    (values.select("value", F.explode("columns").alias("c"), "keys").select("value", "keys", "c.*")
     .join(F.broadcast(references.where("broken > 0").select(*pair)), ["table_name", "column_name"])
     .where(~F.array_contains("keys", F.struct("key_table", "key_column")))
     .select(*pair, "value", "rows").write.parquet(f"{out_dir}/broken_values"))
    return references


def references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References among the raw datasets; the values that break them go to the session's shared folder."""
    tables = {f"raw_{d}": spark.read.parquet(f"{tables_dir}/raw_{d}.parquet") for d in RACING_SPECS}
    return find_references(tables, shared_folder(spark, "references"))
