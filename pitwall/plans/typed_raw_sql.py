"""DuckDB SQL stating what the cleaned tables and the fact table hold.

Each statement computes a cleaned table straight from its raw table (every
field stored as text) with the typing rules of the specs, so the Spark jobs,
which read the raw files, can be compared with an independent engine.  The
statements are built from the specs, one per dataset, plus the fact query
over those cleaned tables.
"""

from __future__ import annotations

from pitwall.plans.fact import fact_sql
from pitwall.specs import RACING_SPECS, TableSpec

_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
_FLOAT = ("CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
          "THEN CAST({x} AS FLOAT) END")
_DATE = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END")
_TYPED = {"int": _INT, "float": _FLOAT, "date": _DATE}


def cleaned_table_sql(spec: TableSpec, raw_table: str) -> str:
    """SELECT typing and renaming ``raw_table``'s text fields as ``spec`` declares."""
    cols = []
    for fld in spec.fields:
        src = f'CAST("{fld.source}" AS VARCHAR)'
        if fld.alternates and spec.file_type == "json":
            src = f'CAST("{fld.alternates[0]}" AS VARCHAR)'
        rule = _TYPED.get(fld.type, "{x}")
        cols.append(f'{rule.format(x=src)} AS "{fld.column}"')
    return f"SELECT {', '.join(cols)} FROM {raw_table}"


CLEANED_TABLES_SQL = {name: cleaned_table_sql(spec, f"raw_{name}")
                      for name, spec in RACING_SPECS.items()}

FACT_FROM_RAW_SQL = (
    "WITH " + ",\n".join(f"clean_{t} AS ({CLEANED_TABLES_SQL[t]})"
                         for t in ("results", "races", "drivers", "constructors",
                                   "circuits", "qualifying"))
    + "\n" + fact_sql({t: f"clean_{t}" for t in ("results", "races", "drivers", "constructors",
                                                   "circuits", "qualifying")})
)

# Rows written per table by a full ingest: every raw row is kept.
INGESTED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS \"rows\" FROM raw_{name}" for name in RACING_SPECS)
