"""Spec types to Spark types, applied with strict, reader-independent rules.

Raw fields are read as text and typed here with built-in expressions, so the
same rules hold for CSV and JSON alike and stay inside whole-stage codegen:

* ``int``: an optional sign and digits that fit in 32 bits, else NULL
  (``\\N``, ``12.5`` and `` 7`` give NULL);
* ``float``: decimal text, as the nearest 32-bit float, else NULL;
* ``date``: a valid ``yyyy-mm-dd``, else NULL;
* every other type (``varchar``, ``time`` and unknown names): the text as it is.

Reading text first also avoids the reader's own leniency, such as Java's
float parser accepting ``1e3``, ``NaN`` or surrounding spaces, or lenient
dates such as ``2020-1-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end in \z, the end of the text: Java's $ would also accept a
# trailing line break, which the casts then trim away.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Spec type name -> Spark type; anything else is read as a string.
SPARK_TYPES: dict[str, T.DataType] = {
    "int": T.IntegerType(),
    "varchar": T.StringType(),
    "float": T.FloatType(),
    "date": T.DateType(),
}


def spark_type(spec_type: str) -> T.DataType:
    """Spark type of a spec type; unknown names (such as ``time``) are strings."""
    return SPARK_TYPES.get(spec_type, T.StringType())


def typed(text: Column, spec_type: str) -> Column:
    """Convert a text column to ``spec_type`` by the strict rules above."""
    target = spark_type(spec_type)
    if isinstance(target, T.IntegerType):
        # try_cast already takes exactly a sign, digits and the 32-bit range,
        # except that it trims surrounding whitespace and control characters
        # (those up to the space, and DEL); the end checks reject those, far
        # cheaper than matching INT_TEXT as a regular expression.
        untrimmed = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
        return F.when(untrimmed, text.try_cast("int"))
    if isinstance(target, T.FloatType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))
    if isinstance(target, T.DateType):
        return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def source_text(df: DataFrame, fld) -> Column:
    """The raw text of a spec field in ``df``, NULL if ``df`` has no such field.

    Fields with alternate source keys take the declared key where present,
    else the first alternate that is.
    """
    sources = [F.col(_quote(s)).cast("string") for s in (fld.source, *fld.alternates) if s in df.columns]
    return F.coalesce(*sources) if sources else F.lit(None).cast("string")


def conform(df: DataFrame, spec) -> DataFrame:
    """Keep the spec's columns, in order, typed and renamed, in one projection.

    ``df`` holds the spec's source fields as text.
    """
    return df.select(*[typed(source_text(df, f), f.type).alias(f.column) for f in spec.fields])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` all at once; names not in ``df`` are ignored.

    Renames are simultaneous, so ``{a: b, b: c}`` swaps rather than chains.
    """
    return df.select(*[F.col(_quote(c)).alias(mapping.get(c, c)) for c in df.columns])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
