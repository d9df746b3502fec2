"""Fact-table scalar rules: speed clean-up and race outcome flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's missing-value marker: a backslash followed by N.
NULL_MARKER = "\\N"


def clean_speed(speed_text: Column) -> Column:
    """Every ``\\N`` in the speed text becomes ``0``; the result is a double.

    NULL stays NULL.  Text that is still not a number fails the query with
    the offending text, whatever the session's ANSI setting.
    """
    replaced = F.replace(speed_text, F.lit(NULL_MARKER), F.lit("0"))
    # A cast would take the suffixes of Java's number literals, as in 218.3d.
    number = F.when(~replaced.rlike(r"[dDfF]\s*\z"), replaced.try_cast("double"))
    return F.when(replaced.isNotNull() & number.isNull(),
                  F.raise_error(F.concat(F.lit("fastest lap speed is not a number: "), replaced))
                  ).otherwise(number)


def has_made_pole_and_won(q_position: Column, position: Column) -> Column:
    return F.when((q_position == 1) & (position == 1), 1).otherwise(0)


def has_won(position: Column) -> Column:
    return F.when(position == 1, 1).otherwise(0)


def has_abandoned(position: Column) -> Column:
    return F.when(position.isNull(), 1).otherwise(0)


def has_finished(position: Column) -> Column:
    return F.when(position.isNotNull(), 1).otherwise(0)
