"""Names that mean the same despite typing errors, accents and case.

Two names match if their edit distance is at most a fifth of the longer one's length.
If the longer one is cut into one part more than that allows edits, an edit-free part
is left, and it stands in the shorter name close to its old place.  Names
therefore meet only on equal parts, and no match is lost.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Characters of the longer name for each edit.
CHARS_PER_EDIT = 5


def plain_name(name: str) -> str:
    """``name`` in lower case without accents, its words separated by one space."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join("".join(letters).lower().split())


def parts(length: int) -> list[tuple[int, int]]:
    """Start and end of the parts into which a name of this length is cut."""
    n = length // CHARS_PER_EDIT + 1
    return [(i * length // n, (i + 1) * length // n) for i in range(n)]


def own_parts(name: str) -> list[str]:
    """The parts by which shorter names find ``name``."""
    return [f"{len(name)}:{i}:{name[a:b]}" for i, (a, b) in enumerate(parts(len(name)))]


def parts_of_longer(name: str, same_length: bool) -> Iterator[str]:
    """The parts that a longer name, or one of the same length, can share with ``name``."""
    length = len(name) + (not same_length)
    while length - len(name) <= length // CHARS_PER_EDIT:
        edits, missing = length // CHARS_PER_EDIT, length - len(name)
        for i, (a, b) in enumerate(parts(length)):
            # A part moved by ``shift`` costs that many edits before it, and what is left of the difference in length behind it.
            for shift in range(-edits, edits + 1):
                if abs(shift) + abs(missing + shift) <= edits and a + shift >= 0 and b + shift <= len(name):
                    yield f"{length}:{i}:{name[a + shift:b + shift]}"
        length += 1


@F.pandas_udf(StringType())
def normalised(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _parts_udf(keys: Callable[[str], Iterable[str]]):
    @F.pandas_udf(ArrayType(StringType()))
    def all_parts(names: pd.Series) -> pd.Series:
        return names.map(lambda name: list(set(keys(name))))
    return all_parts


def match_names(entries: DataFrame, known: DataFrame) -> DataFrame:
    """kind, entry_id, id and distance of every match between two tables of kind, id and name.

    Only names of the same kind are compared.  Null and empty names match nothing.
    Equal names are compared once, however many ids share them.
    """
    entries, known = (t.select("kind", "id", normalised("name").alias("name")).where("name != ''") for t in (entries, known))
    left, right = (t.select("kind", "name").distinct() for t in (entries, known))

    def meet(left_parts, right_parts) -> DataFrame:
        a = left.select("kind", F.col("name").alias("entry_name"), F.explode(left_parts("name")).alias("part"))
        b = right.select("kind", "name", F.explode(right_parts("name")).alias("part"))
        return a.join(b, ["kind", "part"]).select("kind", "entry_name", "name", F.levenshtein("entry_name", "name").alias("distance")).where(
            F.col("distance") * CHARS_PER_EDIT <= F.greatest(F.length("entry_name"), F.length("name")))

    own = _parts_udf(own_parts)
    pairs = (meet(own, _parts_udf(lambda n: parts_of_longer(n, True)))
             .unionAll(meet(_parts_udf(lambda n: parts_of_longer(n, False)), own)).distinct())
    return (pairs.join(entries.select("kind", F.col("name").alias("entry_name"), F.col("id").alias("entry_id")), ["kind", "entry_name"])
            .join(known, ["kind", "name"]).select("kind", "entry_id", "id", "distance"))
