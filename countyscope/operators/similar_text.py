"""Texts within two edits of each other, found without comparing all pairs.

Cut a text into three pieces: two edits leave at least one of them whole, and move it by two
characters at most. So each text is filed under its three pieces, and looks up what the others
of its group and about its length may have filed: the pieces that it holds near the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
_PIECES = EDITS + 1


def _piece(length: Column, i: int) -> tuple[Column, Column]:
    """Where piece ``i`` (from 0) of a text of this length starts, counted from 1, and how long it is."""
    start = F.floor(length * i / _PIECES).cast("int")
    return start + 1, F.floor(length * (i + 1) / _PIECES).cast("int") - start


def similar_texts(texts: DataFrame, group: str, text: str) -> DataFrame:
    """(group, a, b, edits) for every two texts of a group that one or two edits turn into each other.

    An edit inserts, deletes or replaces one character. Each pair comes once, with the
    smaller text as ``a``. ``texts`` has every text once per group; NULLs have no partner.
    """
    held = texts.select(F.col(group).alias("g"), F.col(text).alias("t"), F.length(text).alias("n")).where("g IS NOT NULL AND t IS NOT NULL")

    def filed(i: int) -> Column:
        start, size = _piece(F.col("n"), i)
        return F.struct(F.lit(i).alias("i"), F.col("n").alias("length"), F.substring("t", start, size).alias("piece"))

    def sought(i: int, shorter: int) -> Column:
        length = F.col("n") - shorter
        start, size = _piece(length, i)
        # Pieces before the last start within the text; a place outside finds nothing.
        places = F.filter(F.sequence(start - EDITS, start + EDITS), lambda p: (p >= 1) & (p + size <= F.col("n") + 1))
        return F.transform(
            F.when(length >= 0, places).otherwise(F.array().cast("array<int>")),
            lambda p: F.struct(F.lit(i).alias("i"), length.alias("length"), F.substring(F.col("t"), p, size).alias("piece")),
        )

    files = held.select("g", "t", F.explode(F.array(*map(filed, range(_PIECES)))).alias("k"))
    looks = F.array_distinct(F.flatten(F.array(*(sought(i, d) for i in range(_PIECES) for d in range(EDITS + 1)))))
    queries = held.select("g", "t", F.explode(looks).alias("k"))
    a, b = files.select("g", "k.*", F.col("t").alias("x")), queries.select("g", "k.*", F.col("t").alias("y"))
    edits = F.levenshtein("x", "y", EDITS)
    # Texts of one length find each other both ways; the order of the two settles on one.
    found = a.join(b, ["g", "i", "length", "piece"]).where((F.length("x") < F.length("y")) | (F.col("x") < F.col("y"))).where(edits > 0)
    return found.select(
        F.col("g").alias(group), F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), edits.alias("edits")
    ).distinct()
