"""Nearly equal county names, which inflate the number of distinct counties behind the flagship ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import trim_spaces
from countyscope.operators.similar_text import similar_texts


def similar_county_names(values: DataFrame) -> DataFrame:
    """Pairs of different names within a state that at most two edits turn into each other.

    ``rows_a`` and ``rows_b`` say how often each is used, ``shared_places`` how many FIPS
    stand under both: a sign of one place spelt in two ways. Names are compared as stored.
    """
    rows = values.select(trim_spaces("State").alias("State"), "County", "FIPS").where("State IS NOT NULL AND County IS NOT NULL")
    used = rows.groupBy("State", "County", "FIPS").agg(F.count("*").alias("rows"))
    names = used.groupBy("State", "County").agg(F.sum("rows").alias("rows"))
    pairs = similar_texts(names, "State", "County").withColumnsRenamed({"a": "name_a", "b": "name_b"})
    side = lambda table, name: table.select("State", F.col("County").alias(f"name_{name}"), *(F.col(c).alias(f"{c}_{name}") for c in table.columns[2:]))
    places = used.select("State", "County", "FIPS")
    shared = (
        pairs.join(side(places, "a"), ["State", "name_a"])
        .join(side(places, "b"), ["State", "name_b"])
        .where("FIPS_a = FIPS_b")
        .groupBy("State", "name_a", "name_b")
        .agg(F.count("*").alias("shared_places"))
    )
    found = pairs.join(side(names, "a"), ["State", "name_a"]).join(side(names, "b"), ["State", "name_b"])
    return found.join(shared, ["State", "name_a", "name_b"], "left").select(
        "State", "name_a", "name_b", "edits", "rows_a", "rows_b", F.coalesce("shared_places", F.lit(0).cast("long")).alias("shared_places")
    )
