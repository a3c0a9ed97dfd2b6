"""A table without gaps: every place with every indicator, blanks filled with medians, stored by state."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions import trim_control
from countyscope.operators.medians import medians
from countyscope.plans.places import figures_by_code
from countyscope.plans.sqltext import decimal_sql, trim_control_sql

# A folder per state. The mark before the state keeps an empty one apart from a missing one.
_FOLDER = "state_folder"
# Rows of the table that one task writes, about.
TASK_ROWS = 1_000_000


def _folder(state):
    return F.concat(F.lit("state-"), state)


def write_complete_table(values: DataFrame, out: str) -> DataFrame:
    """Write one row per place and code to ``out/table`` and return them: value and where it comes from.

    ``source`` is 'reported' for a place's own figure (the largest of its numbers),
    'state' for the median of its state's places and 'all' for that of all places, where
    the state has none. A place's state is the smallest of its trimmed spellings; places
    without one are left out. Codes that differ in case or padding are one.
    """
    spark = values.sparkSession
    values = values.where("FIPS <> 'FIPS'")
    wide, codes = figures_by_code(values)
    # Spellings are made distinct first: a smallest text would have all raw rows sorted.
    states = values.select("FIPS", trim_control("State").alias("State")).distinct().groupBy("FIPS").agg(F.min("State").alias("State"))
    wide.join(states.where("State IS NOT NULL"), "FIPS").write.parquet(f"{out}/figures")
    places = spark.read.parquet(f"{out}/figures")
    cells = places.select("FIPS", "State", F.posexplode("figures").alias("code", "value")).where("value IS NOT NULL")

    medians(cells, ["State", "code"], "value", "FIPS", f"{out}/by-state").write.parquet(f"{out}/medians")
    of_state = spark.read.parquet(f"{out}/medians")
    # The median of all places is needed only for codes that some state lacks; there is one number for each.
    n_states = places.select("State").distinct().count()
    lacking = [row["code"] for row in of_state.groupBy("code").count().where(F.col("count") < n_states).collect()]
    of_all = medians(cells.where(F.col("code").isin(lacking)), ["code"], "value", "FIPS", f"{out}/by-code") if lacking else None
    overall = dict(of_all.select("code", "median").collect()) if lacking else {}

    fills = of_state.groupBy("State").agg(F.map_from_entries(F.collect_list(F.struct("code", "median"))).alias("medians"))
    # A place is dealt out as one row and becomes a row per code where it is written, so a task gets few enough to sort.
    tasks = 1 + places.count() * len(codes) // TASK_ROWS
    dealt = places.repartitionByRange(tasks, "State", "FIPS").join(fills, "State", "left")
    by_code = lambda entries, kind: F.get(F.array(*map(F.lit, entries)).cast(f"array<{kind}>"), F.col("at"))
    rows = dealt.select("FIPS", "State", "medians", F.posexplode("figures").alias("at", "value")).select(
        "FIPS", "State", by_code(codes, "string").alias("code"), "value",
        F.try_element_at("medians", "at").alias("median"), by_code([overall.get(i) for i in range(len(codes))], "double").alias("overall"),
    )
    source = F.when(F.col("value").isNotNull(), "reported").when(F.col("median").isNotNull(), "state").otherwise("all")
    table = rows.select(
        "FIPS", "State", "code", F.coalesce("value", "median", "overall").alias("value"), source.alias("source"), _folder(F.col("State")).alias(_FOLDER)
    )
    # A code without any figure has no rows.
    table.where("value IS NOT NULL").write.partitionBy(_FOLDER).parquet(f"{out}/table")
    return read_complete_table(spark, out)


def read_complete_table(spark: SparkSession, out: str, state: str | None = None) -> DataFrame:
    """The table written to ``out``, or one state of it, for which only that state's files are read."""
    table = spark.read.parquet(f"{out}/table")
    table = table if state is None else table.where(F.col(_FOLDER) == _folder(F.lit(state)))
    return table.drop(_FOLDER)


COMPLETE_COUNTY_TABLE_SQL = f"""
WITH r AS (
  SELECT FIPS, {trim_control_sql('State')} AS State, {decimal_sql('Value')} AS v,
         translate({trim_control_sql('Variable_Code')}, '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS code
  FROM county_values WHERE FIPS <> 'FIPS'
), p AS (
  SELECT FIPS, min(State) AS State FROM r GROUP BY FIPS HAVING min(State) IS NOT NULL
), f AS (
  SELECT FIPS, p.State, code, max(v) AS v FROM r JOIN p USING (FIPS)
  WHERE code IS NOT NULL AND v IS NOT NULL GROUP BY FIPS, p.State, code
), s AS (
  SELECT State, code, median(v) AS m FROM f GROUP BY State, code
), a AS (
  SELECT code, median(v) AS m FROM f GROUP BY code
)
SELECT p.FIPS, p.State, a.code, coalesce(f.v, s.m, a.m) AS value,
       CASE WHEN f.v IS NOT NULL THEN 'reported' WHEN s.m IS NOT NULL THEN 'state' ELSE 'all' END AS source
FROM p CROSS JOIN a LEFT JOIN f ON f.FIPS = p.FIPS AND f.code = a.code LEFT JOIN s ON s.State = p.State AND s.code = a.code"""
