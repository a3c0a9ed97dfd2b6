"""How many people the county indicators describe: density and low-access population.

The indicator table holds shares (percent of a county's people with low
access to a store); the supplemental table holds the county's people and
land area. Weighting a share by population needs both per place, so each
side is first reduced to one row per FIPS (repeated rows and reposted values
collapse there), and only then joined on FIPS. Both reduced sides have unique
keys, so the join has no hot key however skewed the raw rows are, and Spark
can pick a broadcast or a sort-merge join from their runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, strict_int, trim_control
from countyscope.plans.sqltext import decimal_sql, strict_int_sql, trim_control_sql

CENSUS_2010 = "2010_Census_Population"
LAND_AREA = "Land_Area_SqMi"
LOW_ACCESS_2015 = "PCT_LACCESS_POP15"


def state_population_density(supplement: DataFrame) -> DataFrame:
    """People per square mile per trimmed state: 2010 population over land area, from one scan.

    Each place counts once, with its largest strictly written population and its
    largest land area. ``population`` is that of all places; area and density take
    only places that report both, so people and area belong together. Without such a
    place they are NULL. A place's state is the largest of its trimmed spellings.
    """
    code = F.col("Variable_Code")
    rows = supplement.where(code.isin(CENSUS_2010, LAND_AREA) & F.col("State").isNotNull()).select(
        "FIPS",
        trim_control("State").alias("State"),
        F.when(code == CENSUS_2010, strict_int("Value").cast("bigint")).alias("people"),
        F.when(code == LAND_AREA, decimal_as_double("Value")).alias("area"),
    )
    places = rows.groupBy("FIPS").agg(F.max("State").alias("State"), F.max("people").alias("people"), F.max("area").alias("area"))
    both = F.col("people").isNotNull() & (F.col("area") > 0)
    totals = places.groupBy("State").agg(
        F.sum("people").alias("population"),
        F.sum(F.when(both, F.col("area"))).alias("land_area_sqmi"),
        F.sum(F.when(both, F.col("people"))).cast("double").alias("_people"),
    )
    totals = totals.where(F.col("population").isNotNull())
    density = F.try_divide("_people", "land_area_sqmi")
    return totals.select("State", "population", "land_area_sqmi", density.alias("people_per_sqmi"))


STATE_POPULATION_DENSITY_SQL = f"""
WITH r AS (
  SELECT FIPS, {trim_control_sql('State')} AS State,
         CASE WHEN Variable_Code = '2010_Census_Population' THEN CAST({strict_int_sql('Value')} AS BIGINT) END AS people,
         CASE WHEN Variable_Code = 'Land_Area_SqMi' THEN {decimal_sql('Value')} END AS area
  FROM supplement_values
  WHERE Variable_Code IN ('2010_Census_Population', 'Land_Area_SqMi') AND State IS NOT NULL
), p AS (
  SELECT max(State) AS State, max(people) AS people, max(area) AS area FROM r GROUP BY FIPS
), t AS (
  SELECT State, CAST(sum(people) AS BIGINT) AS population,
         sum(area) FILTER (people IS NOT NULL AND area > 0) AS land_area_sqmi,
         sum(people) FILTER (area > 0) AS people_with_area
  FROM p GROUP BY State
)
SELECT State, population, land_area_sqmi, CAST(people_with_area AS DOUBLE) / land_area_sqmi AS people_per_sqmi
FROM t WHERE population IS NOT NULL"""


def place_population(supplement: DataFrame) -> DataFrame:
    """One row per FIPS: its state and 2010 population.

    Population is the largest strictly written value (repeats collapse);
    the state is the largest trimmed spelling among the place's rows, so the
    pick never depends on row order.
    """
    rows = supplement.where((F.col("Variable_Code") == CENSUS_2010) & F.col("State").isNotNull()).select(
        "FIPS", trim_control("State").alias("State"), strict_int("Value").alias("people")
    )
    return rows.where(F.col("people").isNotNull()).groupBy("FIPS").agg(
        F.max("State").alias("State"), F.max("people").alias("people")
    )


def place_share(values: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """One row per FIPS: the mean of its numeric values of one percentage code."""
    rows = values.where(F.col("Variable_Code") == code).select("FIPS", decimal_as_double("Value").alias("v"))
    return rows.groupBy("FIPS").agg(F.avg("v").alias("share")).where(F.col("share").isNotNull())


def low_access_population(values: DataFrame, supplement: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """Per state: people in places with a low-access share, how many of them have low access, and the
    population-weighted share (percent).

    A place counts when it has both a share and a 2010 population under the
    same FIPS as stored; the state is the supplemental table's.
    """
    joined = place_population(supplement).join(place_share(values, code), "FIPS", "inner")
    per_state = joined.groupBy("State").agg(
        F.sum(F.col("people").cast("bigint")).alias("population"),
        F.sum(F.col("people") * F.col("share") / 100.0).alias("low_access_people"),
    )
    weighted = F.try_divide(F.col("low_access_people") * 100.0, F.col("population").cast("double"))
    return per_state.select("State", "population", "low_access_people", weighted.alias("weighted_share"))


LOW_ACCESS_POPULATION_SQL = f"""
WITH p AS (
  SELECT FIPS, {trim_control_sql('State')} AS State, {strict_int_sql('Value')} AS people
  FROM supplement_values WHERE Variable_Code = '2010_Census_Population' AND State IS NOT NULL
), pp AS (
  SELECT FIPS, max(State) AS State, max(people) AS people FROM p WHERE people IS NOT NULL GROUP BY FIPS
), s AS (
  SELECT FIPS, avg({decimal_sql('Value')}) AS share FROM county_values
  WHERE Variable_Code = 'PCT_LACCESS_POP15' GROUP BY FIPS
), j AS (
  SELECT pp.State, pp.people, s.share FROM pp JOIN s ON pp.FIPS = s.FIPS WHERE s.share IS NOT NULL
)
SELECT State, CAST(sum(people) AS BIGINT) AS population, sum(people * share / 100.0) AS low_access_people,
       sum(people * share / 100.0) * 100.0 / CAST(sum(people) AS DOUBLE) AS weighted_share
FROM j GROUP BY State"""
