"""Reports that combine two tables: county types with indicators, saved results with recomputed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, trim_control
from countyscope.plans.grocery import GROCERY_2011, GROCERY_2016
from countyscope.plans.lines_job import LOAD_POPULATION_RESULTS_SQL
from countyscope.plans.population import STATE_POPULATION_JOB_SQL
from countyscope.plans.sqltext import decimal_sql, trim_control_sql


def grocery_change_by_county_type(values: DataFrame, types: DataFrame) -> DataFrame:
    """Mean grocery stores per 1000 people in 2011 and 2016, and their change, for metro and non-metro places.

    A place has a type when all its readable flags agree. Values are summed per place
    before the join, so both of its sides have one row per place.
    """
    flag = trim_control("Metro")
    kinds = types.where(flag.isin("0", "1")).groupBy("FIPS").agg(F.min(flag).alias("low"), F.max(flag).alias("high")).where("low = high")
    code, v = F.col("Variable_Code"), decimal_as_double("Value")
    sums = values.where(code.isin(GROCERY_2011, GROCERY_2016)).groupBy("FIPS").agg(
        *(f(F.when(code == c, v)).alias(f"{name}_{c}") for c in (GROCERY_2011, GROCERY_2016) for name, f in (("sum", F.sum), ("n", F.count)))
    )
    mean = lambda c: F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}"))
    kind = F.when(F.col("low") == "1", "metro").otherwise("nonmetro").alias("county_type")
    means = sums.join(kinds, "FIPS").groupBy(kind).agg(mean(GROCERY_2011).alias("before"), mean(GROCERY_2016).alias("after"))
    return means.where("before IS NOT NULL AND after IS NOT NULL").withColumn("change", F.col("after") - F.col("before"))


GROCERY_CHANGE_BY_COUNTY_TYPE_SQL = f"""
WITH k AS (
  SELECT FIPS, CASE max({trim_control_sql('Metro')}) WHEN '1' THEN 'metro' ELSE 'nonmetro' END AS county_type
  FROM county_types WHERE {trim_control_sql('Metro')} IN ('0', '1')
  GROUP BY FIPS HAVING count(DISTINCT {trim_control_sql('Metro')}) = 1
), m AS (
  SELECT county_type, avg({decimal_sql('Value')}) FILTER (Variable_Code = 'GROCPTH11') AS before,
         avg({decimal_sql('Value')}) FILTER (Variable_Code = 'GROCPTH16') AS after
  FROM county_values JOIN k USING (FIPS) GROUP BY county_type
)
SELECT county_type, before, after, after - before AS change FROM m WHERE before IS NOT NULL AND after IS NOT NULL"""


def compare_populations(saved: DataFrame, computed: DataFrame) -> DataFrame:
    """Saved state populations next to recomputed ones (both State, population), with what became of each state."""
    none = F.lit(None).cast("bigint")
    sides = saved.select("State", F.col("population").alias("saved"), none.alias("computed")).unionByName(
        computed.select("State", none.alias("saved"), F.col("population").alias("computed"))
    )
    both = sides.groupBy("State").agg(F.max("saved").alias("saved"), F.max("computed").alias("computed"))
    difference = F.col("computed") - F.col("saved")
    status = (
        F.when(F.col("saved").isNull(), "not saved").when(F.col("computed").isNull(), "not computed").when(difference == 0, "equal").otherwise("different")
    )
    return both.select("State", "saved", "computed", difference.alias("difference"), status.alias("status"))


CHECK_SAVED_POPULATION_SQL = f"""
SELECT coalesce(s.State, c.State) AS State, s.population AS saved, c.population AS computed,
       c.population - s.population AS difference,
       CASE WHEN s.population IS NULL THEN 'not saved' WHEN c.population IS NULL THEN 'not computed'
            WHEN c.population = s.population THEN 'equal' ELSE 'different' END AS status
FROM ({LOAD_POPULATION_RESULTS_SQL}) s FULL JOIN ({STATE_POPULATION_JOB_SQL}) c ON s.State = c.State"""
