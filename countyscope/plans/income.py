"""Whether low access to stores falls on people in poorer or in richer places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions import strict_int
from countyscope.plans.exposure import CENSUS_2010, LOW_ACCESS_2015
from countyscope.plans.places import place_figures_with_state
from countyscope.plans.sqltext import decimal_sql, strict_int_sql, trim_control_sql

INCOME = "MEDHHINC15"


def access_by_income(values: DataFrame, supplement: DataFrame) -> DataFrame:
    """Mean income rank of the people with low access, per state and, with State NULL, over all places.

    A place's rank is the share of people in places with a lower income plus half the
    share in places with the same one. Below 0.5, low access falls on poorer places.

    Places of one income are added up first. Incomes up to ten thousands meet in one
    window and those within each of these classes in another, so that no task sorts the
    incomes of a whole state.
    """
    people = strict_int("Value").cast("long")
    population = supplement.where(F.col("Variable_Code") == CENSUS_2010).groupBy("FIPS").agg(F.max(people).alias("people")).where("people > 0")
    places = place_figures_with_state(values, [LOW_ACCESS_2015, INCOME]).dropna().join(population, "FIPS")
    low_access = F.sum(F.col("people") * F.col(LOW_ACCESS_2015)).alias("low_access")
    counts = [F.count("*").alias("places"), F.sum("people").alias("people"), low_access]
    by_income = places.select("*", F.explode(F.array(F.struct("State"), F.struct(F.lit(None).cast("string").alias("State")))).alias("row"))
    incomes = by_income.groupBy("row", F.col(INCOME).alias("income"), F.floor(F.col(INCOME) / 10_000).alias("class")).agg(*counts)

    earlier = lambda window: F.coalesce(F.sum("people").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = incomes.groupBy("row", "class").agg(F.sum("people").alias("people"))
    classes = classes.select(
        "row", "class", earlier(Window.partitionBy("row").orderBy("class")).alias("below"), F.sum("people").over(Window.partitionBy("row")).alias("all")
    )
    lower = F.col("below") + earlier(Window.partitionBy("row", "class").orderBy("income"))
    ranked = incomes.join(classes, ["row", "class"]).withColumn("rank", (lower + F.col("people") / 2) / F.col("all"))
    return ranked.groupBy("row").agg(
        F.sum("places").alias("places"), F.sum("people").alias("population"),
        F.try_divide(F.sum(F.col("low_access") * F.col("rank")), F.sum("low_access")).alias("mean_rank"),
    ).select("row.State", "places", "population", "mean_rank")


ACCESS_BY_INCOME_SQL = f"""
WITH f AS (
  SELECT FIPS, min({trim_control_sql('State')}) AS State,
         max({decimal_sql('Value')}) FILTER (Variable_Code = 'PCT_LACCESS_POP15') AS a,
         max({decimal_sql('Value')}) FILTER (Variable_Code = 'MEDHHINC15') AS income
  FROM county_values WHERE Variable_Code IN ('PCT_LACCESS_POP15', 'MEDHHINC15') GROUP BY FIPS
), p AS (
  SELECT FIPS, max({strict_int_sql('Value')}) AS p FROM supplement_values
  WHERE Variable_Code = '2010_Census_Population' GROUP BY FIPS
), j AS (
  SELECT State, a, income, p FROM f JOIN p USING (FIPS)
  WHERE State IS NOT NULL AND a IS NOT NULL AND income IS NOT NULL AND p > 0
), b AS (
  SELECT * FROM j UNION ALL SELECT NULL, a, income, p FROM j
), r AS (
  SELECT *, (sum(p) OVER (PARTITION BY State ORDER BY income) - sum(p) OVER (PARTITION BY State, income) / 2)
            / sum(p) OVER (PARTITION BY State) AS rank
  FROM b
)
SELECT State, count(*) AS places, CAST(sum(p) AS BIGINT) AS population,
       CASE WHEN sum(p * a) <> 0 THEN sum(p * a * rank) / sum(p * a) END AS mean_rank
FROM r GROUP BY State"""
