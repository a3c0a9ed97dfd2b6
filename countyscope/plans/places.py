"""Indicators side by side per place: correlations, a regression, comparisons with the state and recomputed rates.

A place's figure for a code is the largest decimal number that its rows hold for it, so
repeated rows change nothing. Every query first reduces the table to these figures.
"""

from __future__ import annotations

import string
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, strict_int, trim_control
from countyscope.plans.sqltext import decimal_sql, strict_int_sql, trim_control_sql
from countyscope.sources.tables import sql_over_view

OBESITY = "PCT_OBESE_ADULTS17"
OBESITY_PREDICTORS = ["GROCPTH16", "RECFACPTH16", "PCT_LACCESS_POP15", "POVRATE15", "MEDHHINC15"]

# Rates per 1000 people and the counts they are made of.
RATE_COUNTS = {"PANTRYPTH16": "PANTRY16", "KIOSKPTH16": "KIOSK16"}
POPULATION_2016 = "2016_Pop_Estimate"


def _figure(code: str):
    return F.max(F.when(F.col("Variable_Code") == code, decimal_as_double("Value")))


def place_figures(values: DataFrame, codes: list[str]) -> DataFrame:
    """One row per FIPS with a column per code, NULL where the place has no number for it."""
    rows = values.where(F.col("Variable_Code").isin(codes))
    return rows.groupBy("FIPS").agg(*(_figure(code).alias(code) for code in codes))


def place_figures_with_state(values: DataFrame, codes: list[str]) -> DataFrame:
    """:func:`place_figures` with the place's state, the smallest of its trimmed spellings; places without one are left out."""
    rows = values.where(F.col("Variable_Code").isin(codes))
    figures = rows.groupBy("FIPS").agg(F.min(trim_control("State")).alias("State"), *(_figure(code).alias(code) for code in codes))
    return figures.where("State IS NOT NULL")


def figures_by_code(values: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per FIPS with ``figures``, its figures for all codes of the table, and these codes in the same order.

    Codes that differ in case or padding are one code. There are only as many as there are
    indicators, so their list is read first. A place's rows then become one row on the task
    that reads them, and no row per place and code is shuffled.
    """
    code = F.translate(trim_control("Variable_Code"), string.ascii_lowercase, string.ascii_uppercase)
    codes = sorted(row[0] for row in values.select(code).distinct().collect() if row[0] is not None)
    rows = values.select("FIPS", code.alias("code"), decimal_as_double("Value").alias("figure"))
    largest = [F.max(F.when(F.col("code") == c, F.col("figure"))).alias(f"f{i}") for i, c in enumerate(codes)]
    # The count lets a table without any code through.
    wide = rows.groupBy("FIPS").agg(F.count("*").alias("rows"), *largest)
    return wide.select("FIPS", F.array(*(f"f{i}" for i in range(len(codes)))).cast("array<double>").alias("figures")), codes


def indicator_correlations(values: DataFrame) -> DataFrame:
    """Pearson correlation of every two codes over the places that have both.

    Codes that differ in case or padding are one code. Only one row per place is shuffled,
    and its pairs are summed up by the task that forms them. The correlation is NULL when a
    code has the same figure in all places of the pair.
    """
    wide, codes = figures_by_code(values)
    names = F.array(*map(F.lit, codes)).cast("array<string>")
    named = F.zip_with(names, "figures", lambda code, figure: F.struct(code.alias("code"), figure.alias("figure")))
    places = wide.select(F.filter(named, lambda entry: entry["figure"].isNotNull()).alias("all"))
    firsts = places.select("all", F.posexplode("all").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    spread = F.stddev_pop("a.figure") * F.stddev_pop("b.figure")
    return pairs.groupBy(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(
        F.count("*").alias("places"), F.try_divide(F.covar_pop("a.figure", "b.figure"), spread).alias("correlation")
    )


INDICATOR_CORRELATIONS_SQL = f"""
WITH r AS (
  SELECT FIPS, translate({trim_control_sql('Variable_Code')}, '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS code,
         {decimal_sql('Value')} AS v
  FROM county_values
), f AS (
  SELECT FIPS, code, max(v) AS v FROM r WHERE code IS NOT NULL AND v IS NOT NULL GROUP BY FIPS, code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS places,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM f a JOIN f b ON a.FIPS = b.FIPS AND a.code < b.code GROUP BY a.code, b.code"""


PLACE_VIEW = "place_access_and_poverty"

_ABOVE_STATE_MEANS = f"""
WITH means AS (
  SELECT State, avg(low_access) AS state_low_access, avg(poverty) AS state_poverty FROM {PLACE_VIEW} GROUP BY State
)
SELECT FIPS, State, low_access, poverty, state_low_access, state_poverty
FROM {PLACE_VIEW} JOIN means USING (State)
WHERE low_access > state_low_access AND poverty > state_poverty"""


def underserved_places(values: DataFrame) -> DataFrame:
    """Places above their state's mean in both low access to stores (2015) and poverty.

    The figures per place stay available to SQL users of the session as the view
    ``place_access_and_poverty``. A place's state is the smallest of its trimmed
    spellings; a place without one is left out.
    """
    low_access, poverty = "PCT_LACCESS_POP15", "POVRATE15"
    places = (
        values.where(F.col("Variable_Code").isin(low_access, poverty))
        .groupBy("FIPS")
        .agg(F.min(trim_control("State")).alias("State"), _figure(low_access).alias("low_access"), _figure(poverty).alias("poverty"))
        .where("State IS NOT NULL")
    )
    return sql_over_view(places, PLACE_VIEW, _ABOVE_STATE_MEANS)


UNDERSERVED_PLACES_SQL = f"""
WITH p AS (
  SELECT FIPS, min({trim_control_sql('State')}) AS State,
         max({decimal_sql('Value')}) FILTER (Variable_Code = 'PCT_LACCESS_POP15') AS low_access,
         max({decimal_sql('Value')}) FILTER (Variable_Code = 'POVRATE15') AS poverty
  FROM county_values WHERE Variable_Code IN ('PCT_LACCESS_POP15', 'POVRATE15') GROUP BY FIPS
), m AS (
  SELECT *, avg(low_access) OVER (PARTITION BY State) AS state_low_access, avg(poverty) OVER (PARTITION BY State) AS state_poverty
  FROM p WHERE State IS NOT NULL
)
SELECT FIPS, State, low_access, poverty, state_low_access, state_poverty FROM m
WHERE low_access > state_low_access AND poverty > state_poverty"""


def linear_drivers(values: DataFrame, outcome: str = OBESITY, predictors: list[str] = OBESITY_PREDICTORS) -> DataFrame:
    """Ordinary least squares of one code on others over the places that have them all.

    One row per term (``intercept`` or a code): coefficient, classical standard error, number of
    places and R squared. Spark reduces the places to means and covariances, and only these few
    numbers are solved on the driver. No rows if the places are too few or the coefficients are
    not unique.
    """
    spark, codes = values.sparkSession, [*predictors, outcome]
    k = len(predictors)
    pairs = list(combinations_with_replacement(range(k + 1), 2))
    found = (
        place_figures(values, codes)
        .dropna()
        .agg(F.count("*"), *(F.avg(c) for c in codes), *(F.covar_pop(codes[i], codes[j]) for i, j in pairs))
        .first()
    )
    schema = "term string, coefficient double, std_error double, places bigint, r_squared double"
    n, means = found[0], found[1 : k + 2]
    if n < k + 2:
        return spark.createDataFrame([], schema)
    covariance = np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, found[k + 2 :]):
        covariance[i, j] = covariance[j, i] = value
    # Units differ by orders of magnitude, so the equations are solved for predictors of unit spread.
    spread = np.sqrt(np.diag(covariance)[:k])
    if not spread.all() or np.linalg.matrix_rank(scaled := covariance[:k, :k] / np.outer(spread, spread), tol=1e-10) < k:
        return spark.createDataFrame([], schema)
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes, total = inverse @ covariance[:k, k], covariance[k, k]
    residual = max(total - slopes @ covariance[:k, k], 0.0)
    center = np.array(means[:k])
    variance = residual / (n - k - 1) * np.append(1 + center @ inverse @ center, np.diag(inverse))
    coefficients = np.append(means[k] - slopes @ center, slopes)
    r_squared = float(1 - residual / total) if total > 0 else None
    rows = zip(["intercept", *predictors], coefficients.tolist(), np.sqrt(variance).tolist())
    return spark.createDataFrame([(*row, n, r_squared) for row in rows], schema)


def per_capita_rate_audit(values: DataFrame, supplement: DataFrame) -> DataFrame:
    """Published rates per 1000 people against count and population, per place and rate.

    Both sides of the join have one row per place. Population is the largest strictly
    written 2016 estimate above zero.
    """
    people = strict_int("Value")
    population = (
        supplement.where(F.col("Variable_Code") == POPULATION_2016)
        .groupBy("FIPS")
        .agg(F.max(people).alias("population"))
        .where("population > 0")
    )
    rates = F.array(
        *(F.struct(F.lit(r).alias("code"), F.col(r).alias("published"), F.col(c).alias("count")) for r, c in RATE_COUNTS.items())
    )
    joined = place_figures(values, [*RATE_COUNTS, *RATE_COUNTS.values()]).join(population, "FIPS")
    rows = joined.select("FIPS", "population", F.explode(rates).alias("rate"))
    recomputed = 1000 * F.col("rate.count") / F.col("population")
    return rows.where("rate.published IS NOT NULL AND rate.count IS NOT NULL").select(
        "FIPS",
        F.col("rate.code").alias("rate_code"),
        "rate.published",
        recomputed.alias("recomputed"),
        (F.col("rate.published") - recomputed).alias("difference"),
    )


PER_CAPITA_RATE_AUDIT_SQL = f"""
WITH f AS (
  SELECT FIPS, Variable_Code AS code, max({decimal_sql('Value')}) AS v FROM county_values GROUP BY ALL
), p AS (
  SELECT FIPS, max({strict_int_sql('Value')}) AS population FROM supplement_values
  WHERE Variable_Code = '2016_Pop_Estimate' GROUP BY FIPS
)
SELECT r.FIPS, r.code AS rate_code, r.v AS published, 1000 * c.v / population AS recomputed, r.v - 1000 * c.v / population AS difference
FROM f r JOIN f c ON r.FIPS = c.FIPS JOIN p ON p.FIPS = r.FIPS
WHERE (r.code, c.code) IN (('PANTRYPTH16', 'PANTRY16'), ('KIOSKPTH16', 'KIOSK16'))
  AND r.v IS NOT NULL AND c.v IS NOT NULL AND population > 0"""
