"""Which states gained the most grocery stores per 1000 people, 2011 to 2016.

Three ways to roll counties up to a state give three different answers, and
each is kept as its own query:

* distinct-county ratio (the flagship): per state and year, the sum of the
  county values divided by the number of distinct county names, in float32,
  on state codes with spaces trimmed;
* row mean: the plain mean of the county values per state and year, in
  double, on state codes exactly as stored (``' XX'`` is its own state);
* float32 row mean: the mean in double of float32 values, on trimmed codes.

Every comparison reads the table once, filters the two codes at the Parquet
scan, and pivots the two years with conditional aggregates: no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, decimal_as_float, trim_control, trim_spaces
from countyscope.operators.aggregates import sum_per_distinct
from countyscope.operators.compare import change, pair_periods, top_k
from countyscope.plans.sqltext import decimal_sql, trim_spaces_sql

GROCERY_2011 = "GROCPTH11"
GROCERY_2016 = "GROCPTH16"
COL_2011 = "stores_per_1000_2011"
COL_2016 = "stores_per_1000_2016"
TOP_K = 3


def _two_codes(values: DataFrame, before: str, after: str) -> DataFrame:
    """Rows of the two codes with a known state; both filters reach the scan."""
    return values.where(F.col("Variable_Code").isin(before, after) & F.col("State").isNotNull())


def period_means(rows: DataFrame, key: str, before: str, after: str, value: str = "v",
                 before_name: str = "before", after_name: str = "after", require: str = "values") -> DataFrame:
    """Mean of ``value`` per key for each of two codes, in one aggregation.

    ``require="values"`` keeps keys with a mean for both codes;
    ``require="rows"`` keeps keys with rows of both codes, means possibly NULL.
    ``avg`` ignores NULL values, so rows whose value is not a number need no
    separate filter (which would evaluate the parse twice).
    """
    code, v = F.col("Variable_Code"), F.col(value)
    agg = rows.groupBy(key).agg(
        F.avg(F.when(code == before, v)).alias(before_name),
        F.avg(F.when(code == after, v)).alias(after_name),
        F.count_if(code == before).alias("_rows_before"),
        F.count_if(code == after).alias("_rows_after"),
    )
    if require == "values":
        agg = agg.where(F.col(before_name).isNotNull() & F.col(after_name).isNotNull())
    else:
        agg = agg.where((F.col("_rows_before") > 0) & (F.col("_rows_after") > 0))
    return agg.drop("_rows_before", "_rows_after")


# --- distinct-county ratio -------------------------------------------------


def change_all_distinct_county(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016) -> DataFrame:
    """Every state's 2016 and 2011 ratio over distinct county names, and the float32 change.

    A state stays when it has rows of both codes, even if a ratio is NULL
    (then the change is NULL too).
    """
    rows = _two_codes(values, before, after).select(
        trim_spaces("State").alias("State"), "Variable_Code", "County", decimal_as_float("Value").alias("v")
    )
    per_code = sum_per_distinct(rows, ["State", "Variable_Code"], "v", "County", "ratio")
    paired = pair_periods(per_code, "State", "Variable_Code", "ratio", before, after, COL_2011, COL_2016, require="rows")
    return paired.select("State", COL_2016, COL_2011, change(COL_2016, COL_2011).alias("Change"))


def top_change_distinct_county(values: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k states with the largest distinct-county change, NULL changes last, ties by state."""
    return top_k(change_all_distinct_county(values), "Change", k, "State")


def top_change_chart_table(values: DataFrame, k: int = TOP_K) -> DataFrame:
    """The flagship states in ranking order, 2011 then 2016, shaped for a bar chart."""
    return top_change_distinct_county(values, k).select("State", COL_2011, COL_2016)


_DISTINCT_COUNTY_CTE = f"""
WITH r AS (
  SELECT {trim_spaces_sql('State')} AS State, Variable_Code, County, {decimal_sql('Value', 'FLOAT')} AS v
  FROM county_values
  WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16') AND State IS NOT NULL
), per_code AS (
  SELECT State, Variable_Code,
         CAST(sum(CAST(v AS DOUBLE)) / nullif(count(DISTINCT County), 0) AS FLOAT) AS ratio
  FROM r GROUP BY State, Variable_Code
), paired AS (
  SELECT State,
         max(CASE WHEN Variable_Code = 'GROCPTH16' THEN ratio END) AS stores_per_1000_2016,
         max(CASE WHEN Variable_Code = 'GROCPTH11' THEN ratio END) AS stores_per_1000_2011
  FROM per_code GROUP BY State
  HAVING count(CASE WHEN Variable_Code = 'GROCPTH11' THEN 1 END) > 0
     AND count(CASE WHEN Variable_Code = 'GROCPTH16' THEN 1 END) > 0
), changes AS (
  SELECT State, stores_per_1000_2016, stores_per_1000_2011,
         CAST(stores_per_1000_2016 - stores_per_1000_2011 AS FLOAT) AS Change
  FROM paired
)"""

CHANGE_ALL_DISTINCT_COUNTY_SQL = _DISTINCT_COUNTY_CTE + "\nSELECT * FROM changes"

TOP_CHANGE_DISTINCT_COUNTY_SQL = (
    _DISTINCT_COUNTY_CTE + "\nSELECT * FROM changes ORDER BY Change DESC NULLS LAST, State LIMIT 3"
)

TOP_CHANGE_CHART_TABLE_SQL = (
    _DISTINCT_COUNTY_CTE
    + "\nSELECT State, stores_per_1000_2011, stores_per_1000_2016 FROM changes"
    + " ORDER BY Change DESC NULLS LAST, State LIMIT 3"
)


# --- row mean on state codes as stored --------------------------------------


def change_all_row_mean(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016) -> DataFrame:
    """Every untrimmed state key with a mean for both years, and the change of the means."""
    rows = _two_codes(values, before, after).select("State", "Variable_Code", decimal_as_double("Value").alias("v"))
    means = period_means(rows, "State", before, after, "v", COL_2011, COL_2016)
    return means.select("State", COL_2011, COL_2016, change(COL_2016, COL_2011).alias("Change"))


def top_change_row_mean(values: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k untrimmed state keys with the largest row-mean change, ties by state."""
    return top_k(change_all_row_mean(values), "Change", k, "State")


_ROW_MEAN_CTE = f"""
WITH r AS (
  SELECT State, Variable_Code, {decimal_sql('Value')} AS v
  FROM county_values
  WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16') AND State IS NOT NULL
), m AS (
  SELECT State,
         avg(CASE WHEN Variable_Code = 'GROCPTH11' THEN v END) AS stores_per_1000_2011,
         avg(CASE WHEN Variable_Code = 'GROCPTH16' THEN v END) AS stores_per_1000_2016
  FROM r WHERE v IS NOT NULL GROUP BY State
), changes AS (
  SELECT State, stores_per_1000_2011, stores_per_1000_2016, stores_per_1000_2016 - stores_per_1000_2011 AS Change
  FROM m WHERE stores_per_1000_2011 IS NOT NULL AND stores_per_1000_2016 IS NOT NULL
)"""

CHANGE_ALL_ROW_MEAN_SQL = _ROW_MEAN_CTE + "\nSELECT * FROM changes"
TOP_CHANGE_ROW_MEAN_SQL = _ROW_MEAN_CTE + "\nSELECT * FROM changes ORDER BY Change DESC, State LIMIT 3"


# --- float32 row mean on trimmed state codes --------------------------------


def all_state_changes(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016) -> DataFrame:
    """Every trimmed state with rows of both years: float32 values averaged in double, and the difference."""
    rows = _two_codes(values, before, after).select(
        trim_spaces("State").alias("State"), "Variable_Code", decimal_as_float("Value").cast("double").alias("v")
    )
    means = period_means(rows, "State", before, after, "v", "2011", "2016", require="rows")
    return means.select("State", "2011", "2016", change("2016", "2011").alias("Difference")).orderBy(
        F.col("Difference").desc_nulls_last(), F.col("State").asc()
    )


ALL_STATE_CHANGES_SQL = f"""
WITH r AS (
  SELECT {trim_spaces_sql('State')} AS State, Variable_Code, CAST({decimal_sql('Value', 'FLOAT')} AS DOUBLE) AS v
  FROM county_values
  WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16') AND State IS NOT NULL
), m AS (
  SELECT State,
         avg(CASE WHEN Variable_Code = 'GROCPTH11' THEN v END) AS "2011",
         avg(CASE WHEN Variable_Code = 'GROCPTH16' THEN v END) AS "2016"
  FROM r GROUP BY State
  HAVING count(CASE WHEN Variable_Code = 'GROCPTH11' THEN 1 END) > 0
     AND count(CASE WHEN Variable_Code = 'GROCPTH16' THEN 1 END) > 0
)
SELECT State, "2011", "2016", "2016" - "2011" AS Difference
FROM m ORDER BY Difference DESC NULLS LAST, State"""


# --- any indicator, any two periods -----------------------------------------


def state_change_for_codes(values: DataFrame, before: str, after: str) -> DataFrame:
    """Mean of an indicator per trimmed state for two codes and the change; both means needed.

    The sign depends only on which code is earlier, never on row order.
    """
    rows = _two_codes(values, before, after).select(
        trim_spaces("State").alias("State"), "Variable_Code", decimal_as_double("Value").alias("v")
    )
    means = period_means(rows, "State", before, after, "v")
    return means.select("State", "before", "after", change("after", "before").alias("change"))


def state_change_for_codes_sql(before: str, after: str) -> str:
    """Reference SQL of :func:`state_change_for_codes`."""
    return f"""
WITH r AS (
  SELECT {trim_spaces_sql('State')} AS State, Variable_Code, {decimal_sql('Value')} AS v
  FROM county_values
  WHERE Variable_Code IN ('{before}', '{after}') AND State IS NOT NULL
), m AS (
  SELECT State,
         avg(CASE WHEN Variable_Code = '{before}' THEN v END) AS before,
         avg(CASE WHEN Variable_Code = '{after}' THEN v END) AS after
  FROM r WHERE v IS NOT NULL GROUP BY State
)
SELECT State, before, after, after - before AS change
FROM m WHERE before IS NOT NULL AND after IS NOT NULL"""


PANTRY_2011 = "PANTRYPTH11"
PANTRY_2016 = "PANTRYPTH16"
PANTRY_CHANGE_SQL = state_change_for_codes_sql(PANTRY_2011, PANTRY_2016)


# --- states a comparison drops ----------------------------------------------


def incomplete_states(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016) -> DataFrame:
    """Trimmed states with rows of exactly one of the two codes: that code and its row count."""
    rows = _two_codes(values, before, after).select(trim_spaces("State").alias("State"), "Variable_Code")
    code = F.col("Variable_Code")
    counts = rows.groupBy("State").agg(
        F.count_if(code == before).alias("_before"), F.count_if(code == after).alias("_after")
    )
    one_sided = counts.where((F.col("_before") == 0) != (F.col("_after") == 0))
    return one_sided.select(
        "State",
        F.when(F.col("_before") > 0, F.lit(before)).otherwise(F.lit(after)).alias("present_code"),
        F.greatest("_before", "_after").alias("rows"),
    )


INCOMPLETE_STATES_SQL = f"""
WITH c AS (
  SELECT {trim_spaces_sql('State')} AS State,
         count(CASE WHEN Variable_Code = 'GROCPTH11' THEN 1 END) AS b,
         count(CASE WHEN Variable_Code = 'GROCPTH16' THEN 1 END) AS a
  FROM county_values
  WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16') AND State IS NOT NULL
  GROUP BY 1
)
SELECT State, CASE WHEN b > 0 THEN 'GROCPTH11' ELSE 'GROCPTH16' END AS present_code,
       CAST(greatest(a, b) AS BIGINT) AS rows
FROM c WHERE (b = 0) <> (a = 0)"""


# --- places -----------------------------------------------------------------


def top_county_changes(values: DataFrame, k: int = 10, before: str = GROCERY_2011, after: str = GROCERY_2016) -> DataFrame:
    """The k places (FIPS as stored) with the largest rise of their mean, ties by FIPS."""
    rows = values.where(F.col("Variable_Code").isin(before, after)).select(
        "FIPS", "Variable_Code", decimal_as_double("Value").alias("v")
    )
    means = period_means(rows, "FIPS", before, after, "v")
    changes = means.select("FIPS", "before", "after", change("after", "before").alias("change"))
    return top_k(changes, "change", k, "FIPS")


TOP_COUNTY_CHANGES_SQL = f"""
WITH r AS (
  SELECT FIPS, Variable_Code, {decimal_sql('Value')} AS v
  FROM county_values WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16')
), m AS (
  SELECT FIPS,
         avg(CASE WHEN Variable_Code = 'GROCPTH11' THEN v END) AS before,
         avg(CASE WHEN Variable_Code = 'GROCPTH16' THEN v END) AS after
  FROM r WHERE v IS NOT NULL GROUP BY FIPS
)
SELECT FIPS, before, after, after - before AS change
FROM m WHERE before IS NOT NULL AND after IS NOT NULL
ORDER BY change DESC, FIPS LIMIT 10"""


# --- spread of place-level changes -------------------------------------------


def approx_county_change_quantiles(values: DataFrame, before: str = GROCERY_2011, after: str = GROCERY_2016,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the place-level change per trimmed state: is a state's change broad or narrow?

    A place is a (state, FIPS) pair with a mean for both codes; its change is
    the later mean minus the earlier one. Quartiles come from
    ``percentile_approx``, which keeps a fixed-size summary per state and
    task (rank error at most 1/``accuracy`` of the state's places) and
    returns values that occur in the data.
    """
    rows = _two_codes(values, before, after).select(
        trim_control("State").alias("State"), "FIPS", "Variable_Code", decimal_as_double("Value").alias("v")
    )
    code, v = F.col("Variable_Code"), F.col("v")
    places = rows.groupBy("State", "FIPS").agg(
        F.avg(F.when(code == before, v)).alias("_before"), F.avg(F.when(code == after, v)).alias("_after")
    )
    changes = places.where(F.col("_before").isNotNull() & F.col("_after").isNotNull()).select(
        "State", (F.col("_after") - F.col("_before")).alias("change")
    )
    quartiles = F.percentile_approx("change", [0.25, 0.5, 0.75], accuracy)
    per_state = changes.groupBy("State").agg(F.count(F.lit(1)).alias("places"), quartiles.alias("_q"))
    return per_state.select(
        "State", "places", F.col("_q")[0].alias("q1_change"), F.col("_q")[1].alias("median_change"),
        F.col("_q")[2].alias("q3_change"),
    )
