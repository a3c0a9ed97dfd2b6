"""Rollups of the indicator table: per state, per code, per place.

Each query is one scan of ``county_values`` (a code filter, where the query
has one, is pushed into the Parquet reader) followed by a map-side partial
aggregation, so only per-key partial rows cross the network. Exact distinct
counts add one shuffle keyed by the counted item, which spreads a large state
over its counties. Per-state results are small: the set of states and codes
is fixed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countyscope.functions import decimal_as_double, decimal_as_float, trim_control, trim_spaces
from countyscope.operators.aggregates import (
    approx_distinct_count_by_key,
    distinct_count_by_key,
    global_sum,
    key_slices,
    mean_by_key,
    row_count,
    sum_count_by_key,
    sum_per_distinct,
)
from countyscope.plans.sqltext import decimal_sql, trim_control_sql, trim_spaces_sql
from countyscope.sources.files import write_delimited
from countyscope.sources.tables import INDICATOR_COLUMNS

LOW_ACCESS_2015 = "PCT_LACCESS_POP15"
PIVOT_CODES = ["GROCPTH11", "GROCPTH16", "PCT_LACCESS_POP15"]


def _keyed(values: DataFrame) -> DataFrame:
    """Rows with a state and a code, the state trimmed of spaces only (tabs and case stay)."""
    return values.where(F.col("State").isNotNull() & F.col("Variable_Code").isNotNull()).withColumn(
        "State", trim_spaces("State")
    )


# --- one indicator per state ---------------------------------------------------


def state_indicator_mean(values: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """Mean of one indicator per state code as stored (NULL state is its own group), sorted."""
    rows = values.where(F.col("Variable_Code") == code).select(
        F.col("State").alias("state"), decimal_as_double("Value").alias("v")
    )
    return mean_by_key(rows, ["state"], "v", "avg").orderBy(F.col("state").asc_nulls_first())


STATE_INDICATOR_MEAN_SQL = f"""
SELECT State AS state, avg({decimal_sql('Value')}) AS avg
FROM county_values WHERE Variable_Code = 'PCT_LACCESS_POP15'
GROUP BY State ORDER BY state NULLS FIRST"""


def state_indicator_mean_trimmed(values: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """Mean of one indicator per state with spaces and tabs trimmed, so padded codes merge."""
    rows = values.where((F.col("Variable_Code") == code) & F.col("State").isNotNull()).select(
        trim_control("State").alias("state"), decimal_as_double("Value").alias("v")
    )
    return mean_by_key(rows, ["state"], "v", "avg").orderBy("state")


STATE_INDICATOR_MEAN_TRIMMED_SQL = f"""
SELECT {trim_control_sql('State')} AS state, avg({decimal_sql('Value')}) AS avg
FROM county_values WHERE Variable_Code = 'PCT_LACCESS_POP15' AND State IS NOT NULL
GROUP BY 1 ORDER BY state"""


def state_means_for_export(values: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """Per non-null state as stored: mean of the numeric values; states without a number left out."""
    rows = values.where((F.col("Variable_Code") == code) & F.col("State").isNotNull()).select(
        F.col("State").alias("state"), decimal_as_double("Value").alias("v")
    )
    return mean_by_key(rows, ["state"], "v", "avg").where(F.col("avg").isNotNull())


def export_state_indicator_means(values: DataFrame, out_dir: str, code: str = LOW_ACCESS_2015) -> None:
    """Write ``state<TAB>avg`` lines, sorted by state, keys byte for byte; fails if ``out_dir`` exists."""
    write_delimited(state_means_for_export(values, code).orderBy("state"), out_dir, ["state", "avg"])


EXPORT_STATE_INDICATOR_MEANS_SQL = f"""
SELECT State AS state, avg({decimal_sql('Value')}) AS avg
FROM county_values WHERE Variable_Code = 'PCT_LACCESS_POP15' AND State IS NOT NULL
GROUP BY State HAVING avg({decimal_sql('Value')}) IS NOT NULL ORDER BY state"""


def busiest_state(values: DataFrame) -> DataFrame:
    """One row: the space-trimmed state with the most rows (ties by state); no row for an empty table."""
    counts = values.where(F.col("State").isNotNull()).groupBy(trim_spaces("State").alias("State")).count()
    return counts.orderBy(F.col("count").desc(), F.col("State").asc()).limit(1).select("State")


_BUSIEST_STATE_SQL = (
    "SELECT trim(State, ' ') AS st FROM county_values WHERE State IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, st LIMIT 1"
)


def _state_code_rows(values: DataFrame, code: str, state) -> DataFrame:
    """Rows of one code in one space-trimmed state; ``state`` is a name or a one-row frame of names.

    A one-row frame is joined with a broadcast: it holds exactly one row.
    """
    rows = values.where(F.col("Variable_Code") == code)
    if isinstance(state, DataFrame):
        chosen = F.broadcast(state.select(F.col("State").alias("_state")))
        return rows.join(chosen, trim_spaces("State") == F.col("_state"), "inner").drop("_state")
    return rows.where(trim_spaces("State") == F.lit(state))


def state_indicator_total(values: DataFrame, state, code: str = "GROCPTH11") -> DataFrame:
    """One row: the float32 values of one code in one (space-trimmed) state, added in double."""
    rows = _state_code_rows(values, code, state).select(decimal_as_float("Value").alias("v"))
    return global_sum(rows, "v", "total_sum")


STATE_INDICATOR_TOTAL_SQL = f"""
SELECT sum(CAST({decimal_sql('Value', 'FLOAT')} AS DOUBLE)) AS total_sum
FROM county_values
WHERE Variable_Code = 'GROCPTH11' AND trim(State, ' ') = ({_BUSIEST_STATE_SQL})"""


def state_variable_row_count(values: DataFrame, state, code: str = "GROCPTH11") -> DataFrame:
    """One row: how many rows one code has in one (space-trimmed) state, whatever their values."""
    return row_count(_state_code_rows(values, code, state), "n")


STATE_VARIABLE_ROW_COUNT_SQL = f"""
SELECT count(*) AS n FROM county_values
WHERE Variable_Code = 'GROCPTH11' AND trim(State, ' ') = ({_BUSIEST_STATE_SQL})"""


# --- every state and code ----------------------------------------------------------


def distinct_counties_by_state(values: DataFrame) -> DataFrame:
    """Distinct non-null county names per state and code (the flagship denominator)."""
    return distinct_count_by_key(_keyed(values), ["State", "Variable_Code"], "County", "counties")


DISTINCT_COUNTIES_BY_STATE_SQL = f"""
SELECT {trim_spaces_sql('State')} AS State, Variable_Code, count(DISTINCT County) AS counties
FROM county_values WHERE State IS NOT NULL AND Variable_Code IS NOT NULL GROUP BY 1, 2"""


def sum_per_distinct_county(values: DataFrame) -> DataFrame:
    """float32(sum of float32 values / distinct county names) per state and code."""
    rows = _keyed(values).select("State", "Variable_Code", "County", decimal_as_float("Value").alias("v"))
    return sum_per_distinct(rows, ["State", "Variable_Code"], "v", "County", "ratio")


SUM_PER_DISTINCT_COUNTY_SQL = f"""
SELECT {trim_spaces_sql('State')} AS State, Variable_Code,
       CAST(sum(CAST({decimal_sql('Value', 'FLOAT')} AS DOUBLE)) / nullif(count(DISTINCT County), 0) AS FLOAT) AS ratio
FROM county_values WHERE State IS NOT NULL AND Variable_Code IS NOT NULL GROUP BY 1, 2"""


def sum_count_by_state_variable(values: DataFrame) -> DataFrame:
    """Mergeable sum and count of the numeric values per state and code."""
    rows = _keyed(values).select("State", "Variable_Code", decimal_as_double("Value").alias("v"))
    return sum_count_by_key(rows, ["State", "Variable_Code"], "v")


SUM_COUNT_BY_STATE_VARIABLE_SQL = f"""
SELECT {trim_spaces_sql('State')} AS State, Variable_Code,
       sum({decimal_sql('Value')}) AS value_sum, count({decimal_sql('Value')}) AS value_count
FROM county_values WHERE State IS NOT NULL AND Variable_Code IS NOT NULL GROUP BY 1, 2"""


def state_variable_means(values: DataFrame) -> DataFrame:
    """Unweighted mean of every code per state, one pass."""
    rows = _keyed(values).select("State", "Variable_Code", decimal_as_double("Value").alias("v"))
    return mean_by_key(rows, ["State", "Variable_Code"], "v", "mean")


STATE_VARIABLE_MEANS_SQL = f"""
SELECT {trim_spaces_sql('State')} AS State, Variable_Code, avg({decimal_sql('Value')}) AS mean
FROM county_values WHERE State IS NOT NULL AND Variable_Code IS NOT NULL GROUP BY 1, 2"""


def state_indicator_rank(values: DataFrame) -> DataFrame:
    """Rank of every state within each code by its mean, largest first; equal means share a rank.

    The window runs over the per-(state, code) means, so each window
    partition holds at most one row per state, however large the table.
    States without a numeric value for a code are not ranked for it. Spellings
    of a state that differ in padding, tabs included, are one state.
    """
    means = state_variable_means(values.withColumn("State", trim_control("State"))).where(F.col("mean").isNotNull())
    by_code = Window.partitionBy("Variable_Code").orderBy(F.col("mean").desc())
    return means.select("Variable_Code", "State", "mean", F.rank().over(by_code).alias("rank"))


STATE_INDICATOR_RANK_SQL = f"""
WITH m AS (
  SELECT {trim_control_sql('State')} AS State, Variable_Code, avg({decimal_sql('Value')}) AS mean
  FROM county_values WHERE State IS NOT NULL AND Variable_Code IS NOT NULL GROUP BY 1, 2
)
SELECT Variable_Code, State, mean, rank() OVER (PARTITION BY Variable_Code ORDER BY mean DESC) AS rank
FROM m WHERE mean IS NOT NULL"""


def state_variable_pivot(values: DataFrame, codes: list = PIVOT_CODES) -> DataFrame:
    """One row per state, one mean column per listed code."""
    rows = _keyed(values).where(F.col("Variable_Code").isin(codes))
    rows = rows.select("State", "Variable_Code", decimal_as_double("Value").alias("v"))
    return rows.groupBy("State").pivot("Variable_Code", codes).agg(F.avg("v"))


STATE_VARIABLE_PIVOT_SQL = f"""
SELECT {trim_spaces_sql('State')} AS State,
       avg(CASE WHEN Variable_Code = 'GROCPTH11' THEN {decimal_sql('Value')} END) AS GROCPTH11,
       avg(CASE WHEN Variable_Code = 'GROCPTH16' THEN {decimal_sql('Value')} END) AS GROCPTH16,
       avg(CASE WHEN Variable_Code = 'PCT_LACCESS_POP15' THEN {decimal_sql('Value')} END) AS PCT_LACCESS_POP15
FROM county_values
WHERE State IS NOT NULL AND Variable_Code IN ('GROCPTH11', 'GROCPTH16', 'PCT_LACCESS_POP15')
GROUP BY 1"""


def county_wide_pivot(values: DataFrame, codes: list = PIVOT_CODES) -> DataFrame:
    """One row per FIPS as stored, the largest numeric value of each listed code."""
    rows = values.where(F.col("Variable_Code").isin(codes))
    rows = rows.select("FIPS", "Variable_Code", decimal_as_double("Value").alias("v"))
    return rows.groupBy("FIPS").pivot("Variable_Code", codes).agg(F.max("v"))


COUNTY_WIDE_PIVOT_SQL = f"""
SELECT FIPS,
       max(CASE WHEN Variable_Code = 'GROCPTH11' THEN {decimal_sql('Value')} END) AS GROCPTH11,
       max(CASE WHEN Variable_Code = 'GROCPTH16' THEN {decimal_sql('Value')} END) AS GROCPTH16,
       max(CASE WHEN Variable_Code = 'PCT_LACCESS_POP15' THEN {decimal_sql('Value')} END) AS PCT_LACCESS_POP15
FROM county_values
WHERE Variable_Code IN ('GROCPTH11', 'GROCPTH16', 'PCT_LACCESS_POP15')
GROUP BY FIPS"""


def approx_distinct_counties(values: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct county names per space-trimmed state, over all codes.

    Built on an HLL sketch: each state's sketch stays a few kilobytes
    however many rows it has, and sketches merge across tasks.
    """
    rows = values.where(F.col("State").isNotNull()).select(trim_spaces("State").alias("State"), "County")
    return approx_distinct_count_by_key(rows, ["State"], "County", "approx_counties", lg_config_k)


# --- table health -------------------------------------------------------------------


def variable_summary(values: DataFrame) -> DataFrame:
    """Per code as stored: rows, blank, numeric and unparsable values, and mean and range of the numbers."""
    v = decimal_as_double("Value")
    agg = (
        values.where(F.col("Variable_Code").isNotNull())
        .select("Variable_Code", "Value", v.alias("v"))
        .groupBy("Variable_Code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("Value").isNull()).alias("null_values"),
            F.count("v").alias("numeric"),
            F.avg("v").alias("mean"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
    )
    unparsable = F.col("rows") - F.col("null_values") - F.col("numeric")
    return agg.select(
        "Variable_Code", "rows", "null_values", "numeric", unparsable.alias("unparsable"), "mean", "min_value", "max_value"
    )


VARIABLE_SUMMARY_SQL = f"""
WITH r AS (SELECT Variable_Code, Value, {decimal_sql('Value')} AS v FROM county_values WHERE Variable_Code IS NOT NULL)
SELECT Variable_Code, count(*) AS rows, count(*) - count(Value) AS null_values, count(v) AS numeric,
       count(Value) - count(v) AS unparsable, avg(v) AS mean, min(v) AS min_value, max(v) AS max_value
FROM r GROUP BY Variable_Code"""


def duplicate_county_records(values: DataFrame) -> DataFrame:
    """(FIPS, code) pairs on more than one row: rows, distinct non-null values, null values."""
    repeated = [
        part.where(F.col("Variable_Code").isNotNull())
        .groupBy("FIPS", "Variable_Code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Value").alias("distinct_values"),
            F.count_if(F.col("Value").isNull()).alias("null_values"),
        )
        .where(F.col("rows") > 1)
        for part in key_slices(values, "FIPS", "Variable_Code")
    ]
    return reduce(DataFrame.union, repeated)


DUPLICATE_COUNTY_RECORDS_SQL = """
SELECT FIPS, Variable_Code, count(*) AS rows, count(DISTINCT Value) AS distinct_values,
       count(*) - count(Value) AS null_values
FROM county_values WHERE Variable_Code IS NOT NULL
GROUP BY FIPS, Variable_Code HAVING count(*) > 1"""


def state_key_variants(values: DataFrame) -> DataFrame:
    """Every raw state spelling with its trimmed form, its row count and whether it is clean."""
    counts = values.where(F.col("State").isNotNull()).groupBy(F.col("State").alias("raw_state")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    trimmed = trim_control("raw_state")
    return counts.select("raw_state", trimmed.alias("trimmed_state"), "rows", (F.col("raw_state") == trimmed).alias("is_clean"))


STATE_KEY_VARIANTS_SQL = f"""
SELECT State AS raw_state, {trim_control_sql('State')} AS trimmed_state, count(*) AS rows,
       State = {trim_control_sql('State')} AS is_clean
FROM county_values WHERE State IS NOT NULL GROUP BY State"""


def preview_rows(values: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows under a total order of all five columns, nulls first (a top-n, not a sort)."""
    order = [F.col(c).asc_nulls_first() for c in ["FIPS", "Variable_Code", "State", "County", "Value"]]
    return values.select(*INDICATOR_COLUMNS).orderBy(*order).limit(n)


PREVIEW_ROWS_SQL = """
SELECT FIPS, State, County, Variable_Code, Value FROM county_values
ORDER BY FIPS NULLS FIRST, Variable_Code NULLS FIRST, State NULLS FIRST, County NULLS FIRST, Value NULLS FIRST
LIMIT 20"""
