"""2010 census population per state from the supplemental county data.

Only strictly written 32-bit integers count (``'+50'`` does, ``' 7'``,
``'12.0'`` and ``'1,234'`` do not), and state totals are 64-bit: the total of
a large state does not fit in 32 bits. The line job splits each raw line the
way a line-oriented mapper does (every comma, quotes ignored, trailing empty
fields dropped), so a quoted comma shifts the fields and the line falls out
by its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions import field_at, split_trimmed_trailing, strict_int, trim_control
from countyscope.operators.aggregates import sum_by_key
from countyscope.operators.cleaning import rejected_records, rejection_reason
from countyscope.plans.sqltext import strict_int_sql, trim_control_sql
from countyscope.sources.files import write_delimited

CENSUS_2010 = "2010_Census_Population"


def state_population_table(supplement: DataFrame, code: str = CENSUS_2010) -> DataFrame:
    """Population per trimmed state from the parsed table, as a 64-bit sum, sorted by state."""
    rows = supplement.where((F.col("Variable_Code") == code) & F.col("State").isNotNull()).select(
        trim_control("State").alias("State"), strict_int("Value").alias("v")
    )
    return sum_by_key(rows.where(F.col("v").isNotNull()), ["State"], "v", "population").orderBy("State")


STATE_POPULATION_TABLE_SQL = f"""
SELECT {trim_control_sql('State')} AS State, CAST(sum({strict_int_sql('Value')}) AS BIGINT) AS population
FROM supplement_values
WHERE Variable_Code = '2010_Census_Population' AND State IS NOT NULL AND {strict_int_sql('Value')} IS NOT NULL
GROUP BY 1 ORDER BY State"""


def state_code_population_totals(supplement: DataFrame) -> DataFrame:
    """Per trimmed state and code: 64-bit total and count of the strictly written integers."""
    rows = supplement.where(F.col("State").isNotNull() & F.col("Variable_Code").isNotNull()).select(
        trim_control("State").alias("State"), "Variable_Code", strict_int("Value").alias("v")
    )
    return (
        rows.where(F.col("v").isNotNull())
        .groupBy("State", "Variable_Code")
        .agg(F.sum(F.col("v").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("counted"))
    )


STATE_CODE_POPULATION_TOTALS_SQL = f"""
SELECT {trim_control_sql('State')} AS State, Variable_Code,
       CAST(sum({strict_int_sql('Value')}) AS BIGINT) AS total, count(*) AS counted
FROM supplement_values
WHERE State IS NOT NULL AND Variable_Code IS NOT NULL AND {strict_int_sql('Value')} IS NOT NULL
GROUP BY 1, 2"""


# --- the line job -------------------------------------------------------------------


def _population_fields(lines: DataFrame, code: str) -> DataFrame:
    fields = split_trimmed_trailing("line")
    return lines.select(
        "file", "line_no", "line",
        F.size(fields).alias("n_fields"),
        trim_control(field_at(fields, 1)).alias("State"),
        (field_at(fields, 3) == F.lit(code)).alias("watched"),
        strict_int(field_at(fields, 4)).alias("v"),
    )


def population_by_state(lines: DataFrame, code: str = CENSUS_2010) -> DataFrame:
    """Population per state from raw supplemental lines as 64-bit sums (unordered; works on streams).

    A line counts when it has at least five fields, field 3 is exactly the
    code and field 4 is a strictly written 32-bit integer. An empty state is
    a key like any other.
    """
    parsed = _population_fields(lines, code)
    counted = parsed.where((F.col("n_fields") >= 5) & F.col("watched") & F.col("v").isNotNull())
    return sum_by_key(counted, ["State"], "v", "population")


def population_from_lines(lines: DataFrame, code: str = CENSUS_2010) -> DataFrame:
    """:func:`population_by_state`, sorted by state."""
    return population_by_state(lines, code).orderBy("State")


def state_population_job(lines: DataFrame, out_dir: str, code: str = CENSUS_2010) -> None:
    """Write headerless ``State<TAB>population`` files sorted by state; fails if ``out_dir`` exists."""
    write_delimited(population_from_lines(lines, code), out_dir, ["State", "population"])


_POP_FIELDS_CTE = f"""
WITH f AS (
  SELECT file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM supplement_lines
), g AS (
  SELECT file, line_no, line, len(p) AS n, {trim_control_sql('p[2]')} AS State, p[4] = '2010_Census_Population' AS watched,
         {strict_int_sql('p[5]')} AS v
  FROM f
)"""

STATE_POPULATION_JOB_SQL = (
    _POP_FIELDS_CTE
    + """
SELECT State, CAST(sum(v) AS BIGINT) AS population FROM g
WHERE n >= 5 AND watched AND v IS NOT NULL GROUP BY State ORDER BY State"""
)


def rejected_population_lines(lines: DataFrame, code: str = CENSUS_2010) -> DataFrame:
    """Every supplemental line the population job skips, with 'malformed' or 'invalid'."""
    parsed = _population_fields(lines, code)
    reason = rejection_reason(F.col("n_fields"), 5, F.col("watched"), F.col("v").isNotNull())
    return rejected_records(parsed, reason)


REJECTED_POPULATION_LINES_SQL = (
    _POP_FIELDS_CTE
    + """
SELECT file, line_no, line, CASE WHEN n < 5 THEN 'malformed' ELSE 'invalid' END AS reason FROM g
WHERE n < 5 OR (watched AND v IS NULL)"""
)
