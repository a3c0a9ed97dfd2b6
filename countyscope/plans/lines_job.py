"""The three-stage grocery job over raw indicator lines, and readers of its result files.

Stage 1 validates raw lines and writes the mean of each grocery code per
state as ``State:code<TAB>mean`` files. Stage 2 reads those files and writes
the three states with the largest 2011-to-2016 change as
``State<TAB>change``. Stage 3 joins the means files with the top file and
writes ``State<TAB>2011<TAB>2016<TAB>change``. Each stage reads what the
previous one wrote, so a stage can be rerun (into a new folder), inspected or
replaced on its own, and a lost executor costs at most the running stage.

Lines are split the way a line-oriented mapper splits them: at every comma,
quotes ignored, trailing empty fields dropped; state, code and value lose all
leading and trailing characters up to U+0020.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions import (
    compose_key,
    decimal_as_double,
    field_at,
    is_decimal,
    key_part,
    split_keep_empty,
    split_trimmed_trailing,
    strict_long,
    trim_control,
)
from countyscope.operators.cleaning import rejected_records, rejection_reason
from countyscope.operators.compare import join_top_keys, top_k
from countyscope.plans.grocery import GROCERY_2011, GROCERY_2016
from countyscope.plans.sqltext import decimal_sql, strict_int_sql, trim_control_sql
from countyscope.sources.files import scan_text_lines, unescaped, write_delimited

COL_2011 = "stores_per_1000_2011"
COL_2016 = "stores_per_1000_2016"
CODES = [GROCERY_2011, GROCERY_2016]


def _grocery_fields(lines: DataFrame) -> DataFrame:
    fields = split_trimmed_trailing("line")
    return lines.select(
        "file", "line_no", "line",
        F.size(fields).alias("n_fields"),
        trim_control(field_at(fields, 1)).alias("State"),
        trim_control(field_at(fields, 3)).alias("code"),
        trim_control(field_at(fields, 4)).alias("value"),
    )


# --- stage 1 ------------------------------------------------------------------------


def grocery_means_from_lines(lines: DataFrame) -> DataFrame:
    """Mean of each grocery code per state from valid lines, keyed ``State:code``."""
    parsed = _grocery_fields(lines)
    used = parsed.where((F.col("n_fields") >= 5) & F.col("code").isin(CODES) & is_decimal("value"))
    means = used.groupBy("State", "code").agg(F.avg(decimal_as_double("value")).alias("mean"))
    return means.select(compose_key("State", "code").alias("key"), "mean")


def write_grocery_means(lines: DataFrame, out_dir: str) -> None:
    """Stage 1: write headerless ``key<TAB>mean`` files; fails if ``out_dir`` exists."""
    write_delimited(grocery_means_from_lines(lines), out_dir, ["key", "mean"])


_LINE_FIELDS_CTE = f"""
WITH f AS (
  SELECT file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM county_value_lines
), g AS (
  SELECT file, line_no, line, len(p) AS n, {trim_control_sql('p[2]')} AS State,
         {trim_control_sql('p[4]')} AS code, {trim_control_sql('p[5]')} AS value
  FROM f
)"""

GROCERY_MEANS_FROM_LINES_SQL = (
    _LINE_FIELDS_CTE
    + f"""
SELECT State || ':' || code AS key, avg({decimal_sql('value')}) AS mean FROM g
WHERE n >= 5 AND code IN ('GROCPTH11', 'GROCPTH16') AND {decimal_sql('value')} IS NOT NULL
GROUP BY State, code"""
)


def rejected_county_lines(lines: DataFrame) -> DataFrame:
    """Every raw line stage 1 skips: 'malformed' (too few fields) or 'invalid' (grocery code, bad value)."""
    parsed = _grocery_fields(lines)
    reason = rejection_reason(F.col("n_fields"), 5, F.col("code").isin(CODES), is_decimal("value"))
    return rejected_records(parsed, reason)


REJECTED_COUNTY_LINES_SQL = (
    _LINE_FIELDS_CTE
    + f"""
SELECT file, line_no, line, CASE WHEN n < 5 THEN 'malformed' ELSE 'invalid' END AS reason FROM g
WHERE n < 5 OR (code IN ('GROCPTH11', 'GROCPTH16') AND {decimal_sql('value')} IS NULL)"""
)


# --- reading result files -----------------------------------------------------------


def _tab_pairs(lines: DataFrame) -> DataFrame:
    """``key<TAB>value`` lines: first two tab-separated parts, trimmed; value read as a number."""
    parts = split_keep_empty("line", "\t")
    return lines.select(
        F.size(parts).alias("n_parts"),
        trim_control(field_at(parts, 0)).alias("key"),
        decimal_as_double(trim_control(field_at(parts, 1))).alias("value"),
    ).where(F.col("value").isNotNull())


def _own_pairs(lines: DataFrame) -> DataFrame:
    """Lines that this job wrote itself, split at the last tab: a state may hold tabs."""
    value = F.substring_index("line", "\t", -1)
    key = F.substring(F.col("line"), F.lit(1), F.length("line") - F.length(value) - 1)
    return lines.select(unescaped(key).alias("key"), value.try_cast("double").alias("value"))


def read_own_means(lines: DataFrame) -> DataFrame:
    """Means files of stage 1 to (State, code, mean); codes hold no colon, so a state may hold some."""
    code = F.substring_index("key", ":", -1)
    state = F.substring(F.col("key"), F.lit(1), F.length("key") - F.length(code) - 1)
    return _own_pairs(lines).select(state.alias("State"), code.alias("code"), F.col("value").alias("mean"))


def read_own_top(lines: DataFrame) -> DataFrame:
    """The file of stage 2 to (State, Change)."""
    return _own_pairs(lines).select(F.col("key").alias("State"), F.col("value").alias("Change"))


def read_means(lines: DataFrame) -> DataFrame:
    """``State:code<TAB>mean`` lines to (State, code, mean); the largest mean when a pair repeats."""
    pairs = _tab_pairs(lines).where(F.col("n_parts") >= 2)
    keyed = pairs.select(
        key_part("key", ":", 1).alias("State"), key_part("key", ":", 2).alias("code"), "value"
    ).where(F.col("State").isNotNull())
    return keyed.groupBy("State", "code").agg(F.max("value").alias("mean"))


def read_top(lines: DataFrame) -> DataFrame:
    """``State<TAB>change`` lines with exactly two parts to (State, Change); the largest on repeats."""
    pairs = _tab_pairs(lines).where(F.col("n_parts") == 2)
    return pairs.groupBy(F.col("key").alias("State")).agg(F.max("value").alias("Change"))


def paired_means(means: DataFrame) -> DataFrame:
    """One row per state with both grocery means: State, 2011 mean, 2016 mean."""
    code = F.col("code")
    wide = means.where(code.isin(CODES)).groupBy("State").agg(
        F.max(F.when(code == GROCERY_2011, F.col("mean"))).alias(COL_2011),
        F.max(F.when(code == GROCERY_2016, F.col("mean"))).alias(COL_2016),
    )
    return wide.where(F.col(COL_2011).isNotNull() & F.col(COL_2016).isNotNull())


# --- stage 2 ------------------------------------------------------------------------


def top_change_from_means(means_lines: DataFrame, k: int = 3, read=read_means) -> DataFrame:
    """The k states with the largest change of their means files, smallest change first."""
    pairs = paired_means(read(means_lines))
    changes = pairs.select("State", (F.col(COL_2016) - F.col(COL_2011)).alias("change"))
    return top_k(changes, "change", k, "State").orderBy(F.col("change").asc(), F.col("State").asc())


def write_top_changes(means_lines: DataFrame, out_dir: str, k: int = 3, read=read_means) -> None:
    """Stage 2: write headerless ``State<TAB>change`` files; fails if ``out_dir`` exists."""
    write_delimited(top_change_from_means(means_lines, k, read), out_dir, ["State", "change"])


_MEANS_CTE = f"""
WITH parts AS (
  SELECT string_split(line, chr(9)) AS p FROM result_lines WHERE starts_with(file, 'means/')
), kv AS (
  SELECT {trim_control_sql('p[1]')} AS key, {decimal_sql(trim_control_sql('p[2]'))} AS value
  FROM parts WHERE len(p) >= 2
), means AS (
  SELECT key[1:strpos(key, ':') - 1] AS State, key[strpos(key, ':') + 1:] AS code, max(value) AS mean
  FROM kv WHERE value IS NOT NULL AND strpos(key, ':') > 0 GROUP BY 1, 2
), paired AS (
  SELECT State, max(CASE WHEN code = 'GROCPTH11' THEN mean END) AS stores_per_1000_2011,
         max(CASE WHEN code = 'GROCPTH16' THEN mean END) AS stores_per_1000_2016
  FROM means WHERE code IN ('GROCPTH11', 'GROCPTH16') GROUP BY State
  HAVING stores_per_1000_2011 IS NOT NULL AND stores_per_1000_2016 IS NOT NULL
)"""

TOP_CHANGE_FROM_MEANS_FILE_SQL = (
    _MEANS_CTE
    + """
SELECT * FROM (
  SELECT State, stores_per_1000_2016 - stores_per_1000_2011 AS change FROM paired
  ORDER BY change DESC, State LIMIT 3
) ORDER BY change, State"""
)


# --- stage 3 ------------------------------------------------------------------------


def compare_from_results(means_lines: DataFrame, top_lines: DataFrame) -> DataFrame:
    """Join the means files and the top file by state: 2011 mean, 2016 mean and the top file's change."""
    return _compared(read_means(means_lines), read_top(top_lines))


def _compared(means: DataFrame, top: DataFrame) -> DataFrame:
    joined = join_top_keys(paired_means(means), top, "State")
    return joined.select("State", COL_2011, COL_2016, "Change").orderBy("State")


def write_comparison(means: DataFrame, top: DataFrame, out_dir: str) -> None:
    """Stage 3: write ``State<TAB>2011<TAB>2016<TAB>change`` files; fails if ``out_dir`` exists."""
    write_delimited(_compared(means, top), out_dir, ["State", COL_2011, COL_2016, "Change"])


COMPARE_FROM_RESULT_FILES_SQL = (
    _MEANS_CTE
    + f""", tparts AS (
  SELECT string_split(line, chr(9)) AS p FROM result_lines WHERE starts_with(file, 'top/')
), top AS (
  SELECT {trim_control_sql('p[1]')} AS State, max({decimal_sql(trim_control_sql('p[2]'))}) AS Change
  FROM tparts WHERE len(p) = 2 AND {decimal_sql(trim_control_sql('p[2]'))} IS NOT NULL GROUP BY 1
)
SELECT paired.State, stores_per_1000_2011, stores_per_1000_2016, Change
FROM paired JOIN top ON paired.State = top.State ORDER BY paired.State"""
)


def result_files(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of the result files under ``folder/`` (e.g. ``means``) of a result-lines table."""
    return lines.where(F.col("file").startswith(folder + "/"))


# --- the whole job ------------------------------------------------------------------


def run_three_stage_job(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 3) -> dict:
    """Run stages 1-3 into ``out_dir/{means,top,compare}`` and write rejected lines to ``out_dir/rejected``.

    Each stage fails if its folder already exists. Returns the folder of each output.
    """
    paths = {name: f"{out_dir}/{name}" for name in ["means", "top", "compare", "rejected"]}
    # The rejected-lines report scans the same lines as stage 1 but feeds no later stage, so it runs
    # as a concurrent job of the same session while the three stages run one after another.
    with ThreadPoolExecutor(max_workers=1) as pool:
        report = pool.submit(rejected_county_lines(lines).write.mode("errorifexists").parquet, paths["rejected"])
        write_grocery_means(lines, paths["means"])
        means_lines = scan_text_lines(spark, paths["means"])
        write_top_changes(means_lines, paths["top"], k, read_own_means)
        write_comparison(read_own_means(means_lines), read_own_top(scan_text_lines(spark, paths["top"])), paths["compare"])
        report.result()
    return paths


def read_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Read stage 3 files back as rows ordered by state.

    A line splits at its last three tabs, so a state holding a tab stays whole.
    """
    pattern = r"(?s)^(.*)\t([^\t]*)\t([^\t]*)\t([^\t]*)$"
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        unescaped(F.regexp_extract("value", pattern, 1)).alias("State"),
        F.regexp_extract("value", pattern, 2).try_cast("double").alias(COL_2011),
        F.regexp_extract("value", pattern, 3).try_cast("double").alias(COL_2016),
        F.regexp_extract("value", pattern, 4).try_cast("double").alias("Change"),
    ).orderBy("State")


TOP_CHANGE_FROM_LINES_SQL = (
    _LINE_FIELDS_CTE
    + f""", m AS (
  SELECT State, avg(CASE WHEN code = 'GROCPTH11' THEN {decimal_sql('value')} END) AS stores_per_1000_2011,
         avg(CASE WHEN code = 'GROCPTH16' THEN {decimal_sql('value')} END) AS stores_per_1000_2016
  FROM g WHERE n >= 5 AND code IN ('GROCPTH11', 'GROCPTH16') AND {decimal_sql('value')} IS NOT NULL
  GROUP BY State
  HAVING stores_per_1000_2011 IS NOT NULL AND stores_per_1000_2016 IS NOT NULL
)
SELECT * FROM (
  SELECT State, stores_per_1000_2011, stores_per_1000_2016, stores_per_1000_2016 - stores_per_1000_2011 AS Change
  FROM m ORDER BY Change DESC, State LIMIT 3
) ORDER BY State"""
)


# --- saved population results -------------------------------------------------------


def load_population_results(lines: DataFrame) -> DataFrame:
    """Clean ``State<TAB>population`` lines: trimmed, split at the first run of tabs and spaces.

    Lines without such a run or with a value that is not a signed 64-bit
    integer are skipped; a key seen twice gets the sum of its values.
    """
    trimmed = trim_control("line")
    pattern = r"^([^\t ]+)[\t ]+(.*)$"
    kv = lines.select(
        F.regexp_extract(trimmed, pattern, 1).alias("State"),
        strict_long(F.regexp_extract(trimmed, pattern, 2)).alias("v"),
    ).where((F.col("State") != "") & F.col("v").isNotNull())
    return kv.groupBy("State").agg(F.try_sum("v").alias("population"))


LOAD_POPULATION_RESULTS_SQL = f"""
WITH t AS (
  SELECT {trim_control_sql('line')} AS l FROM result_lines WHERE starts_with(file, 'population/')
), kv AS (
  SELECT regexp_extract(l, '^([^\\t ]+)[\\t ]+(.*)$', 1) AS State,
         {strict_int_sql("regexp_extract(l, '^([^\\t ]+)[\\t ]+(.*)$', 2)", 'BIGINT')} AS v
  FROM t
)
SELECT State, CAST(sum(v) AS BIGINT) AS population FROM kv
WHERE State <> '' AND v IS NOT NULL GROUP BY State"""
