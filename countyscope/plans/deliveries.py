"""What all deliveries together say: the history of every value, and a state report free of reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, strict_int, trim_control
from countyscope.plans.exposure import CENSUS_2010, LOW_ACCESS_2015
from countyscope.plans.grocery import GROCERY_2011, GROCERY_2016
from countyscope.plans.ingest import latest_per_key, parse_county_lines
from countyscope.sources.files import write_delimited

REPORT_COLUMNS = ["State", "population", "low_access", "stores_2011", "stores_2016", "change", "change_rank"]


def value_history(lines: DataFrame) -> DataFrame:
    """One row per period in which a place's value for a code stayed the same.

    Of lines that arrived at one time, the one of the largest file, then line number,
    counts. A period opens with a value that differs from the one before (NULL equals
    NULL) and ends where the next one opens; the last is open (``valid_to`` is NULL).
    Lines are reduced to one per key and arrival time before the windows sort them.
    """
    key = ["FIPS", "Variable_Code"]
    counted = parse_county_lines(lines).groupBy(*key, "landed_at").agg(
        F.max_by(F.struct("Value", "file"), F.struct("file", "line_no")).alias("line")
    )
    in_time = Window.partitionBy(*key).orderBy("landed_at")
    value = F.col("line.Value")
    opens = F.lag(F.lit(False), 1, True).over(in_time) | ~value.eqNullSafe(F.lag(value).over(in_time))
    periods = counted.where("FIPS IS NOT NULL AND Variable_Code IS NOT NULL").withColumn("opens", opens).where("opens")
    valid_to = F.lead("landed_at").over(in_time)
    return periods.select(
        *key, value.alias("Value"), F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"), F.col("line.file").alias("file")
    )


def _current(lines: DataFrame, codes: list[str], number: str) -> DataFrame:
    rows = parse_county_lines(lines).where(F.col("Variable_Code").isin(codes))
    return latest_per_key(rows).withColumn("number", F.lit(number))


def state_figures(current: DataFrame) -> DataFrame:
    """Population, low access, grocery stores before and after, and the rank of their change, per trimmed state."""
    code, number = F.col("Variable_Code"), decimal_as_double("Value")
    mean = lambda c: F.avg(F.when((code == c) & (F.col("number") == "decimal"), number))
    people = F.when((code == CENSUS_2010) & (F.col("number") == "integer"), strict_int("Value").cast("bigint"))
    states = (
        current.groupBy(trim_control("State").alias("State"))
        .agg(
            F.sum(people).alias("population"),
            mean(LOW_ACCESS_2015).alias("low_access"),
            mean(GROCERY_2011).alias("stores_2011"),
            mean(GROCERY_2016).alias("stores_2016"),
        )
        .where("State IS NOT NULL AND coalesce(population, low_access, stores_2011, stores_2016) IS NOT NULL")
        .withColumn("change", F.col("stores_2016") - F.col("stores_2011"))
    )
    # One row per state is left here, so a single task ranks them.
    rank = F.rank().over(Window.orderBy(F.col("change").desc_nulls_last())).cast("bigint")
    return states.withColumn("change_rank", F.when(F.col("change").isNotNull(), rank))


def write_state_report(indicator_lines: DataFrame, supplement_lines: DataFrame, folder: str) -> DataFrame:
    """Write the state report from the raw lines of both file families and return it.

    A repost replaces what it repeats. ``folder`` gets ``current`` (the lines that count),
    ``skipped`` (those of them whose value is unreadable, with the reason) and ``report``,
    headerless tab-separated text. The run fails if one of them exists.
    """
    spark = indicator_lines.sparkSession
    current = _current(indicator_lines, [LOW_ACCESS_2015, GROCERY_2011, GROCERY_2016], "decimal").unionByName(
        _current(supplement_lines, [CENSUS_2010], "integer")
    )
    current.write.mode("errorifexists").parquet(f"{folder}/current")
    current = spark.read.schema(current.schema).parquet(f"{folder}/current")
    reason = F.when((F.col("number") == "decimal") & decimal_as_double("Value").isNull(), "no decimal number").when(
        (F.col("number") == "integer") & strict_int("Value").isNull(), "no 32-bit integer"
    )
    skipped = current.where("Value IS NOT NULL").withColumn("reason", reason).where("reason IS NOT NULL").drop("number")
    skipped.write.mode("errorifexists").parquet(f"{folder}/skipped")
    report = state_figures(current).select(*REPORT_COLUMNS)
    write_delimited(report, f"{folder}/report", REPORT_COLUMNS)
    return report
