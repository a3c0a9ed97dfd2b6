"""Readers and writers of delimited text files.

Result folders hold headerless ``key<TAB>value`` text files, one part file per
task, like the output of a MapReduce job. They are written with the text
writer so that keys keep their exact bytes (leading spaces included), and a
write fails when the folder already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.columns import as_col
from countyscope.sources.tables import INDICATOR_SCHEMA
from countyscope.sources.text_files import placed_lines


def scan_csv(spark: SparkSession, path: str, schema=INDICATOR_SCHEMA) -> DataFrame:
    """Read CSV files with a header line under an explicit schema; nothing is inferred.

    Values keep their padding (the reader's white-space trimming is off), a
    quoted field may hold commas, and a doubled quote stands for one quote.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder tree of files as lines: ``(file, line)``.

    ``file`` is the path relative to ``path`` when the line comes from a
    folder, so that result files are addressed as ``means/part-r-00000``.
    Only a line feed ends a line.
    """
    return placed_lines(spark, path).select("file", "line")


def _escaped(value: Column) -> Column:
    """A text on one line: backslashes doubled and line feeds written as backslash and n."""
    return F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescaped(value: Column) -> Column:
    """The text that :func:`write_delimited` wrote."""
    parts = F.transform(F.split(value, r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.when(F.instr(value, "\\") > 0, F.array_join(parts, "\\")).otherwise(value)


def write_delimited(df: DataFrame, path: str, columns: list, sep: str = "\t") -> None:
    """Write headerless delimited text files; fail if ``path`` already exists.

    Values are written as Spark renders them as text (doubles round-trip
    exactly); NULL becomes an empty field. A line feed, which would end the
    line, is written as a backslash and n, and a backslash as two.
    """
    parts = [F.coalesce(_escaped(as_col(c).cast("string")), F.lit("")) for c in columns]
    df.select(F.concat_ws(sep, *parts).alias("value")).write.mode("errorifexists").text(path)


def read_key_value(spark: SparkSession, path: str, key: str = "key", value: str = "value", value_type: str = "double",
                   sep: str = "\t") -> DataFrame:
    """Read back ``key<sep>value`` files written by :func:`write_delimited`.

    The line splits at its *last* separator, so a key may itself hold the
    separator (a state code padded with a tab keeps it).
    """
    pattern = r"(?s)^(.*)" + sep + "([^" + sep + "]*)$"
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        unescaped(F.regexp_extract("value", pattern, 1)).alias(key),
        F.regexp_extract("value", pattern, 2).try_cast(value_type).alias(value),
    )
