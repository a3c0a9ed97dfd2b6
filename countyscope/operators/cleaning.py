"""Validating raw lines: field counts, header lines, quarantine reasons.

Checks are column expressions evaluated where the lines are read; rejected
lines are kept with a reason instead of being dropped silently, so a run can
always account for every input line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions import field_at, split_keep_empty

MALFORMED = "malformed"
INVALID = "invalid"


def drop_repeated_headers(lines: DataFrame, header: str, line_col: str = "line") -> DataFrame:
    """Remove every line equal to the header, wherever it stands (concatenated files)."""
    return lines.where(F.col(line_col) != F.lit(header))


def first_header(lines: DataFrame, file_col: str = "file", no_col: str = "line_no", line_col: str = "line") -> str | None:
    """Line 1 of the file first in name order: the header a multi-file input is read with.

    One short value is read on the driver; the scan needs only line-1 rows.
    """
    row = lines.where(F.col(no_col) == 1).orderBy(file_col).select(line_col).limit(1).collect()
    return row[0][0] if row else None


def columns_from_header(lines: DataFrame, header: str, names: list, line_col: str = "line") -> DataFrame:
    """Address comma-split fields by their header names; empty fields kept, quotes ignored.

    Adds one column per requested name and ``_fields``, the field count.
    """
    positions = {name: i for i, name in enumerate(header.split(","))}
    missing = [n for n in names if n not in positions]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    fields = split_keep_empty(line_col)
    out = lines.withColumn("_parts", fields)
    out = out.select("*", *[field_at(F.col("_parts"), positions[n]).alias(n) for n in names])
    return out.withColumn("_fields", F.size("_parts")).drop("_parts")


def drop_malformed_records(df: DataFrame, fields: str, n: int, exact: bool = False) -> DataFrame:
    """Keep rows whose field array has at least ``n`` fields (exactly ``n`` when ``exact``)."""
    size = F.size(F.col(fields))
    return df.where(size == n if exact else size >= n)


def rejection_reason(n_fields: Column, min_fields: int, watched: Column, valid: Column) -> Column:
    """'malformed' when a line has too few fields (checked first), 'invalid' when a watched line
    fails its value check, NULL when the line is not rejected."""
    return F.when(n_fields < min_fields, F.lit(MALFORMED)).when(watched & ~valid, F.lit(INVALID))


def rejected_records(lines: DataFrame, reason: Column) -> DataFrame:
    """Lines with a non-NULL reason: ``file, line_no, line, reason``."""
    return lines.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
