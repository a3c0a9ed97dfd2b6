"""Exact medians per group from one sorted table, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(rows: DataFrame, keys: list[str], value: str, tie: str, folder: str) -> DataFrame:
    """One row per group: its keys and ``median``, the mean of the middle two where their number is even.

    Rows are sorted over the whole cluster by group, value and ``tie`` (a column that tells
    equal values apart) and written to ``folder`` with their place in that order. Counting
    a group's rows in each part of the order then tells which places hold its middle. So a
    group is never gathered in one task, and equal values don't weigh a task down either.
    Values must not be NULL; key columns may be.
    """
    order = [*keys, value, tie]
    # Parts follow each other in the order, so these ids rise along it, and by one at a time within a part.
    ordered = rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select(*keys, F.col(value).alias("value"), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)

    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy(*keys, part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = parts.withColumn("before", before).withColumn("total", F.sum("n").over(group))
    # Of n rows, counted from 0, the middle ones are (n - 1) / 2 and n / 2, rounded down.
    middle = F.explode(F.array((F.expr("(total - 1) div 2")), F.expr("total div 2"))).alias("rank")
    wanted = (
        counted.select("first", "before", "n", middle)
        .where("rank >= before AND rank < before + n")
        .select((F.col("first") + F.col("rank") - F.col("before")).alias("at"))
    )
    # Written, so that Spark knows how few places these are before it joins them: the sorted rows then stay where they are.
    wanted.write.parquet(f"{folder}-middle")
    wanted = rows.sparkSession.read.schema(wanted.schema).parquet(f"{folder}-middle")
    # Two rows for an odd number of rows are one row twice, which leaves the mean as it is.
    return placed.join(wanted, "at").groupBy(*keys).agg(F.avg("value").alias("median"))
