"""Grouped rollups of county values: sums, counts, means and distinct counts.

All of them are single ``groupBy().agg()`` calls, so Spark combines partial
results on the map side before the shuffle. A state holding a large share of
the rows therefore sends only one partial row per task and key, never its
raw rows, across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.columns import as_col

# Partial results that a task holds in memory, about; with more it would spill them to disk.
TASK_ROWS = 4_000_000


def key_slices(df: DataFrame, *keys: str) -> list[DataFrame]:
    """Parts of ``df`` that share no key, each with few enough rows per task to be grouped in memory.

    For aggregates whose keys seldom repeat: there a task keeps a partial result for
    nearly every row it reads. Each part reads ``df`` again. How many there are depends
    on the rows of the largest task, not on those of the table.
    """
    tasks = df.select(F.spark_partition_id().alias("task")).groupBy("task").agg(F.count("*").alias("rows"))
    slices = -(-(tasks.agg(F.max("rows")).first()[0] or 0) // TASK_ROWS)
    if slices < 2:
        return [df]
    return [df.where(F.pmod(F.xxhash64(*keys), F.lit(slices)) == i) for i in range(slices)]


def sum_by_key(df: DataFrame, keys: list, value, name: str = "total") -> DataFrame:
    """64-bit sum per key; the input values may be 32-bit, the sum does not wrap."""
    return df.groupBy(*keys).agg(F.sum(as_col(value).cast("bigint")).alias(name))


def sum_count_by_key(df: DataFrame, keys: list, value, sum_name="value_sum", count_name="value_count") -> DataFrame:
    """Mergeable (sum, count) of the non-null values per key; the sum is NULL when there are none."""
    v = as_col(value)
    return df.groupBy(*keys).agg(F.sum(v).alias(sum_name), F.count(v).alias(count_name))


def mean_by_key(df: DataFrame, keys: list, value, name: str = "mean") -> DataFrame:
    """Unweighted mean of the non-null values per key; repeated rows count again."""
    return df.groupBy(*keys).agg(F.avg(as_col(value)).alias(name))


def distinct_count_by_key(df: DataFrame, keys: list, item, name: str = "counties") -> DataFrame:
    """Exact number of distinct non-null items per key (0 when all are NULL).

    Spark plans this as a partial aggregate on (keys, item), a shuffle on
    (keys, item) and a second aggregate on keys, so a hot key is spread over
    its distinct items rather than landing in one task.
    """
    return df.groupBy(*keys).agg(F.count_distinct(as_col(item)).alias(name))


def approx_distinct_count_by_key(df: DataFrame, keys: list, item, name: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null items per key from a mergeable HLL sketch (Apache DataSketches).

    ``lg_config_k=14`` gives about 0.8% relative standard error once a key has
    many items; small keys stay in the sketch's exact coupon mode. Each
    task sends one compact binary sketch per key (a few kilobytes at most)
    through the shuffle, however many rows the key has. The sketch leaves out
    empty text, so every item goes in with a character in front.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), as_col(item).cast("string")), lg_config_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias(name))


def sum_per_distinct(df: DataFrame, keys: list, value, item, name: str = "ratio") -> DataFrame:
    """float32(sum of values, added in double / distinct non-null items) per key.

    Repeated rows add to the sum but not to the count, so this is not a mean.
    NULL when no value is present or no item is present.
    """
    agg = df.groupBy(*keys).agg(
        F.sum(as_col(value).cast("double")).alias("_sum"), F.count_distinct(as_col(item)).alias("_n")
    )
    return agg.select(*keys, F.try_divide("_sum", "_n").cast("float").alias(name))


def global_sum(df: DataFrame, value, name: str = "total_sum") -> DataFrame:
    """One row with the sum of all values; NULL on empty input or when all are NULL."""
    return df.agg(F.sum(as_col(value).cast("double")).alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))
