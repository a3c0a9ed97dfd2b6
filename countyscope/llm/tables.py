"""Intermediate tables of multi-step operators, written to the shared folder.

Writing a step's rows cuts the plan: later steps read files that every
executor can reach, so a lost executor repeats part of one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.sources.workspace import new_run_dir


class Steps:
    """Tables of one run of an operator, in a folder of their own."""

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.folder = new_run_dir(self.spark, job)
        self.written = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a frame that reads the files."""
        self.written += 1
        path = f"{self.folder}/{self.written:02d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows (``key`` unique), the same ones in every run: those with the smallest hashes of the key."""
    chosen = rows.select(key).orderBy(F.xxhash64(key), key).limit(most)
    return rows.join(F.broadcast(chosen), key, "left_semi")
