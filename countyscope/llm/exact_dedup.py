"""Exact duplicates by sorting documents by content.

Texts are put in one order over the whole cluster: Spark samples splitters, deals
ranges of texts to tasks and sorts each range, on disk where it must. Equal texts
then stand side by side, and comparing whole neighbours finds them. The splitters are
short keys (a text's first characters and its hash), however long the texts are.

The copies of one text can be a large part of the corpus. A group beyond RUN_CHARS is
sorted as several runs, in different tasks, whose results are put together afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps
from countyscope.sources.tables import read_table

#: Most characters of equal texts in one run; each text counts ROW_CHARS more, so that short ones are split too.
RUN_CHARS, ROW_CHARS = 16_000_000, 100
_HEAD_CHARS = 24


def ascii_lower(text: Column) -> Column:
    """The text with small letters for A-Z and every other character as it is; NULL is an empty text."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing a text of ASCII characters changes A-Z alone, and is faster than looking up each character.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Callable[[str], Column] = F.max) -> DataFrame:
    """One row per document: which document of its group of equal texts stays, and how large the group is.

    Texts are equal when they are identical but for the case of A-Z; NULL is an empty
    text. ``keep_id`` is the largest id of the group (``keep=F.min``: the smallest),
    ``kept`` marks that document and ``text_sha256`` is the hash of the lower-cased text.
    Rows that share an id and a text share its verdict, and each counts in
    ``group_size``. Rows without an id are kept only if their whole group has none.
    Other columns are not read; an empty table gives an empty result.
    """
    steps = Steps(docs, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text")).withColumn("hash", F.xxhash64("text"))
    # Written, so that Spark knows the size of this list (a row for every RUN_CHARS of the corpus at most) and broadcasts it only if small.
    large = steps.save(
        texts.groupBy("hash")
        .agg(F.ceil(F.sum(F.length("text") + ROW_CHARS) / RUN_CHARS).cast("int").alias("runs"))
        .where("runs > 1"),
        "large-groups",
    )
    placed = texts.join(large, "hash", "left").select(
        "id",
        "text",
        "hash",
        F.left("text", F.lit(_HEAD_CHARS)).alias("head"),
        F.coalesce("runs", F.lit(1)).alias("runs"),
        F.when(F.col("runs") > 1, F.pmod(F.xxhash64("id"), F.col("runs"))).otherwise(0).cast("int").alias("run"),
    )
    # The window sorts every range by content and tells groups apart by comparing neighbours, whole texts included.
    equal = Window.partitionBy("head", "hash", "run", "text")
    runs = steps.save(
        placed.repartitionByRange("head", "hash", "run").select(
            "id",
            "runs",
            "run",
            keep("id").over(equal).alias("keep_id"),
            F.count("*").over(equal).alias("size"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "runs",
    )
    joined = steps.save(
        runs.where("runs > 1")
        .groupBy("text_sha256", "run")
        .agg(F.first("keep_id").alias("keep_id"), F.first("size").alias("size"))
        .groupBy("text_sha256")
        .agg(keep("keep_id").alias("all_keep_id"), F.sum("size").alias("all_size")),
        "joined-runs",
    )
    keep_id = F.when(F.col("all_size").isNotNull(), F.col("all_keep_id")).otherwise(F.col("keep_id"))
    return runs.join(joined, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents; of each group the document with the largest id stays."""
    return equal_texts(read_table(spark, data_dir, "documents"))


EQUAL_DOCUMENTS_SQL = f"""
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)"""
