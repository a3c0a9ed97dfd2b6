"""Mixing sources to target weights with integer quotas of equal token blocks.

Each source gets a number of blocks by the Sainte-Laguë method (every next block
goes to the source with the highest quotient target / (2 * blocks + 1)), and the
same method deals a source's blocks to its shards. A shard's documents stand on
a line in a seeded random order, and the shard gives as many blocks as its quota
says from the start of that line, starting over where the line ends. So only one
document per shard is cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps
from countyscope.sources.tables import read_table

BLOCK_WORDS = 64
# Documents of one shard are ordered by one task; a source has as many shards as it needs.
SHARD_WORDS = 4_000_000
# A mix names its sources, so there is a bound on them; their totals pass through the driver.
MOST_SOURCES = 100_000
_WORD, _BLANK = "[^\\x20\\x09-\\x0D]+", "[\\x20\\x09-\\x0D]+"


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats per vote count by highest quotients votes / (2 * seats + 1); ties go to the earlier entry."""
    votes = np.asarray(votes, dtype=np.float64)
    given = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return given
    # All quotients above a divisor take floor(votes / divisor + 1/2) seats: find the divisor just above the last seat.
    low, high = 0.0, 2.0 * votes.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if np.floor(votes / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    given = np.floor(votes / high + 0.5).astype(np.int64)
    for _ in range(seats - int(given.sum())):
        given[np.argmax(votes / (2 * given + 1))] += 1
    return given


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words per source: ``share`` of all words by weight, at most ``most`` times a source's own; the excess goes to the others."""
    out, is_open = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    left = share * sizes.sum()
    while is_open.any():
        part = left * weights / weights[is_open].sum()
        over = is_open & (part > most * sizes)
        if not over.any():
            out[is_open] = part[is_open]
            break
        out[over] = most * sizes[over]
        left -= out[over].sum()
        is_open &= ~over
    return out


def _mixed(rows: DataFrame, cycle: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """Add ``source_size``, ``target``, ``repeats`` (whole passes) and ``part`` (leading words once more) to (row, key, source, size)."""
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size"), F.count("*")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"a mix has at most {MOST_SOURCES} sources")
    # Python compares strings by code point.
    totals = sorted(totals, key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in totals], dtype=np.float64)
    wanted = targets(sizes, np.resize(np.array(cycle, dtype=np.float64), len(sizes)), share, most)
    blocks = apportion(wanted, round(wanted.sum() / BLOCK_WORDS))
    shards = [1 + int(r[1] + r[2]) // SHARD_WORDS for r in totals]
    schema = "mixed_source string, place int, source_size long, target double, blocks long, shards int"
    sources = spark.createDataFrame(
        [(r[0], i, int(r[1]), float(wanted[i]), int(blocks[i]), shards[i]) for i, r in enumerate(totals)], schema
    )
    dealt = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("mixed_source"))).withColumn(
        "shard", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("shards")).cast("int")
    )

    def quotas(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("shard")
        return source[["place", "shard"]].assign(quota=apportion(source["words"].to_numpy(), int(source["blocks"].iloc[0])))

    quota = (
        dealt.groupBy("place", "shard", "blocks")
        .agg(F.sum("size").alias("words"))
        .groupBy("place")
        .applyInPandas(quotas, "place int, shard int, quota long")
    )
    shard = Window.partitionBy("place", "shard")
    line = shard.orderBy(F.xxhash64("key", F.lit(seed + 1)), "key").rowsBetween(Window.unboundedPreceding, 0)
    words, end = F.col("shard_words"), F.col("line_end")
    taken = F.least(F.col("quota") * BLOCK_WORDS, (words * most).cast("long"))
    repeats = F.when(words > 0, F.floor(taken / F.greatest(words, F.lit(1)))).otherwise(0).cast("long")
    left = taken - repeats * words
    return (
        dealt.join(quota, ["place", "shard"])
        .withColumn("shard_words", F.sum("size").over(shard))
        .withColumn("line_end", F.sum("size").over(line))
        .withColumn("repeats", repeats)
        .withColumn("part", F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left - (end - F.col("size")))))
    )


def _rows(docs: DataFrame, kept: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WORD)).cast("long")
    return docs.select(kept.alias("row"), F.col(id_col).alias("key"), F.col(source_col).alias("source"), size.alias("size"))


def mix_plan(
    docs: DataFrame,
    cycle: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix takes, one row per document.

    Sources in order (by code point, null last) weigh as ``cycle`` says, over and over.
    The mix takes ``share`` times all words, but of no source or document more than
    ``most`` times its own. Returned: the id, ``size`` in words, ``source_size``,
    ``target`` of the source, and ``taken``. Null and empty texts have no words to
    take. Repeated rows count as documents of their own. Equal seeds give equal mixes.
    """
    sizes = Steps(docs, "mixing").save(_rows(docs, F.lit(0), id_col, text_col, source_col), "sizes")
    return _mixed(sizes, cycle, share, most, seed).select(
        F.col("key").alias(id_col), "size", "source_size", "target", (F.col("repeats") * F.col("size") + F.col("part")).alias("taken")
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents of a mix, with all their columns, as often as the mix takes them.

    A document taken twice is two rows. One that the mix takes in part has a row with
    the leading words it takes. ``options`` are those of ``mix_plan``.
    """
    settings = {"cycle": (3, 1, 2), "share": 1.5, "most": 2.0, "seed": 7} | options
    mixed = _mixed(_rows(docs, F.struct("*"), id_col, text_col, source_col), **settings)
    text = F.col("row")[text_col]
    # The last of n + 1 parts is all that follows the n-th word; blanks in front make a part of their own.
    limit = F.col("part").cast("int") + F.when(text.rlike("^" + _BLANK), 2).otherwise(1)
    rest = F.element_at(F.split(text, _BLANK, limit), -1)
    cut = F.when(F.col("part") == F.col("size"), text).otherwise(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))
    copies = F.concat(
        F.array_repeat(F.struct(text.alias("text")), F.col("repeats").cast("int")),
        F.when(F.col("part") > 0, F.array(F.struct(cut.alias("text")))).otherwise(F.array().cast("array<struct<text:string>>")),
    )
    copy = mixed.where((F.col("size") > 0) & (F.col("repeats") + F.col("part") > 0)).select("row", F.explode(copies).alias("copy"))
    return copy.select(*(F.col("copy.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mix_plan(read_table(spark, data_dir, "documents"))
