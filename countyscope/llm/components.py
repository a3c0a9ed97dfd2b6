"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    if large:
        around = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = around.join(smallest, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """(id, component) of every linked node; the component is its smallest id.

    ``links`` has integer columns a and b; repeated links, either direction and
    links of a node to itself are fine. Each round rewires the links into stars
    around smaller nodes (the large-star, small-star scheme), which takes about
    log(n) rounds, and writes them, until a round changes nothing. A node with
    very many links only ever adds one partial minimum per task to a shuffle.
    """
    links = links.where("a <> b").select("a", "b")
    before = None
    while True:
        links = steps.save(_stars(_stars(links, large=True), large=False), "stars")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before or now[0] == 0:
            break
        before = now
    smallest = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        smallest.withColumn("component", F.col("id"))
    )
