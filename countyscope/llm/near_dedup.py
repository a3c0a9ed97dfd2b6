"""Near-duplicate documents by weighted minhash signatures and exact checks.

Two texts are linked when the multisets of their five-word shingles have a
weighted Jaccard similarity of at least 0.8. One pass computes a signature per
text. Texts with equal multisets are merged first. The rest meet in bands of
five signature slots: texts that share any of 25 bands fall into one candidate
cluster (a pair at similarity 0.8 is missed with a chance of 5 in 100,000, more
similar pairs less often). Every cluster is then compared exactly. Linked texts
form classes, also through texts in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.components import connected_components
from countyscope.llm.tables import Steps
from countyscope.llm.weighted_minhash import bag_counts, signatures
from countyscope.llm.words import mix, shingle_hashes, slices_by_bytes, word_hashes
from countyscope.sources.tables import read_table

SIMILARITY = 0.8
BANDS, BAND_SLOTS = 25, 5

# A cluster beyond either size is compared in blocks, each pair of blocks in a task of its own.
BLOCK_TEXTS, BLOCK_CHARS = 2048, 32_000_000
# Smaller clusters are compared together, about so many characters at a time.
BUNDLE_CHARS = 8_000_000
# Bytes of text whose shingles are hashed at a time; the arrays take some thirty times as much memory.
SLICE_BYTES = 1 << 20


def _band_keys(rows: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for slot in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, slot : BANDS * BAND_SLOTS : BAND_SLOTS])
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with a word: two hashes of its shingle multiset, its length and its band keys."""
    for batch in batches:
        for part in slices_by_bytes(batch, "text", SLICE_BYTES):
            shingles, text_of = shingle_hashes(*word_hashes(part.column("text")))
            if not len(shingles):
                continue
            texts, first = np.unique(text_of, return_index=True)
            bags = [np.add.reduceat(mix(shingles + np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            keys = _band_keys(signatures(*bag_counts(shingles, text_of), part.num_rows)[texts])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(texts)),
                    pa.array(bags[0]),
                    pa.array(bags[1]),
                    part.column("chars").take(pa.array(texts)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel())
                    ),
                ],
                names=["id", "bag_a", "bag_b", "chars", "bands"],
            )


def _linked_pairs(owner: np.ndarray, elements: np.ndarray, counts: np.ndarray, group: np.ndarray, side: np.ndarray):
    """Pairs of texts of one group that tie its linked texts together; no pair that adds no connection.

    ``owner``, ``elements`` and ``counts`` list the shingles of all texts, text by
    text. Where a group has two sides, only texts of different sides are compared.
    """
    _, element = np.unique(elements, return_inverse=True)
    starts = np.searchsorted(owner, np.arange(len(group) + 1))
    totals = np.bincount(owner, weights=counts, minlength=len(group))
    mark = np.zeros(int(element.max(initial=0)) + 1, dtype=np.int64)
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    for low, high in zip(edges, np.append(edges[1:], len(group))):
        root = np.arange(low, high)
        two_sided = side[low] != side[high - 1]
        for i in range(low, high - 1):
            later = np.arange(i + 1, high)
            apart = root[later - low] != root[i - low]
            if two_sided:
                apart &= side[later] != side[i]
            smaller, larger = np.minimum(totals[later], totals[i]), np.maximum(totals[later], totals[i])
            later = later[apart & (smaller >= SIMILARITY * larger)]
            if not len(later):
                continue
            own = slice(starts[i], starts[i + 1])
            mark[element[own]] = counts[own]
            sizes = starts[later + 1] - starts[later]
            first = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(starts[later] - first, sizes)
            shared = np.add.reduceat(np.minimum(mark[element[at]], counts[at]), first)
            mark[element[own]] = 0
            for j in later[shared >= SIMILARITY * (totals[later] + totals[i] - shared) - 1e-9]:
                if root[j - low] != root[i - low]:
                    root[root == root[j - low]] = root[i - low]
                    yield i, j


def _compare(table: pa.Table) -> pa.Table:
    """Exact links among the texts of some candidate clusters."""
    table = table.combine_chunks().sort_by([("cluster", "ascending"), ("side", "ascending"), ("id", "ascending")])
    _, group = np.unique(table.column("cluster").to_numpy(), return_inverse=True)
    side, ids = table.column("side").to_numpy(), table.column("id").to_numpy()
    bags, done = [], 0
    for batch in table.select(["text"]).to_batches():
        for part in slices_by_bytes(batch, "text", SLICE_BYTES):
            owner, elements, counts = bag_counts(*shingle_hashes(*word_hashes(part.column("text"))))
            bags.append((owner + done, elements, counts))
            done += part.num_rows
    pairs = np.array(list(_linked_pairs(*map(np.concatenate, zip(*bags)), group, side)), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` (the smallest id of its class) and ``kept``.

    ``kept`` marks the one document of each class that a cleaned corpus keeps.
    Ids are integers. A null, empty or blank text has no shingle and is a class
    of its own; a text of one to four words is one shingle. Repeated ids give
    repeated rows of one class. Other columns are not read. An empty table gives
    an empty result.

    A cluster larger than one block is compared block against block, so no task
    holds more than two blocks; only the number of such tasks grows with the
    square of the number of blocks.
    """
    steps = Steps(docs, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = steps.save(
        texts.withColumn("chars", F.length("text").cast("long")).mapInArrow(
            _signed, "id long, bag_a long, bag_b long, chars long, bands array<long>"
        ),
        "signatures",
    )
    bags = steps.save(
        signed.groupBy("bag_a", "bag_b").agg(
            F.min("id").alias("first_id"), F.any_value("chars").alias("chars"), F.any_value("bands").alias("bands")
        ),
        "bags",
    )
    members = bags.select(F.explode("bands").alias("band"), "first_id")
    shared = members.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = members.join(shared, "band").where("first_id <> hub").select(F.col("first_id").alias("a"), F.col("hub").alias("b"))
    # Written, as every round of the components reads its links several times.
    near = steps.save(near.distinct(), "near")
    clusters = connected_components(near, steps).withColumnRenamed("component", "cluster")

    sized = clusters.join(bags.select(F.col("first_id").alias("id"), "chars"), "id")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks")
    )
    plan = steps.save(sized.join(blocks, "cluster"), "clusters")
    bundles = 1 + int((plan.agg(F.sum("chars")).first()[0] or 0) // BUNDLE_CHARS)
    # Written, so that Spark knows their size: while it allows a broadcast, texts outside all clusters are not shuffled.
    tiles = steps.save(
        plan.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id",
            "cluster",
            "side",
            # Small clusters share a task; a pair of blocks has one to itself.
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles))).otherwise(F.col("cluster")).alias("home"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.least("side", "other")).alias("low"),
            F.greatest("side", "other").alias("high"),
        ),
        "tiles",
    )
    wanted = texts.join(tiles, "id").dropDuplicates(["id", "cluster", "low", "high"])
    links = steps.save(wanted.groupBy("home", "low", "high").applyInArrow(_compare, "a long, b long"), "links")
    joined = connected_components(links, steps).withColumnRenamed("id", "first_id")

    classes = bags.select("bag_a", "bag_b", "first_id").join(joined, "first_id", "left").select(
        "bag_a", "bag_b", F.coalesce("component", "first_id").alias("class_id")
    )
    found = signed.select("id", "bag_a", "bag_b").join(classes, ["bag_a", "bag_b"]).groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (
        texts.select("id")
        .join(found, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
        .withColumn("kept", F.col(id_col) == F.col("class_id"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of near-duplicates, with all its columns: that of the smallest id.

    Of rows with equal ids and texts, one stays. Rows without an id, and different texts
    that share one, are told apart by hashes, so that no text is lost; such a row may stay
    in place of one with a smaller id.
    """
    steps = Steps(docs, "keep-one")
    # Written, so that Spark knows that this list is short, as it nearly always is.
    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"))
    ids = ids.where("id IS NOT NULL").groupBy("id").agg((F.min("text") < F.max("text")).alias("shared"))
    shared = steps.save(ids.where("shared"), "shared-ids")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(shared, "id", "left")
    key = F.when(F.col("id").isNull() | F.col("shared"), F.xxhash64("id", "text")).otherwise(F.col("id"))
    rows = rows.select("row", "text", key.alias("key"))
    kept = near_duplicate_classes(rows, "key", "text").where("kept").select("key").distinct()
    return rows.drop("text").join(kept, "key").dropDuplicates(["key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which document of each class stays."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
