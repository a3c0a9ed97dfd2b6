"""Toxicity scores from a sparse logistic regression over hashed word features.

Features are words, pairs of neighbouring words and pairs with one word between.
The model is fitted with FTRL-proximal: each weight has a learning rate of its own,
and the L1 penalty keeps all weights at zero that the labels do not call for. Only
the few others are sent to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.tables import sample_by_hash
from countyscope.llm.words import mix, slices_by_bytes, word_hashes
from countyscope.sources.tables import read_table

FEATURE_BITS = 20
# The model is fitted by one task on at most this many labelled documents.
TRAINING_ROWS = 16_000
EPOCHS = 5
RATE, SMOOTHING, L1 = 3.0, 1.0, 4.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and the text that each belongs to; repeats are kept."""
    words, bounds = word_hashes(texts, folded=True)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owners = [words], [text_of]
    for gap in (1, 2):
        pairs = words[:-gap] * np.uint64(2 * gap + 1) + (words[gap:] ^ np.uint64(gap))
        within = text_of[:-gap] == text_of[gap:]
        found.append(mix(pairs[within]))
        owners.append(text_of[:-gap][within])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of an FTRL-proximal logistic regression; a row lists the features that a text has."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias, bias_n = 0.0, 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE)

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            w, seen = weights(z[row], n[row]), n[row]
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            z[row] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / RATE * w
            n[row] = seen + error * error
            bias_n += error * error
            bias -= RATE * error / (SMOOTHING + np.sqrt(bias_n))
    return weights(z, n), float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights and the intercept.

    ``labels`` has the id and ``toxic`` (0 or 1; rows with null are left out). Of more
    than TRAINING_ROWS labelled documents, those with the smallest hashes of their ids
    are used, so the task that fits the model is bounded at any size. Without labels
    every text scores 0.5.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = sample_by_hash(labels, "id", TRAINING_ROWS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                found, owners = features(part.column("text"))
                keys = np.unique((owners << FEATURE_BITS) | found)
                ends = np.searchsorted(keys >> FEATURE_BITS, np.arange(part.num_rows + 1))
                values = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("toxic"), lists], names=["place", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [x.values.to_numpy(zero_copy_only=False) for x in batch.column("features")]
            labels += batch.column("toxic").to_pylist()
        weights, bias = fit(rows, np.array(labels))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": np.append(used, -1), "weight": np.append(weights[used], bias)})

    placed = rows.withColumn("place", F.xxhash64("id")).select("place", "toxic", "text")
    one_task = placed.mapInArrow(extract, "place long, toxic int, features array<int>").repartition(1).sortWithinPartitions("place")
    model = one_task.mapInArrow(learn, "feature long, weight double").toArrow()
    found, weights = model.column("feature").to_numpy(), model.column("weight").to_numpy()
    return found[found >= 0], weights[found >= 0], float(weights[found < 0].sum())


def toxicity_scores(
    docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every row.

    A null or empty text has the score of the intercept. Only the id and the text are read.
    """
    known, values, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[known] = values
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                found, owners = features(part.column("text"))
                counted = weights[found] != 0
                keys = np.unique((owners[counted] << FEATURE_BITS) | found[counted])
                total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], part.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {id_type}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of the labels, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
