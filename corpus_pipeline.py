"""From raw documents to training sequences: filter, de-duplicate, mask, mix and pack.

Each stage takes the session, the documents that the stage before it kept and the
folder of the stored tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.mixing import mix_documents
from countyscope.llm.near_dedup import keep_one_of_each
from countyscope.llm.packing import pack_documents
from countyscope.llm.personal_data import mask_personal_data
from countyscope.llm.quality_rules import keep_good
from countyscope.llm.tables import Steps
from countyscope.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text after a stage that changed it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return _measured(mask_personal_data(docs))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as the mix of sources takes."""
    return _measured(mix_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids, a row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    steps = Steps(docs, "corpus")
    for name, stage in STAGES:
        docs = steps.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
