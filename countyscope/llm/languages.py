"""Language of pages and texts by Bayesian fusion of all evidence.

Three kinds of evidence are combined: how likely the text is in each language (byte
trigrams), what the page's markup declares, and which languages are usual at its
host. Shares of a host are smoothed towards those of its domain, these towards those
of its address suffix, and these towards all pages, so that a host with few pages
borrows from its surroundings. All shares are counted over the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.llm.tables import Steps
from countyscope.llm.words import fold, slices_by_bytes, utf8_buffers
from countyscope.sources.tables import read_table

TRIGRAM_BITS = 15
# Trigrams are counted on at most this many texts of each language.
TRAINING_ROWS = 1000
# Neighbouring trigrams share bytes, so each counts as a third of an observation.
TEXT_WEIGHT = 1 / 3
# Observations that the next wider level is worth when shares of a host, domain or suffix are estimated.
PRIOR_WEIGHT = 5.0

# Each alternative runs to the end of the page where it is never closed, as browsers read it, so one pass is enough.
_HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<(?=[a-z/!?])[^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_HTML_TAG, _LANG = re.compile(r"<html\b[^>]*", re.IGNORECASE), re.compile(r"\blang\s*=\s*[\"']?([A-Za-z]{2,3})", re.IGNORECASE)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts and the text of each; capitals, punctuation and longer gaps don't count."""
    data, offsets = utf8_buffers(texts)
    data = fold(data).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    real = (owner[:-2] == owner[2:]) & (data[1:-1] != 32)
    return ((code[real] * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int64), owner[:-2][real]


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-likelihood of every trigram in each.

    The texts of a language are those with the smallest hashes of their ids, the same in
    every run. Spark drops the others before it shuffles, so a frequent language costs no more.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    keys = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).withColumn("at", F.row_number().over(first))
    # Written, so that Spark knows how short this list is and does not shuffle the texts for it.
    chosen = Steps(docs, "language-sample").save(keys.where(F.col("at") <= TRAINING_ROWS).select("id", "lang"), "ids")
    texts = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).join(chosen, ["id", "lang"], "left_semi")

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << TRIGRAM_BITS, dtype=np.int64)
        for batch in table.to_batches():
            for part in slices_by_bytes(batch, "text"):
                total += np.bincount(_trigrams(part.column("text"))[0], minlength=1 << TRIGRAM_BITS)
        return pa.table({"lang": table.column("lang").slice(0, 1), "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})

    found = sorted(texts.groupBy("lang").applyInArrow(count, "lang string, counts array<long>").collect())
    counts = np.array([row.counts for row in found], dtype=np.float64).reshape(len(found), 1 << TRIGRAM_BITS) + 0.5
    return [row.lang for row in found], np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: str) -> str:
    """Text between the tags of a page, without scripts, styles and comments."""
    return _HIDDEN.sub(" ", html)


def declared_language(html: str | None) -> str | None:
    """The language code in the lang attribute of the page's first html tag, in small letters."""
    tag = _HTML_TAG.search(html or "")
    found = tag and _LANG.search(tag[0])
    return found[1].lower() if found else None


def _address(url: str | None) -> tuple[str | None, str | None, str | None]:
    """Host, domain (its last two parts) and suffix of an address; an address without host counts as a host itself."""
    try:
        host = (urlsplit(url or "").hostname or url or "").lower()
    except ValueError:
        host = url.lower()
    parts = host.split(".")
    return (host, ".".join(parts[-2:]), parts[-1]) if host else (None, None, None)


def identify_languages(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The most probable ``language`` of every row, with ``confidence`` and ``text_language`` (by the text alone).

    ``pages`` has ``id`` (any type; it passes through), ``url`` and either ``html`` or
    ``text``, which may be null. Missing evidence counts for nothing: a page without
    words has the usual language of its host. Without any trained language, the
    language is null. Repeated rows are judged alike; other columns are not read.
    """
    languages, likelihood = model
    steps = Steps(pages, "languages")
    codes = {code: i for i, code in enumerate(languages)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p for h in slices_by_bytes(batch, "html") for p in slices_by_bytes(h, "text")):
                html = part.column("html").to_pylist()
                texts = pa.array([t if h is None else visible_text(h) for h, t in zip(html, part.column("text").to_pylist())], pa.string())
                declared = [codes.get(declared_language(h)) for h in html]
                trigrams, owner = _trigrams(texts)
                scores = np.stack([np.bincount(owner, row[trigrams], len(texts)) for row in likelihood], axis=1) * TEXT_WEIGHT
                host, domain, suffix = zip(*map(_address, part.column("url").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        *(pa.array(x, pa.string()) for x in (host, domain, suffix)),
                        pa.array(declared, pa.int32()),
                        pa.array(np.where(scores.any(axis=1), scores.argmax(axis=1), -1).astype(np.int32)),
                        pa.array(list(scores - scores.max(axis=1, keepdims=True)), pa.list_(pa.float64())),
                    ],
                    names=["id", "host", "domain", "suffix", "declared", "guess", "scores"],
                )

    id_type = pages.schema["id"].dataType.simpleString()
    if not languages:
        return pages.select("id", *(F.lit(None).cast(t).alias(c) for c, t in (("language", "string"), ("confidence", "double"), ("text_language", "string"))))
    seen = steps.save(
        pages.select("id", "url", "html", "text").mapInArrow(
            read, f"id {id_type}, host string, domain string, suffix string, declared int, guess int, scores array<double>"
        ),
        "evidence",
    )

    # What markup declares where the text says something else; both lists are as short as that of the languages.
    n = len(languages)
    agreement = np.full((n, n), 1 / n) + np.eye(n)
    for row in seen.where("declared IS NOT NULL AND guess >= 0").groupBy("guess", "declared").count().collect():
        agreement[row[0], row[1]] += row[2]
    markup = np.log(agreement / agreement.sum(axis=1, keepdims=True)).T
    said = F.array(*(F.array(*map(F.lit, row.tolist())) for row in markup))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*(F.sum(F.get("counts", F.lit(i))) for i in range(n))).alias("counts"))

    def smoothed(counts: Column, wider: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda c, w: (c + w * PRIOR_WEIGHT) / (total + PRIOR_WEIGHT))

    one = F.array(*((F.col("guess") == i).cast("double") for i in range(n))).alias("counts")
    guessed = seen.where("guess >= 0").select("host", "domain", "suffix", one)
    hosts = steps.save(summed(guessed, "host", "domain", "suffix"), "hosts")
    totals = np.array(summed(hosts).first()[0] or [0] * n, dtype=float) + 1
    base = F.array(*map(F.lit, (totals / totals.sum()).tolist()))
    suffixes = summed(hosts, "suffix").select("suffix", smoothed(F.col("counts"), base).alias("wider"))
    domains = summed(hosts, "domain", "suffix").join(suffixes, "suffix").select("domain", smoothed(F.col("counts"), F.col("wider")).alias("wider"))
    usual = hosts.join(domains, "domain").select("host", smoothed(F.col("counts"), F.col("wider")).alias("share"))

    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    prior = F.transform(F.coalesce("share", base), lambda x: F.ln(x))
    evidence = plus(F.col("scores"), prior)
    total = F.when(F.col("declared").isNull(), evidence).otherwise(plus(evidence, F.get(said, F.col("declared"))))
    name = lambda i: F.get(F.array(*map(F.lit, languages)), i)
    best = F.array_max("total")
    return (
        seen.join(usual, "host", "left")
        .withColumn("total", total)
        .select(
            "id",
            name((F.array_position("total", best) - 1).cast("int")).alias("language"),
            (1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("confidence"),
            F.when(F.col("guess") >= 0, name(F.col("guess"))).alias("text_language"),
        )
    )


def page_and_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page (``page_id``) and every document (``doc_id``; its source is its host)."""
    docs, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    none = F.lit(None).cast("string")
    rows = pages.select(F.struct(F.col("page_id"), F.lit(None).cast("long").alias("doc_id")).alias("id"), "url", "html", none.alias("text")).unionByName(
        docs.select(F.struct(F.lit(None).cast("long").alias("page_id"), F.col("doc_id")).alias("id"), F.col("source").alias("url"), none.alias("html"), "text")
    )
    return identify_languages(rows, train_languages(docs)).select("id.*", "language", "confidence", "text_language")
