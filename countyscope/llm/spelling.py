"""Spelling variants: words one edit apart, and the common word each of them leads to.

An edit inserts, deletes or replaces one character, and destroys at most two of a word's
bigrams. So of two words one edit apart, the one whose three rarest bigrams end earlier in
the order of rarity has two pivots (rare bigrams that do not overlap), one of which the edit
leaves alone; it is among the other word's rarest bigrams too. Before or after that bigram
the words are equal. An index of these bigrams, with the equal part, finds all such pairs,
and comparing the words confirms them.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.llm.exact_dedup import ascii_lower
from countyscope.llm.tables import Steps

#: A run of letters, with those of Western European languages.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3

# Bigrams are numbered by hash, so that the table of their frequencies has this size for any alphabet.
_GRAMS = 1 << 16
_PREFIX = 3
# The edit can put two more bigrams equal to a pivot before it, and a pivot is one of its kind's first three.
_SAME_GRAM = _PREFIX + 2


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """(``id_col``, word) for every run of at least ``least`` letters in whole texts, with small letters for A-Z."""
    runs = F.filter(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0)), lambda run: F.length(run) >= least)
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def _gram(word: Column, i: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring(word, i, F.lit(2))), F.lit(_GRAMS)).cast("int")


def rarest_grams(grams: list[int], rarity: np.ndarray) -> tuple[list[int], list[int], int]:
    """Where a word's pivots and its rarest bigrams start, and the place of the last of these in the order of rarity."""
    order = sorted(range(len(grams)), key=lambda i: (rarity[grams[i]], i))
    first, last = order[:_PREFIX], grams[order[_PREFIX - 1]]
    # Cheapest two bigrams without a common character: the best single one that ends before each, plus its own rarity.
    best, single, waiting = None, None, []
    for i in sorted(first):
        while waiting and waiting[0] + 2 <= i:
            done = waiting.pop(0)
            single = done if single is None or rarity[grams[done]] < rarity[grams[single]] else single
        if single is not None:
            cost = int(rarity[grams[single]]) + int(rarity[grams[i]])
            best = min(best or (cost, single, i), (cost, single, i))
        waiting.append(i)
    same = [i for i in order[_PREFIX:][: _SAME_GRAM] if grams[i] == last]
    return list(best[1:]), sorted(first + same[: _SAME_GRAM - sum(grams[i] == last for i in first)]), int(rarity[last])


def _index(rarity: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, pivots, lasts, letters = [], [], [], [], []
            for row, (word, grams) in enumerate(zip(batch.column("word").to_pylist(), batch.column("grams").to_pylist())):
                chosen, rare, last = rarest_grams(grams, rarity)
                code = word.encode("utf-32-le")
                mask = 0
                for c in set(word):
                    mask |= 1 << (ord(c) % 63)
                for i in rare:
                    sides = (zlib.crc32(code[: 4 * i]) << 17, zlib.crc32(code[4 * i + 8 :]) << 17 | 1)
                    for side in sides:
                        at.append(row)
                        keys.append(side | grams[i] << 1)
                        pivots.append(i in chosen)
                        lasts.append(last)
                        letters.append(mask)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(at, pa.int64())), batch.column("n").take(pa.array(at, pa.int64())),
                 pa.array(keys, pa.int64()), pa.array(pivots, pa.bool_()), pa.array(lasts, pa.int64()), pa.array(letters, pa.int64())],
                names=["word", "n", "key", "pivot", "last", "letters"],
            )

    return rows


def near_words(words: DataFrame, steps: Steps) -> DataFrame:
    """(word, other, other_n) for every two different words one edit apart, in both directions, once each.

    ``words`` has unique words of at least five characters and their counts n.
    """
    grams = words.select("word", "n", F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: _gram(F.col("word"), i)).alias("grams"))
    counts = np.zeros(_GRAMS, dtype=np.int64)
    for gram, n in grams.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect():
        counts[gram] = n
    rarity = np.empty(_GRAMS, dtype=np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(_GRAMS)
    index = steps.save(
        grams.mapInArrow(_index(rarity), "word string, n long, key long, pivot boolean, last long, letters long"), "index"
    )
    a, b = index.where("pivot").alias("a"), index.alias("b")
    close = (
        (F.col("a.last") <= F.col("b.last"))
        & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
        & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & close)
    both = F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"), F.col("a.n").alias("other_n")),
    )
    # Dealt by word once, for both the removal of repeats and the summary of each word's neighbours.
    return pairs.select(F.inline(both)).repartition("word").dropDuplicates(["word", "other"])


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Which common word each rarer spelling stands for.

    ``words`` has a row for every occurrence. Words of at least five characters that
    occur three times or more count; NULL does not. One row per word: ``form`` is the
    most frequent word one edit away (of equally frequent ones the first in code-point
    order), if it is at least twice as frequent as the word, else NULL; ``root`` is
    where following forms ends, the word itself if it has none. ``n`` and ``form_n``
    are occurrences, ``n_near`` is the number of words one edit away. Other columns are
    not read; without such words the result is empty.
    """
    steps = Steps(words, "spelling")
    counted = words.select(F.col(word_col).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    known = steps.save(counted.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words")
    # The smallest of (-count, word) is the most frequent neighbour.
    near = near_words(known, steps).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("top")
    )
    common = -F.col("top.less") >= 2 * F.col("n")
    forms = steps.save(
        known.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("top.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("top.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each round doubles how far every word has followed its forms; counts at least double on the way, so few rounds do.
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = steps.save(
            ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    roots = ways.select("word", "root")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
