"""Exact duplicates, spelling variants and whitening against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from countyscope.llm import exact_dedup, spelling, whitening
from tests.conftest import assert_rows_match

DOCS = "doc_id long, text string, id long, hash string, run int, size int"


def _equal(rows, keep=max):
    folded = [(i, "".join(c.lower() if c < "\x7f" else c for c in t or "")) for i, t in rows]
    groups = {}
    for i, t in folded:
        groups.setdefault(t, []).append(i)
    return [(i, keep(groups[t]), len(groups[t]), i == keep(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in folded]


@pytest.mark.parametrize("run_chars", [16_000_000, 1000])
def test_equal_texts_match_brute_force(spark, monkeypatch, run_chars):
    monkeypatch.setattr(exact_dedup, "RUN_CHARS", run_chars)
    texts = [None, "", " ", "É", "é", "ABC é", "abc é", "x" * 200_000, "X" * 200_000, "x" * 199_999 + "y"] + ["Same text"] * 60
    rows = list(enumerate(texts * 2)) + [(3, "É"), (-5, "same TEXT")]
    docs = spark.createDataFrame([(*r, 1, "h", 2, 3) for r in rows], DOCS).repartition(5)
    assert_rows_match(exact_dedup.equal_texts(docs).collect(), _equal(rows))
    assert_rows_match(exact_dedup.equal_texts(docs, keep=F.min).collect(), _equal(rows, min))
    assert exact_dedup.equal_texts(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r[1] or 0, r[3]) for r in exact_dedup.equal_texts(nameless).collect()) == [(0, True), (1, False), (1, True)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equal_documents_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    expected = con.execute(exact_dedup.EQUAL_DOCUMENTS_SQL).fetchall()
    assert_rows_match(exact_dedup.equal_documents(spark, f"{data_root}/{folder}").collect(), expected)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :]))


def _variants(counts):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if abs(len(x) - len(w)) <= 1 and _one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), words.get(form[w])


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    # Few letters and long runs of one, so that bigrams repeat and tie; some letters take two or four bytes.
    words = {"".join(rng.choice("abé𝄞") for _ in range(rng.randrange(4, 8))) for _ in range(500)}
    words |= {"a" * n for n in range(4, 40)} | {"ab" * 9 + "c" * k for k in range(4)} | {"a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1500}
    counts = Counter({w: rng.choice([2, 3, 4, 6, 9, 13, 30]) for w in sorted(words)}) + Counter({"countyscope": 3, "countyscape": 6})
    rows = [(w, 1, "k") for w, n in counts.items() for _ in range(n)] + [(None, 1, "k")] * 5
    occurrences = spark.createDataFrame(rows, "word string, n long, key string")
    assert_rows_match(spelling.spelling_variants(occurrences).collect(), list(_variants(counts)))
    assert spelling.spelling_variants(occurrences.limit(0)).count() == 0


def test_pivots_are_the_cheapest_bigrams_without_a_common_letter():
    rarity = np.arange(10)
    assert spelling.rarest_grams([5, 0, 1, 2, 9], rarity) == ([1, 3], [1, 2, 3], 2)
    assert spelling.rarest_grams([4, 4, 4, 4, 4, 4, 4, 4], rarity) == ([0, 2], [0, 1, 2, 3, 4], 4)


def test_letter_runs_take_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÀBCDE x1abcde " + "long " * 3 + "y" * 9), (2, None), (3, "")], "doc_id long, text string")
    got = sorted(r["word"] for r in spelling.letter_runs(docs).collect())
    assert got == sorted(["straße", "Àbcde", "abcde", "y" * 9])


@pytest.mark.parametrize("dimensions, rank", [(1, 1), (5, 5), (40, 3), (300, 300)])
def test_eigenpairs_match_a_dense_solver(dimensions, rank):
    rng = np.random.default_rng(dimensions)
    x = rng.normal(size=(1000, rank)) @ rng.normal(size=(rank, dimensions))
    matrix = x.T @ x
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, dimensions)
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(8, dimensions) and np.abs(values - expected).max() <= 1e-12 * expected[0]
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * expected[0]


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 12)) * np.arange(1, 13) * 40).astype(int) + 100_000
    rows = [(i, v.tolist(), 5) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [], 0), (902, [None] + [1] * 11, 0), (903, [1, 2], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n int")
    got = {(r["vec_id"], r["component"]): r for r in whitening.whitened(vectors).collect()}
    assert set(got) == {(i, c) for i in range(300) for c in range(1, 9)}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    white = np.array([[got[i, c]["whitened"] for c in range(1, 9)] for i in range(300)])
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-9
    assert np.abs(white.T @ white / 300 - np.eye(8)).max() < 1e-9 and got[0, 1]["identity_error"] < 1e-9
    for i in range(300):
        assert got[i, 1]["deviation"] == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0)))
    assert abs(got[0, 2]["explained"] - values[-2] / values.sum()) < 1e-12


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).count() == 0
    assert {r["component"] for r in whitening.whitened(spark.createDataFrame([(1, [3, 4]), (2, [5, 9])], schema)).collect()} == {1}


def test_deviations_beyond_64_bits_are_null():
    assert whitening._squares(np.array([[3, 4], [3 * 10**9, 10**9]])) == [25, None]
