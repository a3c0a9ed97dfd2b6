"""Conversation digests, the toxicity model and the whole pipeline against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from countyscope.llm import reply_trees, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests_match_plain_python(spark):
    rng = random.Random(5)
    parts = ["<|im_end|>", "<|im_start|>assistant", "\n", "<", "<\\n", "<|", "|>", "é😀", " ", "ok", "\\", "\r", "<<|im_end|>\n"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), text()) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(99, 0, "assistant", "x" * 300_000), (99, 1, "assistant", "y")] + [(98, 0, "user", "same")] * 3
    rng.shuffle(rows)
    expected = defaultdict(list)
    for conv, turn, role, said in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[conv].append((role, said or ""))
    got = {r["conv_id"]: r for r in reply_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == set(expected)
    for conv, turns in expected.items():
        learned = "".join(said for role, said in turns if role == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(turns) and row["turns_sha256"] == _sha("".join(f"{role}\n{said}\n" for role, said in turns))
        assert row["loss_chars"] == len(learned) and row["loss_sha256"] == _sha(learned)


def test_toxicity_model_matches_a_plain_loop():
    random_ = np.random.default_rng(6)
    rows = [np.unique(random_.integers(0, 50, random_.integers(0, 12))) for _ in range(300)]
    labels = np.array([int(3 in row or random_.random() < 0.1) for row in rows])
    z, n, bias, bias_n = defaultdict(float), defaultdict(float), 0.0, 0.0

    def weight(i):
        if abs(z[i]) <= toxicity.L1:
            return 0.0
        return -(z[i] - math.copysign(toxicity.L1, z[i])) * toxicity.RATE / (toxicity.SMOOTHING + math.sqrt(n[i]))

    for _ in range(toxicity.EPOCHS):
        for row, label in zip(rows, labels):
            error = 1 / (1 + math.exp(-(bias + sum(weight(i) for i in row)))) - label
            for i in row:
                step = (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / toxicity.RATE
                z[i] += error - step * weight(i)
                n[i] += error**2
            bias_n += error**2
            bias -= toxicity.RATE * error / (toxicity.SMOOTHING + math.sqrt(bias_n))
    weights, intercept = toxicity.fit(rows, labels)
    assert intercept == pytest.approx(bias) and np.allclose(weights[:50], [weight(i) for i in range(50)]) and weights[3] > 0
    assert not weights[50:].any()


def test_pipeline_keeps_each_good_text_once(spark, scratch):
    rng = random.Random(7)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    good = [prose(rng.randint(30, 200)) for _ in range(60)] + [prose(40_000), "write to someone@example.org " + prose(40)]
    near = good[0].rsplit(" ", 1)[0] + " end"
    texts = good + [good[3], good[3], near] + [None, "", " \n", "too short", "again " * 50]
    rows = [(i, text, None if i % 7 else "en", "one", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(range(len(good)))
    held = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held[r["sequence_id"]]
        held[r["sequence_id"]] += r["length"]
    assert max(held.values()) <= 2048
    # The mix takes one and a half times all words.
    tokens = lambda doc: sum(r["length"] for r in pieces if r["doc_id"] == doc)
    assert all(tokens(i) >= len(text.split()) for i, text in enumerate(good) if i not in (60, 61))


def test_pipeline_of_no_documents_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
