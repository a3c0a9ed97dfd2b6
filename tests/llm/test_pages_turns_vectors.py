"""Archives, reply trees and vector links on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from countyscope.llm import reply_trees, similar_vectors, warc


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>é</p>" * 50, None, "", "\r\n\r\nWARC/1.1\r\n", "<p>é</p>" * 50] + [f"<p>{i}</p>" * i for i in range(1, 40)]
    rows = [(i, None if i == 3 else f"http://x.org/ü?{i}\r\nX: 1", h, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages.repartition(3), f"{scratch}/warc")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(html):
        row, payload = got[f"<urn:page:{i}>"], (text or "").encode()
        assert row["error"] is None and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert row["refers_to"] == (None if last == i else f"<urn:page:{last}>")
        assert row["record_type"] == ("response" if last == i else "revisit")
        assert row["payload"] is None if last != i else bytes(row["payload"]) == payload


def test_damaged_archives_are_reported():
    import zstandard

    record = warc._record(1, "http://x.org", b"text", None, "2026-01-01T00:00:00Z")
    frame = zstandard.compress(record)
    assert [r.get("error") for r in warc.archive_records(frame + frame)] == [None, None]
    # Deliberately corrupted copies, made up for this test.
    assert [r.get("error") for r in warc.archive_records(zstandard.compress(record.replace(b"text", b"next")))] == ["bad digest"]
    assert [r.get("error") for r in warc.archive_records(zstandard.compress(record[:-5]))] == ["bad length"]
    assert [r.get("error") for r in warc.archive_records(zstandard.compress(b"x"))] == ["bad header"]
    cut = list(warc.archive_records(frame + frame[:-6]))
    assert cut[0].get("error") is None and cut[1]["error"].startswith("bad frame at byte")


def test_best_branch_of_each_tree_becomes_a_conversation(spark):
    # Made-up turns: (tree, node, parent, role, text, score).
    rows = [
        (1, 1, None, "user", "hi <|im_end|>", 0.0),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "good <\\| <| \\", 0.9),
        (1, 4, 3, "user", None, 0.5),
        (1, 5, 4, "assistant", "end\n", 0.5),
        (2, 1, 99, None, "parent is missing", None),
        (3, 1, 2, "user", "a cycle", 1.0),
        (3, 2, 1, "user", "of two", 1.0),
    ]
    nodes = spark.createDataFrame(rows + rows[:2], "tree long, node long, parent long, role string, text string, score double")
    got = {r["tree"]: r for r in reply_trees.read_turns(reply_trees.format_reply_trees(nodes)).collect()}
    assert set(got) == {1, 2} and got[1]["leaf"] == 5
    turns = [("user", "hi <|im_end|>"), ("assistant", "good <\\| <| \\"), ("user", ""), ("assistant", "end\n")]
    assert [tuple(t) for t in got[1]["turns"]] == turns
    assert got[1]["learned"] == "good <\\| <| \\end\n"
    assert got[1]["formatted"].count("<|im_end|>") == 4
    both = reply_trees.format_reply_trees(nodes, best=2).where("tree = 1").collect()
    assert {r["leaf"] for r in both} == {2, 5}


def test_long_threads_need_few_joins(spark):
    rows = [(1, i, i - 1, "assistant" if i % 2 else "user", str(i), 0.0) for i in range(1, 71)]
    nodes = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    row = reply_trees.read_turns(reply_trees.format_reply_trees(nodes)).first()
    assert [t["text"] for t in row["turns"]] == [str(i) for i in range(1, 71)]


@pytest.mark.parametrize("part", [4096, 20])
def test_vector_links_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(similar_vectors, "PART_VECTORS", part)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * rng.choice([0, 0.2, 0.35])).tolist(), i % 2) for i in range(120)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors.similar_vectors(vectors).collect()}
    unit = np.array([r[1] for r in rows[:120]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    root = np.arange(120)
    for _ in range(120):
        root = np.array([min(root[i], *root[linked[i]]) if linked[i].any() else root[i] for i in range(120)])
    for i in range(120):
        assert got[i] == (linked[i].sum(), root[i], root[i] == i)
    assert all(got[r[0]] == (0, r[0], True) for r in rows[120:])
    assert similar_vectors.similar_vectors(vectors.limit(0)).count() == 0


def test_vectors_travel_once_for_each_part_and_copies_count(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "PART_VECTORS", 30)
    # Made-up vectors: 60 equal ones and one that links with nothing.
    vectors = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 1) for i in range(60)] + [(60, [-1.0, 0.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    placed = vectors.selectExpr("vec_id AS id", "label", "embedding AS vector", "3 AS size")
    assert similar_vectors._tiles(placed).count() == 3 * 61
    got = {tuple(r)[1:] for r in similar_vectors.similar_vectors(vectors).where("vec_id < 60").collect()}
    assert got == {(59, 0, True), (59, 0, False)}
    assert similar_vectors.similar_vectors(vectors).where("vec_id = 60").first()["n_links"] == 0
