"""Rows that share ids, rare languages and pages with unclosed tags. All rows are made up."""

from __future__ import annotations

import time

from countyscope.llm import languages, near_dedup, warc


def test_no_text_is_lost_where_ids_clash(spark):
    rows = [(1, "text a"), (1, "text b"), (2, "text b"), (None, "text c"), (None, "text d"), (None, "text d"), (3, "text e"), (3, "text e")]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == [f"text {x}" for x in "abcde"]


def test_pages_that_share_an_id_are_all_archived(spark, scratch):
    pages = spark.createDataFrame([(5, "u", "same"), (9, "u", "same"), (5, "u", "unique")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert sorted((r["record_id"], r["record_type"], bytes(r["payload"] or b"")) for r in records) == [
        ("<urn:page:5>", "response", b"unique"), ("<urn:page:5>", "revisit", b""), ("<urn:page:9>", "response", b"same"),
    ]


def test_rare_languages_are_trained(spark, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_ROWS", 3)
    rows = [(i, "plenty of text", "en") for i in range(200)] + [(900 + i, f"selten {i}", f"x{i}") for i in range(30)]
    names, likelihood = languages.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert names == sorted(["en", *(f"x{i}" for i in range(30))]) and likelihood.shape[0] == 31


def test_unclosed_markup_takes_one_pass():
    began = time.perf_counter()
    for part in ("<!--", "<script>", "<a ", "<html lang", "<", "</script "):
        page = part * (10_000_000 // len(part))
        languages.visible_text(page)
        languages.declared_language(page)
    assert time.perf_counter() - began < 20
    assert languages.visible_text("a < b <b>bold</b><!-- x --> c<script>if (1 < 2)</script> d <i").split() == ["a", "<", "b", "bold", "c", "d"]
    assert languages.declared_language("<!DOCTYPE html><HTML class=x lang='DE-at'>") == "de"
