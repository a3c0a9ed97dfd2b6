"""Exact medians, tables without gaps and nearly equal names against brute force. All rows are made up."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from countyscope import catalog
from countyscope.operators.medians import medians
from countyscope.operators.similar_text import similar_texts
from countyscope.plans import complete
from countyscope.sources.tables import INDICATOR_SCHEMA, read_table
from tests.conftest import assert_rows_match, duckdb_over


def test_medians_are_exact(spark, scratch):
    rng, rows = random.Random(2), []
    for key, n in (("a", 1), ("b", 2), (None, 5), ("c", 4000), ("d", 3001)):
        rows += [(key, i, rng.choice([0.5, rng.uniform(-9, 9)]) if key != "d" else 7.0) for i in range(n)]
    # Spark would put so few rows into one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = medians(spark.createDataFrame(rows, "k string, id int, v double").repartition(7), ["k"], "v", "id", f"{scratch}/sorted")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [(key, statistics.median(v for k, _, v in rows if k == key)) for key in {k for k, *_ in rows}]
    assert_rows_match(got.collect(), expected)
    # The largest groups lie in several parts of the order.
    parts = spark.read.parquet(f"{scratch}/sorted").selectExpr("k", "shiftright(at, 33) part").distinct().groupBy("k").count()
    assert {r["k"]: r["count"] for r in parts.collect()}["c"] > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_complete_table_matches_sql(spark, data_root, folder):
    got = catalog.complete_county_table(spark, f"{data_root}/{folder}")
    expected = duckdb_over(f"{data_root}/{folder}").execute(complete.COMPLETE_COUNTY_TABLE_SQL).fetchall()
    assert_rows_match(got.collect(), expected)


def test_one_state_is_read_without_the_others(spark, scratch):
    rows = [("1", "AA", "x", "P", "1"), ("2", " AA", "x", "P", None), ("3", "", "x", "Q", "5"), ("4", "a/b c", "x", "p", "7"), ("5", None, "x", "P", "9")]
    table = complete.write_complete_table(spark.createDataFrame(rows, INDICATOR_SCHEMA), scratch)
    assert_rows_match(
        table.collect(),
        [
            ("1", "AA", "P", 1.0, "reported"), ("2", "AA", "P", 1.0, "state"), ("3", "", "P", 4.0, "all"), ("4", "a/b c", "P", 7.0, "reported"),
            ("1", "AA", "Q", 5.0, "all"), ("2", "AA", "Q", 5.0, "all"), ("3", "", "Q", 5.0, "reported"), ("4", "a/b c", "Q", 5.0, "all"),
        ],
    )
    # On the way, figures are kept as one row per place that has a state, not one per place and code.
    assert spark.read.parquet(f"{scratch}/figures").count() == 4
    for state, n in (("AA", 4), ("", 2), ("a/b c", 2), ("none", 0)):
        one = complete.read_complete_table(spark, scratch, state)
        assert one.count() == n and {r["State"] for r in one.collect()} <= {state}
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(state_folder" in plan


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_miss_no_pair(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé𝄞") for _ in range(rng.randrange(0, 9))) for _ in range(250)}
    words |= {"x" * 500, "x" * 502, "x" * 503, "x" * 250 + "yy" + "x" * 250}
    rows = [(g, w) for w in sorted(words) for g in ("p", "q") if g == "p" or len(w) < 4] + [("p", None), (None, "aa"), (None, "ab")]
    got = similar_texts(spark.createDataFrame(rows, "State string, name string"), "State", "name").collect()
    pairs = [(g, a, b, _edits(a, b)) for g in ("p", "q") for a, b in combinations(sorted(w for k, w in rows if k == g and w is not None), 2) if abs(len(a) - len(b)) < 3]
    assert_rows_match(got, [p for p in pairs if p[3] <= 2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_county_names_match_all_pairs(spark, data_root, folder):
    used, places = Counter(), {}
    for r in read_table(spark, f"{data_root}/{folder}", "county_values").collect():
        if r["State"] is not None and r["County"] is not None:
            key = (r["State"].strip(" "), r["County"])
            used[key] += 1
            places.setdefault(key, set()).add(r["FIPS"])
    expected = []
    for (state, a), (other, b) in combinations(sorted(used), 2):
        if state == other and abs(len(a) - len(b)) < 3 and sum((Counter(a) - Counter(b)).values()) < 3 and (n := _edits(a, b)) < 3:
            expected.append((state, a, b, n, used[state, a], used[state, b], len(places[state, a] & places[state, b])))
    assert_rows_match(catalog.similar_county_names(spark, f"{data_root}/{folder}").collect(), expected)
