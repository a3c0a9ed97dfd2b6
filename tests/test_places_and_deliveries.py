"""Place comparisons, value history and the state report, on small made-up rows."""

from __future__ import annotations

import datetime
import re

import numpy as np
import pytest

from countyscope.plans import deliveries, places
from countyscope.sources.tables import INDICATOR_DDL, LINES_SCHEMA


def _delivery(file, day, *texts):
    at = datetime.datetime(2026, 1, day)
    return [(file, at, i + 1, text) for i, text in enumerate(texts)]


def _figures(rng, n):
    """Six made-up figures for each of n places, the last one driven by the others."""
    x = rng.normal([1, 0.1, 20, 15, 50_000], [0.3, 0.05, 8, 5, 9_000], size=(n, 5))
    return np.column_stack([x, 30 + x @ [-2, 5, 0.1, 0.4, -1e-4] + rng.normal(size=n)])


def test_regression_equals_least_squares(spark):
    figures = _figures(np.random.default_rng(5), 60)
    codes = [*places.OBESITY_PREDICTORS, places.OBESITY]
    rows = [(str(p), "KS", "x", c, repr(float(v))) for p, row in enumerate(figures) for c, v in zip(codes, row)]
    rows += rows[:40] + [("999", "KS", "x", places.OBESITY, "1")]
    got = places.linear_drivers(spark.createDataFrame(rows, INDICATOR_DDL)).collect()

    x, y = np.column_stack([np.ones(60), figures[:, :5]]), figures[:, 5]
    beta, residual, _, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / 54)
    assert [r["term"] for r in got] == ["intercept", *places.OBESITY_PREDICTORS]
    np.testing.assert_allclose([r["coefficient"] for r in got], beta, rtol=1e-6)
    np.testing.assert_allclose([r["std_error"] for r in got], errors, rtol=1e-6)
    assert {r["places"] for r in got} == {60}
    assert got[0]["r_squared"] == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("n, same", [(0, False), (6, False), (20, True)])
def test_regression_without_a_unique_answer_is_empty(spark, n, same):
    figures = _figures(np.random.default_rng(6), n)
    if same:
        figures[:, 1] = 2 * figures[:, 0]
    codes = [*places.OBESITY_PREDICTORS, places.OBESITY]
    rows = [(str(p), "KS", "x", c, repr(float(v))) for p, row in enumerate(figures) for c, v in zip(codes, row)]
    assert places.linear_drivers(spark.createDataFrame(rows, INDICATOR_DDL)).collect() == []


def test_correlation_of_constant_and_single_figures_is_null(spark):
    rows = [("1", "KS", "x", " a", "1"), ("2", "KS", "x", "A", "2"), ("1", "KS", "x", "b", "5"), ("2", "KS", "x", "b", "5"), ("2", "KS", "x", "c", "1")]
    got = {(r[0], r[1]): (r[2], r[3]) for r in places.indicator_correlations(spark.createDataFrame(rows, INDICATOR_DDL)).collect()}
    assert got == {("A", "B"): (2, None), ("A", "C"): (1, None), ("B", "C"): (1, None)}


def test_correlations_shuffle_one_row_per_place(spark):
    rows = [("1", "AA", "x", "P", "1"), ("1", "AA", "x", "Q", "2"), ("2", "AA", "x", "P", "3"), ("2", "AA", "x", "Q", "5")]
    plan = places.indicator_correlations(spark.createDataFrame(rows, INDICATOR_DDL))._jdf.queryExecution().executedPlan().toString()
    # Besides places, only pairs of codes are dealt out.
    assert len(re.findall(r"hashpartitioning\(FIPS#\d+, \d+\)", plan)) == 1 and plan.count("hashpartitioning(") == 2


def test_places_above_their_state_are_offered_as_a_view(spark):
    low, poor = "PCT_LACCESS_POP15", "POVRATE15"
    rows = [("1", "KS ", "x", low, "10"), ("1", "KS", "x", poor, "30"), ("2", "KS", "x", low, "2"), ("2", "KS", "x", poor, "10"), ("3", None, "x", low, "99")]
    got = places.underserved_places(spark.createDataFrame(rows, INDICATOR_DDL)).collect()
    assert [tuple(r) for r in got] == [("1", "KS", 10.0, 30.0, 6.0, 20.0)]
    assert spark.sql("SELECT count(*) FROM place_access_and_poverty").first()[0] == 2


def test_history_opens_a_period_per_changed_value(spark):
    rows = (
        _delivery("a", 1, "1,KS,x,C,5", "1,KS,x,C,6", "2,KS,x,C,")
        + _delivery("b", 1, "1,KS,x,C,7")
        + _delivery("c", 2, "1,KS,y,C,7", "2,KS,x,C,")
        + _delivery("d", 3, "1,KS,x,C,8", "2,KS,x,C,1", ",KS,x,C,1")
        + _delivery("e", 4, "1,KS,x,C,7")
    )
    got = deliveries.value_history(spark.createDataFrame(rows, LINES_SCHEMA)).orderBy("FIPS", "valid_from").collect()
    day = lambda at: at and at.day
    assert [(r["FIPS"], r["Value"], day(r["valid_from"]), day(r["valid_to"]), r["file"]) for r in got] == [
        ("1", "7", 1, 3, "b"),
        ("1", "8", 3, 4, "d"),
        ("1", "7", 4, None, "e"),
        ("2", None, 1, 3, "a"),
        ("2", "1", 3, None, "d"),
    ]


def test_state_report_counts_reposts_once(spark, scratch):
    indicators = _delivery(
        "a", 1, "1,KS,x,GROCPTH11,1", "1,KS,x,GROCPTH16,2", "2,MO,x,GROCPTH11,1", "2,MO,x,GROCPTH16,5", "3, KS,x,PCT_LACCESS_POP15,<5"
    )
    supplement = _delivery("s", 1, "1,KS,x,2010_Census_Population,50", "3,KS,x,2010_Census_Population, 7", "4,TX,x,2010_Census_Population,9")
    repost = [("a-repost", datetime.datetime(2026, 1, 9), n, text) for _, _, n, text in indicators]
    frames = [spark.createDataFrame(rows, LINES_SCHEMA) for rows in (indicators + repost, supplement)]
    got = deliveries.write_state_report(*frames, f"{scratch}/report").orderBy("State").collect()
    assert [tuple(r) for r in got] == [
        ("KS", 50, None, 1.0, 2.0, 1.0, 2),
        ("MO", None, None, 1.0, 5.0, 4.0, 1),
        ("TX", 9, None, None, None, None, None),
    ]
    skipped = spark.read.parquet(f"{scratch}/report/skipped").orderBy("Value").collect()
    assert [(r["Value"], r["reason"]) for r in skipped] == [(" 7", "no 32-bit integer"), ("<5", "no decimal number")]
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/report/report").collect())
    assert lines[0] == "KS\t50\t\t1.0\t2.0\t1.0\t2"
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        deliveries.write_state_report(*frames, f"{scratch}/report")
