"""Hand-worked answers on small made-up tables for inputs that once gave wrong results."""

from __future__ import annotations

import pytest

from countyscope.functions import csv_field_count, strict_int
from countyscope.operators.aggregates import approx_distinct_count_by_key
from countyscope.plans import exposure, indicators, lines_job
from countyscope.sources.tables import HEADER_LINE, INDICATOR_DDL, LINES_SCHEMA


def _lines(spark, texts, file="a.csv", day=5):
    import datetime

    at = datetime.datetime(2026, 1, day)
    return spark.createDataFrame([(file, at, i + 1, t) for i, t in enumerate(texts)], LINES_SCHEMA)


@pytest.mark.parametrize(
    "line, fields",
    [
        ('1,KS,"' + "x" * 1_000_000 + '",C,1', 5),
        ('1,KS,"' + '""' * 100_000 + '",C,1', 5),
        ('1,KS,"A,sh"x,C,1', 5),
        ('1,KS,"never closed,C,1', 3),
        (',"",,', 4),
    ],
)
def test_field_count_of_odd_quotes(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_field_count("line")).first()[0] == fields


def test_strict_integers_reject_line_breaks(spark):
    rows = spark.createDataFrame([("50",), ("50\r",), ("50\n",), ("+7",)], "v string")
    assert [r[0] for r in rows.select(strict_int("v")).collect()] == [50, None, None, 7]


def test_states_with_separators_survive_the_three_stages(spark, scratch):
    texts = [HEADER_LINE]
    for state, rise in (("A:B", 9), ("C\tD", 8), ("EF", 1), ("GH", 2)):
        texts += [f"1,{state},x,GROCPTH11,1", f"1,{state},x,GROCPTH16,{1 + rise}"]
    paths = lines_job.run_three_stage_job(spark, _lines(spark, texts), f"{scratch}/job")
    got = [tuple(r) for r in lines_job.read_comparison(spark, paths["compare"]).collect()]
    assert got == [("A:B", 1.0, 10.0, 9.0), ("C\tD", 1.0, 9.0, 8.0), ("GH", 1.0, 3.0, 2.0)]


def test_empty_names_count_in_the_estimate(spark):
    rows = spark.createDataFrame([("KS", ""), ("KS", "a"), ("KS", "b"), ("KS", None)], "s string, c string")
    assert approx_distinct_count_by_key(rows, ["s"], "c", "n").first()["n"] == 3


def test_density_uses_places_with_both_values(spark):
    population, area = exposure.CENSUS_2010, exposure.LAND_AREA
    rows = [
        ("1", "KS", "a", population, "100"),
        ("1", "KS\t", "a", area, "10"),
        ("1", "KS", "a", population, "100"),
        ("2", "KS", "b", population, "900"),
    ]
    got = exposure.state_population_density(spark.createDataFrame(rows, INDICATOR_DDL)).first()
    assert got["population"] == 1000 and got["people_per_sqmi"] == 10.0


def test_ranks_merge_padded_states(spark):
    rows = [("1", "KS", "a", "C", "1"), ("2", "KS\t", "b", "C", "5"), ("3", " MO", "c", "C", "2")]
    got = {r["State"]: r["rank"] for r in indicators.state_indicator_rank(spark.createDataFrame(rows, INDICATOR_DDL)).collect()}
    assert got == {"KS": 1, "MO": 2}
