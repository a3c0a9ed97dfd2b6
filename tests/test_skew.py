"""Whole, exact results when one state holds a third of the rows and one row repeats thousands of times."""

from __future__ import annotations

import random

import pytest

from countyscope import catalog
from countyscope.plans import grocery, indicators
from countyscope.sources.tables import INDICATOR_SCHEMA
from tests.conftest import assert_rows_match, duckdb_over


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # Made-up table: state HOT has a third of the rows, one of its rows repeats 4000 times.
    rng = random.Random(11)
    rows = []
    codes = ["GROCPTH11", "GROCPTH16", "PCT_LACCESS_POP15"]
    for i in range(8000):
        state = "HOT" if i % 3 == 0 else f"S{i % 40:02d}"
        for code in codes:
            value = None if rng.random() < 0.05 else f"{rng.random():.4f}"
            rows.append((f"{i:05d}", state, f"County {i % 500}", code, value))
    rows += [("00000", "HOT", "County 0", "GROCPTH16", "0.5")] * 4000
    folder = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, INDICATOR_SCHEMA).repartition(6).write.parquet(f"{folder}/county_values.parquet")
    return folder


CASES = {
    "top_change_distinct_county": (catalog.top_change_distinct_county, grocery.TOP_CHANGE_DISTINCT_COUNTY_SQL, True),
    "change_all_row_mean": (catalog.change_all_row_mean, grocery.CHANGE_ALL_ROW_MEAN_SQL, False),
    "distinct_counties_by_state": (catalog.distinct_counties_by_state, indicators.DISTINCT_COUNTIES_BY_STATE_SQL, False),
    "duplicate_county_records": (catalog.duplicate_county_records, indicators.DUPLICATE_COUNTY_RECORDS_SQL, False),
    "state_variable_means": (catalog.state_variable_means, indicators.STATE_VARIABLE_MEANS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_state_and_repeated_row(spark, skewed_dir, name):
    job, sql, ordered = CASES[name]
    got = job(spark, skewed_dir).collect()
    expected = duckdb_over(skewed_dir, ("county_values",)).execute(sql).fetchall()
    assert_rows_match(got, expected, ordered=ordered)
