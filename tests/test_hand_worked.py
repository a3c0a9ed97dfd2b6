"""Rollups of one small made-up table with padded, null, repeated and unparsable entries; answers worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from countyscope import catalog
from countyscope.sources.tables import INDICATOR_DDL

STORES, ACCESS = "GROCPTH11", "PCT_LACCESS_POP15"

VALUES = [
    ("1", "KS", "Ash", STORES, "1.5"),
    ("1", "KS", "Ash", STORES, "1.5"),
    ("1", "KS", "Ash", ACCESS, None),
    ("2", " KS", "Elm", STORES, " 3 "),
    ("2", "KS", "Elm", ACCESS, "10"),
    ("3", "KS\t", "Oak", STORES, "4"),
    ("3", " KS", "Oak", ACCESS, "32"),
    ("4", "MO", None, None, "1"),
    ("4", "MO", "Ash", ACCESS, "N/A"),
    ("5", None, "Fir", ACCESS, "6"),
]

SUPPLEMENT = [
    ("1", " KS", "Ash", "People", "5"),
    ("2", "KS\t", "Elm", "People", "+7"),
    ("3", "KS", "Oak", "People", " 7"),
    ("4", "MO", "Ash", "People", "12.0"),
    ("5", "MO", "Fir", "Homes", "2147483647"),
    ("6", "MO", "Fir", "Homes", "1"),
    ("7", None, "Fir", "People", "1"),
]

EXPECTED = {
    "state_indicator_mean": [(None, 6.0), (" KS", 32.0), ("KS", 10.0), ("MO", None)],
    "state_indicator_mean_trimmed": [("KS", 21.0), ("MO", None)],
    "export_state_indicator_means": [(" KS", 32.0), ("KS", 10.0)],
    "state_indicator_total": [(6.0,)],
    "state_variable_row_count": [(3,)],
    "distinct_counties_by_state": [("KS", STORES, 2), ("KS", ACCESS, 3), ("KS\t", STORES, 1), ("MO", ACCESS, 1)],
    "sum_per_distinct_county": [("KS", STORES, 3.0), ("KS", ACCESS, 14.0), ("KS\t", STORES, 4.0), ("MO", ACCESS, None)],
    "sum_count_by_state_variable": [("KS", STORES, 6.0, 3), ("KS", ACCESS, 42.0, 2), ("KS\t", STORES, 4.0, 1), ("MO", ACCESS, None, 0)],
    "state_variable_means": [("KS", STORES, 2.0), ("KS", ACCESS, 21.0), ("KS\t", STORES, 4.0), ("MO", ACCESS, None)],
    "state_variable_pivot": [("KS", 2.0, None, 21.0), ("KS\t", 4.0, None, None), ("MO", None, None, None)],
    "county_wide_pivot": [("1", 1.5, None, None), ("2", 3.0, None, 10.0), ("3", 4.0, None, 32.0), ("4", None, None, None), ("5", None, None, 6.0)],
    "variable_summary": [(STORES, 4, 0, 4, 0, 2.5, 1.5, 4.0), (ACCESS, 5, 1, 3, 1, 16.0, 6.0, 32.0)],
    "duplicate_county_records": [("1", STORES, 2, 1, 0)],
    "state_key_variants": [(" KS", "KS", 2, False), ("KS", "KS", 4, True), ("KS\t", "KS", 1, False), ("MO", "MO", 2, True)],
    "preview_rows": VALUES,
    "state_code_population_totals": [("KS", "People", 12, 2), ("MO", "Homes", 2147483648, 2)],
}
SORTED = {"state_indicator_mean", "state_indicator_mean_trimmed", "export_state_indicator_means", "preview_rows"}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="countyscope-test-")
    for name, rows in (("county_values", VALUES), ("supplement_values", SUPPLEMENT)):
        spark.createDataFrame(rows, INDICATOR_DDL).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rollup(spark, tables, name):
    got = [tuple(row) for row in getattr(catalog, name)(spark, tables).collect()]
    expected = EXPECTED[name]
    assert got == expected if name in SORTED else sorted(got, key=repr) == sorted(expected, key=repr)
