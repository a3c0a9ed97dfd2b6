"""Operator building blocks on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from countyscope.operators import aggregates, cleaning
from tests.conftest import assert_rows_match

# Made-up (state, code, county, value) rows with a repeated county and a NULL value.
ROWS = [
    ("AA", "X11", "Ash", 1.0), ("AA", "X11", "Ash", 3.0), ("AA", "X16", "Elm", 4.0),
    ("BB", "X11", "Fir", None), ("BB", "X16", "Fir", 2.0), ("CC", "X16", "Gum", 5.0),
]
SCHEMA = "State string, code string, County string, v double"


def test_rollups(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert_rows_match(aggregates.sum_count_by_key(df, ["State"], "v").collect(),
                      [("AA", 8.0, 3), ("BB", 2.0, 1), ("CC", 5.0, 1)])
    assert_rows_match(aggregates.mean_by_key(df, ["State", "code"], "v").collect(),
                      [("AA", "X11", 2.0), ("AA", "X16", 4.0), ("BB", "X11", None), ("BB", "X16", 2.0), ("CC", "X16", 5.0)])
    assert_rows_match(aggregates.distinct_count_by_key(df, ["State"], "County").collect(),
                      [("AA", 2), ("BB", 1), ("CC", 1)])
    assert_rows_match(aggregates.sum_per_distinct(df, ["State", "code"], "v", "County").collect(),
                      [("AA", "X11", 4.0), ("AA", "X16", 4.0), ("BB", "X11", None), ("BB", "X16", 2.0), ("CC", "X16", 5.0)])
    assert aggregates.global_sum(df.where("State = 'ZZ'"), "v").collect()[0][0] is None
    assert aggregates.row_count(df.where("State = 'ZZ'")).collect()[0][0] == 0
    big = spark.createDataFrame([("AA", 2147483647), ("AA", 1)], "State string, v int")
    assert aggregates.sum_by_key(big, ["State"], "v").collect()[0]["total"] == 2147483648


def test_line_cleaning(spark):
    # Made-up lines of two files, the second repeating the header mid-file.
    header = "FIPS,State,County,Variable_Code,Value"
    lines = spark.createDataFrame(
        [("b.csv", 1, header), ("a.csv", 1, header), ("a.csv", 2, "1,AA,Ash,X,1"), ("a.csv", 3, header),
         ("a.csv", 4, "2,BB")],
        "file string, line_no long, line string",
    )
    assert cleaning.first_header(lines) == header
    body = cleaning.drop_repeated_headers(lines, header)
    assert body.count() == 2
    named = cleaning.columns_from_header(body, header, ["State", "Value"])
    assert {(r["State"], r["Value"], r["_fields"]) for r in named.collect()} == {("AA", "1", 5), ("BB", None, 2)}
    split = body.withColumn("f", F.split("line", ","))
    assert cleaning.drop_malformed_records(split, "f", 5).count() == 1
    assert cleaning.drop_malformed_records(split, "f", 2, exact=True).count() == 1
