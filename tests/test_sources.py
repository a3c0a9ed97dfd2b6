"""Round trips through the file sources and sinks, with several files and an existing folder."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from countyscope.sources.files import read_key_value, scan_text_lines, write_delimited
from countyscope.sources.tables import HEADER_LINE

# Made-up second delivery: a padded value, a doubled quote in a name, a blank value.
SECOND_CSV = f"""{HEADER_LINE}
09001,ZZ,"Oak ""Old"" Town",GROCPTH11, 0.5
09003, ZZ ,Pine,GROCPTH16,"""


def test_delimited_round_trip_keeps_keys_byte_for_byte(spark, scratch):
    rows = [(" AA", 1.5), ("\tBB", 0.1), ("", -2.0), ("C\tC", 1e-7)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    write_delimited(df, f"{scratch}/out", ["k", "v"])
    back = read_key_value(spark, f"{scratch}/out", "k", "v")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(AnalysisException):
        write_delimited(df, f"{scratch}/out", ["k", "v"])


def test_text_lines_carry_their_file(spark, scratch):
    spark.createDataFrame([("x",), ("y",)], "value string").coalesce(1).write.text(f"{scratch}/res/means")
    lines = scan_text_lines(spark, f"{scratch}/res")
    files = {r["file"] for r in lines.select("file").collect()}
    assert len(files) == 1 and next(iter(files)).startswith("means/part-")
    assert sorted(r["line"] for r in lines.collect()) == ["x", "y"]
    assert lines.where(F.col("file").startswith("means/")).count() == 2


def test_sql_over_view_with_spaced_column_names(spark, data_root):
    from countyscope.plans import grocery
    from countyscope.sources.tables import read_table, sql_over_view

    chart = grocery.top_change_chart_table(read_table(spark, f"{data_root}/sf0.001", "county_values"))
    named = chart.withColumnsRenamed({
        "stores_per_1000_2011": "Grocery Stores per 1000 people in 2011",
        "stores_per_1000_2016": "Grocery Stores per 1000 people in 2016",
    })
    got = sql_over_view(named, "grocery_stores", """
        SELECT State, `Grocery Stores per 1000 people in 2016` - `Grocery Stores per 1000 people in 2011` AS Change
        FROM grocery_stores ORDER BY Change DESC, State""").collect()
    expected = grocery.top_change_distinct_county(read_table(spark, f"{data_root}/sf0.001", "county_values")).collect()
    assert [(r["State"], r["Change"]) for r in got] == [(r["State"], r["Change"]) for r in expected]


def test_stored_tables_as_views(spark, data_root):
    from countyscope.sources.tables import TABLE_NAMES, register_views

    data_dir = f"{data_root}/sf0.001"
    register_views(spark, data_dir)
    for name in TABLE_NAMES:
        direct = spark.read.parquet(f"{data_dir}/{name}.parquet").count()
        assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == direct
    got = spark.sql("SELECT count(*) FROM county_values WHERE Variable_Code = 'GROCPTH11'").collect()[0][0]
    assert got > 0


def test_text_lines_relative_to_a_uri_root(spark, scratch):
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{scratch}/res2/top")
    files = {r["file"] for r in scan_text_lines(spark, f"file://{scratch}/res2/").collect()}
    assert len(files) == 1 and next(iter(files)).startswith("top/part-")
