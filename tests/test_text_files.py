"""Real files cut into many splits: line numbers, records over several lines, and the tables made of them.

All file contents are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os
import random

import duckdb
import numpy as np
import pytest

from countyscope import catalog, cli
from countyscope.sources.files import read_key_value, write_delimited
from countyscope.sources.tables import HEADER_LINE
from tests.conftest import assert_rows_match


@pytest.fixture(params=["128m", "1k"])
def small_splits(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


def _records(name, seed):
    rng, out, expected = random.Random(seed), io.StringIO(), []
    writer = csv.writer(out, lineterminator="\n")
    for _ in range(400):
        start = out.getvalue().count("\n") + 1
        row = [rng.choice(["x", "", 'q"q', "two\nlines", "a,b", "\n\n", '"', "é\r", "long" * 9, '"\n"']) for _ in range(4)] + ["z"]
        writer.writerow(row)
        expected.append((name, start, *row))
    return out.getvalue(), expected


def test_jobs_give_the_same_rows_from_files_as_from_tables(spark, data_root, scratch):
    stored = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute("SET preserve_insertion_order = true")
    rows = con.execute(f"SELECT * FROM '{stored}/county_values.parquet'").fetchall()
    for part in range(3):
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows([HEADER_LINE.split(","), *rows[part::3]])
        _write(scratch, f"values/atlas {part}.csv", out.getvalue())
    assert cli.main(["load", f"{scratch}/values", f"{scratch}/data"]) == 0
    flagship = catalog.top_change_distinct_county
    assert flagship(spark, f"{scratch}/data").collect() == flagship(spark, stored).collect()

    lines = con.execute(f"SELECT file, line FROM '{stored}/county_value_lines.parquet' ORDER BY file, line_no").fetchall()
    for name in {f for f, _ in lines}:
        _write(scratch, f"lines/{name}", "".join(line + "\n" for f, line in lines if f == name))
    assert cli.main(["load", f"{scratch}/lines", f"{scratch}/raw"]) == 0
    for job in (catalog.top_change_from_lines, catalog.rejected_county_lines):
        assert_rows_match(job(spark, f"{scratch}/raw").collect(), job(spark, stored).collect())


def test_keys_may_hold_line_ends(spark, scratch):
    rows = [("KS\r", 1.0), ("K\nS", 2.0), ("K\\nS", 3.0), ("\\\\", 4.0), ("\r\n\t", 5.0)]
    write_delimited(spark.createDataFrame(rows, "k string, v double"), f"{scratch}/out", ["k", "v"])
    assert_rows_match(read_key_value(spark, f"{scratch}/out").collect(), rows)
