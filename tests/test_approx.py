"""The approximate distinct count stays within 5% of the exact count, over the exact set of states."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyscope import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["State"]: r["approx_counties"] for r in catalog.approx_distinct_counties(spark, data_dir).collect()}
    rows = spark.read.parquet(f"{data_dir}/county_values.parquet").where(F.col("State").isNotNull())
    exact = {
        r["State"]: r["n"]
        for r in rows.groupBy(F.trim("State").alias("State")).agg(F.count_distinct("County").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for state, estimate in got.items():
        assert abs(estimate - exact[state]) <= 0.05 * exact[state], (state, estimate, exact[state])
