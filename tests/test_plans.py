"""Physical plans over stored files: pushed filters, pruned columns, no Python, top-k without a sort."""

from __future__ import annotations

import re

import pytest

from countyscope import catalog
from tests.conftest import assert_rows_match


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_raw_rows(lines: list, i: int) -> bool:
    """Whether the hash shuffle on line i is fed by raw rows rather than by an aggregate.

    Projections and filters between the shuffle and its producer are looked through.
    """
    for below in lines[i + 1:]:
        node = below.strip().lstrip(":+- ").lstrip("*(0123456789) ")
        if node.startswith(("Project", "Filter")):
            continue
        return "Aggregate" not in node
    return True


def _scan_without_aggregate(lines: list, i: int) -> bool:
    """Whether rows of a stored table reach the shuffle on line i without passing an aggregate on the way."""
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = []
    for line in lines[i + 1:]:
        if line.strip() and depth(line) <= depth(lines[i]):
            break
        above = [node for node in above if depth(node) < depth(line)] + [line]
        if "FileScan" in line and not any("Aggregate" in node for node in above):
            return True
    return False


# These go on working with rows that an aggregate has already reduced, in windows, joins or redraws.
REDUCED_FIRST = {"access_by_income", "similar_county_names", "top_change_certainty"}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_flagship_plan(spark, small):
    plan = _plan(catalog.top_change_distinct_county(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(Variable_Code, [GROCPTH11,GROCPTH16]), IsNotNull(State)]" in plan
    assert "ReadSchema: struct<State:string,County:string,Variable_Code:string,Value:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_row_mean_comparison_is_one_scan_and_one_shuffle(spark, small):
    plan = _plan(catalog.top_change_row_mean(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<State:string,Variable_Code:string,Value:string>" in plan
    assert "Join" not in plan


@pytest.mark.parametrize("job", [
    catalog.top_change_distinct_county, catalog.all_state_changes, catalog.state_variable_means,
    catalog.variable_summary, catalog.rejected_county_lines, catalog.line_quality_by_file,
    catalog.state_indicator_mean_from_lines, catalog.load_population_results,
])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_exact_code_filter_reaches_the_scan(spark, small):
    plan = _plan(catalog.state_indicator_mean(spark, small))
    assert "PushedFilters: [IsNotNull(Variable_Code), EqualTo(Variable_Code,PCT_LACCESS_POP15)]" in plan


def test_population_join_has_one_row_per_place_on_each_side(spark, small):
    plan = _plan(catalog.low_access_population(spark, small))
    join = re.search(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)[^\n]*", plan)
    assert join is not None
    below = plan[join.end():]
    # Both join inputs are per-FIPS aggregates, so neither side carries raw (possibly skewed) rows.
    assert below.count("Aggregate(key") + below.count("HashAggregate(keys=[FIPS") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


CATALOG_JOBS = [
    name for name in dir(catalog)
    if not name.startswith("_") and callable(getattr(catalog, name)) and name not in {
        "read_table", "new_run_dir", "read_key_value", "DataFrame", "SparkSession",
    } and getattr(getattr(catalog, name), "__module__", "") == catalog.__name__
]


@pytest.mark.parametrize("name", sorted(CATALOG_JOBS))
def test_every_hash_shuffle_carries_partial_aggregates(spark, small, name):
    """A key holding a third of the rows must never send its raw rows through a shuffle."""
    lines = _plan(getattr(catalog, name)(spark, small)).split("\n")
    shuffles_raw_rows = _scan_without_aggregate if name in REDUCED_FIRST else _shuffles_raw_rows
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert not shuffles_raw_rows(lines, i), f"{name}: raw rows shuffled below {line.strip()}"


def test_place_join_beyond_the_broadcast_threshold(spark, small):
    """Past the size check the join falls back to a sort-merge join with the same result."""
    expected = catalog.low_access_population(spark, small).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = catalog.low_access_population(spark, small)
        assert "SortMergeJoin" in _plan(frame) and "BroadcastHashJoin" not in _plan(frame)
        got = frame.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert_rows_match(got, expected)  # sums may differ in the last bits: another summation order
