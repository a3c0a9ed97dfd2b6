"""Line-oriented jobs: validation, the three-stage job, population totals, result files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from countyscope.plans import lines_job, population
from countyscope.sources.files import read_key_value, scan_text_lines
from tests.edge_rows import PERIOD_CSV, POPULATION_CSV, lines_frame, values_frame


@pytest.fixture(scope="module")
def period_lines(spark):
    return lines_frame(spark, {"in/a.csv": PERIOD_CSV})


def test_rejected_lines_report_malformed_before_invalid(period_lines):
    got = {(r["line_no"], r["reason"]) for r in lines_job.rejected_county_lines(period_lines).collect()}
    # Birch's blank trailing value leaves four fields; "08001,HH" is truncated; Hazel's value is N/A.
    assert got == {(5, "malformed"), (20, "malformed"), (15, "invalid")}


def test_grocery_means_from_lines(period_lines):
    got = {r["key"]: r["mean"] for r in lines_job.grocery_means_from_lines(period_lines).collect()}
    assert got["AA:GROCPTH11"] == 0.5 and got["AA:GROCPTH16"] == 1.0
    assert got["CC:GROCPTH11"] == 0.25  # the padded state is trimmed
    assert "FF:GROCPTH11" not in got and "FF:GROCPTH16" in got
    assert not any(k.startswith("GG:") for k in got)  # the quoted comma shifts the fields


def test_three_stage_job_writes_every_stage_and_refuses_to_overwrite(spark, period_lines, scratch):
    out = f"{scratch}/job"
    paths = lines_job.run_three_stage_job(spark, period_lines, out)
    final = [tuple(r) for r in lines_job.read_comparison(spark, paths["compare"]).collect()]
    assert final == [("AA", 0.5, 1.0, 0.5), ("BB", 0.5, 0.75, 0.25), ("CC", 0.25, 1.25, 1.0)]
    top = [tuple(r) for r in read_key_value(spark, paths["top"], "State", "change").collect()]
    assert sorted(top, key=lambda r: r[1]) == [("BB", 0.25), ("AA", 0.5), ("CC", 1.0)]
    assert spark.read.parquet(paths["rejected"]).count() == 3
    with pytest.raises(AnalysisException):
        lines_job.run_three_stage_job(spark, period_lines, out)


def test_stage_two_reads_its_own_output(spark, period_lines, scratch):
    lines_job.write_grocery_means(period_lines, f"{scratch}/means")
    got = [tuple(r) for r in lines_job.top_change_from_means(scan_text_lines(spark, f"{scratch}/means")).collect()]
    assert got == [("BB", 0.25), ("AA", 0.5), ("CC", 1.0)]


def test_population_from_lines_counts_only_strict_integers(spark, scratch):
    lines = lines_frame(spark, {"sup/a.csv": POPULATION_CSV})
    got = [tuple(r) for r in population.population_from_lines(lines).collect()]
    assert got == [("AA", 150), ("BB", 2147483648)]
    population.state_population_job(lines, f"{scratch}/pop")
    back = [tuple(r) for r in read_key_value(spark, f"{scratch}/pop", "State", "population", "bigint").collect()]
    assert back == got
    with pytest.raises(AnalysisException):
        population.state_population_job(lines, f"{scratch}/pop")


def test_rejected_population_lines(spark):
    lines = lines_frame(spark, {"sup/a.csv": POPULATION_CSV})
    got = {(r["line_no"], r["reason"]) for r in population.rejected_population_lines(lines).collect()}
    assert got == {(4, "invalid"), (5, "invalid"), (6, "malformed"), (10, "invalid")}


def test_population_table_sums_past_32_bits(spark):
    got = [tuple(r) for r in population.state_population_table(values_frame(spark, POPULATION_CSV)).collect()]
    assert got == [("AA", 150), ("BB", 2147483648)]


def test_saved_population_results_are_cleaned(spark):
    # Made-up result lines: padded keys, a space for the tab, blank, unparsable, comma-separated.
    text = "AL\t100\n AK\t200\nAZ 300\n\nCZ\t12x\nLW,5173454\n  KS \t 7 \nAL\t1"
    lines = lines_frame(spark, {"population/part-r-00000": text}).select("file", "line_no", "line")
    got = {r["State"]: r["population"] for r in lines_job.load_population_results(lines).collect()}
    assert got == {"AL": 101, "AK": 200, "AZ": 300, "KS": 7}


def test_means_and_top_files_are_joined(spark):
    # Made-up result lines with padding, extra fields, comma separators and unparsable values.
    means = "AA:GROCPTH11\t0.5\n AA:GROCPTH16 \t 1.5 \nBB:GROCPTH11\t1\textra\nBB:GROCPTH16,2\nCC:GROCPTH11\tNaN?\nCC:GROCPTH16\t3"
    top = "AA\t1.0\nBB\t9\nZZ\t5"
    lines = lines_frame(spark, {"means/part-r-00000": means, "top/part-r-00000": top}).select("file", "line_no", "line")
    got = [tuple(r) for r in lines_job.compare_from_results(
        lines_job.result_files(lines, "means"), lines_job.result_files(lines, "top")).collect()]
    assert got == [("AA", 0.5, 1.5, 1.0)]
    ranked = [tuple(r) for r in lines_job.top_change_from_means(lines_job.result_files(lines, "means")).collect()]
    assert ranked == [("AA", 1.0)]
