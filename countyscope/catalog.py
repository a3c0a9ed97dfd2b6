"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the stored tables by name (``county_values.parquet``,
``supplement_lines.parquet``, ...). Jobs that write files or tables put them
in a fresh folder under the shared root named by ``spark.checkpoint.dir``
and return what they wrote, read back lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyscope.plans import (
    certainty,
    complete,
    deliveries,
    environments,
    exposure,
    grocery,
    income,
    indicators,
    ingest,
    lines_job,
    loads,
    names,
    places,
    population,
    reports,
)
from countyscope.sources.files import read_key_value
from countyscope.sources.tables import (
    COUNTY_VALUE_LINES,
    COUNTY_VALUES,
    RESULT_LINES,
    SUPPLEMENT_LINES,
    SUPPLEMENT_VALUES,
    read_table,
)
from countyscope.sources.versions import VersionedTable
from countyscope.sources.workspace import new_run_dir


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTY_VALUES)


# --- grocery comparisons ------------------------------------------------------


def top_change_distinct_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three states with the largest 2011-2016 grocery gain, ratio over distinct county names."""
    return grocery.top_change_distinct_county(_values(spark, data_dir))


def change_all_distinct_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-county grocery ratios for both years and their change, every state."""
    return grocery.change_all_distinct_county(_values(spark, data_dir))


def top_change_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship states' 2011 and 2016 ratios in ranking order, for a bar chart."""
    return grocery.top_change_chart_table(_values(spark, data_dir))


def top_change_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three untrimmed state keys with the largest row-mean grocery gain."""
    return grocery.top_change_row_mean(_values(spark, data_dir))


def change_all_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-mean grocery change for every untrimmed state key with both years."""
    return grocery.change_all_row_mean(_values(spark, data_dir))


def all_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """float32 row-mean grocery difference for every trimmed state, largest first."""
    return grocery.all_state_changes(_values(spark, data_dir))


def state_change_for_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of mean food pantries per 1000 people, 2011 to 2016, per state."""
    return grocery.state_change_for_codes(_values(spark, data_dir), grocery.PANTRY_2011, grocery.PANTRY_2016)


def incomplete_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with grocery rows for only one of the two years."""
    return grocery.incomplete_states(_values(spark, data_dir))


def top_county_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places with the largest rise in grocery stores per 1000 people."""
    return grocery.top_county_changes(_values(spark, data_dir))


# --- rollups of the indicator table -------------------------------------------------


def state_indicator_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PCT_LACCESS_POP15 per state code as stored, sorted: the table behind the state map."""
    return indicators.state_indicator_mean(_values(spark, data_dir))


def state_indicator_mean_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PCT_LACCESS_POP15 per state with padded codes merged."""
    return indicators.state_indicator_mean_trimmed(_values(spark, data_dir))


def export_state_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-state PCT_LACCESS_POP15 means as state<TAB>avg files; return what the files hold."""
    out = new_run_dir(spark, "export_state_indicator_means")
    indicators.export_state_indicator_means(_values(spark, data_dir), out)
    return read_key_value(spark, out, "state", "avg").orderBy("state")


def state_indicator_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """GROCPTH11 summed over the counties of the state with the most rows."""
    values = _values(spark, data_dir)
    return indicators.state_indicator_total(values, indicators.busiest_state(values), "GROCPTH11")


def state_variable_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """GROCPTH11 row count of the state with the most rows."""
    values = _values(spark, data_dir)
    return indicators.state_variable_row_count(values, indicators.busiest_state(values), "GROCPTH11")


def distinct_counties_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct county names per state and code."""
    return indicators.distinct_counties_by_state(_values(spark, data_dir))


def sum_per_distinct_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over distinct county names per state and code, float32."""
    return indicators.sum_per_distinct_county(_values(spark, data_dir))


def sum_count_by_state_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of numeric values per state and code."""
    return indicators.sum_count_by_state_variable(_values(spark, data_dir))


def state_variable_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every code per state."""
    return indicators.state_variable_means(_values(spark, data_dir))


def state_variable_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """State means of the grocery and low-access codes side by side."""
    return indicators.state_variable_pivot(_values(spark, data_dir))


def county_wide_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the grocery and low-access values side by side."""
    return indicators.county_wide_pivot(_values(spark, data_dir))


def approx_distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct county names per state, within a few percent."""
    return indicators.approx_distinct_counties(_values(spark, data_dir))


def variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: row, blank, numeric and unparsable counts, and mean and range."""
    return indicators.variable_summary(_values(spark, data_dir))


def duplicate_county_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places reported more than once for the same code."""
    return indicators.duplicate_county_records(_values(spark, data_dir))


def state_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings, their trimmed forms and row counts."""
    return indicators.state_key_variants(_values(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows under a fixed total order."""
    return indicators.preview_rows(_values(spark, data_dir))


# --- population ---------------------------------------------------------------------


def state_population_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """2010 census population per state from the parsed supplemental table."""
    return population.state_population_table(read_table(spark, data_dir, SUPPLEMENT_VALUES))


def state_code_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every whole-number supplemental code per state."""
    return population.state_code_population_totals(read_table(spark, data_dir, SUPPLEMENT_VALUES))


def state_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per state from raw supplemental lines, written as State<TAB>population files."""
    out = new_run_dir(spark, "state_population_job")
    population.state_population_job(read_table(spark, data_dir, SUPPLEMENT_LINES), out)
    return read_key_value(spark, out, "State", "population", "bigint").orderBy("State")


def rejected_population_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplemental lines the population job skips, with the reason."""
    return population.rejected_population_lines(read_table(spark, data_dir, SUPPLEMENT_LINES))


# --- the three-stage grocery job and its result files -------------------------------------


def grocery_means_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: grocery means per State:code from raw lines, written as key<TAB>mean files."""
    out = new_run_dir(spark, "grocery_means_from_lines")
    lines_job.write_grocery_means(read_table(spark, data_dir, COUNTY_VALUE_LINES), out)
    return read_key_value(spark, out, "key", "mean")


def rejected_county_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw indicator lines the three-stage job skips, with the reason."""
    return lines_job.rejected_county_lines(read_table(spark, data_dir, COUNTY_VALUE_LINES))


def top_change_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages on raw lines; the final State, 2011, 2016, change rows ordered by state."""
    out = new_run_dir(spark, "top_change_from_lines")
    paths = lines_job.run_three_stage_job(spark, read_table(spark, data_dir, COUNTY_VALUE_LINES), out)
    return lines_job.read_comparison(spark, paths["compare"])


def _result_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return lines_job.result_files(read_table(spark, data_dir, RESULT_LINES), folder)


def top_change_from_means_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 on saved means files: the top three State<TAB>change rows, written and returned."""
    out = new_run_dir(spark, "top_change_from_means_file")
    means = _result_lines(spark, data_dir, "means")
    lines_job.write_top_changes(means, out)
    return read_key_value(spark, out, "State", "change").orderBy("change", "State")


def compare_from_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3 on saved means and top files: State, 2011, 2016, change rows, written and returned."""
    out = new_run_dir(spark, "compare_from_result_files")
    means = _result_lines(spark, data_dir, "means")
    top = _result_lines(spark, data_dir, "top")
    lines_job.write_comparison(lines_job.read_means(means), lines_job.read_top(top), out)
    return lines_job.read_comparison(spark, out)


def load_population_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved State<TAB>population result file as a clean state-to-population table."""
    return lines_job.load_population_results(_result_lines(spark, data_dir, "population"))


# --- ingest and cleaning --------------------------------------------------------------


def parse_county_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw indicator CSV lines parsed into the five string fields, written as a table."""
    out = new_run_dir(spark, "parse_county_lines")
    ingest.parse_county_lines(read_table(spark, data_dir, COUNTY_VALUE_LINES)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, line counts by shape."""
    return ingest.line_quality_by_file(read_table(spark, data_dir, COUNTY_VALUE_LINES))


def latest_value_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposted files merged: the latest-arriving value per place and code, upserted into a current table."""
    table = new_run_dir(spark, "latest_value_per_county")
    parsed = ingest.parse_county_lines(read_table(spark, data_dir, COUNTY_VALUE_LINES))
    return ingest.upsert_latest(spark, parsed, table).select(*ingest.LATEST_COLUMNS)


def clean_county_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated indicator rows, with unusable rows quarantined beside them."""
    out = new_run_dir(spark, "clean_county_values")
    return ingest.clean_county_values(spark, _values(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def state_indicator_mean_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PCT_LACCESS_POP15 per state from raw lines of many files, each with a header."""
    return ingest.mean_from_lines_with_header(read_table(spark, data_dir, COUNTY_VALUE_LINES))


# --- population behind the indicators ---------------------------------------------------


def state_population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2010 people per square mile per state."""
    return exposure.state_population_density(read_table(spark, data_dir, SUPPLEMENT_VALUES))


def low_access_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with low access to stores per state, and the population-weighted low-access share."""
    return exposure.low_access_population(_values(spark, data_dir), read_table(spark, data_dir, SUPPLEMENT_VALUES))


def state_indicator_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every state within each indicator by its mean."""
    return indicators.state_indicator_rank(_values(spark, data_dir))


def approx_county_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the place-level grocery change per state."""
    return grocery.approx_county_change_quantiles(_values(spark, data_dir))


# --- reports over two tables ------------------------------------------------------------


def grocery_change_by_county_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of grocery stores per 1000 people for metro and non-metro places."""
    return reports.grocery_change_by_county_type(_values(spark, data_dir), read_table(spark, data_dir, "county_types"))


def check_saved_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved state populations against totals recomputed from the raw lines."""
    return reports.compare_populations(load_population_results(spark, data_dir), state_population_job(spark, data_dir))


def per_capita_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rates per 1000 people against those recomputed from counts and population."""
    return places.per_capita_rate_audit(_values(spark, data_dir), read_table(spark, data_dir, SUPPLEMENT_VALUES))


# --- indicators side by side per place ----------------------------------------------------


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two indicators across places."""
    return places.indicator_correlations(_values(spark, data_dir))


def underserved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places above their state's mean in both low access to stores and poverty."""
    return places.underserved_places(_values(spark, data_dir))


def obesity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How adult obesity goes with stores, recreation, store access, poverty and income."""
    return places.linear_drivers(_values(spark, data_dir))


def top_change_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain each state's grocery gain is, and its chance to be among the three largest."""
    return certainty.change_certainty(_values(spark, data_dir))


def food_environment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of food environment of every place; the centres of the types are written as a table of their own."""
    types, centres = environments.environment_types(_values(spark, data_dir))
    centres.coalesce(1).write.parquet(f"{new_run_dir(spark, 'food-environment-types')}/centres")
    return types


def access_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether low access to stores falls on poorer or richer places, per state and overall."""
    return income.access_by_income(_values(spark, data_dir), read_table(spark, data_dir, SUPPLEMENT_VALUES))


# --- all deliveries together --------------------------------------------------------------


def county_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a place had for a code and when, written as a table."""
    out = new_run_dir(spark, "county_value_history")
    deliveries.value_history(read_table(spark, data_dir, COUNTY_VALUE_LINES)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def state_report_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, low access, grocery stores and their change per state, from the raw lines of both file families."""
    out = new_run_dir(spark, "state_report_from_deliveries")
    return deliveries.write_state_report(
        read_table(spark, data_dir, COUNTY_VALUE_LINES), read_table(spark, data_dir, SUPPLEMENT_LINES), out
    )


def apply_county_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each indicator file inserted into and changed in the current table, applied in order of arrival."""
    table = VersionedTable(spark, new_run_dir(spark, "apply_county_deliveries"))
    return loads.load_deliveries(read_table(spark, data_dir, COUNTY_VALUE_LINES), table)


def state_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which file changed which state's mean share of people with low access to stores, from what to what."""
    out = new_run_dir(spark, "state_figure_revisions")
    table, figures = VersionedTable(spark, f"{out}/current"), VersionedTable(spark, f"{out}/figures")
    loads.load_deliveries(read_table(spark, data_dir, COUNTY_VALUE_LINES), table)
    return loads.revise_state_figures(table, figures)


# --- gaps and misspellings ------------------------------------------------------------------


def complete_county_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place with every indicator, blanks filled with its state's median, stored by state."""
    return complete.write_complete_table(_values(spark, data_dir), new_run_dir(spark, "complete_county_table"))


def similar_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly equal county names within a state, with how often they are used and how many places they share."""
    return names.similar_county_names(_values(spark, data_dir))
