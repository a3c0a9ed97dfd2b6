"""Continuous versions of the line jobs, fed by files arriving in a landing folder.

Delivered CSV files arrive in a landing folder as Parquet files of their
lines (``file, landed_at, line_no, line``), one file per delivery. Spark's
file source picks them up in arrival (modification time) order and records in
its checkpoint which files it has read: after a stop, a restart resumes with the
first unread file, so no file is lost or counted twice. A micro-batch takes the
files that wait, up to a size (or a number of files, if given), so catching up with
many small files costs a few batches.

* Running aggregates (state means, state population) keep their per-state
  state in the checkpointed state store and publish the whole current table
  after every batch as a snapshot folder ``batch=<id>``; a replayed batch
  rewrites the same snapshot. The number of states is fixed, so state and
  snapshots stay small however many lines arrive.
* Row-level outputs (quarantined lines, ingested rows) are appended with the
  file sink, which commits each batch exactly once.
* People with low access to stores per place join two families of files. Both
  streams feed one table that keeps the latest line of either for each place,
  so it doesn't matter which runs ahead.
* The latest value per place and code is kept in a bucketed, versioned table;
  the latest-wins merge gives the same table when a batch is replayed, so a
  restart never changes the result.

The transformations are the batch plans themselves, applied to a stream.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countyscope.functions import decimal_as_double, strict_int
from countyscope.plans.exposure import CENSUS_2010, LOW_ACCESS_2015
from countyscope.plans.ingest import add_updates, parse_county_lines, state_indicator_mean_from_lines
from countyscope.plans.lines_job import rejected_county_lines
from countyscope.plans.population import population_by_state
from countyscope.sources.tables import HEADER_LINE, LINES_SCHEMA
from countyscope.sources.versions import Version, VersionedTable


#: Size of the waiting files that one micro-batch takes, unless a number of files is given.
BATCH_BYTES = 128 * 1024 * 1024


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of lines from the Parquet line files arriving in ``landing_dir``, oldest first."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option(*limit)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _publish_snapshots(table: DataFrame, sink_dir: str, checkpoint_dir: str, name: str,
                       available_now: bool, interval: str) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = (
        table.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


_BATCH = re.compile(r"/batch=(\d+)/")


def read_latest_snapshot(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    """The most recent published snapshot of a running aggregate (None before the first batch)."""
    try:
        files = spark.read.parquet(sink_dir).inputFiles()
    except AnalysisException:
        return None
    batches = [int(m.group(1)) for f in files if (m := _BATCH.search(f))]
    return spark.read.parquet(f"{sink_dir}/batch={max(batches)}") if batches else None


def start_state_indicator_means(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                                code: str = "PCT_LACCESS_POP15", files_per_batch: int | None = None,
                                available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep per-state means of one code current as indicator files arrive.

    Every file carries its own header line, which is dropped; fields are
    found by the header's names.
    """
    lines = read_line_stream(spark, landing_dir, files_per_batch)
    means = state_indicator_mean_from_lines(lines, HEADER_LINE, code)
    return _publish_snapshots(means, sink_dir, checkpoint_dir, "state_indicator_means", available_now, interval)


def start_state_population(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, available_now: bool = False,
                           interval: str = "1 minute") -> StreamingQuery:
    """Keep the 2010 census population per state current as supplemental files arrive."""
    lines = read_line_stream(spark, landing_dir, files_per_batch)
    totals = population_by_state(lines)
    return _publish_snapshots(totals, sink_dir, checkpoint_dir, "state_population", available_now, interval)


def _append(rows: DataFrame, sink_dir: str, checkpoint_dir: str, name: str, available_now: bool,
            interval: str) -> StreamingQuery:
    writer = (
        rows.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def start_rejected_lines(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = False,
                         interval: str = "1 minute") -> StreamingQuery:
    """Append every malformed or invalid grocery line to a quarantine table as files arrive."""
    lines = read_line_stream(spark, landing_dir, files_per_batch)
    return _append(rejected_county_lines(lines), sink_dir, checkpoint_dir, "rejected_lines", available_now, interval)


def start_ingest_county_lines(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                              files_per_batch: int | None = None, available_now: bool = False,
                              interval: str = "1 minute") -> StreamingQuery:
    """Append each newly arrived file's parsed rows to the five-column table, each file exactly once."""
    lines = read_line_stream(spark, landing_dir, files_per_batch)
    return _append(parse_county_lines(lines), sink_dir, checkpoint_dir, "ingest_county_lines", available_now, interval)


def start_latest_values(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = False,
                        interval: str = "1 minute") -> StreamingQuery:
    """Keep the latest value per place and code current as indicator files (and reposts) arrive.

    Each batch's parsed lines are added to ``table_dir`` as updates, which are merged into
    its buckets once they outnumber its rows. Read the table with
    :func:`countyscope.plans.ingest.read_current`.
    """
    lines = read_line_stream(spark, landing_dir, files_per_batch)
    table = VersionedTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_updates(batch, table)

    writer = (
        parse_county_lines(lines).writeStream.queryName("latest_values")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now, interval).start()


# --- two families of files joined per place ------------------------------------------------


# Of either family, the latest line of a place: where it stands in the order of arrival, and its figure.
_ORDER = "order: struct<landed_at: timestamp, file: string, line_no: bigint>"
_LATEST_LINES = f"FIPS string, a struct<{_ORDER}, share: double>, p struct<{_ORDER}, population: bigint>"


def _latest_lines(indicator_lines: DataFrame, supplement_lines: DataFrame) -> DataFrame:
    """Every line with a share of low access (``a``) or a population (``p``), for :func:`_latest_of_place` to reduce."""
    people, percent = strict_int("Value").cast("long"), decimal_as_double("Value")

    def side(lines: DataFrame, code: str, name: str, figure: Column) -> DataFrame:
        rows = parse_county_lines(lines).where((F.col("Variable_Code") == code) & F.col("FIPS").isNotNull())
        order = F.struct("landed_at", "file", "line_no").alias("order")
        return rows.select("FIPS", F.struct(order, figure).alias(name))

    shares = side(indicator_lines, LOW_ACCESS_2015, "a", percent.alias("share"))
    populations = side(supplement_lines, CENSUS_2010, "p", F.when(people > 0, people).alias("population"))
    return shares.unionByName(populations, allowMissingColumns=True).select("FIPS", "a", "p")


def _latest_of_place(rows: DataFrame) -> DataFrame:
    """One row per place; of rows that were reduced before, the same lines come out."""
    return rows.groupBy("FIPS").agg(F.max("a").alias("a"), F.max("p").alias("p"))


def _people(places: DataFrame) -> DataFrame:
    return places.select(
        "FIPS",
        F.col("p.population"),
        F.col("a.share"),
        (F.col("p.population") * F.col("a.share") / 100).alias("people"),
        F.greatest("a.order.landed_at", "p.order.landed_at").alias("as_of"),
    )


def low_access_people(indicator_lines: DataFrame, supplement_lines: DataFrame) -> DataFrame:
    """One row per place with lines of either: people with low access to stores from its latest share and population.

    Works on tables and on streams. An aggregate holds one row per place, however many
    lines arrive, and rows of either side may come first. Figures are NULL while one is
    missing or the latest is unreadable.
    """
    return _people(_latest_of_place(_latest_lines(indicator_lines, supplement_lines)))


def start_low_access_people(spark: SparkSession, indicator_dir: str, supplement_dir: str, table_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep the people with low access to stores per place current while files of both families arrive.

    Every batch publishes the latest lines of its places together with its number, so that a
    batch replayed after a restart is not applied again. The table is the only state: updates
    wait beside its places and are merged into them once they outnumber them. Read both with
    :func:`read_low_access_people`.
    """
    table = VersionedTable(spark, table_dir)

    def publish(lines: DataFrame, batch_id: int) -> None:
        version = table.newest()
        if batch_id <= version.facts.get("batch", -1):
            return
        folder = table.new_folder()
        _latest_of_place(lines).write.parquet(f"{table_dir}/{folder}/updated")
        parts = version.parts | {"updated": version.parts.get("updated", {}) | {str(batch_id): f"{folder}/updated"}}
        both = Version(version.number, parts)
        if "places" not in parts:
            parts = {"places": {"all": f"{folder}/updated"}}
        elif table.read(both, "updated", _LATEST_LINES).count() > table.read(both, "places", _LATEST_LINES).count():
            _stored_places(table, both).write.parquet(f"{table_dir}/{folder}/places")
            parts = {"places": {"all": f"{folder}/places"}}
        table.publish(version, parts, batch=batch_id)
        table.clean_up()

    lines = (read_line_stream(spark, folder, files_per_batch) for folder in (indicator_dir, supplement_dir))
    writer = (
        _latest_lines(*lines).writeStream.queryName("low_access_people")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def _stored_places(table: VersionedTable, version: Version) -> DataFrame:
    """The latest lines of every place, from the table's places and the updates beside them."""
    return _latest_of_place(table.read(version, "places", _LATEST_LINES).unionByName(table.read(version, "updated", _LATEST_LINES)))


def read_low_access_people(spark: SparkSession, table_dir: str) -> DataFrame:
    """The places of the newest published batch that have both figures."""
    table = VersionedTable(spark, table_dir)
    return _people(_stored_places(table, table.newest())).where("people IS NOT NULL")
