"""One current table fed by deliveries, each applied exactly once, and state figures that follow it.

``load_deliveries`` applies files that the table does not know yet, one after the other in
order of arrival, all in one Spark job: for every place and code, its lines from all new files
are put in order behind the table's row, and each is compared with the one before. A load
publishes the new rows and the report of its files as one version, or nothing.

``revise_state_figures`` keeps state means current from what each load changed, without
reading the table again: it takes back the values that were replaced and adds the new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions import decimal_as_double, trim_control
from countyscope.plans.exposure import LOW_ACCESS_2015
from countyscope.plans.ingest import UPSERT_BUCKETS, key_bucket, parse_county_lines, touched_buckets, written_buckets
from countyscope.sources.versions import Version, VersionedTable

_KEY = ["FIPS", "Variable_Code"]
# A task sorts its rows in memory, so it gets about so many at most, however large the load is.
TASK_ROWS = 500_000
_ROW = "State string, County string, Value string"
# ``change`` says what the row's file did to the table: NULL for rows that the load found there.
_ROWS = f"FIPS string, Variable_Code string, now struct<{_ROW}>, file string, landed_at timestamp, change string, before struct<{_ROW}>"
REPORT = "file string, landed_at timestamp, inserted long, changed long, unchanged long, table_rows long"


def current_rows(table: VersionedTable, version: Version | None = None) -> DataFrame:
    """The table as of its newest or the given version: one row per FIPS and code, with the file it came from last."""
    rows = table.read(version or table.newest(), "rows", _ROWS, below="/current=true")
    return rows.select(*_KEY, "now.*", "file", "landed_at")


def load_report(table: VersionedTable) -> DataFrame:
    """One row per file ever applied: what it inserted, changed and left as it was, and the table's rows after it."""
    return table.read(table.newest(), "report", REPORT)


def changes(table: VersionedTable, version: Version) -> DataFrame:
    """Rows that the files of this version's load inserted or changed, each with the row before (NULL if inserted)."""
    rows = table.read(version, "delivered", _ROWS)
    return rows.where(F.col("change").isin("inserted", "changed"))


def _running_total(counts: DataFrame, start: int) -> DataFrame:
    """``table_rows`` after every file. Days are summed up first, so that no task sorts the files of all time."""
    day = F.to_date("landed_at").alias("day")
    days = counts.groupBy(day).agg(F.sum("inserted").alias("inserted"))
    earlier = F.sum("inserted").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    in_day = Window.partitionBy("day").orderBy("landed_at", "file")
    rows = counts.withColumn("day", day).join(days, "day")
    return rows.withColumn("table_rows", F.col("earlier") + F.sum("inserted").over(in_day) + start)


def load_deliveries(lines: DataFrame, table: VersionedTable, buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Apply every file of ``lines`` that the table has not applied yet; return the report of all files.

    Files are taken by arrival, then name. Within a file, the last line of a FIPS and
    code counts; lines without either drop out. A load that stops midway leaves table
    and report as they were. Running it again, or a finished load, applies no file
    twice. Only buckets that hold a delivered key are written anew.
    """
    version = table.newest()
    buckets, known = version.facts.get("buckets", buckets), version.facts.get("rows", 0)
    report = load_report(table)
    new = lines.join(report.select("file"), "file", "left_anti") if version.parts else lines
    folder = table.new_folder()
    path = f"{table.folder}/{folder}"
    files = new.groupBy("file").agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("lines"))
    files.write.parquet(f"{path}/files")
    files = table.spark.read.schema(files.schema).parquet(f"{path}/files")
    if files.isEmpty():
        return report

    slices = -(-(known + files.agg(F.sum("lines")).first()[0]) // (buckets * TASK_ROWS))
    last = F.max_by(F.struct("State", "County", "Value"), "line_no").alias("now")
    # Lines are dealt out first: the tasks that read them may hold far too many to sort.
    dealt = parse_county_lines(new).repartition(buckets * slices, *_KEY, "file")
    delivered = dealt.groupBy(*_KEY, "file").agg(last).where("FIPS IS NOT NULL AND Variable_Code IS NOT NULL").join(files, "file")
    rows = delivered.select(*_KEY, "now", "file", "landed_at", F.lit(True).alias("new"))
    if known:
        there = table.read(version, "rows", _ROWS, touched_buckets(delivered, buckets), below="/current=true")
        rows = rows.unionByName(there.select(*_KEY, "now", "file", "landed_at", F.lit(False).alias("new")))
    # Each task gets one slice of one bucket.
    slice_of_bucket = F.pmod(F.xxhash64("Variable_Code", "FIPS"), F.lit(slices))
    in_order = Window.partitionBy("task", *_KEY).orderBy("new", "landed_at", "file")
    before, first = F.lag("now").over(in_order), F.lag(F.lit(False), 1, True).over(in_order)
    change = F.when(first, "inserted").when(F.col("now").eqNullSafe(before), "unchanged").otherwise("changed")
    applied = (
        rows.withColumn("bucket", key_bucket(buckets))
        .withColumn("task", (F.col("bucket") * slices + slice_of_bucket).cast("int"))
        .repartitionById(buckets * slices, "task")
        .select(
            *_KEY,
            "now",
            "file",
            "landed_at",
            F.when(F.col("new"), change).alias("change"),
            F.when(F.col("new"), before).alias("before"),
            "bucket",
            F.lead(F.lit(False), 1, True).over(in_order).alias("current"),
        )
    )
    applied.write.partitionBy("bucket", "current").parquet(f"{path}/rows")
    written = written_buckets(table, f"{folder}/rows")

    count = lambda kind: F.count_if(F.col("change") == kind).alias(kind)
    kinds = ["inserted", "changed", "unchanged"]
    seen = table.read(Version(0, {"rows": written}), "rows", _ROWS).where("change IS NOT NULL").groupBy("file").agg(*map(count, kinds))
    counts = files.join(seen, "file", "left").na.fill(0, kinds)
    report.unionByName(_running_total(counts, known).select(*report.columns)).write.parquet(f"{path}/report")
    total = table.spark.read.schema(REPORT).parquet(f"{path}/report").agg(F.max("table_rows")).first()[0]
    parts = {"rows": version.parts.get("rows", {}) | written, "delivered": written, "report": {"all": f"{folder}/report"}}
    table.publish(version, parts, buckets=buckets, rows=total)
    table.clean_up()
    return load_report(table)


# --- state figures that follow the table -------------------------------------------------

# A sum in two parts: decimals of ordinary size add up exactly and can be taken back without
# a trace; what does not fit them is summed as floating-point numbers.
_EXACT = "decimal(27,15)"
_FIGURES = "State string, exact decimal(38,15), rest double, places long"
REVISIONS = "file string, landed_at timestamp, State string, before double, after double, places long"


def _share(row: str, sign: int) -> Column:
    """What a row adds to the figure of its state (``sign`` 1), or takes from it (-1)."""
    value = decimal_as_double(f"{row}.Value")
    exact = F.when(value.isNotNull(), F.trim(F.col(f"{row}.Value"), F.lit(" \t\n\x0b\f\r")).try_cast(_EXACT))
    fits = exact.cast("double").eqNullSafe(value)
    return F.struct(
        trim_control(f"{row}.State").alias("State"),
        (F.when(fits, exact) * sign).cast("decimal(38,15)").alias("exact"),
        F.when(~fits, value * sign).alias("rest"),
        F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias("places"),
    )


def _mean(exact: Column, rest: Column, places: Column) -> Column:
    return F.when(places > 0, (exact.cast("double") + rest) / places)


def state_revisions(changed: DataFrame, figures: DataFrame, code: str = LOW_ACCESS_2015) -> DataFrame:
    """One row per file and state whose rows of ``code`` it changed, with the sums behind the state's mean after it.

    ``figures`` holds the sums before the first of these files. A state meets one row per
    file in the window, however many places it has.
    """
    rows = changed.where(F.col("Variable_Code") == code)
    taken, given = (rows.select("file", "landed_at", _share(row, sign).alias("s")) for row, sign in (("before", -1), ("now", 1)))
    shares = taken.union(given).select("file", "landed_at", "s.*").where("State IS NOT NULL")
    zero = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind))
    steps = shares.groupBy("State", "landed_at", "file").agg(
        zero(F.sum("exact"), "decimal(38,15)").alias("exact"), zero(F.sum("rest"), "double").alias("rest"), F.sum("places").alias("places")
    )
    so_far = Window.partitionBy("State").orderBy("landed_at", "file")
    start = figures.select("State", *(F.col(c).alias(f"{c}_start") for c in ["exact", "rest", "places"]))
    after = lambda c, kind: (zero(F.col(f"{c}_start"), kind) + F.sum(c).over(so_far)).cast(kind)
    summed = steps.join(start, "State", "left").select(
        "State", "landed_at", "file",
        after("exact", "decimal(38,15)").alias("exact"), after("rest", "double").alias("rest"), after("places", "long").alias("places"),
        _mean(*(zero(F.col(f"{c}_start"), k) for c, k in (("exact", "decimal(38,15)"), ("rest", "double"), ("places", "long")))).alias("first"),
    )
    mean = _mean(F.col("exact"), F.col("rest"), F.col("places"))
    before = F.when(F.lag(F.lit(False), 1, True).over(so_far), F.col("first")).otherwise(F.lag(mean).over(so_far))
    last = F.lead(F.lit(False), 1, True).over(so_far)
    return summed.select("*", before.alias("before"), mean.alias("after"), last.alias("last"))


def revise_state_figures(deliveries: VersionedTable, figures: VersionedTable, code: str = LOW_ACCESS_2015) -> DataFrame:
    """Bring the state means of ``code`` up to the newest load; return every revision so far.

    ``figures`` keeps the sums behind the means, the revisions and the number of the last
    load it took in, published together, so that each load counts exactly once however
    often this runs. Call it after every load: the changes of a load are removed with
    its version, and a missing one is an error.
    """
    spark, target = deliveries.spark, deliveries.newest().number
    version = figures.newest()
    for number in range(version.facts.get("load", -1) + 1, target + 1):
        sums = figures.read(version, "sums", _FIGURES)
        folder = figures.new_folder()
        path = f"{figures.folder}/{folder}"
        revised = state_revisions(changes(deliveries, deliveries.version(number)), sums, code)
        revised.write.parquet(f"{path}/revisions")
        revised = spark.read.schema(revised.schema).parquet(f"{path}/revisions")
        newest = revised.where("last").select(*sums.columns)
        sums.join(newest, "State", "left_anti").unionByName(newest).write.parquet(f"{path}/sums")
        revisions = version.parts.get("revisions", {}) | {str(number): f"{folder}/revisions"}
        version = figures.publish(version, {"sums": {"all": f"{folder}/sums"}, "revisions": revisions}, load=number)
        figures.clean_up()
    return figures.read(version, "revisions", REVISIONS)
