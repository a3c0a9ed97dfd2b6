"""Streaming jobs: files picked up in arrival order; a restart neither loses nor repeats a file."""

from __future__ import annotations

import datetime
import os

import pytest

from countyscope.plans import lines_job, population
from countyscope.sources.tables import HEADER_LINE
from countyscope.streaming import lines as streams
from tests.conftest import assert_rows_match
from tests.edge_rows import PERIOD_CSV, POPULATION_CSV, lines_frame

# Made-up deliveries of the same indicator file format.
FILES = {
    "d1.csv": PERIOD_CSV,
    "d2.csv": f"{HEADER_LINE}\n09001,AA,Oak,PCT_LACCESS_POP15,10\n09003,AA,Pine,PCT_LACCESS_POP15, 20 \n09005,BB,Yew,GROCPTH11,x",
    "d3.csv": f"{HEADER_LINE}\n09001,AA,Oak,PCT_LACCESS_POP15,30\n09007,CC,Teak,PCT_LACCESS_POP15,N/A\n\n09009,DD",
}


def _deliver(spark, landing: str, name: str, text: str, order: int) -> None:
    """Drop one delivered file into the landing folder as a Parquet file of its lines."""
    staged = f"{landing}/../staged-{order}"
    landed = {name: datetime.datetime(2026, 1, 5 + order, 12, 0, 0)}
    lines_frame(spark, {name: text}, landed).coalesce(1).write.parquet(staged)
    (part,) = [p for p in os.listdir(staged) if p.endswith(".parquet")]
    target = f"{landing}/{order:05d}.parquet"
    os.rename(f"{staged}/{part}", target)
    os.utime(target, (1_700_000_000 + order, 1_700_000_000 + order))


@pytest.fixture()
def landing(scratch):
    path = f"{scratch}/landing"
    os.makedirs(path)
    return path


def _all_lines(spark, files):
    return lines_frame(spark, files)


def test_rejected_lines_are_appended_once(spark, landing, scratch):
    sink, checkpoint = f"{scratch}/rejected", f"{scratch}/ckpt"
    names = sorted(FILES)
    _deliver(spark, landing, names[0], FILES[names[0]], 0)
    streams.start_rejected_lines(spark, landing, sink, checkpoint, available_now=True).awaitTermination()
    for i, name in enumerate(names[1:], start=1):
        _deliver(spark, landing, name, FILES[name], i)
    streams.start_rejected_lines(spark, landing, sink, checkpoint, available_now=True).awaitTermination()
    streams.start_rejected_lines(spark, landing, sink, checkpoint, available_now=True).awaitTermination()
    got = spark.read.parquet(sink).collect()
    expected = lines_job.rejected_county_lines(_all_lines(spark, FILES)).collect()
    assert_rows_match(got, expected)


def test_running_population(spark, landing, scratch):
    sink, checkpoint = f"{scratch}/pop", f"{scratch}/ckpt"
    _deliver(spark, landing, "p1.csv", POPULATION_CSV, 0)
    _deliver(spark, landing, "p2.csv", f"{HEADER_LINE}\n01011,AA,Gum,2010_Census_Population,5", 1)
    streams.start_state_population(spark, landing, sink, checkpoint, available_now=True).awaitTermination()
    got = {r["State"]: r["population"] for r in streams.read_latest_snapshot(spark, sink).collect()}
    assert got == {"AA": 155, "BB": 2147483648}
    expected = population.population_from_lines(
        _all_lines(spark, {"p1.csv": POPULATION_CSV, "p2.csv": f"{HEADER_LINE}\n01011,AA,Gum,2010_Census_Population,5"})
    ).collect()
    assert_rows_match(list(got.items()), expected)


def test_low_access_people_follow_both_streams(spark, landing, scratch):
    # Made-up deliveries; the population of a place may come before or after its share.
    share = lambda *rows: "\n".join([HEADER_LINE, *(f"{f},AA,x,PCT_LACCESS_POP15,{v}" for f, v in rows)])
    people = lambda *rows: "\n".join([HEADER_LINE, *(f"{f},AA,x,2010_Census_Population,{v}" for f, v in rows)])
    other = f"{landing}-supplement"
    os.makedirs(other)
    _deliver(spark, landing, "s1.csv", share(("1", " 50 "), ("2", "10"), ("3", "7")), 0)
    _deliver(spark, other, "p1.csv", people(("2", "200"), ("4", "9"), ("3", "12.0")), 1)
    run = lambda: streams.start_low_access_people(
        spark, landing, other, f"{scratch}/people", f"{scratch}/ckpt-people", files_per_batch=1, available_now=True
    ).awaitTermination()
    read = lambda: {r["FIPS"]: (r["population"], r["share"], r["people"]) for r in streams.read_low_access_people(spark, f"{scratch}/people").collect()}
    run()
    assert read() == {"2": (200, 10.0, 20.0)}
    # The latest value of place 2 is blank, which does not bring back the older one.
    _deliver(spark, landing, "s2.csv", share(("2", ""), ("4", "100")), 2)
    _deliver(spark, other, "p2.csv", people(("1", "+10"), ("3", "100")), 3)
    run()
    run()
    expected = {"1": (10, 50.0, 5.0), "3": (100, 7.0, 7.0), "4": (9, 100.0, 9.0)}
    assert read() == expected
    batch = streams.low_access_people(*(spark.read.schema(streams.LINES_SCHEMA).parquet(d) for d in (landing, other))).where("people IS NOT NULL")
    assert_rows_match(batch.collect(), streams.read_low_access_people(spark, f"{scratch}/people").collect())


def test_low_access_people_are_kept_in_their_table_alone(spark, landing, scratch):
    # Made-up deliveries of both families; the checkpoint holds progress, and no second copy of the places.
    other = f"{landing}-supplement"
    os.makedirs(other)
    _deliver(spark, landing, "s.csv", f"{HEADER_LINE}\n1,AA,x,PCT_LACCESS_POP15,50", 0)
    _deliver(spark, other, "p.csv", f"{HEADER_LINE}\n1,AA,x,2010_Census_Population,10", 1)
    streams.start_low_access_people(
        spark, landing, other, f"{scratch}/people", f"{scratch}/ckpt-people", available_now=True
    ).awaitTermination()
    assert [r["people"] for r in streams.read_low_access_people(spark, f"{scratch}/people").collect()] == [5.0]
    assert os.path.isdir(f"{scratch}/ckpt-people/commits") and not os.path.exists(f"{scratch}/ckpt-people/state")


def test_waiting_files_are_taken_together(spark, landing, scratch):
    for i in range(12):
        _deliver(spark, landing, f"d{i}.csv", f"{HEADER_LINE}\n{i},AA,Oak,PCT_LACCESS_POP15,{i}", i)
    query = streams.start_state_indicator_means(spark, landing, f"{scratch}/means", f"{scratch}/ckpt", available_now=True)
    query.awaitTermination()
    assert os.listdir(f"{scratch}/means") == ["batch=0"]
    assert [tuple(r) for r in streams.read_latest_snapshot(spark, f"{scratch}/means").collect()] == [("AA", 5.5)]
