"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from countyscope import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_change_distinct_county:" in out and "low_access_population:" in out
    assert len(cli.jobs()) >= 40


def test_writes_a_result(spark, data_root, scratch):
    assert cli.main(["top_change_distinct_county", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["State", "stores_per_1000_2016", "stores_per_1000_2011", "Change"]
    assert written.count() == 3
