"""The command line lists jobs and runs one into a new folder."""

from __future__ import annotations

import os

from fleetmart.__main__ import main
from fleetmart.catalog import JOBS
from fleetmart.sources.publish import publish_table, read_published


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    out = os.path.join(scratch, "by_year")
    assert main(["run", "launches_by_year", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_data_tests_read_the_published_tables(spark, sf0001, scratch, capsys):
    assert main(["build", sf0001, scratch, "--as-of", "2027-01-09"]) == 0
    capsys.readouterr()
    before = main(["test", scratch])
    report = capsys.readouterr().out
    assert before == (1 if any(line.startswith("error") for line in report.splitlines()) else 0)
    # Publish a spoiled calendar: every date key twice.
    calendar = read_published(spark, scratch, "dim_time")
    publish_table(calendar.union(calendar), scratch, "dim_time")
    assert main(["test", scratch]) == 1
    spoiled = capsys.readouterr().out
    assert any(line.startswith("error") and "dim_time" in line for line in spoiled.splitlines())
