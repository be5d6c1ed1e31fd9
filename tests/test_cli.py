"""The command-line runner lists jobs and runs one over a data folder."""

import os

from quotelake.__main__ import main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"gold_build", "snapshot_ingest", "daily_ohlc"} <= set(names)


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "freshness")
    assert main(["freshness", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].label.endswith(" WAT")
