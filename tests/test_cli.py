"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest

import contextlib
import io
import os

from crossgrowth.__main__ import main


def test_run_writes_parquet(spark, data_dir, scratch):
    target = f"{scratch}/out"
    assert main(["rep_qualification", "--input", os.path.join(data_dir, "sf0.001"), "--output", target,
                 "--as-of", "2024-04-01", "--start", "9", "--end", "13"]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["rep_id", "region_name", "rep_name", "role", "ty", "ly", "growth", "qualified"]
    assert written.count() > 0


def test_options_that_a_job_does_not_take_are_refused(tmp_path):
    with pytest.raises(SystemExit):
        main(["dedupe_cluster_sales", "--input", str(tmp_path), "--output", str(tmp_path / "out"), "--as-of", "2025-03-31"])
