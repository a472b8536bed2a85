"""Alerts over a landing folder that fills between runs."""

from __future__ import annotations

import os
from collections import Counter

import oracle
from crossgrowth.plans import jobs
from crossgrowth.streaming import alerts


def test_alerts_resume_after_a_stop(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    feed = jobs.plan(spark, folder).inputs.rep_sales
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    parts = [feed.filter("loaded_at < '2024-03-18'"), feed.filter("loaded_at >= '2024-03-18'")]
    counts = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        got = alerts.streaming_qualification_alerts_job(spark, folder, source=landing, run=run)
        counts.append(got.count())
    _, expected = oracle.duck_rows(oracle.duck(folder), alerts.STREAMING_QUALIFICATION_ALERTS_SQL.format(**jobs.sql_parameters()))
    assert Counter(oracle.rows_of(got)) == Counter(expected)
    assert counts[0] < counts[1] == alerts.streaming_qualification_alerts_job(spark, folder, source=landing, run=run).count()
