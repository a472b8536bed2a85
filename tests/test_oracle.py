"""Each job with a DuckDB statement equals that statement on the sample tables."""

from __future__ import annotations

import os

import pytest

import oracle
from crossgrowth.plans import jobs
from crossgrowth.sources import loaders

P = jobs.sql_parameters()

WRITING = {
    "load_cluster_sales": (loaders.load_cluster_sales_job, loaders.LOAD_CLUSTER_SALES_SQL),
    "load_rep_sales": (loaders.load_rep_sales_job, loaders.LOAD_REP_SALES_SQL),
    "load_reference_tables": (loaders.load_reference_tables_job, loaders.LOAD_REFERENCE_TABLES_SQL),
}


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    return out + ([odd] if os.path.isdir(odd) else [])


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: oracle.duck(f) for f in _folders(data_dir)}


@pytest.mark.parametrize("name", sorted(WRITING))
def test_load_equals_statement(spark, connections, scratch, name):
    job, sql = WRITING[name]
    for i, (folder, con) in enumerate(connections.items()):
        problem = oracle.diff(job(spark, folder, target=f"{scratch}/{i}"), con, sql)
        assert problem is None, f"{name} at {folder}: {problem}"
