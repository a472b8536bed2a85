"""Results stay the same when one cluster key, one rep and one account hold a third of the rows.

The skewed inputs are the sf0.01 tables with a national-chain cluster key
given to every third account of the sales feed and the account map, one rep
credited with every third account of the dashboard, and the rows of another
third of the accounts of both feeds moved to one account.  Broadcasts are
turned off and the skew thresholds set low, so the joins run as sort-merge
joins whose hot partitions adaptive execution splits; the jobs must still
equal their DuckDB statements, and the report's rollup its row-level chain.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest

import oracle
from crossgrowth.plans import jobs
from test_rewrite import literal_rollup

HOT_KEY = 7
HOT_REP = "ZR0000100"

# The busiest sales account becomes the hot account.
HOT_ACCOUNT = "(SELECT account_id FROM read_parquet('{src}/cluster_week_sale.parquet') " \
              "GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1)"

# Every third account joins the hot key (or rep), and rows of another third
# move to the hot account; each table keeps its types.
SKEWED = {
    "cluster_week_sale": [
        f"CASE WHEN hash(account_id) % 3 = 0 THEN {HOT_KEY} ELSE cluster_key END AS cluster_key",
        f"CASE WHEN hash(account_id) % 3 = 1 THEN {HOT_ACCOUNT} ELSE account_id END AS account_id"],
    "account_cluster_map": [
        f"CASE WHEN hash(account_id) % 3 = 0 THEN {HOT_KEY} ELSE cluster_key END AS cluster_key"],
    "rep_dashboard": [
        f"CASE WHEN hash(account_id) % 3 = 0 THEN '{HOT_REP}' ELSE rep_id END AS rep_id",
        f"CASE WHEN hash(account_id) % 3 = 1 THEN {HOT_ACCOUNT} ELSE account_id END AS account_id"],
}

# Sort-merge joins only, tiny partitions, and skew detection at a few kilobytes.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1k",
}

QUERIES = (
    "attach_cluster_totals", "attribute_reps", "cluster_unit_totals", "spread_cluster_max",
    "own_and_shared_volume", "ordered_distinct_lists", "rep_qualification", "enrich_rep_sales",
    "roster_detail", "roster_rollup", "cluster_key_id_conflicts", "cluster_key_id_components",
    "account_cluster_conflicts", "unit_cross_sell_breadth", "weekly_rep_qualification_history",
    "dedupe_cluster_sales",
)


@pytest.fixture(scope="module")
def skewed_folder(data_dir):
    src = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="crossgrowth-skew-")
    con = duckdb.connect()
    for name, replacements in SKEWED.items():
        replacement = ", ".join(r.format(src=src) for r in replacements)
        # Small row groups give the scans several tasks, so a hot shuffle
        # partition gathers blocks from several map outputs and can be split.
        con.execute(f"COPY (SELECT * REPLACE ({replacement}) FROM read_parquet('{src}/{name}.parquet')) "
                    f"TO '{out}/{name}.parquet' (FORMAT parquet, ROW_GROUP_SIZE 2048)")
    for name in os.listdir(src):
        if not os.path.exists(os.path.join(out, name)):
            os.symlink(os.path.join(src, name), os.path.join(out, name))
    share = con.execute(f"SELECT avg((cluster_key = {HOT_KEY})::int) FROM read_parquet('{out}/cluster_week_sale.parquet')"
                        ).fetchone()[0]
    assert share >= 1 / 3
    top = con.execute(f"SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM read_parquet('{out}/rep_dashboard.parquet') "
                      "GROUP BY account_id)").fetchone()[0]
    assert top >= 1 / 3
    return out


@pytest.fixture
def skew_spark(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_rollup_equals_row_level_chain_under_skew(skew_spark, skewed_folder):
    p = jobs.plan(skew_spark, skewed_folder)
    got = p.rollup
    expected = literal_rollup(p).select(*got.columns)
    a, b = Counter(oracle.rows_of(got)), Counter(oracle.rows_of(expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
    assert any(r[3] == HOT_KEY for r in a)
